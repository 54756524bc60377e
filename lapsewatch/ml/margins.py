"""Training and validation for the margin-based model families: logistic regression and kernel SVM."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewatch.ml.base import FitSpec, select_training_columns
from lapsewatch.ml.logistic import LogisticModel, logistic_solver
from lapsewatch.ml.scans import solve_together
from lapsewatch.ml.svm import SvmModel, svm_solver
from lapsewatch.operators.metrics import BatchScorer
from lapsewatch.schema import LABEL

_SOLVERS = {"logistic": logistic_solver, "svm": svm_solver}


def fit_margin_models(
    rows: DataFrame, fits: Sequence[FitSpec]
) -> list[LogisticModel | SvmModel]:
    """Train one model per fit spec, sharing scans of the training data."""
    return solve_together(
        rows, fits, [_SOLVERS[fit.candidate.family](fit) for fit in fits]
    )


def held_out_margins(rows: DataFrame, fits: Sequence[FitSpec]) -> BatchScorer:
    """Train the models and return a scorer that yields out-of-fold ``(fit, declined, score)`` rows in one scan."""
    models_by_fold = {}
    for index, (fit, model) in enumerate(zip(fits, fit_margin_models(rows, fits))):
        models_by_fold.setdefault(fit.held_out, {})[index] = model

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, models in models_by_fold.items():
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                for index, model in models.items():
                    margins = model.margins(model.encoding.design(fold_batch))
                    yield pa.record_batch(
                        {
                            "fit": np.full(len(fold_batch), index),
                            LABEL: fold_batch[LABEL],
                            "score": margins,
                        }
                    )

    return BatchScorer(
        select_training_columns(rows, fits),
        score_batches,
        f"fit bigint, {LABEL} boolean, score double",
    )
