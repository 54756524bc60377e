"""Model fitting, cross-validation and randomised hyperparameter search."""

import random
from collections.abc import Callable, Sequence
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.ml.base import Candidate, FitSpec, RiskModel
from lapsewatch.ml.encoding import InputColumns, learn_encodings
from lapsewatch.ml.margins import fit_margin_models, held_out_margins
from lapsewatch.ml.neighbors import fit_neighbor_models, held_out_neighbor_scores
from lapsewatch.ml.preprocessing import SCALERS
from lapsewatch.ml.tree import grow_trees, held_out_tree_scores
from lapsewatch.operators.metrics import (
    BatchScorer,
    batch_roc_auc,
    roc_auc,
    score_bounds,
)
from lapsewatch.operators.splitting import FOLDS
from lapsewatch.schema import LABEL, SEED
from lapsewatch.session import run_concurrently

NUM_CANDIDATES = 10

# The parameter grid is the Cartesian product of the scalers and these model configurations.
MODEL_CONFIGS = (
    *(
        Candidate("tree", max_depth=depth, max_features=num_features)
        for depth, num_features in product((2, 3, 4), repeat=2)
    ),
    *(Candidate("knn", neighbors=k) for k in (2, 3, 4, 5, 6)),
    *(Candidate("logistic", c=c) for c in (2, 3, 4)),
    Candidate("svm"),
)
PARAM_GRID = tuple(
    config._replace(scaler=scaler) for scaler, config in product(SCALERS, MODEL_CONFIGS)
)


class Trainer(NamedTuple):
    """A model family's functions for training models and computing out-of-fold scores from a list of fit specs.

    For AUC, scores in a DataFrame are grouped by value. Scores computed in Python rarely tie, so they
    are counted in Python instead.
    """

    fit: Callable[[DataFrame, Sequence[FitSpec]], list[RiskModel]]
    score_held_out: Callable[[DataFrame, Sequence[FitSpec]], DataFrame | BatchScorer]

    def models(self, rows: DataFrame, fits: Sequence[FitSpec]) -> list[RiskModel]:
        return self.fit(rows, fits)

    def aucs(self, rows: DataFrame, fits: Sequence[FitSpec]) -> list[float | None]:
        scores = self.score_held_out(rows, fits)
        if isinstance(scores, BatchScorer):
            max_fold_size = rows.groupBy("fold").count().agg(F.max("count")).first()[0]
            bounds = score_bounds(scores.frame(), "score", ["fit"], max_fold_size)
            auc_df = batch_roc_auc(scores, "score", LABEL, ["fit"], bounds)
        else:
            auc_df = roc_auc(scores, "score", LABEL, by=["fit"])
        auc_by_fit = dict(auc_df.select("fit", "auc").collect())
        return [auc_by_fit.get(index) for index in range(len(fits))]


TRAINERS = {
    "tree": Trainer(grow_trees, held_out_tree_scores),
    "knn": Trainer(fit_neighbor_models, held_out_neighbor_scores),
    "logistic": Trainer(fit_margin_models, held_out_margins),
    "svm": Trainer(fit_margin_models, held_out_margins),
}


class CrossValidationResult(NamedTuple):
    """A candidate's per-fold ROC AUC and the fold sizes. AUC is None if the training or validation split lacks a class."""

    candidate: Candidate
    aucs: list[float | None]
    sizes: list[int]

    @property
    def mean_auc(self) -> float | None:
        return None if None in self.aucs else fmean(self.aucs)


class SearchResult(NamedTuple):
    """Cross-validation results, sorted best first, and the best candidate refitted on all training rows."""

    leaderboard: list[CrossValidationResult]
    model: RiskModel


def fit_model(
    train_df: DataFrame, candidate: Candidate, inputs: InputColumns = InputColumns()
) -> RiskModel:
    """Fit a candidate's preprocessing and classifier on all rows of a materialised table."""
    return fit_models(train_df, [candidate], inputs)[0]


def fit_models(
    train_df: DataFrame,
    candidates: Sequence[Candidate],
    inputs: InputColumns = InputColumns(),
) -> list[RiskModel]:
    """Fit multiple candidates like :func:`fit_model`, sharing scans where their model families allow."""
    return _run_per_trainer(
        Trainer.models, train_df, _build_fit_specs(train_df, candidates, inputs, [None])
    )


def model_auc(model: RiskModel, rows: DataFrame) -> float | None:
    """Compute the exact ROC AUC of a model's risk scores on labelled rows."""
    return roc_auc(model.transform(rows), "risk", LABEL).first().auc


def cross_validate(
    train_df: DataFrame,
    candidates: Sequence[Candidate],
    inputs: InputColumns = InputColumns(),
    folds: int = FOLDS,
) -> list[CrossValidationResult]:
    """Evaluate each candidate on each fold, fitting the preprocessing and model on the remaining folds."""
    class_counts = train_df.groupBy("fold", LABEL).count().collect()
    fold_sizes = [
        sum(count for row_fold, _, count in class_counts if row_fold == fold)
        for fold in range(folds)
    ]
    trainable_folds = [
        fold
        for fold in range(folds)
        if len({label for row_fold, label, _ in class_counts if row_fold != fold}) == 2
    ]
    fits = (
        _build_fit_specs(train_df, candidates, inputs, trainable_folds)
        if trainable_folds
        else []
    )
    aucs = {
        (fit.candidate, fit.held_out): auc
        for fit, auc in zip(fits, _run_per_trainer(Trainer.aucs, train_df, fits))
    }
    return [
        CrossValidationResult(
            candidate,
            [aucs.get((candidate, fold)) for fold in range(folds)],
            fold_sizes,
        )
        for candidate in candidates
    ]


def sample_candidates(
    num_candidates: int = NUM_CANDIDATES,
    seed: int = SEED,
    grid: Sequence[Candidate] = PARAM_GRID,
) -> list[Candidate]:
    """Sample candidates uniformly without replacement, reproducibly for a given seed."""
    return random.Random(seed).sample(grid, min(num_candidates, len(grid)))


def search_models(
    train_df: DataFrame,
    candidates: Sequence[Candidate],
    inputs: InputColumns = InputColumns(),
    folds: int = FOLDS,
) -> SearchResult:
    """Rank candidates by mean cross-validated ROC AUC, breaking ties by input order, and refit the best."""
    cv_results = cross_validate(train_df, candidates, inputs, folds)
    leaderboard = sorted(
        cv_results,
        key=lambda result: (result.mean_auc is None, -(result.mean_auc or 0)),
    )
    return SearchResult(
        leaderboard, fit_model(train_df, leaderboard[0].candidate, inputs)
    )


def _build_fit_specs(
    train_df: DataFrame,
    candidates: Sequence[Candidate],
    inputs: InputColumns,
    folds: Sequence[int | None],
) -> list[FitSpec]:
    if unknown := {candidate.family for candidate in candidates} - TRAINERS.keys():
        raise ValueError(
            f"Unknown families {sorted(unknown)}; choose from {list(TRAINERS)}"
        )
    encodings = learn_encodings(
        train_df, inputs, {candidate.scaler for candidate in candidates}, folds
    )
    return [
        FitSpec(candidate, encodings[candidate.scaler, fold], fold)
        for candidate in candidates
        for fold in folds
    ]


def _run_per_trainer[T](
    trainer_method: Callable[..., list[T]], rows: DataFrame, fits: Sequence[FitSpec]
) -> list[T]:
    """Batch fit specs by trainer, run the trainers concurrently, and return the results in input order."""
    fits_by_trainer: dict[Trainer, dict[int, FitSpec]] = {}
    for index, fit in enumerate(fits):
        fits_by_trainer.setdefault(TRAINERS[fit.candidate.family], {})[index] = fit
    jobs = [
        partial(trainer_method, trainer, rows, list(batch.values()))
        for trainer, batch in fits_by_trainer.items()
    ]
    results = {}
    for batch, batch_results in zip(
        fits_by_trainer.values(), run_concurrently(rows.sparkSession, jobs)
    ):
        results.update(zip(batch, batch_results))
    return [results[index] for index in range(len(fits))]
