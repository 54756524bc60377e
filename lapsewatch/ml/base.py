"""Base types and helpers shared by all classifier families."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame

from lapsewatch.functions.sql import quote_identifier
from lapsewatch.ml.encoding import Encoding
from lapsewatch.schema import LABEL


class Candidate(NamedTuple):
    """A model family, scaler and hyperparameters. Hyperparameters of other families stay ``None``."""

    family: str
    scaler: str = "minmax"
    max_depth: int | None = None
    max_features: int | None = None
    neighbors: int | None = None
    c: float | None = None

    @property
    def loss_weight(self) -> float:
        """Weight of the total loss relative to the regularisation penalty: ``c``, or 1 if unset."""
        return self.c or 1.0


class FitSpec(NamedTuple):
    """Specification of one model to train: a candidate, its encoding, and the held-out fold."""

    candidate: Candidate
    encoding: Encoding
    held_out: int | None = None


@dataclass(frozen=True)
class RiskModel(ABC):
    """A fitted classifier together with its preprocessing."""

    family: ClassVar[str]
    scores_in_python: ClassVar[bool] = False
    encoding: Encoding

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``risk`` column in [0, 1] to raw rows. It is null where a numeric input is missing."""


def select_training_columns(df: DataFrame, fit_specs: Sequence[FitSpec]) -> DataFrame:
    """Select only the columns that ``fit_specs`` need. ``fold`` is -1 if it is null or no spec holds out a fold."""
    input_cols = dict.fromkeys(
        name for spec in fit_specs for name in spec.encoding.columns
    )
    has_holdout = any(spec.held_out is not None for spec in fit_specs)
    return df.selectExpr(
        *map(quote_identifier, input_cols),
        LABEL,
        f"{'coalesce(fold, -1)' if has_holdout else -1} AS fold",
    )
