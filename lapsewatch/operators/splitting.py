"""Reproducible stratified train/test splits and cross-validation folds."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapsewatch.functions.sql import quote_identifier
from lapsewatch.operators.ordering import DigestOrder
from lapsewatch.schema import SEED

TEST_FRACTION = 0.25
FOLDS = 5


class StratifiedSplit:
    """Stratified split of a dataset with one row per key and a boolean label.

    Each class is ordered by the MD5 of ``"<seed>:<key>"``. The first ``test_fraction`` of its rows
    go to the test set and the rest are assigned to folds round-robin. Unlike ``sampleBy``, this
    gives exact class counts and does not depend on how the rows are partitioned.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        label: str,
        test_fraction: float = TEST_FRACTION,
        seed: int = SEED,
    ):
        digest = expr(f"md5('{seed}:' || {quote_identifier(key)})")
        self._label = quote_identifier(label)
        self._order = DigestOrder(
            df, digest, key, expr(f"INT({self._label})"), groups=2
        )
        self.test_sizes = [
            math.floor(test_fraction * size + 0.5) for size in self._order.sizes
        ]
        self.train_sizes = [
            size - test_size
            for size, test_size in zip(self._order.sizes, self.test_sizes)
        ]

    def assign(self, df: DataFrame, folds: int = FOLDS) -> DataFrame:
        """Add an ``is_test`` column and, for training rows, a ``fold`` number.

        ``df`` must contain the full dataset the split was built from. It may also contain
        unlabelled rows, which get null in both columns.
        """
        n_test_negative, n_test_positive = self.test_sizes
        train_index = (
            f"(_position - IF({self._label}, {n_test_positive}L, {n_test_negative}L))"
        )
        return self._order.number(df).selectExpr(
            *map(quote_identifier, df.columns),
            f"{train_index} < 0 AS is_test",
            f"IF({train_index} < 0, NULL, INT({train_index} % {folds})) AS fold",
        )
