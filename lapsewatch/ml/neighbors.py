"""The k-nearest-neighbours (k-NN) classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    percentile,
    xxhash64,
)

from lapsewatch.functions.sql import nested_literal, quote_identifier
from lapsewatch.ml.base import FitSpec, RiskModel
from lapsewatch.operators.nearest import (
    Points,
    array_points,
    nearest_neighbors,
    limit_duplicate_points,
)
from lapsewatch.operators.reshape import join_features, union_rows
from lapsewatch.schema import KEY, LABEL
from lapsewatch.session import run_concurrently
from lapsewatch.sources.storage import materialize

RECALL_SAMPLE = 2_000


@dataclass(frozen=True)
class NeighborModel(RiskModel):
    """k-NN model that scores risk as the fraction of a customer's ``k`` nearest neighbours who declined.

    ``examples`` is a materialised table of training rows.
    """

    family = "knn"
    k: int
    examples: DataFrame

    def neighbors(self, df: DataFrame, probes: int | None = None) -> DataFrame:
        """Return neighbours as ``(id, place, neighbor_id, label, distance, probe)`` for raw rows with unique ids."""
        complete_df = df.filter(self.encoding.is_complete()).select(
            KEY, *map(quote_identifier, self.encoding.columns)
        )
        return self._search(self._points(complete_df), probes)

    def probes_for(
        self, recall: float, df: DataFrame, sample_size: int = RECALL_SAMPLE
    ) -> int:
        """Return the minimum ``probes`` needed to reach the target recall on a random sample of rows."""
        sample_df = df.orderBy(xxhash64(KEY)).limit(sample_size)
        return int(
            self.neighbors(sample_df).agg(ceil(percentile("probe", recall))).first()[0]
            or 0
        )

    def risk_at(self, points_df: DataFrame) -> DataFrame:
        """Score encoded ``(id, point)`` rows and return ``(id, risk)``."""
        return _vote(
            self._search(array_points(points_df, "point", len(self.encoding.inputs)))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        indexed_df = materialize(
            df.drop("risk").withColumn("_row", monotonically_increasing_id())
        )
        risk_df = _vote(
            self.neighbors(indexed_df.withColumn(KEY, col("_row")))
        ).withColumnRenamed(KEY, "_row")
        return join_features(indexed_df, [risk_df], "_row").drop("_row")

    def _points(self, rows: DataFrame) -> Points:
        return Points(rows, [self.encoding.matrix])

    def _search(self, queries: Points, probes: int | None = None) -> DataFrame:
        reference_points = self._points(self.examples.withColumnRenamed(LABEL, "label"))
        return nearest_neighbors(reference_points, queries, self.k, probes).drop(
            "space"
        )


def _vote(neighbors_df: DataFrame) -> DataFrame:
    return neighbors_df.groupBy(KEY).agg(expr("avg(INT(label)) AS risk"))


def fit_neighbor_models(
    rows: DataFrame, fits: Sequence[FitSpec]
) -> list[NeighborModel]:
    """Build one model per fit spec, sharing a materialised table of the training rows that can be neighbours."""
    columns = fits[0].encoding.columns
    max_k = max(fit.candidate.neighbors for fit in fits)
    examples = materialize(
        limit_duplicate_points(
            rows.select(KEY, LABEL, *map(quote_identifier, columns)),
            columns,
            KEY,
            max_k,
        )
    )
    return [
        NeighborModel(fit.encoding, fit.candidate.neighbors, examples) for fit in fits
    ]


def held_out_neighbor_scores(rows: DataFrame, fits: Sequence[FitSpec]) -> DataFrame:
    """Return out-of-fold ``(fit, declined, score)`` rows, using one k-NN join per scaler.

    All folds share one copy of the data. Fits that differ only in ``k`` reuse a search with the largest ``k``.
    """
    columns = ["fold", *fits[0].encoding.columns]
    max_k = max(fit.candidate.neighbors for fit in fits)
    shoppers = rows.selectExpr(
        KEY, f"{LABEL} AS label", *map(quote_identifier, columns)
    )
    examples = materialize(limit_duplicate_points(shoppers, columns, KEY, max_k))
    fits_by_scaler = {}
    for index, fit in enumerate(fits):
        fits_by_scaler.setdefault(fit.candidate.scaler, {})[index] = fit
    jobs = [
        partial(_score_folds, examples, shoppers, scaler_fits)
        for scaler_fits in fits_by_scaler.values()
    ]
    return union_rows(run_concurrently(rows.sparkSession, jobs))


def _score_folds(
    examples: DataFrame, shoppers: DataFrame, fits: dict[int, FitSpec]
) -> DataFrame:
    """Compute out-of-fold scores for fits that share a scaler, keyed by fit index.

    Each fold is a separate feature space with its own encoding.
    """
    fits_by_fold = {}
    max_k = max(fit.candidate.neighbors for fit in fits.values())
    for index, (candidate, _, held_out) in fits.items():
        fits_by_fold.setdefault(held_out, []).append(
            {"fit": index, "k": candidate.neighbors}
        )
    encoders = [
        fits[fold_fits[0]["fit"]].encoding.matrix for fold_fits in fits_by_fold.values()
    ]
    space_index = (
        coalesce(
            array_position(
                nested_literal(list(fits_by_fold), "array<int>"), col("fold")
            ),
            lit(0),
        )
        - 1
    )
    reference_df, query_df = (
        df.withColumn("_space", space_index).drop("fold")
        for df in (examples, shoppers.drop("label"))
    )
    scores_sql = ", ".join(
        f"avg(IF(place <= {k}, INT(label), NULL))" for k in range(1, max_k + 1)
    )
    fold_fits = nested_literal(
        list(fits_by_fold.values()), "array<array<struct<fit int, k int>>>"
    )[col("space")]
    return (
        nearest_neighbors(
            Points(reference_df, encoders),
            Points(query_df.filter("_space >= 0"), encoders),
            max_k,
        )
        .groupBy(KEY, "space")
        .agg(expr(f"array({scores_sql}) AS shares"))
        .join(shoppers.hint("merge"), KEY)
        .select("*", inline(fold_fits))
        .selectExpr("fit", f"label AS {LABEL}", "shares[k - 1] AS score")
    )
