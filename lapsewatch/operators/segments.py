"""Select and summarize the high-risk, high-value segment.

Computing cut-offs and building each report both scan the scored DataFrame, so materialize it first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, inline, when

from lapsewatch.functions.sql import (
    nested_literal,
    double_literal,
    finite_or_null,
    quote_identifier,
)
from lapsewatch.operators.columns import columns_by_type
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.operators.rates import group_means
from lapsewatch.sources.storage import create_small_df

RISK = "risk"
QUANTILE = 0.7
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class Cutoffs:
    """Inclusive thresholds at which ``risk`` and ``value_column`` are classified as high."""

    value_column: str
    risk: float | None
    value: float | None

    def high_risk(self) -> Column:
        return expr(_meets_threshold(RISK, self.risk))

    def high_value(self) -> Column:
        return expr(_meets_threshold(self.value_column, self.value))

    def selected(self) -> Column:
        return self.high_risk() & self.high_value()

    def columns(self, value_alias: str = "value_threshold") -> list[Column]:
        return [
            expr(f"{double_literal(self.risk)} AS risk_threshold"),
            expr(f"{double_literal(self.value)} AS {value_alias}"),
        ]


def _meets_threshold(name: str, threshold: float | None) -> str:
    return f"coalesce({finite_or_null(name)} >= {double_literal(threshold)}, false)"


def exact_cutoffs(
    scored: DataFrame,
    value: str,
    risk_quantile: float = QUANTILE,
    value_quantile: float = QUANTILE,
) -> Cutoffs:
    """Compute cut-offs from exact risk and value quantiles, each over the whole DataFrame."""
    quantiles = exact_quantiles(scored, [RISK, value], [risk_quantile, value_quantile])
    return Cutoffs(value, quantiles[RISK][0], quantiles[value][1])


def approximate_cutoffs(
    scored: DataFrame,
    value: str,
    risk_quantile: float = QUANTILE,
    value_quantile: float = QUANTILE,
) -> Cutoffs:
    """Estimate cut-offs in one scan, with a relative rank error of at most ``1 / SKETCH_ACCURACY``."""
    quantile_exprs = (
        f"percentile_approx({finite_or_null(name)}, {double_literal(quantile)}, {SKETCH_ACCURACY})"
        for name, quantile in ((RISK, risk_quantile), (value, value_quantile))
    )
    return Cutoffs(value, *scored.selectExpr(*quantile_exprs).first())


def select_segment(scored: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return the rows at or above both cut-offs."""
    return scored.filter(cutoffs.selected())


def count_segment(
    scored: DataFrame, cutoffs: Cutoffs, value_alias: str = "value_threshold"
) -> DataFrame:
    """Return a single row with the total row count, the segment row count and the cut-offs."""
    counts_df = scored.agg(
        count("*").alias("n_shoppers"), count_if(cutoffs.selected()).alias("n_selected")
    )
    return counts_df.select("*", *cutoffs.columns(value_alias))


def assign_quadrants(
    scored: DataFrame, cutoffs: Cutoffs, value_label: str = "value"
) -> DataFrame:
    """Add ``quadrant`` for the cut-offs met: ``both``, ``risk_only``, ``<value_label>_only`` or ``neither``."""
    quadrant = (
        when(cutoffs.selected(), "both")
        .when(cutoffs.high_risk(), "risk_only")
        .when(cutoffs.high_value(), f"{value_label}_only")
        .otherwise("neither")
    )
    return scored.withColumn("quadrant", quadrant)


def risk_by_feature(segment_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``(feature, text_value, number_value, n, mean_risk)`` for each distinct feature value."""
    numeric_cols = columns_by_type(segment_df, numeric=True)
    stack_args = (
        (
            f"{position}, NULL, {finite_or_null(name)}"
            if name in numeric_cols
            else f"{position}, STRING({quote_identifier(name)}), NULL"
        )
        for position, name in enumerate(features)
    )
    return (
        segment_df.selectExpr(
            RISK,
            f"stack({len(features)}, {', '.join(stack_args)}) AS (position, text, number)",
        )
        .groupBy(
            "position",
            expr("STRING(text) AS text_value"),
            expr("DOUBLE(number) AS number_value"),
        )
        .agg(count("*").alias("n"), avg(RISK).alias("mean_risk"))
        .select(
            nested_literal(list(features), "array<string>")[col("position")].alias(
                "feature"
            ),
            "*",
        )
        .drop("position")
    )


def mean_by_category_and_period(
    segment_df: DataFrame, category: str, measure: str, periods: Sequence[str]
) -> DataFrame:
    """Aggregate the ``<measure>_<period>`` columns into ``(category, period, n, mean_<measure>)`` rows."""
    column_to_period = {f"{measure}_{period}": period for period in periods}
    means_df = group_means(
        segment_df, [category], list(column_to_period)
    ).withColumnsRenamed(column_to_period)
    mean_col = f"mean_{measure}"
    return means_df.unpivot(
        [quote_identifier(category), "n"], None, "period", mean_col
    ).select(quote_identifier(category), "period", "n", mean_col)


def compare_with_rest(
    scored: DataFrame, cutoffs: Cutoffs, features: Sequence[str]
) -> DataFrame:
    """Return ``(feature, n_segment, n_rest, segment_mean, rest_mean)`` for each numeric feature."""
    mean_exprs = (
        expr(
            f"array(avg(IF(_in, {finite_or_null(name)}, NULL)), avg(IF(_in, NULL, {finite_or_null(name)}))) AS {quote_identifier(name)}"
        )
        for name in features
    )
    return (
        scored.withColumn("_in", cutoffs.selected())
        .agg(
            expr("count_if(_in) AS n_segment"),
            expr("count_if(NOT _in) AS n_rest"),
            *mean_exprs,
        )
        .unpivot(["n_segment", "n_rest"], None, "feature", "means")
        .selectExpr(
            "feature",
            "n_segment",
            "n_rest",
            "means[0] AS segment_mean",
            "means[1] AS rest_mean",
        )
    )


def sweep_cutoffs(
    scored: DataFrame, value: str, flag: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``(risk_pct, value_pct, n_selected, n_flagged, total)`` for each pair of percentiles.

    Rows are pre-aggregated once by the highest risk and value thresholds they meet, and those
    aggregates are then summed for each pair in the grid.
    """
    thresholds = exact_quantiles(
        scored, [RISK, value], [pct / 100 for pct in percentiles]
    )

    def build_bucket_expr(name: str) -> str:
        levels = (
            f"IF({_meets_threshold(name, threshold)}, {pct}, -1)"
            for pct, threshold in zip(percentiles, thresholds[name])
        )
        return f"greatest(-1, {', '.join(levels)})"

    counts_df = scored.groupBy(
        expr(f"{build_bucket_expr(RISK)} AS risk_level"),
        expr(f"{build_bucket_expr(value)} AS value_level"),
    ).agg(
        count("*").alias("n_selected"),
        count_if(flag).alias("n_flagged"),
        F.sum(quote_identifier(value)).alias("total"),
    )
    # A zero-count placeholder row keeps every percentile pair in the output when the input is empty.
    placeholder_df = create_small_df(
        scored.sparkSession, [(-1, -1, 0, 0, 0)], counts_df.schema.toDDL()
    )
    grid = [
        {"risk_pct": risk_pct, "value_pct": value_pct}
        for risk_pct, value_pct in product(percentiles, repeat=2)
    ]
    sums = (
        expr(
            f"sum(IF(risk_level >= risk_pct AND value_level >= value_pct, {name}, 0)) AS {name}"
        )
        for name in ("n_selected", "n_flagged", "total")
    )
    return (
        counts_df.union(placeholder_df)
        .select(
            "*",
            inline(nested_literal(grid, "array<struct<risk_pct int, value_pct int>>")),
        )
        .groupBy("risk_pct", "value_pct")
        .agg(*sums)
    )
