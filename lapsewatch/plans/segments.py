"""Jobs that analyse the retention segment: shoppers in the top 30% by both risk and value.

Risk comes from the fixed-weight model; see :mod:`lapsewatch.plans.scoring` for the trained-model equivalent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from lapsewatch import schema
from lapsewatch.ml.attribution import linear_shap
from lapsewatch.operators import segments
from lapsewatch.operators.cleaning import drop_missing
from lapsewatch.operators.distributions import GRID_POINTS, histogram, kernel_density
from lapsewatch.plans import preparation
from lapsewatch.plans.scorecard import (
    KNOWN_MODEL,
    scored_shoppers,
    with_current_minutes,
    with_revenue,
    with_monthly_totals,
)
from lapsewatch.schema import ACTIVITY, KEY, LABEL
from lapsewatch.session import run_concurrently
from lapsewatch.sources.storage import Content, materialize
from lapsewatch.sources.tables import read_table

VALUE = "total_revenue"
METRICS = ("risk", VALUE)
TOP_FEATURES = (
    *schema.MINUTES_COLUMNS,
    "pages_per_visit",
    "promo_share",
    "categories_per_visit",
    "top_category",
)
METRIC_BINS = 30
QUADRANTS = ["both", "risk_only", "revenue_only", "neither"]
SWEEP_PERCENTS = (50, 60, 70, 80, 90)
NEGLIGIBLE_CONTRIBUTION = 1e-9


def select_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the target segment of high-risk, high-revenue shoppers."""
    return _select_exact_segment(
        _materialize_scores(spark, data_dir, KEY, ACTIVITY, "top_category")
    )


def approx_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the segment using approximate cutoffs from a single scan, and add the cutoffs as columns."""
    scored = _materialize_scores(spark, data_dir, KEY)
    cutoffs = segments.approximate_cutoffs(scored, VALUE)
    return segments.select_segment(scored, cutoffs).select(
        "*", *cutoffs.columns("revenue_threshold")
    )


def segment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment's shopper count and its risk and revenue cutoffs."""
    scored = _materialize_scores(spark, data_dir)
    return segments.count_segment(
        scored, segments.exact_cutoffs(scored, VALUE), "revenue_threshold"
    )


def segment_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's risk/revenue quadrant and actual label."""
    scored = _materialize_scores(spark, data_dir, KEY, ACTIVITY)
    return segments.assign_quadrants(
        scored, segments.exact_cutoffs(scored, VALUE), "revenue"
    )


def segment_risk_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment's mean risk for each value of the top six features."""
    minutes = preparation.monthly_minutes(
        read_table(spark, data_dir, "shopper_minutes")
    )
    shoppers = with_revenue(
        spark,
        data_dir,
        with_monthly_totals(preparation.active_profiles(spark, data_dir), minutes),
    )
    scored = materialize(
        KNOWN_MODEL.transform(shoppers).select(*TOP_FEATURES, *METRICS)
    )
    return segments.risk_by_feature(_select_exact_segment(scored), TOP_FEATURES)


def segment_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment's mean revenue per top category and month."""
    return revenue_by_category(
        _select_exact_segment(
            _materialize_scores(
                spark, data_dir, "top_category", *schema.REVENUE_COLUMNS
            )
        )
    )


def segment_portrait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric feature means between the segment and all other shoppers."""
    scored = _materialize_scores(spark, data_dir, *schema.PROFILE_NUMERIC_COLUMNS)
    return segments.compare_with_rest(
        scored, segments.exact_cutoffs(scored, VALUE), schema.PROFILE_NUMERIC_COLUMNS
    )


def segment_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features that increase risk for each shopper in the segment, by descending SHAP value."""
    scored = _materialize_scores(spark, data_dir, KEY, *KNOWN_MODEL.encoding.columns)
    contributions = linear_shap(
        KNOWN_MODEL, scored, _select_exact_segment(scored), keep=[KEY, "risk"]
    ).withColumnsRenamed({"input_name": "feature", "attribution": "contribution"})
    rank = row_number().over(
        Window.partitionBy(KEY).orderBy(desc("contribution"), "feature")
    )
    positive_contributions = contributions.filter(
        col("contribution") > NEGLIGIBLE_CONTRIBUTION
    )
    return positive_contributions.select(
        KEY, "feature", rank.alias("place"), "contribution", "risk"
    )


def segment_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the segment by booked profit instead of revenue, excluding shoppers with no profit data."""
    shoppers = with_current_minutes(
        spark, data_dir, preparation.active_profiles(spark, data_dir)
    )
    profit = preparation.booked_profit(read_table(spark, data_dir, "shopper_profit"))
    scored = KNOWN_MODEL.transform(shoppers.join(profit.hint("merge"), KEY))
    return _select_exact_segment(
        materialize(scored.select(KEY, "top_category", "risk", "profit")), "profit"
    )


def segment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment size, actual declines and revenue over a grid of cutoffs to guide cutoff selection."""
    scored = _materialize_scores(spark, data_dir, ACTIVITY)
    sweep = segments.sweep_cutoffs(
        scored, VALUE, preparation.has_declined(), SWEEP_PERCENTS
    )
    return sweep.withColumnsRenamed(
        {"value_pct": "revenue_pct", "n_flagged": "n_declined", "total": "revenue"}
    )


def risk_and_revenue_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of risk and total revenue to guide cutoff selection."""
    return histogram(
        _materialize_scores(spark, data_dir), METRICS, bins=METRIC_BINS
    ).withColumnRenamed("feature", "metric")


def approx_risk_and_revenue_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the kernel densities of risk and total revenue from finely binned values."""
    return density_curves(_materialize_scores(spark, data_dir))


def refresh_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which shoppers enter, leave or stay in the segment after applying the latest profile updates.

    A profile with no update belongs to both the before and after snapshots and is scored only once.
    """
    updates = preparation.get_latest_updates(
        read_table(spark, data_dir, "profile_updates")
    ).select(*schema.PROFILE)
    existing = (
        preparation.active_profiles(spark, data_dir)
        .join(updates.selectExpr(KEY, "true AS replaced").hint("merge"), KEY, "left")
        .selectExpr(*schema.PROFILE, "true AS before", "replaced IS NULL AS after")
    )
    incoming = preparation.filter_active(drop_missing(updates)).selectExpr(
        "*", "false AS before", "true AS after"
    )
    shoppers = with_revenue(
        spark,
        data_dir,
        with_current_minutes(spark, data_dir, existing.unionByName(incoming)),
    )
    scored = materialize(
        KNOWN_MODEL.transform(shoppers).select(KEY, "before", "after", *METRICS)
    )

    before = col("before")
    after = col("after")
    risk = col("risk")
    old_cutoffs, new_cutoffs = run_concurrently(
        spark,
        [
            partial(segments.exact_cutoffs, scored.filter(in_snapshot), VALUE)
            for in_snapshot in (before, after)
        ],
    )
    return (
        scored.groupBy(KEY)
        .agg(
            bool_or(before & old_cutoffs.selected()).alias("was_in"),
            bool_or(after & new_cutoffs.selected()).alias("is_in"),
            F.max(when(before, risk)).alias("risk_before"),
            F.max(when(after, risk)).alias("risk_after"),
        )
        .filter("was_in OR is_in")
        .selectExpr(
            KEY,
            "IF(was_in, IF(is_in, 'stayed', 'left'), 'entered') AS movement",
            "risk_before",
            "risk_after",
        )
    )


def revenue_by_category(segment: DataFrame) -> DataFrame:
    """Compute the mean revenue per top category and month for the given segment."""
    return segments.mean_by_category_and_period(
        segment, "top_category", "revenue", schema.REVENUE_PERIODS
    )


def density_curves(scored: DataFrame, grid: int = GRID_POINTS) -> DataFrame:
    """Estimate risk and total revenue densities from materialized scores, at ``grid`` points across each range."""
    return kernel_density(scored, METRICS, grid=grid, binned=True).withColumnRenamed(
        "feature", "metric"
    )


def cutoff_reports(scored: DataFrame, cutoffs: segments.Cutoffs) -> dict[str, Content]:
    """Build the reports supporting the risk and total revenue cutoffs from materialized scores.

    ``cutoff_evidence`` has one row per metric, bin and quadrant, with the density at the bin midpoint.
    """
    quadrants = segments.assign_quadrants(
        scored.select(KEY, ACTIVITY, *METRICS), cutoffs, "revenue"
    )

    def build_cutoff_evidence() -> DataFrame:
        labelled = quadrants.select(
            *METRICS, col("quadrant").alias("own"), preparation.has_declined()
        )
        compute_histogram = partial(
            histogram, labelled, METRICS, ["own", LABEL], METRIC_BINS
        )
        compute_densities = partial(density_curves, scored, 2 * METRIC_BINS + 1)
        counts, densities = run_concurrently(
            scored.sparkSession, [compute_histogram, compute_densities]
        )
        midpoints = densities.filter("grid_point % 2 = 1").selectExpr(
            "metric", "INT(grid_point DIV 2) AS bin", "density"
        )
        risk_threshold, value_threshold = (
            lit(value).cast("double") for value in (cutoffs.risk, cutoffs.value)
        )
        return (
            counts.withColumns(
                {"metric": col("feature"), "quadrant": explode(lit(QUADRANTS))}
            )
            .groupBy("metric", "bin", "quadrant", "lo", "hi")
            .agg(
                expr("sum(IF(own = quadrant, n, 0)) AS n"),
                expr(f"sum(IF(own = quadrant AND {LABEL}, n, 0)) AS n_declined"),
            )
            .join(midpoints, ["metric", "bin"], "left")
            .withColumn(
                "threshold",
                when(col("metric") == "risk", risk_threshold).otherwise(
                    value_threshold
                ),
            )
        )

    size = segments.count_segment(scored, cutoffs, "revenue_threshold")
    return {
        "quadrants": quadrants,
        "segment_size": size,
        "cutoff_evidence": build_cutoff_evidence,
    }


def _materialize_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the scored shoppers' risk, total revenue and given columns for repeated scans."""
    return materialize(scored_shoppers(spark, data_dir).select(*columns, *METRICS))


def _select_exact_segment(scored: DataFrame, value_column: str = VALUE) -> DataFrame:
    return segments.select_segment(scored, segments.exact_cutoffs(scored, value_column))
