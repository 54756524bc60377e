"""Exploratory analysis jobs that compare declining and stable shoppers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from lapsewatch import schema
from lapsewatch.functions.sql import is_finite
from lapsewatch.operators.cleaning import clean_table
from lapsewatch.operators.columns import map_values
from lapsewatch.operators.distributions import histogram, kernel_density
from lapsewatch.operators.quantiles import group_quantiles
from lapsewatch.operators.rates import class_shares, rate_by_category, rate_intervals
from lapsewatch.operators.reshape import (
    fill_missing,
    join_features,
    unpivot_numeric,
    union_labelled,
)
from lapsewatch.operators.segments import SKETCH_ACCURACY
from lapsewatch.plans import preparation
from lapsewatch.schema import ACTIVITY, KEY, PROFILE_NUMERIC_COLUMNS
from lapsewatch.session import run_concurrently
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import read_table, open_result_folder

REVENUE_PERCENTS = (25, 50, 70, 75)
RETAINED = {schema.STABLE: True, schema.DECLINED: False}


def activity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each activity label, for all shoppers and for active shoppers."""
    return _compute_activity_shares(preparation.complete_profiles(spark, data_dir))


def explore_activity_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return histograms of each numeric profile feature per activity class, for all and active shoppers.

    Writes the ``histograms``, ``densities``, ``class_shares`` and ``retention`` tables.
    """
    profiles = materialize(
        preparation.fix_profile_spelling(preparation.complete_profiles(spark, data_dir))
    )
    stages = _profiles_by_stage(profiles)

    def compute_per_stage(distribution_fn: Callable[..., DataFrame]) -> DataFrame:
        jobs = [
            partial(distribution_fn, stage_df, PROFILE_NUMERIC_COLUMNS, [ACTIVITY])
            for stage_df in stages.values()
        ]
        return union_labelled(dict(zip(stages, run_concurrently(spark, jobs))), "stage")

    table_builders = {
        "histograms": partial(compute_per_stage, histogram),
        "densities": partial(compute_per_stage, kernel_density),
        "class_shares": partial(_compute_activity_shares, profiles),
        "retention": partial(_compute_retention_intervals, stages["active"]),
    }
    return open_result_folder(spark, data_dir, out_dir).tables(table_builders)[
        "histograms"
    ]


def feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of each numeric profile feature per class of active shoppers."""
    shoppers = materialize(
        preparation.active_profiles(spark, data_dir).select(
            ACTIVITY, *PROFILE_NUMERIC_COLUMNS
        )
    )
    return kernel_density(shoppers, PROFILE_NUMERIC_COLUMNS, [ACTIVITY])


def retention_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of active shoppers per service type, contact permission and category."""
    return _compute_retention_rates(
        preparation.active_profiles(spark, data_dir)
    ).withColumnRenamed("n_true", "n_retained")


def retention_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% bootstrap confidence interval for each retention rate, to quantify sampling noise."""
    return _compute_retention_intervals(preparation.active_profiles(spark, data_dir))


def class_portrait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class means and medians, plus the overall mean, of browsing, promotion use and time on site."""
    minutes = preparation.monthly_minutes(
        read_table(spark, data_dir, "shopper_minutes")
    )
    shoppers = join_features(
        preparation.active_profiles(spark, data_dir), [minutes], KEY
    )
    features = PROFILE_NUMERIC_COLUMNS + schema.MINUTES_COLUMNS
    unpivoted_df = unpivot_numeric(
        fill_missing(shoppers, schema.MINUTES_COLUMNS), features, [ACTIVITY]
    )
    feature_window = Window.partitionBy("feature")
    overall_mean = F.sum(expr("n * mean")).over(feature_window) / F.sum("n").over(
        feature_window
    )
    return group_quantiles(unpivoted_df, [ACTIVITY, "feature"], "value", [0.5]).select(
        ACTIVITY,
        "feature",
        "n",
        "mean",
        expr("quantiles[0] AS median"),
        overall_mean.alias("overall_mean"),
    )


def revenue_by_class_and_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by activity class and period; postings with no matching profile have a null class."""
    postings = preparation.impute_posting_outliers(
        preparation.clean_postings(read_table(spark, data_dir, "shopper_revenue"))
    )
    # Pre-aggregate per shopper so the guest account's many postings do not skew the join.
    shopper_totals = postings.groupBy(KEY, "period").agg(
        count("*").alias("postings"), F.sum("revenue").alias("amount")
    )
    return (
        shopper_totals.join(
            preparation.complete_profiles(spark, data_dir).hint("merge"), KEY, "left"
        )
        .groupBy(ACTIVITY, "period")
        .agg(
            F.sum("postings").alias("n_postings"),
            count("*").alias("n_shoppers"),
            F.round(F.sum("amount"), schema.DECIMALS).alias("revenue"),
        )
        .withColumn("revenue_per_shopper", expr("revenue / n_shoppers"))
    )


def revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and the 0.7 quantile of cleaned postings, per period and overall (null period)."""
    postings = clean_table(read_table(spark, data_dir, "shopper_revenue"))
    exploded_df = postings.selectExpr(
        "explode(array(period, NULL)) AS period", "revenue"
    )
    return _explode_percentiles(
        group_quantiles(
            exploded_df, ["period"], "revenue", [pct / 100 for pct in REVENUE_PERCENTS]
        )
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`revenue_quantiles` on the raw postings in one scan, with bounded rank error."""
    postings = read_table(spark, data_dir, "shopper_revenue").filter(
        f"period IS NOT NULL AND {is_finite('revenue')}"
    )
    approx_quantiles = percentile_approx(
        "revenue", [pct / 100 for pct in REVENUE_PERCENTS], SKETCH_ACCURACY
    )
    return _explode_percentiles(
        postings.rollup("period").agg(
            count("*").alias("n"), approx_quantiles.alias("quantiles")
        )
    )


def _explode_percentiles(quantiles_df: DataFrame) -> DataFrame:
    percentile_map = map_from_arrays(lit(list(REVENUE_PERCENTS)), "quantiles")
    return quantiles_df.select(
        "*", explode(percentile_map).alias("pct", "revenue")
    ).select("period", "pct", "n", "revenue")


def _profiles_by_stage(profiles: DataFrame) -> dict[str, DataFrame]:
    return {"all": profiles, "active": preparation.filter_active(profiles)}


def _compute_activity_shares(profiles: DataFrame) -> DataFrame:
    stage_expr = (
        "explode(IF(promo_share > 0, array('all', 'active'), array('all'))) AS stage"
    )
    return class_shares(
        profiles.selectExpr(stage_expr, ACTIVITY), ACTIVITY, within=["stage"]
    )


def _compute_retention_rates(shoppers: DataFrame) -> DataFrame:
    return rate_by_category(
        map_values(shoppers, ACTIVITY, RETAINED, "retained"),
        schema.CATEGORICAL_COLUMNS,
        "retained",
    )


def _compute_retention_intervals(shoppers: DataFrame) -> DataFrame:
    return rate_intervals(_compute_retention_rates(shoppers)).drop("n_true")
