"""The shop's fixed-weight risk model and the joins that build its input features."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.ml.logistic import LogisticModel
from lapsewatch.operators.columns import row_total
from lapsewatch.operators.reshape import fill_missing, join_features
from lapsewatch.plans import preparation
from lapsewatch.schema import DECIMALS, KEY, REVENUE_COLUMNS
from lapsewatch.sources.tables import read_table

# Each weight is the change in log-odds of decline per unit of the unscaled feature.
KNOWN_MODEL = LogisticModel.over_raw_columns(
    intercept=-2.0,
    weights={
        "marketing_current": 1.0,
        "promo_share": 0.5,
        "pages_per_visit": -0.125,
        "minutes_current": 0.001,
    },
    decimals=DECIMALS,
)


def with_monthly_totals(shoppers: DataFrame, monthly: DataFrame) -> DataFrame:
    """Left join monthly totals to shoppers, filling missing totals with zero."""
    return fill_missing(
        join_features(shoppers, [monthly], KEY),
        [name for name in monthly.columns if name != KEY],
    )


def with_current_minutes(
    spark: SparkSession, data_dir: str, shoppers: DataFrame
) -> DataFrame:
    """Add the current month's time on site."""
    return with_monthly_totals(
        shoppers,
        preparation.current_minutes(read_table(spark, data_dir, "shopper_minutes")),
    )


def with_revenue(spark: SparkSession, data_dir: str, shoppers: DataFrame) -> DataFrame:
    """Add each month's revenue and ``total_revenue``."""
    monthly = preparation.monthly_revenue(
        read_table(spark, data_dir, "shopper_revenue")
    )
    return row_total(
        with_monthly_totals(shoppers, monthly),
        REVENUE_COLUMNS,
        "total_revenue",
        DECIMALS,
    )


def scorecard_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active shopper profiles joined with the current month's minutes."""
    return with_current_minutes(
        spark, data_dir, preparation.active_profiles(spark, data_dir)
    )


def scored_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`scorecard_inputs` with revenue, margin and risk columns added."""
    return KNOWN_MODEL.transform(
        with_revenue(spark, data_dir, scorecard_inputs(spark, data_dir))
    )
