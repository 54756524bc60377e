"""Shared preparation steps that transform the raw tables into one feature row per active shopper."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lapsewatch import schema
from lapsewatch.functions.numbers import parse_decimal_comma
from lapsewatch.operators import cleaning
from lapsewatch.operators.reshape import fill_missing, join_features, pivot_periods
from lapsewatch.operators.splitting import StratifiedSplit
from lapsewatch.schema import KEY, LABEL
from lapsewatch.session import run_concurrently
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import read_table

UPDATE_ORDER = ("exported_at", "update_id")
VALID_UPDATE_CONDITION = "id IS NOT NULL AND exported_at IS NOT NULL"


def distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per shopper, including profiles with missing values."""
    return cleaning.drop_duplicates(
        read_table(spark, data_dir, "shopper_profiles"), copies_by=KEY
    )


def complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per shopper, excluding profiles with missing values."""
    return cleaning.clean_table(
        read_table(spark, data_dir, "shopper_profiles"), copies_by=KEY
    )


def active_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study population: complete, deduplicated active profiles with spelling corrected."""
    return fix_profile_spelling(
        cleaning.drop_duplicates(_active_profile_rows(spark, data_dir), copies_by=KEY)
    )


def active_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and labels of :func:`active_profiles`, which are cheaper to deduplicate than full rows."""
    return _active_profile_rows(spark, data_dir).select(KEY, has_declined()).distinct()


def _active_profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_active(
        cleaning.drop_missing(read_table(spark, data_dir, "shopper_profiles"))
    )


def filter_active(profiles: DataFrame) -> DataFrame:
    """Filter to active shoppers, defined as those with at least one promotional purchase."""
    return cleaning.filter_active(profiles, "promo_share")


def fix_profile_spelling(profiles: DataFrame) -> DataFrame:
    """Correct misspelled ``service_type`` values."""
    return cleaning.fix_spelling(profiles, "service_type", schema.SERVICE_TYPE_FIXES)


def fix_minutes_spelling(minutes: DataFrame) -> DataFrame:
    """Correct misspelled ``period`` values, keeping any resulting duplicate rows."""
    return cleaning.fix_spelling(minutes, "period", schema.PERIOD_FIXES)


def has_declined() -> Column:
    """Return the target label for all models: whether the shopper's activity declined."""
    return (col(schema.ACTIVITY) == schema.DECLINED).alias(LABEL)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per shopper, ignoring updates with a null ID or timestamp."""
    return cleaning.latest_per_key(
        updates.filter(VALID_UPDATE_CONDITION), KEY, UPDATE_ORDER
    )


def clean_postings(revenue: DataFrame) -> DataFrame:
    """Materialize complete, distinct revenue postings so the median's scans do not repeat deduplication."""
    return materialize(cleaning.clean_table(revenue))


def impute_posting_outliers(postings: DataFrame) -> DataFrame:
    """Replace outliers (data entry errors) in the output of :func:`clean_postings` with the median."""
    return cleaning.replace_outliers(postings, "revenue", schema.REVENUE_LIMIT)


def monthly_revenue(revenue: DataFrame) -> DataFrame:
    """Clean raw postings, impute outliers and pivot to one row of monthly revenue per shopper."""
    return pivot_periods(
        impute_posting_outliers(clean_postings(revenue)),
        KEY,
        "period",
        "revenue",
        schema.REVENUE_PERIODS,
    )


def round_revenue(monthly: DataFrame) -> DataFrame:
    """Round monthly revenue to remove floating-point error, so a refund cancels its posting exactly."""
    return monthly.withColumns(
        {name: F.round(name, schema.DECIMALS) for name in schema.REVENUE_COLUMNS}
    )


def buyers_revenue(revenue: DataFrame) -> DataFrame:
    """Return rounded :func:`monthly_revenue` for shoppers with nonzero revenue in at least one month."""
    return cleaning.filter_nonzero(
        round_revenue(monthly_revenue(revenue)), schema.REVENUE_COLUMNS
    )


def monthly_minutes(minutes: DataFrame) -> DataFrame:
    """Clean raw time-on-site records and pivot to one row of monthly minutes per shopper."""
    cleaned = fix_minutes_spelling(cleaning.clean_table(minutes))
    return pivot_periods(cleaned, KEY, "period", "minutes", schema.MINUTES_PERIODS)


def current_minutes(minutes: DataFrame) -> DataFrame:
    """Compute :func:`monthly_minutes` for the current month only, without reading other months."""
    return pivot_periods(
        cleaning.clean_table(minutes), KEY, "period", "minutes", ["current"]
    )


def booked_profit(profit: DataFrame) -> DataFrame:
    """Aggregate the raw profit ledger to ``(id, n_postings, profit)`` rows, ignoring malformed amounts."""
    amounts = cleaning.clean_table(profit).withColumn(
        "profit", parse_decimal_comma(col("profit"))
    )
    totals = amounts.groupBy(KEY).agg(
        count("profit").alias("n_postings"),
        F.round(F.sum("profit"), schema.DECIMALS).alias("profit"),
    )
    return totals.filter("n_postings > 0")


def build_feature_table(
    profiles: DataFrame, revenue: DataFrame, minutes: DataFrame
) -> DataFrame:
    """Join profiles (one per shopper) with monthly totals of the raw revenue and minutes.

    Revenue totals are null for shoppers with no purchases, and minutes for those with no time on site.
    """
    return join_features(
        profiles, [buyers_revenue(revenue), monthly_minutes(minutes)], KEY
    )


def build_shopper_features(
    spark: SparkSession, data_dir: str, profiles: DataFrame
) -> DataFrame:
    """Read the revenue and minutes tables and apply :func:`build_feature_table` to ``profiles``."""
    source_tables = (
        read_table(spark, data_dir, name)
        for name in ("shopper_revenue", "shopper_minutes")
    )
    return build_feature_table(profiles, *source_tables)


def prepare_model_rows(features: DataFrame) -> DataFrame:
    """Fill missing monthly totals and add the label column for training."""
    return fill_missing(features, schema.PERIOD_COLUMNS).select("*", has_declined())


class ShopperDataset(NamedTuple):
    """The materialized output of :func:`prepare_model_rows` and its train/test split."""

    rows: DataFrame
    split: StratifiedSplit

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("is_test")


def split_shoppers(spark: SparkSession, data_dir: str) -> ShopperDataset:
    """Split active shoppers into train and test sets, materialized for repeated scans during training."""
    profiles = active_profiles(spark, data_dir)
    build_split = partial(StratifiedSplit, active_labels(spark, data_dir), KEY, LABEL)
    features, split = run_concurrently(
        spark, [partial(build_shopper_features, spark, data_dir, profiles), build_split]
    )
    return ShopperDataset(
        materialize(split.assign(prepare_model_rows(features))), split
    )
