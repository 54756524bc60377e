"""Jobs that profile the raw tables before cleaning."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from lapsewatch.functions.sql import is_finite
from lapsewatch.operators import profiling
from lapsewatch.operators.cleaning import clean_table
from lapsewatch.operators.columns import columns_by_type
from lapsewatch.operators.reshape import union_labelled
from lapsewatch.operators.spelling import suggest_spellings
from lapsewatch.schema import KEY, MINUTES_PERIODS, REVENUE_PERIODS, SHOPPER_TABLES
from lapsewatch.session import run_concurrently
from lapsewatch.sources.tables import read_table, open_result_folder

ROWS_PER_SHOPPER = {
    "shopper_profiles": 1,
    "shopper_revenue": len(REVENUE_PERIODS),
    "shopper_minutes": len(MINUTES_PERIODS),
    "shopper_profit": 1,
}
FEATURE_SOURCES = ("shopper_profiles", "shopper_revenue", "shopper_minutes")


def inspect_source_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the data type, completeness and summary statistics of every raw column.

    Also writes five rows of each table to ``<table>_preview``.
    """
    tables = {name: read_table(spark, data_dir, name) for name in SHOPPER_TABLES}
    results = open_result_folder(spark, data_dir, out_dir)
    summary_jobs = [partial(profiling.describe, df) for df in tables.values()]
    preview_jobs = [
        partial(results.table, f"{name}_preview", profiling.preview(df))
        for name, df in tables.items()
    ]
    return union_labelled(
        dict(zip(tables, run_concurrently(spark, summary_jobs + preview_jobs))),
        "table_name",
    )


def preview_largest_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest raw revenue postings, to help spot data entry errors."""
    postings = read_table(spark, data_dir, "shopper_revenue").filter(
        is_finite("revenue")
    )
    return profiling.preview(
        postings, [desc("revenue"), asc_nulls_last(KEY), asc_nulls_last("period")]
    )


def column_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of every profile, revenue and minutes column, to help spot anomalies."""

    def get_distinct_values(df: DataFrame) -> DataFrame:
        row_count = df.count()
        return profiling.distinct_values(clean_table(df, rows=row_count), row_count)

    return union_labelled(
        {
            name: get_distinct_values(read_table(spark, data_dir, name))
            for name in FEATURE_SOURCES
        },
        "table_name",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column, to distinguish categories from measures and IDs."""
    estimates = {
        name: profiling.estimate_distinct(read_table(spark, data_dir, name))
        for name in SHOPPER_TABLES
    }
    return union_labelled(estimates, "table_name")


def find_misspelt_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for category and period values within two edits of a more frequent value."""
    tables = {name: read_table(spark, data_dir, name) for name in FEATURE_SOURCES}
    unpivoted_dfs = {
        name: df.unpivot([], columns_by_type(df, numeric=False), "column_name", "text")
        for name, df in tables.items()
    }
    return suggest_spellings(
        union_labelled(unpivoted_dfs, "table_name"),
        ["table_name", "column_name"],
        "text",
    )


def check_shopper_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all raw tables cover the same shoppers, each with the expected number of rows."""
    tables = {name: read_table(spark, data_dir, name) for name in SHOPPER_TABLES}
    return profiling.key_coverage(tables, ROWS_PER_SHOPPER, KEY)
