"""Jobs that clean the raw tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from lapsewatch import schema
from lapsewatch.functions.numbers import parse_decimal_comma
from lapsewatch.operators.cleaning import (
    clean_table,
    is_above,
    is_complete,
    corrected_spelling,
)
from lapsewatch.operators.reshape import union_labelled
from lapsewatch.plans import preparation
from lapsewatch.session import run_concurrently
from lapsewatch.sources.storage import ResultFolder, materialize
from lapsewatch.sources.tables import read_table, open_result_folder


def clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated shopper profiles with misspellings corrected."""
    return preparation.fix_profile_spelling(
        preparation.complete_profiles(spark, data_dir)
    )


def repair_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned postings with outliers imputed by the median, alongside the original amounts."""
    postings = preparation.clean_postings(
        read_table(spark, data_dir, "shopper_revenue")
    )
    imputed_df = preparation.impute_posting_outliers(
        postings.withColumn("raw_revenue", col("revenue"))
    )
    is_outlier = is_above("raw_revenue", schema.REVENUE_LIMIT)
    return imputed_df.select(
        schema.KEY, "period", "raw_revenue", "revenue", is_outlier.alias("replaced")
    )


def parse_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse decimal-comma profit strings into numbers; malformed values become null and are flagged."""
    profit_df = clean_table(
        read_table(spark, data_dir, "shopper_profit")
    ).withColumnRenamed("profit", "profit_text")
    parsed_df = profit_df.withColumn("profit", parse_decimal_comma(col("profit_text")))
    return parsed_df.withColumn("malformed", isnull("profit"))


def clean_source_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and write all four source tables, and return a row-count audit, saved as ``account``.

    Incomplete rows are dropped, then duplicates; misspellings and outliers are then repaired. Rows
    with an unparseable profit are quarantined in ``malformed_profit`` with their original text.
    """
    results = open_result_folder(spark, data_dir, out_dir)
    jobs = [
        partial(_clean_source, name, read_table(spark, data_dir, name), results)
        for name in schema.SHOPPER_TABLES
    ]

    def clean_and_audit() -> DataFrame:
        return union_labelled(
            dict(zip(schema.SHOPPER_TABLES, run_concurrently(spark, jobs))),
            "table_name",
        )

    return results.table("account", clean_and_audit)


def _clean_source(name: str, raw: DataFrame, results: ResultFolder) -> DataFrame:
    """Clean and write one table and return its audit row. The raw table is read only once."""
    counts_df = materialize(raw.groupBy(*raw.columns).agg(count("*").alias("copies")))
    is_complete_row = is_complete(raw)
    cleaned_df = counts_df.filter(is_complete_row).drop("copies")
    is_rejected = is_repaired = lit(False)
    if name == "shopper_profiles":
        is_repaired = _is_misspelled("service_type", schema.SERVICE_TYPE_FIXES)
        cleaned_df = preparation.fix_profile_spelling(cleaned_df)
    elif name == "shopper_minutes":
        is_repaired = _is_misspelled("period", schema.PERIOD_FIXES)
        cleaned_df = preparation.fix_minutes_spelling(cleaned_df)
    elif name == "shopper_revenue":
        is_repaired = is_above("revenue", schema.REVENUE_LIMIT)
        cleaned_df = preparation.impute_posting_outliers(cleaned_df)
    else:
        profit = parse_decimal_comma(col("profit"))
        is_rejected = profit.isNull()
        results.table("malformed_profit", cleaned_df.filter(is_rejected))
        cleaned_df = cleaned_df.filter(~is_rejected).withColumn("profit", profit)
    results.table(name, cleaned_df)

    occurrences = col("copies")
    return counts_df.agg(
        zeroifnull(F.sum(occurrences)).alias("n_in"),
        zeroifnull(F.sum(when(~is_complete_row, occurrences))).alias("n_missing"),
        zeroifnull(F.sum(when(is_complete_row, occurrences - 1))).alias("n_repeats"),
        count_if(is_complete_row & is_rejected).alias("n_rejected"),
        count_if(is_complete_row & is_repaired).alias("n_repaired"),
        count_if(is_complete_row & ~is_rejected).alias("n_out"),
    )


def _is_misspelled(name: str, corrections: dict[str, str]) -> Column:
    return corrected_spelling(name, corrections) != col(name)
