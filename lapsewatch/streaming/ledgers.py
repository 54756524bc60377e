"""Streaming jobs for the revenue and time-on-site ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from lapsewatch import schema
from lapsewatch.operators.cleaning import clean_table, is_above
from lapsewatch.plans.preparation import fix_minutes_spelling, round_revenue
from lapsewatch.schema import KEY
from lapsewatch.sources.exports import export_report, failed_exports, read_exports
from lapsewatch.sources.storage import ResultFolder
from lapsewatch.sources.tables import stream_table
from lapsewatch.streaming.runner import (
    create_append_writer,
    run_available_now,
    read_appended,
)
from lapsewatch.streaming.upserts import create_upsert_writer


def stream_revenue_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest revenue files from ``export_files`` into a deduplicated postings table."""
    return ingest_revenue_files(
        stream_table(spark, data_dir, "export_files"), ResultFolder(spark, out_dir)
    )


def ingest_revenue_files(files_df: DataFrame, results: ResultFolder) -> DataFrame:
    """Parse a stream of revenue files and append new, deduplicated rows to ``postings``.

    Files that cannot be read are appended to ``skipped_files``.
    """
    files_df = files_df.filter(col("kind") == "revenue")
    postings = _distinct_postings(
        read_exports(files_df, "revenue").select(*schema.REVENUE)
    )
    tables = {
        "postings": postings,
        "skipped_files": failed_exports(export_report(files_df)),
    }
    run_available_now(
        results,
        {name: create_append_writer(df, results, name) for name, df in tables.items()},
    )
    return read_appended(postings, results, "postings")


def stream_clean_minutes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop incomplete and duplicate time-on-site rows, fix misspellings and append to ``clean_minutes``."""
    results = ResultFolder(spark, out_dir)
    minutes = _clean_minutes(spark, data_dir)
    run_available_now(
        results,
        {"clean_minutes": create_append_writer(minutes, results, "clean_minutes")},
    )
    return read_appended(minutes, results, "clean_minutes")


def stream_period_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each shopper's monthly revenue and minutes totals into ``period_features``.

    A stream has no final median for imputing data entry errors, so postings above the limit are
    quarantined in ``revenue_above_limit``. Each micro-batch writes only the shoppers it updates.
    """
    results = ResultFolder(spark, out_dir)
    revenue = stream_table(spark, data_dir, "shopper_revenue")
    over_limit = is_above("revenue", schema.REVENUE_LIMIT)
    postings = _distinct_postings(
        revenue.filter(~over_limit & col("period").isin(*schema.REVENUE_PERIODS))
    )
    minutes = _clean_minutes(spark, data_dir).filter(
        col("period").isin(*schema.MINUTES_PERIODS)
    )
    sum_exprs = [
        zeroifnull(F.sum(when(col("period") == period, col(measure)))).alias(
            f"{measure}_{period}"
        )
        for measure, periods in (
            ("revenue", schema.REVENUE_PERIODS),
            ("minutes", schema.MINUTES_PERIODS),
        )
        for period in periods
    ]
    totals = round_revenue(
        postings.unionByName(minutes, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(*sum_exprs)
    )
    upsert_writer, table = create_upsert_writer(
        totals, results.folder("period_features"), KEY
    )
    outlier_writer = create_append_writer(
        _distinct_postings(revenue.filter(over_limit)), results, "revenue_above_limit"
    )
    run_available_now(
        results,
        {"period_features": upsert_writer, "revenue_above_limit": outlier_writer},
    )
    return table.read().drop("batch")


def _distinct_postings(revenue: DataFrame) -> DataFrame:
    # The state store compares keys as bytes, so normalise -0.0 to 0.0 before deduplicating.
    return clean_table(revenue.withColumn("revenue", col("revenue") + 0.0))


def _clean_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fix_minutes_spelling(
        clean_table(stream_table(spark, data_dir, "shopper_minutes"))
    )
