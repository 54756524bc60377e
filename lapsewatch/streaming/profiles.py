"""Streaming jobs for the profile update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, when

from lapsewatch import schema
from lapsewatch.operators.cleaning import drop_duplicates, null_non_finite
from lapsewatch.operators.reshape import fill_missing, salted_lookup, union_rows
from lapsewatch.plans import preparation
from lapsewatch.plans.scorecard import KNOWN_MODEL
from lapsewatch.schema import ACTIVITY, DECLINED, KEY, STABLE
from lapsewatch.sources.storage import ResultFolder, materialize
from lapsewatch.sources.tables import read_table, stream_table
from lapsewatch.streaming.runner import create_append_writer, run_available_now
from lapsewatch.streaming.upserts import UpsertTable, create_upsert_writer

_SCORE_COLUMN_TYPES = {
    "update_id": "bigint",
    KEY: "bigint",
    "minutes_current": "bigint",
    "risk": "double",
}
_COUNTS_SCHEMA = "top_category string, n bigint, n_retained bigint"


def upsert_profile_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each micro-batch of profile updates into ``profiles``.

    Updates are ordered by export time, not arrival, so a late or replayed update never overwrites
    a newer one. Updates missing a shopper ID or export time go to ``rejected_updates``.
    """
    results = ResultFolder(spark, out_dir)
    updates = stream_table(spark, data_dir, "profile_updates")
    table = UpsertTable(
        results.folder("profiles"),
        schema.to_ddl(schema.UPDATE),
        KEY,
        preparation.UPDATE_ORDER,
    )
    table.seed(null_non_finite(preparation.distinct_profiles(spark, data_dir)))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(null_non_finite(preparation.get_latest_updates(batch_df)), batch_id)

    rejected_df = drop_duplicates(
        updates.filter(f"NOT ({preparation.VALID_UPDATE_CONDITION})"),
        copies_by="update_id",
    )
    writers = {
        "profiles": updates.writeStream.foreachBatch(upsert_batch),
        "rejected_updates": create_append_writer(
            rejected_df, results, "rejected_updates"
        ),
    }
    run_available_now(results, writers)
    return table.read().select(*schema.PROFILE, "update_id")


def stream_score_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each distinct update with ``KNOWN_MODEL`` and append its risk to ``update_scores``."""
    results = ResultFolder(spark, out_dir)
    scores_folder = results.folder("update_scores")
    # Materialize the totals to avoid recomputing them for every micro-batch.
    minutes = materialize(
        preparation.current_minutes(read_table(spark, data_dir, "shopper_minutes"))
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = fill_missing(
            salted_lookup(materialize(batch_df), minutes, KEY, "update_id"),
            ["minutes_current"],
        )
        scored_df = KNOWN_MODEL.transform(features_df).withColumn(
            "risk", when(isnotnull(KEY), col("risk"))
        )
        scores_folder.table(f"batch={batch_id}", scored_df.select(*_SCORE_COLUMN_TYPES))

    columns = [
        name
        for name in schema.UPDATE
        if name in _SCORE_COLUMN_TYPES or name in KNOWN_MODEL.encoding.columns
    ]
    run_available_now(
        results,
        {
            "update_scores": _distinct_updates(
                spark, data_dir, columns
            ).writeStream.foreachBatch(score_batch)
        },
    )
    return scores_folder.read(scores_folder.names(), schema.to_ddl(_SCORE_COLUMN_TYPES))


def stream_retention_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the retention rate per top category from each shopper's latest update.

    Each micro-batch subtracts its shoppers' previous contributions and adds their current ones.
    The latest folder under ``retention_counts`` always holds the current counts.
    """
    results = ResultFolder(spark, out_dir)
    columns = {
        name: schema.UPDATE[name]
        for name in (KEY, *preparation.UPDATE_ORDER, ACTIVITY, "top_category")
    }
    state_table = UpsertTable(
        results.folder("latest_activity"),
        schema.to_ddl(columns),
        KEY,
        preparation.UPDATE_ORDER,
    )
    counts_folder = results.folder("retention_counts")

    def read_latest_counts() -> DataFrame:
        return counts_folder.read(counts_folder.names()[-1:], _COUNTS_SCHEMA)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = state_table.merge(
            preparation.get_latest_updates(batch_df), batch_id
        )
        before_df = materialize(state_table.read(batch_id - 1, changes_df))
        after_df = preparation.get_latest_updates(before_df.unionByName(changes_df))
        union_df = union_rows(
            [
                read_latest_counts(),
                _retention_deltas(before_df, -1),
                _retention_deltas(after_df, 1),
            ]
        )
        counts_df = union_df.groupBy("top_category").agg(
            F.sum("n").alias("n"), F.sum("n_retained").alias("n_retained")
        )
        counts_folder.table(f"{batch_id:012d}", counts_df.filter("n > 0"))

    updates = stream_table(spark, data_dir, "profile_updates").select(*columns)
    run_available_now(
        results, {"retention_counts": updates.writeStream.foreachBatch(update_counts)}
    )
    return read_latest_counts().withColumn("rate", expr("n_retained / n"))


def stream_daily_activity_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the class balance of profile updates per export day into ``daily_activity``."""
    results = ResultFolder(spark, out_dir)
    activity = col(ACTIVITY)
    daily_counts = (
        _distinct_updates(spark, data_dir, ["update_id", "exported_at", ACTIVITY])
        .filter("exported_at IS NOT NULL")
        .groupBy(col("exported_at").cast("date").alias("export_day"))
        .agg(
            count("*").alias("n_updates"),
            count_if(activity == DECLINED).alias("n_declined"),
            count_if(activity == STABLE).alias("n_stable"),
        )
        .withColumn(
            "declined_share", expr("try_divide(n_declined, n_declined + n_stable)")
        )
    )
    upsert_writer, table = create_upsert_writer(
        daily_counts, results.folder("daily_activity"), "export_day"
    )
    run_available_now(results, {"daily_activity": upsert_writer})
    return table.read().drop("batch")


def _distinct_updates(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    return drop_duplicates(
        stream_table(spark, data_dir, "profile_updates").select(*columns),
        copies_by="update_id",
    )


def _retention_deltas(shoppers: DataFrame, sign: int) -> DataFrame:
    valid_df = shoppers.filter(
        col("top_category").isNotNull() & col(ACTIVITY).isin(STABLE, DECLINED)
    )
    is_retained = (col(ACTIVITY) == STABLE).cast("bigint")
    return valid_df.select(
        "top_category", lit(sign).alias("n"), (sign * is_retained).alias("n_retained")
    )
