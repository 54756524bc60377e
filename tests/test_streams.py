"""Streaming results are the same regardless of micro-batch boundaries, restarts and batch replays."""

import pytest
from lapsewatch.sources.storage import ResultFolder, create_small_df
from lapsewatch.streaming import ledgers, profiles, runner, upserts
from tests.compare import assert_matches_sql, assert_same_rows

STREAM_SOURCE_TABLES = {
    ledgers.stream_revenue_exports: ["export_files"],
    ledgers.stream_clean_minutes: ["shopper_minutes"],
    ledgers.stream_period_features: ["shopper_revenue", "shopper_minutes"],
    profiles.upsert_profile_updates: ["profile_updates"],
    profiles.stream_score_updates: ["profile_updates"],
    profiles.stream_retention_rates: ["profile_updates"],
    profiles.stream_daily_activity_shares: ["profile_updates"],
}


def delete_last_commits(out_dir):
    """Delete each checkpoint's latest commit to simulate a crash just after a batch's output is written."""
    for commits_dir in out_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_rejected_rows_are_quarantined(spark, awkward_shop, tmp_path):
    ledgers.stream_period_features(spark, awkward_shop, tmp_path)
    above_limit_sql = "SELECT DISTINCT * FROM shopper_revenue WHERE isfinite(revenue) AND revenue > 100000"
    expected_sql = f"{above_limit_sql} AND id IS NOT NULL AND period IS NOT NULL"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/revenue_above_limit"),
        expected_sql,
        awkward_shop,
    )

    profiles.upsert_profile_updates(spark, awkward_shop, tmp_path)
    rejected_sql = "SELECT DISTINCT update_id FROM profile_updates WHERE id IS NULL OR exported_at IS NULL"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/rejected_updates").select("update_id"),
        rejected_sql,
        awkward_shop,
    )


def test_stream_uses_rocksdb_state_store_and_restores_session_conf(
    spark, awkward_shop, tmp_path
):
    ledgers.stream_clean_minutes(spark, awkward_shop, tmp_path)
    assert "RocksDB" in (tmp_path / "_checkpoints/clean_minutes/offsets/0").read_text()
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_SETTINGS)


def test_late_rows_do_not_overwrite_newer_versions_in_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "CHANGES_PER_SNAPSHOT", 2)
    schema = "id int, version int"
    table = upserts.UpsertTable(
        ResultFolder(spark, tmp_path), schema, "id", ["version"]
    )
    table.seed(create_small_df(spark, [(1, None), (2, None)], schema))
    for batch_id, rows in enumerate([[(1, 5)], [(3, 1)], [(1, 4), (3, 2)]]):
        table.merge(create_small_df(spark, rows, schema), batch_id)
    assert_same_rows(table.read().collect(), [(1, 5), (2, None), (3, 2)])
    assert_same_rows(table.read(0).collect(), [(1, 5), (2, None)])
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2
