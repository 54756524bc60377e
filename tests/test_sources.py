from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest

from lapsewatch.plans import cleaning, exploration, exploration_sql, inspection
from lapsewatch.plans import preparation_sql as steps
from lapsewatch.schema import SHOPPER_TABLES, to_ddl
from lapsewatch.sources import storage
from lapsewatch.sources.delimited import load_tables
from lapsewatch.sources.storage import ResultFolder
from tests import shops
from tests.compare import assert_matches_sql, assert_same_rows


def test_load_failure_does_not_block_other_tables(spark, tmp_path):
    rows = [(1, 'Vinyl 12", a;b|c', 2.5), (2, None, None)]
    # The malformed and blank files are synthetic test data.
    contents = {"broken": "a,b\n1,2,3", "blank": "\n"}
    for name, delimiter in {
        "comma": ",",
        "semicolon": ";",
        "tab": "\t",
        "pipe": "|",
    }.items():
        contents[name] = "﻿" + shops.to_delimited_text(
            ["Id", "Top category", "Sum"], rows, delimiter, "\r\n"
        )
    for name, text in contents.items():
        (tmp_path / name).write_text(text, newline="")

    tables, status_df = load_tables(
        spark, {name: str(tmp_path / name) for name in [*contents, "absent"]}
    )
    assert {row.table_name for row in status_df.collect() if row.error} == {
        "broken",
        "blank",
        "absent",
    }
    assert list(tables) == ["comma", "semicolon", "tab", "pipe"]
    for df in tables.values():
        assert df.dtypes == [
            ("Id", "int"),
            ("Top category", "string"),
            ("Sum", "double"),
        ]
        assert_same_rows(df.collect(), rows)


def test_cleaning_writes_tables_and_quarantines_malformed_profit(
    spark, awkward_shop, tmp_path
):
    cleaning.clean_source_tables(spark, awkward_shop, tmp_path)
    expected = {
        "shopper_profiles": f"FROM {steps.fix_profile_spelling(steps.PROFILES)}",
        "shopper_revenue": f"SELECT id, period, revenue FROM {steps.impute_posting_outliers(steps.POSTINGS)}",
        "shopper_minutes": f"SELECT * REPLACE (replace(period, 'previuos', 'previous') AS period) FROM {steps.MINUTES}",
        "shopper_profit": f"SELECT id, profit FROM {steps.PARSED_PROFIT} WHERE NOT malformed",
        "malformed_profit": f"SELECT id, profit_text AS profit FROM {steps.PARSED_PROFIT} WHERE malformed",
    }
    for name, sql in expected.items():
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), sql, awkward_shop)


def test_reports_write_secondary_outputs(spark, small_shop, tmp_path):
    inspection.inspect_source_tables(spark, small_shop, tmp_path)
    assert {
        spark.read.parquet(f"{tmp_path}/{table}_preview").count()
        for table in SHOPPER_TABLES
    } == {5}

    exploration.explore_activity_classes(spark, small_shop, tmp_path)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/class_shares"),
        exploration_sql.CLASS_SHARES,
        small_shop,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/retention"),
        exploration_sql.RETENTION_INTERVALS,
        small_shop,
    )
    active_df = (
        spark.read.parquet(f"{tmp_path}/densities")
        .filter("stage = 'active'")
        .drop("stage")
    )
    assert_matches_sql(active_df, exploration_sql.CLASS_DENSITIES, small_shop)


def test_results_are_published_atomically_and_never_overwritten(spark, tmp_path):
    results = ResultFolder(spark, tmp_path)

    def fail_after_write(path):
        spark.range(9).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        results.publish("numbers", fail_after_write)
    assert results.names() == []
    assert results.table("numbers", spark.range(3)).count() == 3
    assert results.table("numbers", lambda: pytest.fail("built twice")).count() == 3


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in storage.materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_removes_only_intermediates_created_in_its_scope(spark, tmp_path):
    existing_df = storage.materialize(spark.range(3))
    with storage.cleanup_intermediates(spark):
        scoped_df = storage.materialize(existing_df)
        result_df = ResultFolder(spark, tmp_path).table("result", scoped_df)
    assert not any(
        Path(urlparse(path).path).exists() for path in scoped_df.inputFiles()
    )
    assert existing_df.count() == result_df.count() == 3


def test_scratch_path_requires_shared_storage_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_path(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/own"}, sparkContext=context
            )
        )


def test_scratch_path_falls_back_to_warehouse_dir(spark, tmp_path):
    context = SimpleNamespace(
        master="local[2]", applicationId="other", getCheckpointDir=lambda: None
    )
    conf = {"spark.sql.warehouse.dir": tmp_path.as_uri()}
    session = SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert storage.scratch_path(session).startswith(tmp_path.as_uri())


def test_rerun_reuses_saved_report_and_rejects_different_input(
    spark, small_shop, awkward_shop, tmp_path, monkeypatch
):
    report_rows = cleaning.clean_source_tables(spark, awkward_shop, tmp_path).collect()
    monkeypatch.setattr(cleaning, "_clean_source", pytest.fail)
    assert_same_rows(
        cleaning.clean_source_tables(spark, awkward_shop, tmp_path).collect(),
        report_rows,
    )
    with pytest.raises(ValueError, match="other input files"):
        cleaning.clean_source_tables(spark, small_shop, tmp_path)


@pytest.fixture
def inbox(tmp_path):
    # All files, including the corrupt ones, are synthetic test data.
    contents = {
        "a [1] 50%_revenue.txt": "\ufeff\nRevenue;X;ID\r\n1.5E7;x;9223372036854775807\r\nNaN;;2.9\r\n7\r\n".encode(),
        "b_revenue": b"id,period,revenue\n" + b'3," say ""hi"", ok ",-0.25\n' * 3000,
        "header_only_minutes.csv": b"id|period|minutes",
        "zero bytes_revenue.csv": b"",
        "unclosed_revenue.csv": b'id,period\n4,x\n5,"y\n',
        "wide_revenue.csv": b"id\n6\n7,8\n",
        "latin_revenue.csv": b"id,period\n9,d\xe9cor\n",
        "notes.csv": b"id\n10\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    statuses = ["loaded"] * 3 + ["empty"] + ["malformed"] * 3 + ["unknown_kind"]
    return tmp_path, dict(zip(contents, statuses))


def statuses_by_name(report_df):
    return {
        unquote(row.file_name).rpartition("/")[2]: row.status
        for row in report_df.collect()
    }
