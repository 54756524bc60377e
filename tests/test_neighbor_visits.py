"""A query that probes many tiles is not shuffled once per tile."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from lapsewatch.operators import nearest
from lapsewatch.sources.storage import materialize, create_small_df
from tests import brute


@pytest.mark.parametrize("reaches", [[100], [3, 100]])
def test_multi_probe_search_is_exact_and_shuffles_each_point_once(
    spark, monkeypatch, reaches
):
    df_class, row_counts = type(spark.range(0)), []
    original = df_class.repartitionById
    monkeypatch.setattr(
        df_class,
        "repartitionById",
        lambda df, *args: row_counts.append(df.count()) or original(df, *args),
    )
    monkeypatch.setattr(nearest, "TILE_POINTS", (100, 100))
    monkeypatch.setattr(nearest, "LANE_QUERIES", 80)
    monkeypatch.setattr(nearest, "plan_waves", lambda pending_df: reaches)
    points = np.random.default_rng(0).normal(size=(700, 12))
    ids = np.arange(700)
    points_df = create_small_df(
        spark,
        zip(ids, ids % 2 == 0, points),
        "id long, label boolean, at array<double>",
    )
    point_sets = (
        nearest.array_points(points_df.filter(condition), "at", 12)
        for condition in ("id < 600", "id >= 600")
    )
    actual = sorted(
        nearest.nearest_neighbors(*point_sets, 4)
        .select("id", "place", "neighbor_id")
        .collect()
    )

    expected = [
        index
        for query in points[600:]
        for index in brute.find_nearest(points[:600], ids[:600], query, 4)[0]
    ]
    assert [row.neighbor_id for row in actual] == expected
    assert sum(row_counts) == len(points)


def test_partition_by_scan_runs_each_lane_in_a_separate_task(spark):
    reference_df = materialize(
        spark.range(30).selectExpr("id", "-1 AS _space", "INT(id % 3) AS _tile")
    )
    query_df = materialize(
        spark.range(50).selectExpr("id", "0 AS _space", "array(2, 0) AS _visits")
    )
    [result_df] = nearest._partition_by_scan(
        reference_df,
        query_df,
        expr("array_position(_visits, _tile)"),
        np.array([2, 0, 1]),
    )
    rows = result_df.select(spark_partition_id().alias("task"), "*").collect()
    assert {(row.task, row._lane, row._tile) for row in rows} == {
        (0, 0, 0),
        (1, 1, 0),
        (2, 2, 2),
    }
    probes = sorted((row.id, row._probe, row._tile) for row in rows if row._turn)
    assert probes == [
        (query_id, *probe) for query_id in range(50) for probe in ((1, 2), (2, 0))
    ]
