"""Sliced AUC is exact for large groups without shuffling one row per score."""

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.operators import metrics


def test_each_score_block_is_aggregated_to_one_row_per_group_and_slice(monkeypatch):
    monkeypatch.setattr(metrics, "BLOCK_ROWS", 5000)
    ids = np.arange(10_000)
    batch = pa.record_batch(
        {
            "g": ids % 2,
            "_score": np.where(ids % 2, 0.5, ids / 10_000),
            "_label": ids % 3 == 0,
        }
    )
    partial_counts = pa.Table.from_batches(
        metrics._count_scores(["g"], [0.3, 0.6], iter([batch]))
    ).to_pylist()
    assert len(partial_counts) == 2 * 2 * 3
    assert (
        sum(
            sum(row["_positive_counts"] + row["_negative_counts"])
            for row in partial_counts
        )
        == 10_000
    )
    assert [
        score for row in partial_counts if row["g"] for score in row["_positive_scores"]
    ] == [0.5, 0.5]


def test_slice_count_scales_with_group_size_and_auc_stays_exact(spark, monkeypatch):
    monkeypatch.setattr(metrics, "SLICE_ROWS", 200)
    scored_df = spark.range(0, 4000, 1, 3).selectExpr(
        "nullif(id % 4, 0) AS g",
        "IF(id % 4 = 3, NULL, round(sin(id), 2) * pow(-1000, id % 4)) AS s",
        "IF(id % 97 = 0, NULL, sin(id) + cos(7 * id) > 0) AS y",
    )
    bounds = metrics.score_bounds(scored_df, "s", ["g"], 1000)
    assert {group: len(cut_points) for group, cut_points in bounds.items()} == {
        (None,): 4,
        (1,): 4,
        (2,): 4,
        (3,): 0,
    }
    actual = {
        row.g: row[1:]
        for row in metrics.sliced_roc_auc(scored_df, "s", "y", ["g"], bounds).collect()
    }
    expected = metrics.roc_auc(scored_df, "s", "y", ["g"]).collect()
    assert actual == {row.g: pytest.approx(row[1:], abs=1e-12) for row in expected}
