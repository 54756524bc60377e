"""Cross-validation folds in a nearest-neighbor search share one materialized copy of the rows."""

import numpy as np

from lapsewatch.operators import nearest
from lapsewatch.sources.storage import materialize, create_small_df
from tests import brute


def test_search_with_per_fold_scaling_is_exact_without_duplicating_rows(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(nearest, "TILE_POINTS", (100, 100))
    monkeypatch.setattr(
        nearest,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    points = np.random.default_rng(0).normal(size=(450, 3))
    ids = np.arange(450)
    scales = np.array([[1, 1, 1], [5, 1, 0.2], [0, 1, 3]])
    schema = "id long, label boolean, _space int, at array<double>"
    points_df = create_small_df(spark, zip(ids, ids % 2 == 0, ids % 3, points), schema)
    embedders = [
        lambda batch, scale=scale: batch["at"].flatten().to_numpy().reshape(-1, 3)
        * scale
        for scale in scales
    ]
    result_df = nearest.nearest_neighbors(
        nearest.Points(points_df, embedders), nearest.Points(points_df, embedders), 4
    )

    expected = []
    for query_id in ids:
        train_ids = ids[ids % 3 != query_id % 3]
        scaled = points * scales[query_id % 3]
        expected += train_ids[
            brute.find_nearest(
                scaled[train_ids], np.arange(len(train_ids)), scaled[query_id], 4
            )[0]
        ].tolist()
    assert [
        row.neighbor_id
        for row in sorted(result_df.select("id", "place", "neighbor_id").collect())
    ] == expected
    assert [df.count() for df in materialized_dfs[:3]] == [450] * 3
