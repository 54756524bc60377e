import numpy as np
import pytest

from lapsewatch.operators import kdtree, nearest
from lapsewatch.sources.storage import create_small_df
from tests import brute
from tests.compare import assert_same_rows

POINT_GENERATORS = {
    "normal": lambda rng, n: rng.normal(size=(n, 5)),
    "lattice with ties": lambda rng, n: rng.integers(0, 4, (n, 5)) / 5,
    "a third at one point": lambda rng, n: rng.normal(size=(n, 5))
    * (rng.random((n, 1)) > 1 / 3),
    "unscaled and far out": lambda rng, n: 1e7
    + rng.lognormal(size=(n, 5)) * [1e4, 1e4, 1, 1e-2, 0],
}


def collect_neighbors(spark, references, queries, k, probes=None):
    dfs = [
        create_small_df(
            spark,
            [(n, n % 2 == 0, list(point)) for n, point in enumerate(points)],
            schema,
        )
        for points, schema in zip(
            (references, queries), ["id long, label boolean, at array<double>"] * 2
        )
    ]
    dfs[0] = nearest.limit_duplicate_points(dfs[0], ["at"], "id", k)
    neighbors_df = nearest.nearest_neighbors(
        *(nearest.array_points(df, "at", 5) for df in dfs), k, probes
    )
    return neighbors_df.drop("probe").collect()


def brute_force_neighbor_rows(references, queries, k):
    return [
        (0, query_id, rank, int(i), bool(i % 2 == 0), float(dist))
        for query_id, point in enumerate(queries)
        for rank, (i, dist) in enumerate(
            zip(*brute.find_nearest(references, np.arange(len(references)), point, k)),
            1,
        )
    ]


@pytest.mark.parametrize("cloud", POINT_GENERATORS)
def test_single_tile_search_matches_brute_force(monkeypatch, cloud):
    monkeypatch.setattr(kdtree, "LEAF_POINTS", 30)
    rng = np.random.default_rng(0)
    references = POINT_GENERATORS[cloud](rng, 2000)
    queries = POINT_GENERATORS[cloud](rng, 300)
    _, neighbor_indices, _ = kdtree.nearest_points(
        references, queries, np.full(300, np.inf), 6
    )
    assert neighbor_indices.tolist() == [
        row[3] for row in brute_force_neighbor_rows(references, queries, 6)
    ]


@pytest.mark.parametrize("cloud", POINT_GENERATORS)
def test_multi_tile_multi_lane_search_matches_brute_force(spark, monkeypatch, cloud):
    monkeypatch.setattr(nearest, "TILE_POINTS", (150, 150))
    monkeypatch.setattr(nearest, "LANE_QUERIES", 40)
    rng = np.random.default_rng(1)
    references = POINT_GENERATORS[cloud](rng, 2000)
    queries = POINT_GENERATORS[cloud](rng, 300)
    assert_same_rows(
        collect_neighbors(spark, references, queries, 6),
        brute_force_neighbor_rows(references, queries, 6),
    )


@pytest.mark.parametrize(
    ("tiles", "reaches"),
    [([], [1]), ([0, 0], [1]), ([1] * 99 + [70], [70]), ([12] * 99 + [70], [4, 70])],
)
def test_outlier_probe_counts_do_not_add_waves(spark, tiles, reaches):
    assert (
        nearest.plan_waves(create_small_df(spark, zip(tiles), "tiles int")) == reaches
    )


def test_multi_wave_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_POINTS", (60, 60))
    monkeypatch.setattr(nearest, "plan_waves", lambda pending_df: [1, 3, 100])
    rng = np.random.default_rng(6)
    references = rng.normal(size=(1000, 5))
    queries = rng.normal(size=(100, 5))
    assert_same_rows(
        collect_neighbors(spark, references, queries, 6),
        brute_force_neighbor_rows(references, queries, 6),
    )


def test_limited_probes_return_k_neighbors_with_high_recall(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_POINTS", (150, 150))
    rng = np.random.default_rng(5)
    references = rng.normal(size=(2000, 5))
    queries = rng.normal(size=(200, 5))
    actual = {
        (row[1], row[3])
        for row in collect_neighbors(spark, references, queries, 6, probes=2)
    }
    expected = {
        (row[1], row[3]) for row in brute_force_neighbor_rows(references, queries, 6)
    }
    assert (
        len(actual) == len(expected)
        and 0.8 < len(actual & expected) / len(expected) < 1
    )


def test_kdtree_prunes_leaves_outside_query_radius():
    tree, _ = kdtree.build_kdtree(
        np.random.default_rng(4).random((500, 2)) * [1, 0], 20, 1, is_sample=False
    )
    query = np.array([[0.5, 3.0]])
    assert not list(tree.within(query, np.array([8.9])))
    assert 0 < len(list(tree.within(query, np.array([9.001])))) < len(tree.splits) / 4


def test_search_is_exact_when_small_sample_makes_tiles_share_leaves(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_POINTS", (100, 100))
    monkeypatch.setattr(nearest, "MAX_SAMPLE_VALUES", 200)
    rng = np.random.default_rng(2)
    references = rng.normal(size=(2000, 5))
    queries = rng.normal(size=(50, 5))
    assert_same_rows(
        collect_neighbors(spark, references, queries, 3),
        brute_force_neighbor_rows(references, queries, 3),
    )


@pytest.mark.parametrize(("n_known", "n_queries"), [(3, 4), (0, 4), (3, 0)])
def test_handles_fewer_than_k_points(spark, n_known, n_queries):
    rng = np.random.default_rng(3)
    references = rng.normal(size=(n_known, 5))
    queries = rng.normal(size=(n_queries, 5))
    assert_same_rows(
        collect_neighbors(spark, references, queries, 6),
        brute_force_neighbor_rows(references, queries, 6),
    )


def test_queries_are_searched_in_bounded_batches_without_caching(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_POINTS", (300, 300))
    monkeypatch.setattr(nearest, "BLOCK_VALUES", 100)
    monkeypatch.setattr(type(spark.range(0)), "persist", pytest.fail)

    def embed(batch):
        if (
            "_tile" in batch.column_names
            and "_turn" not in batch.column_names
            and len(batch) > 20
        ):
            raise MemoryError(f"{len(batch)} queries were searched at once.")
        return batch["at"].flatten().to_numpy().reshape(-1, 5)

    monkeypatch.setattr(
        nearest, "array_points", lambda df, *_: nearest.Points(df, [embed])
    )
    rng = np.random.default_rng(7)
    references = rng.normal(size=(600, 5))
    queries = rng.normal(size=(200, 5))
    assert_same_rows(
        collect_neighbors(spark, references, queries, 4),
        brute_force_neighbor_rows(references, queries, 4),
    )


def test_exact_distances_are_computed_for_about_k_candidates_per_query(monkeypatch):
    original = kdtree._exact_distances
    pair_counts = []
    monkeypatch.setattr(kdtree, "LEAF_POINTS", 100)
    monkeypatch.setattr(
        kdtree,
        "_exact_distances",
        lambda *args: pair_counts.append(len(args[1])) or original(*args),
    )
    rng = np.random.default_rng(8)
    kdtree.nearest_points(
        rng.normal(size=(5000, 12)), rng.normal(size=(200, 12)), np.full(200, np.inf), 6
    )
    assert 200 * 6 <= sum(pair_counts) < 200 * 7
