"""A k-nearest-neighbor join that needs neither a cross join nor a broadcast of either side.

A bounded sample splits the space into tiles with similar row counts, as a range partitioner would.
Each query first searches its home tile to get a search radius. It then probes the other tiles within
that radius, nearest first, in rounds of increasing size that each tighten the radius for the next.
To handle skew, dense k-d tree leaves are salted across several tiles and hot tiles across several
partitions, which bounds every task's input from both sides. Rows are shuffled in their original form
and converted to coordinates inside the task that searches them. Nothing is cached.

In high dimensions, probes per query grow with the number of tiles. Queries are then not replicated per
probe: each partition filters its queries from one materialized table, so only reads grow superlinearly.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, compress, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewatch.functions.sql import nested_literal, double_literal, quote_identifier
from lapsewatch.operators.batches import rebatch
from lapsewatch.operators.kdtree import (
    MARGIN,
    Index,
    KdTree,
    build_kdtree,
    index_points,
    nearest_points,
    squared_box_distances,
)
from lapsewatch.operators.reshape import union_rows
from lapsewatch.sources.storage import materialize

# A task holds one tile in memory. These set the target range of points and the target limit on coordinates per tile.
TILE_POINTS = (2048, 131_072)
TILE_VALUES = 1 << 22

# Limits on queries per partition, and on coordinates or candidate probes per batch of queries.
LANE_QUERIES = 524_288
BLOCK_VALUES = 1 << 20

# Tiles probed per query in the first round, and the factor by which the probe depth grows each round.
WAVE = 4

# Shuffle up to this many probes per query. Above that, scan instead, with this many partitions per core in each job.
SHUFFLED_VISITS = 2
BUCKETS_PER_CORE = 8

# Size of the sample used to choose splits: rows per tile, and maximum total coordinates.
SAMPLE_PER_TILE = 64
MAX_SAMPLE_VALUES = 16_000_000

_QUERY_KEY_COLUMNS = ["id", "_space"]
_NEIGHBORS_SCHEMA = (
    "_found array<struct<squared double, neighbor_id bigint, label boolean, probe int>>"
)
_PROBE_SCHEMA = "_bound double, _visits array<int>, _gaps array<float>"

type Embedding = Callable[[pa.RecordBatch], np.ndarray]


class Points(NamedTuple):
    """Rows with an ``id``, and one embedding function per space that maps a batch of them to coordinates.

    Spaces are searches that share tiles and shuffles, such as cross-validation folds. Each is exact, and
    is fastest when it resembles the first. A query is searched in the space given by its ``_space``
    column, defaulting to the first. A reference row is included in every space except its ``_space``.
    """

    rows: DataFrame
    spaces: Sequence[Embedding]


class TileLayout(NamedTuple):
    """The first space's k-d tree, and the range of tile ids that each leaf's points are spread across.

    ``corners`` holds, for each space, the bounding box of the points under each tree node.
    """

    tree: KdTree
    tiles: dict[int, range]
    corners: list[dict[int, np.ndarray]]
    k: int
    tile_points: int
    block_queries: int


class TileIndex(NamedTuple):
    """The reference points of one tile in one space, sorted by id."""

    space: int
    ids: np.ndarray
    labels: pa.Array
    points: np.ndarray | None = None
    boxes: Index | None = None


def limit_duplicate_points(
    reference_df: DataFrame, coordinates: Sequence[str], key: str, k: int
) -> DataFrame:
    """Keep the ``k`` smallest keys at each point. Ties go to smaller keys, so no other row can be a neighbor."""
    window = Window.partitionBy(
        xxhash64(*map(quote_identifier, coordinates)),
        *map(quote_identifier, coordinates),
    ).orderBy(quote_identifier(key))
    return (
        reference_df.withColumn("_copy", row_number().over(window))
        .where(f"_copy <= {k}")
        .drop("_copy")
    )


def array_points(df: DataFrame, name: str, size: int) -> Points:
    """Build single-space points whose coordinates come from an array column."""
    return Points(
        df,
        [
            lambda batch: batch[name]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, size)
        ],
    )


def nearest_neighbors(
    reference: Points, queries: Points, k: int, probes: int | None = None
) -> DataFrame:
    """Return each query's ``k`` nearest points as rows of ``(space, id, place, neighbor_id, label, distance, probe)``.

    Ids must be unique on each side, and reference rows need a boolean ``label``. Distances are
    Euclidean, and ties go to the smaller id. The reference rows are read several times and should
    first be filtered with :func:`limit_duplicate_points`.

    ``probe`` is the distance rank of the tile containing the neighbor; the home tile is 0. The result is exact
    unless ``probes`` is set, which caps the extra tiles searched by queries with ``k`` neighbors in their home tile.
    """
    layout = _build_tile_layout(reference, k)
    tiled_reference = _assign_tiles(reference, layout, -1)
    tiled_queries = _assign_tiles(queries, layout, 0)
    query_schema = tiled_queries.rows.drop("_tile").schema
    search_home = partial(_search_home_tile, layout, probes)
    partitioned = _partition_by_shuffle(
        tiled_reference.rows,
        tiled_queries.rows,
        _count_tile_partitions(layout, tiled_queries.rows)[1],
    )
    home_results = _search_partitions(
        layout,
        tiled_reference,
        tiled_queries,
        partitioned,
        search_home,
        f"{query_schema.toDDL()}, {_NEIGHBORS_SCHEMA}, {_PROBE_SCHEMA}",
    )
    probe_results = []
    max_shuffle_rows = max(SHUFFLED_VISITS * home_results.count(), LANE_QUERIES)
    for start, stop in pairwise(
        [0, *plan_waves(home_results.select(F.size("_visits").alias("tiles")))]
    ):
        round_queries = Points(
            _plan_probe_round(home_results, probe_results, start, stop, k),
            queries.spaces,
        )
        probe_results += _run_probe_round(
            layout, tiled_reference, round_queries, start, max_shuffle_rows
        )
    top_k = _merge_neighbors(
        home_results.select(*_QUERY_KEY_COLUMNS, "_found"), probe_results, k
    ).select(*_QUERY_KEY_COLUMNS, posexplode("_found"))
    neighbor_exprs = (
        "col.neighbor_id",
        "col.label",
        "sqrt(col.squared) AS distance",
        "col.probe",
    )
    return top_k.selectExpr(
        "_space AS space", "id", "pos + 1 AS place", *neighbor_exprs
    )


def plan_waves(candidate_counts: DataFrame) -> list[int]:
    """Return the cumulative probe depth after each round, given each query's number of candidate ``tiles``.

    An extra round reads all points and shuffles all distances found so far. That is worthwhile only if the
    probes it could prune outnumber the queries, so a smaller tail is merged into the previous round.
    """
    depths = [WAVE**round_number for round_number in range(1, 16)]
    extra_round_exprs = [
        f"sum(greatest(tiles - {depth}, 0)) > count(*)" for depth in depths
    ]
    max_depth, *needs_extra_round = candidate_counts.selectExpr(
        "greatest(max(tiles), 1)", *extra_round_exprs
    ).first()
    return [*compress(depths, needs_extra_round), max_depth]


def _plan_probe_round(
    home_results: DataFrame,
    probe_results: list[DataFrame],
    start: int,
    stop: int,
    k: int,
) -> DataFrame:
    """Return the materialized queries with their current ``_bound`` and this round's ``_visits`` within that bound."""
    if not probe_results:
        return home_results.drop("_found", "_gaps").withColumn(
            "_visits", F.slice("_visits", start + 1, stop - start)
        )
    round_cols = {
        name: F.slice(name, start + 1, stop - start) for name in ("_visits", "_gaps")
    }
    query_df = home_results.where(f"size(_visits) > {start}").withColumns(round_cols)
    query_df, *distances = (
        df.withColumn("_found", col("_found.squared"))
        for df in (query_df, *probe_results)
    )
    return materialize(
        _merge_neighbors(query_df, distances, k)
        .withColumn("_bound", coalesce(get("_found", k - 1), "_bound"))
        .withColumn(
            "_visits",
            expr(f"filter(_visits, (tile, at) -> _gaps[at] <= _bound * {MARGIN}D)"),
        )
        .drop("_found", "_gaps")
    )


def _run_probe_round(
    layout: TileLayout,
    reference: Points,
    queries: Points,
    probe_offset: int,
    max_shuffle_rows: int,
) -> list[DataFrame]:
    """Search each query's ``_visits`` and return materialized results, numbering probes after ``probe_offset``."""
    probe_rank = expr(f"INT(array_position(_visits, _tile)) + {probe_offset}")
    probe_df = (
        queries.rows.withColumn("_tile", explode("_visits"))
        .withColumn("_probe", probe_rank)
        .drop("_visits")
    )
    num_probes, partition_counts = _count_tile_partitions(layout, probe_df)
    if num_probes <= max_shuffle_rows:
        job_inputs = [_partition_by_shuffle(reference.rows, probe_df, partition_counts)]
    else:
        job_inputs = _partition_by_scan(
            reference.rows, queries.rows, probe_rank, partition_counts
        )
    probe_queries = Points(probe_df, queries.spaces)
    search = partial(_search_probed_tile, layout.k)
    return [
        _search_partitions(
            layout,
            reference,
            probe_queries,
            partitioned,
            search,
            f"id bigint, _space int, {_NEIGHBORS_SCHEMA}",
        )
        for partitioned in job_inputs
    ]


def _merge_neighbors(
    home_results: DataFrame, probe_results: list[DataFrame], k: int
) -> DataFrame:
    """Merge home tile and probe results, keeping each query's ``k`` nearest neighbors in ``_found``."""
    if not probe_results:
        return home_results
    candidates = (
        union_rows(probe_results)
        .repartition(*_QUERY_KEY_COLUMNS)
        .groupBy(*_QUERY_KEY_COLUMNS)
        .agg(expr("flatten(collect_list(_found)) AS _more"))
    )
    top_k = expr(f"coalesce(slice(sort_array(concat(_found, _more)), 1, {k}), _found)")
    return (
        home_results.join(candidates.hint("merge"), _QUERY_KEY_COLUMNS, "left")
        .withColumn("_found", top_k)
        .drop("_more")
    )


def _build_tile_layout(reference: Points, k: int) -> TileLayout:
    """Split the first space into tiles. The sample only affects partitioning."""
    empty_batch = pa.RecordBatch.from_pylist([], to_arrow_schema(reference.rows.schema))
    num_dims = max(embed(empty_batch).shape[1] for embed in reference.spaces)
    num_rows = max(reference.rows.count(), 1)
    points_per_task = (
        num_rows
        * len(reference.spaces)
        // (2 * reference.rows.sparkSession.sparkContext.defaultParallelism)
    )
    tile_points = max(
        2 * k, int(np.clip(min(points_per_task, TILE_VALUES // num_dims), *TILE_POINTS))
    )
    sample_fraction = min(
        1, SAMPLE_PER_TILE / tile_points, MAX_SAMPLE_VALUES / (num_rows * num_dims)
    )
    sample = reference.rows.where(
        f"pmod(xxhash64(id, 'sample'), 1000000000000) < {double_literal(sample_fraction * 1e12)}"
    ).toArrow()
    sample = pa.record_batch(
        [values.combine_chunks() for values in sample.sort_by("id").columns],
        sample.column_names,
    )

    tiles_by_leaf = {}
    next_tile = 0
    samples_per_tile = tile_points * sample_fraction
    tree, leaves = build_kdtree(
        reference.spaces[0](sample),
        max(int(samples_per_tile), SAMPLE_PER_TILE // 4),
        1,
        is_sample=True,
    )
    for leaf, row_indices in leaves.items():
        tiles_by_leaf[leaf] = range(
            next_tile,
            next_tile + max(1, math.ceil(len(row_indices) / samples_per_tile)),
        )
        next_tile = tiles_by_leaf[leaf].stop
    query_batch_size = max(1, BLOCK_VALUES // max(num_dims, next_tile))
    return TileLayout(
        tree,
        tiles_by_leaf,
        _compute_node_bounds(reference, tree),
        k,
        tile_points,
        query_batch_size,
    )


def _compute_node_bounds(
    reference: Points, tree: KdTree
) -> list[dict[int, np.ndarray]]:
    """Compute each node's tight bounding box. The sample size caps the leaf count, so the result is safe to collect."""
    spaces = reference.spaces

    def compute_leaf_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        leaf_bounds = {}
        for batch in batches:
            leaf_assignments = list(tree.homes(spaces[0](batch)))
            for space, embed in enumerate(spaces):
                points = _embed_batch(embed, batch)
                for leaf, row_indices in leaf_assignments:
                    leaf_bounds[space, leaf] = _bounding_box(
                        [points[row_indices], *leaf_bounds.get((space, leaf), ())]
                    )
        for (space, leaf), (mins, maxs) in leaf_bounds.items():
            axes = np.arange(len(mins))
            key_cols = {
                "space": np.full_like(axes, space),
                "box": np.full_like(axes, leaf),
                "axis": axes,
            }
            yield pa.record_batch(key_cols | {"least": mins, "greatest": maxs})

    partial_bounds = reference.rows.mapInArrow(
        compute_leaf_bounds,
        "space bigint, box bigint, axis bigint, least double, greatest double",
    )
    merged_bounds = partial_bounds.groupBy("space", "box", "axis").agg(
        F.min("least"), F.max("greatest")
    )
    bounds_by_space = [{} for _ in spaces]
    for (space, leaf), axes in groupby(
        sorted(merged_bounds.collect()), lambda row: row[:2]
    ):
        bounds_by_space[space][leaf] = np.transpose([axis[3:] for axis in axes])
    for node_bounds in bounds_by_space:
        for node, split in sorted(tree.splits.items(), reverse=True):
            if child_bounds := [
                node_bounds[child]
                for child in (split.left, split.left + 1)
                if child in node_bounds
            ]:
                node_bounds[node] = _bounding_box(child_bounds)
    return bounds_by_space


def _bounding_box(point_arrays: list[np.ndarray]) -> np.ndarray:
    points = np.vstack(point_arrays)
    return np.stack([points.min(axis=0), points.max(axis=0)])


def _assign_tiles(side: Points, layout: TileLayout, space: int) -> Points:
    """Add ``_tile``, sort each partition by it and materialize. A missing ``_space`` column defaults to ``space``."""
    embed = side.spaces[0]
    tree = layout.tree
    tiles_by_leaf = layout.tiles

    def add_tile_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = batch["_salt"].to_numpy()
            tile_ids = np.empty(len(batch), np.int32)
            for leaf, row_indices in tree.homes(embed(batch)):
                tile_ids[row_indices] = tiles_by_leaf[leaf].start + salts[
                    row_indices
                ] % len(tiles_by_leaf[leaf])
            yield batch.drop_columns("_salt").append_column("_tile", pa.array(tile_ids))

    space_col = expr("INT(_space)") if "_space" in side.rows.columns else lit(space)
    salted = side.rows.withColumns(
        {
            "id": expr("BIGINT(id)"),
            "_space": space_col,
            "_salt": expr("hash(id, 'tile')"),
        }
    )
    tiled = salted.mapInArrow(
        add_tile_column,
        f"{salted.drop('_salt').schema.toNullable().toDDL()}, _tile int",
    )
    return Points(materialize(tiled.sortWithinPartitions("_tile")), side.spaces)


def _count_tile_partitions(
    layout: TileLayout, asking: DataFrame
) -> tuple[int, np.ndarray]:
    """Return the total number of query rows and the number of partitions each ``_tile`` needs for them."""
    query_counts = np.zeros(
        max(tile_range.stop for tile_range in layout.tiles.values()), int
    )
    for tile, count in asking.groupBy("_tile").count().collect():
        query_counts[tile] = count
    queries_per_task = query_counts.sum() // (
        2 * asking.sparkSession.sparkContext.defaultParallelism
    )
    return int(query_counts.sum()), -(
        -query_counts // min(LANE_QUERIES, max(queries_per_task, layout.tile_points))
    )


def _partition_by_shuffle(
    reference_df: DataFrame, asking: DataFrame, partition_counts: np.ndarray
) -> DataFrame:
    """Shuffle by tile, replicating a tile's points to all its partitions and salting its queries across them."""
    count, start = (
        nested_literal(values.tolist(), "array<int>")[col("_tile")]
        for values in (partition_counts, partition_counts.cumsum() - partition_counts)
    )
    points = reference_df.where(count > 0).withColumn(
        "_lane", explode(sequence(start, start + count - 1))
    )
    queries = asking.withColumn("_lane", start + pmod(expr("hash(id, 'lane')"), count))
    return _union_points_and_queries(points, queries).repartitionById(
        max(1, int(partition_counts.sum())), "_lane"
    )


def _partition_by_scan(
    reference_df: DataFrame,
    query_df: DataFrame,
    probe_rank: Column,
    partition_counts: np.ndarray,
) -> Iterator[DataFrame]:
    """Yield one DataFrame per job. Each partition filters its tile's points and queries from the materialized tables."""
    spark = reference_df.sparkSession
    combined = _union_points_and_queries(reference_df, query_df)

    def scan_partition(partition_id: int, tile: int, salt: int) -> DataFrame:
        query_filter = f"array_contains(_visits, {tile}) AND pmod(hash(id, 'lane'), {partition_counts[tile]}) = {salt}"
        filtered = combined.where(f"_tile = {tile} OR {query_filter}").withColumns(
            {"_tile": lit(tile), "_lane": lit(partition_id)}
        )
        return filtered.coalesce(1)

    partition_keys = (
        (tile, salt)
        for tile, count in enumerate(partition_counts)
        for salt in range(count)
    )
    for job in batched(
        enumerate(partition_keys),
        BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism,
    ):
        partitions = [
            scan_partition(partition_id, *partition_key)
            for partition_id, partition_key in job
        ]
        # Add an empty DataFrame, since Spark would run a union of only single-partition inputs as one task.
        empty_df = spark.createDataFrame(
            spark.sparkContext.emptyRDD(), partitions[0].schema
        )
        yield union_rows([*partitions, empty_df]).withColumn("_probe", probe_rank).drop(
            "_visits"
        )


def _union_points_and_queries(points: DataFrame, queries: DataFrame) -> DataFrame:
    return points.withColumn("_turn", lit(0)).unionByName(
        queries.withColumn("_turn", expr("_space + 1")), True
    )


def _search_partitions(
    layout: TileLayout,
    reference: Points,
    asking: Points,
    partitioned: DataFrame,
    search: Callable[[TileIndex, pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``search`` to each tile and batch of its queries in ``partitioned``, and materialize the results.

    Each partition is one task that reads both sides in phases: first the tile's points, then each space's queries.
    """
    reference_spaces = reference.spaces
    query_spaces = asking.spaces
    query_cols = asking.rows.columns
    batch_size = layout.block_queries
    num_phases, k = len(query_spaces) + 1, layout.k

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, partition in groupby(
            _split_batches_by_phase(batches), lambda item: item[0] // num_phases
        ):
            reference_batches = []
            for space, phase_batches in groupby(
                partition, lambda item: item[0] % num_phases - 1
            ):
                if space < 0:
                    reference_batches = [batch for _, batch in phase_batches]
                    continue
                tile = _build_tile_index(
                    reference_batches, space, reference_spaces[space], k
                )
                for query_batch in rebatch(
                    (batch.select(query_cols) for _, batch in phase_batches), batch_size
                ):
                    yield search(
                        tile,
                        query_batch,
                        _embed_batch(query_spaces[space], query_batch),
                    )
                del tile

    ordered = (
        partitioned.withColumn("_turn", expr(f"_lane * {num_phases}L + _turn"))
        .drop("_lane")
        .sortWithinPartitions("_turn")
    )
    return materialize(ordered.mapInArrow(search_partition, schema))


def _split_batches_by_phase(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches wherever ``_turn`` changes, yielding ``(phase, batch)`` pairs."""
    for batch in batches:
        phases = batch["_turn"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(phases, prepend=-1)), len(phases)]
        ):
            yield int(phases[start]), batch.slice(start, stop - start)


def _build_tile_index(
    batches: list[pa.RecordBatch], space: int, embed: Embedding, k: int
) -> TileIndex:
    """Build a search index over the tile's reference rows that are included in ``space``."""
    masks = [batch["_space"].to_numpy() != space for batch in batches]
    if not any(map(np.any, masks)):
        return TileIndex(space, np.zeros(0, np.int64), pa.array([], pa.bool_()))
    ids = np.concatenate(
        [batch["id"].to_numpy()[mask] for batch, mask in zip(batches, masks)]
    )
    labels = pa.concat_arrays(
        [batch["label"].filter(mask) for batch, mask in zip(batches, masks)]
    )
    order = np.argsort(ids)
    points = np.empty((len(ids), embed(batches[0][:1]).shape[1]))
    positions_by_batch = np.split(
        np.argsort(order), np.cumsum([mask.sum() for mask in masks])
    )
    # Write each batch directly to its sorted positions to avoid holding two copies of the coordinates.
    for batch, mask, positions in zip(batches, masks, positions_by_batch):
        points[positions] = _embed_batch(embed, batch)[mask]
    return TileIndex(
        space, ids[order], labels.take(order), points, index_points(points, k)
    )


def _search_home_tile(
    layout: TileLayout,
    probes: int | None,
    tile: TileIndex,
    asking: pa.RecordBatch,
    points: np.ndarray,
) -> pa.RecordBatch:
    """Return each query with its home tile neighbors, the resulting distance bound and the tiles left to probe."""
    bounds = np.full(len(asking), np.inf)
    neighbors = _search(tile, points, bounds, np.zeros(len(asking), np.int32), layout.k)
    offsets = neighbors.offsets.to_numpy()
    rows_with_k = np.flatnonzero(np.diff(offsets) == layout.k)
    bounds[rows_with_k] = neighbors.values.field("squared").to_numpy()[
        offsets[rows_with_k + 1] - 1
    ]
    home_tile = asking["_tile"][0].as_py()
    candidate_tiles, tile_distances = _find_candidate_tiles(
        layout,
        tile.space,
        home_tile,
        points,
        bounds,
        math.inf if probes is None else probes,
    )
    result = (
        asking.drop_columns("_tile")
        .append_column("_found", neighbors)
        .append_column("_bound", pa.array(bounds))
    )
    return result.append_column("_visits", candidate_tiles).append_column(
        "_gaps", tile_distances
    )


def _search_probed_tile(
    k: int, tile: TileIndex, asking: pa.RecordBatch, points: np.ndarray
) -> pa.RecordBatch:
    """Return each query's neighbors within its search radius, dropping queries that have none in this tile."""
    neighbors = _search(
        tile, points, asking["_bound"].to_numpy(), asking["_probe"].to_numpy(), k
    )
    return (
        asking.select(_QUERY_KEY_COLUMNS)
        .append_column("_found", neighbors)
        .filter(np.diff(neighbors.offsets.to_numpy()) > 0)
    )


def _search(
    tile: TileIndex, queries: np.ndarray, bounds: np.ndarray, probes: np.ndarray, k: int
) -> pa.ListArray:
    """Return each query's neighbors in one tile, nearest first."""
    query_indices = np.zeros(0, int)
    point_indices = np.zeros(0, int)
    squared_distances = np.zeros(0)
    if len(tile.ids):
        query_indices, point_indices, squared_distances = nearest_points(
            tile.points, queries, bounds, k, tile.boxes
        )
    fields = [
        pa.array(squared_distances),
        pa.array(tile.ids[point_indices]),
        tile.labels.take(point_indices),
        pa.array(probes[query_indices]),
    ]
    neighbors = pa.StructArray.from_arrays(
        fields, ["squared", "neighbor_id", "label", "probe"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(query_indices, np.arange(len(queries) + 1)), neighbors
    )


def _find_candidate_tiles(
    layout: TileLayout,
    space: int,
    home_tile: int,
    points: np.ndarray,
    bounds: np.ndarray,
    probes: float,
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the other tiles within each point's squared bound, nearest first, and their squared distances, rounded down."""
    node_bounds = layout.corners[space]
    splits = layout.tree.splits
    candidates = [np.zeros((3, 0))]
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, row_indices = stack.pop()
        if row_indices.size and node in node_bounds:
            squared_distances = squared_box_distances(
                points[row_indices], *node_bounds[node]
            )
            in_radius = squared_distances <= bounds[row_indices] * MARGIN
            if node in splits:
                stack += [
                    (splits[node].left + side, row_indices[in_radius])
                    for side in (0, 1)
                ]
            else:
                matches = np.stack([squared_distances, row_indices])[:, in_radius]
                candidates += [
                    np.insert(matches, 0, tile, axis=0)
                    for tile in layout.tiles[node]
                    if tile != home_tile
                ]
    candidates = np.concatenate(candidates, axis=1)
    tile_ids, squared_distances, row_indices = candidates[:, np.lexsort(candidates)]
    probe_ranks = (
        1 + np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices)
    )
    mask = (probe_ranks <= probes) | np.isinf(bounds[row_indices.astype(int)])
    offsets = np.searchsorted(row_indices[mask], np.arange(len(points) + 1))
    lower_bounds = np.nextafter(
        squared_distances[mask].astype(np.float32), np.float32(0)
    )
    return pa.ListArray.from_arrays(
        offsets, tile_ids[mask].astype(np.int32)
    ), pa.ListArray.from_arrays(offsets, lower_bounds)


def _embed_batch(embed: Embedding, batch: pa.RecordBatch) -> np.ndarray:
    points = np.ascontiguousarray(embed(batch))
    if not np.isfinite(points).all():
        raise ValueError("Points need finite coordinates.")
    return points
