"""Exact Jaccard similarity self-join of documents in the metric space of their shingle sets.

Pivots partition each region into Voronoi cells, and documents near a boundary are replicated using
windows derived from the triangle inequality. The cells are joined recursively (Jacox and Samet, 2008;
Silva and Reed, 2012): by Spark while a region is too large for one task, then locally within the task.

Unrelated texts are at a distance of nearly 1 from each other and from every pivot, so they would be
replicated to every cell. The initial regions therefore come from lossless filters: identical sets are
deduplicated, documents with too many unshared shingles to match are pruned, and the rest are grouped
so that no link crosses groups. Pairwise comparisons happen only within regions, after these steps.

Pivots cannot split a dense cluster of near-duplicates. In that case the triangle inequality is used to
prove matches instead: the sets near the cluster's centre (its core) are linked without pairwise comparison.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from lapsewatch.llm import voronoi
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.prefixes import exact_ratio, shared_prefixes
from lapsewatch.llm.shingles import count_unshared_shingles, set_digest, shingles
from lapsewatch.llm.text import list_array
from lapsewatch.operators.reshape import filter_by_keys, join_group_stats, union_rows
from lapsewatch.sources.storage import materialize

# A region's load is its total shingle count plus this fixed overhead per set.
SET_OVERHEAD = 128

_LOAD_EXPR = f"size + {SET_OVERHEAD}"
_MEMBER_COLUMNS = ("doc_id", "copies", "size", "shingles", "region", "visits")

# Capped so that the ``visits`` bitmask fits one bit per split, plus the bits added by tiling.
_MAX_SPLITS = 60


class RegionPartitioning(NamedTuple):
    """Task-sized regions, and ``(doc_id, root, partners)`` DataFrames of the links within cores."""

    regions: DataFrame
    cores: list[DataFrame]


def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    max_task_load: int = 1 << 20,
    count_links: bool = True,
) -> DataFrame:
    """Cluster similar documents and return one ``(doc_id, n_shingles, component_id, n_links)`` row per id.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is greater than
    or equal to ``threshold``. ``component_id`` is the smallest id in the connected component, and
    ``n_links`` counts the other directly linked documents. Null texts and texts without words have no links.

    Only ``doc_id`` and ``text`` are read. Rows with a null id are dropped, and rows that share an id are
    deduplicated to the one with the most shingles.

    Each task's region is limited to roughly ``max_task_load`` shingles, or two documents if that is larger.
    Setting ``count_links=False`` omits ``n_links``, which skips most comparisons among near-duplicates.
    """
    ratio = exact_ratio(threshold)
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    digests = texts.select("doc_id", set_digest(width).alias("digest")).groupBy(
        "doc_id"
    )
    digests = materialize(
        digests.agg(F.max("digest").alias("digest"), count("*").alias("rows"))
    )
    distinct_sets = digests.filter("digest.size > 0").groupBy("digest")
    distinct_sets = distinct_sets.agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.max("rows").alias("rows"),
    )
    distinct_sets = materialize(distinct_sets)

    initial_regions = _initial_regions(
        _candidate_sets(texts, distinct_sets, width, ratio), ratio
    )
    regions, core_links = partition_regions(
        initial_regions, ratio, max_task_load, count_links
    )
    links = materialize(union_rows([_link_within_regions(regions, ratio), *core_links]))
    link_counts = links.groupBy("doc_id").agg(F.sum("partners").alias("partners"))
    classes = distinct_sets.join(
        connected_components(links.select("doc_id", "root")), "doc_id", "left"
    )
    classes = classes.join(link_counts, "doc_id", "left").selectExpr(
        "digest",
        "coalesce(component_id, doc_id) AS component_id",
        "copies - 1 + zeroifnull(partners) AS n_links",
    )
    return digests.join(materialize(classes), "digest", "left").selectExpr(
        "doc_id",
        "digest.size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *(["zeroifnull(n_links) AS n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster from :func:`similarity_classes`.

    Rows with a null id are preserved, as are all rows that share a retained id.
    """
    duplicates = similarity_classes(docs, width, threshold, count_links=False).filter(
        "doc_id != component_id"
    )
    return filter_by_keys(
        docs, materialize(duplicates.select("doc_id")), "doc_id", keep=False
    )


def partition_regions(
    members: DataFrame, ratio: Fraction, max_task_load: int, count_links: bool = True
) -> RegionPartitioning:
    """Repeatedly split materialized regions by pivot until each fits in a task.

    Pivots cannot separate equidistant sets, such as edited copies of one text. If splitting fails to
    shrink a region, its core is linked directly and the region is tiled instead: its members are hashed
    into buckets, and each pair of buckets becomes a region unless both belong to the core.
    """
    final_regions, core_links = [], []
    for depth in range(_MAX_SPLITS + 1):
        loads = members.groupBy("region").agg(
            expr(f"sum({_LOAD_EXPR}) AS load"), count("*").alias("sets")
        )
        oversized = materialize(loads.filter(f"load > {max_task_load} AND sets > 2"))
        if oversized.isEmpty():
            return RegionPartitioning(union_rows([*final_regions, members]), core_links)
        num_buckets = expr(f"INT(least(ceil(2 * load / {max_task_load}), sets))").alias(
            "parts"
        )
        annotated = join_group_stats(
            members, oversized.select("region", num_buckets), ["region"], "left"
        )
        assigned = materialize(
            _assign_to_pivots(annotated.filter("parts IS NOT NULL"), ratio, count_links)
        )
        children = assigned.select(
            "region", "size", explode("joins").alias("pivot")
        ).groupBy("region", "pivot")
        split_costs = (
            children.agg(expr(f"pow(sum({_LOAD_EXPR}), 2) AS square"))
            .groupBy("region")
            .sum("square")
        )
        should_split = expr(
            f"`sum(square)` < {voronoi.MAX_SPLIT_COST_RATIO} * pow(load, 2) AND {depth < _MAX_SPLITS} AS shrinks"
        )
        flagged = join_group_stats(
            assigned,
            split_costs.join(oversized, "region").select("region", should_split),
            ["region"],
        )
        final_regions += [
            annotated.filter("parts IS NULL").select(*_MEMBER_COLUMNS),
            _tile_regions(flagged.filter("NOT shrinks"), max_task_load),
        ]
        core_links.append(_link_cores(flagged.filter("NOT shrinks AND in_core")))
        cells = flagged.filter("shrinks").withColumn("pivot", explode("joins"))
        members = materialize(
            _move_to_child_region(cells, col("pivot"), expr("pivot != home"))
        )
    return RegionPartitioning(union_rows(final_regions), core_links)


def _candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Materialize the shingles of the distinct sets that could match another set."""
    total_shingles = distinct_sets.agg(F.sum("digest.size")).first()[0] or 0
    unshared_counts = distinct_sets.join(
        count_unshared_shingles(texts, width, ratio, total_shingles), "doc_id", "left"
    )
    can_match_expr = f"(zeroifnull(private) - 1) * {ratio.denominator} <= digest.size * {ratio.denominator - ratio.numerator}"
    candidates = materialize(
        unshared_counts.filter(f"{can_match_expr} OR rows > 1").select(
            "doc_id", "digest", "copies"
        )
    )
    sets = filter_by_keys(texts, candidates, "doc_id")
    sets = sets.select(
        "doc_id", set_digest(width).alias("digest"), shingles(width).alias("shingles")
    )
    sets = sets.join(candidates, ["doc_id", "digest"]).dropDuplicates(
        ["doc_id", "digest"]
    )
    return materialize(sets.select("doc_id", "copies", "digest.size", "shingles"))


def _initial_regions(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Build the initial regions by prefix filtering, grouping sets connected through their rarest shingles."""
    prefixes = materialize(
        shared_prefixes(sets, "shingles", ratio).select("doc_id", "element", "indexed")
    )
    min_doc_ids = materialize(
        prefixes.filter("indexed").groupBy("element").agg(F.min("doc_id").alias("head"))
    )
    regions = connected_components(
        prefixes.join(min_doc_ids, "element").select("doc_id", "head")
    )
    return materialize(
        sets.join(
            regions.selectExpr("doc_id", "component_id AS region", "0L AS visits"),
            "doc_id",
        )
    )


def _assign_to_pivots(
    members: DataFrame, ratio: Fraction, count_links: bool
) -> DataFrame:
    """Sample pivots in each region and assign the members to them.

    Adds ``home`` (the member's primary pivot), ``joins`` (all pivots it is assigned to) and ``in_core``.
    Each region is processed in ``parts`` hash buckets, with its pivots replicated to every bucket.
    """
    sample_hash = xxhash64("region", "doc_id")
    slots = members.groupBy(
        "region", "parts", pmod(sample_hash, lit(voronoi.NUM_PIVOTS)).alias("slot")
    )
    pivots = slots.agg(min_by("shingles", struct(sample_hash, "doc_id")).alias("pivot"))
    pivots = pivots.selectExpr(
        "region AS home_region",
        "explode(sequence(0, parts - 1)) AS copy",
        "slot",
        "pivot",
    )
    bucketed = members.withColumn("part", expr("pmod(hash(doc_id), parts)"))

    def assign_bucket(rows: pa.Table, pivot_rows: pa.Table) -> pa.Table:
        home_pivots = np.zeros(0, np.int64)
        membership_mask = np.zeros((0, 1), bool)
        in_core = np.zeros(0, bool)
        if len(rows):
            sets, pivot_sets = map(
                voronoi.Sets.from_lists,
                (rows["shingles"], pivot_rows.sort_by("slot")["pivot"]),
            )
            home_pivots, membership_mask = voronoi.assign(
                sets, voronoi.drop_similar_pivots(pivot_sets, ratio), ratio
            )
            in_core = voronoi.core_mask(sets, pivot_sets, ratio, mutual=count_links)
        assigned_pivots = list_array(
            membership_mask.sum(axis=1), np.nonzero(membership_mask)[1]
        )
        return pa.table(
            [*rows.columns, home_pivots, assigned_pivots, in_core],
            [*rows.column_names, "home", "joins", "in_core"],
        )

    schema = f"{bucketed.schema.toNullable().toDDL()}, home bigint, joins array<bigint>, in_core boolean"
    return (
        bucketed.groupBy("region", "part")
        .cogroup(pivots.groupBy("home_region", "copy"))
        .applyInArrow(assign_bucket, schema)
    )


def _link_cores(members: DataFrame) -> DataFrame:
    """Compute the :func:`_link_within_regions` result for each region's core by aggregating per ``visits`` bitmask."""
    members = members.select("doc_id", "copies", "region", "visits")
    mask_stats = members.groupBy("region", "visits").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("held")
    )
    mask_pairs = mask_stats.select("region", "visits").join(
        mask_stats.withColumnRenamed("visits", "theirs"), "region"
    )
    link_count = expr("sum(IF((visits & theirs) = 0, held, 0)) AS met")
    link_stats = mask_pairs.groupBy("region", "visits").agg(
        F.min("root").alias("root"), link_count
    )
    linked = join_group_stats(members, link_stats, ["region", "visits"])
    return linked.selectExpr(
        "doc_id", "root", "met - IF(visits = 0, copies, 0) AS partners"
    )


def _tile_regions(members: DataFrame, max_task_load: int) -> DataFrame:
    """Hash members into buckets and create a region for each bucket pair, skipping core-core pairs.

    Core buckets are numbered last. Two replica bits in ``visits`` prevent a bucket from being joined
    with itself more than once.
    """
    bucket_counts = (
        expr(
            f"INT(least(ceil(2 * sum(IF({condition}, {_LOAD_EXPR}, 0)) / {max_task_load}), count_if({condition}))) AS {name}"
        )
        for name, condition in (
            ("outer_parts", "NOT in_core"),
            ("core_parts", "in_core"),
        )
    )
    with_counts = join_group_stats(
        members,
        members.groupBy("region").agg(*bucket_counts).filter("outer_parts > 0"),
        ["region"],
    )
    bucket_expr = "IF(in_core, outer_parts + pmod(hash(doc_id), core_parts), pmod(hash(doc_id), outer_parts))"
    other_bucket_expr = (
        "explode(sequence(0, outer_parts + IF(in_core, 0, core_parts) - 1))"
    )
    paired = with_counts.withColumn("part", expr(bucket_expr)).withColumn(
        "other", expr(other_bucket_expr)
    )
    paired = paired.withColumn("visits", expr("2 * visits + BIGINT(part < other)"))
    return _move_to_child_region(
        paired,
        expr("array(least(part, other), greatest(part, other))"),
        expr("part > other"),
    )


def _move_to_child_region(
    members: DataFrame, child_key: Column, is_replica: Column
) -> DataFrame:
    updates = {
        "region": xxhash64("region", child_key),
        "visits": 2 * col("visits") + is_replica.cast("long"),
    }
    return members.withColumns(updates).select(*_MEMBER_COLUMNS)


def _link_within_regions(members: DataFrame, ratio: Fraction) -> DataFrame:
    """Self-join each region, returning each linked set's smallest connected id and link count within it."""

    def self_join_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("doc_id")
        ids, visits, copies = (
            region[name].to_numpy() for name in ("doc_id", "visits", "copies")
        )
        roots, link_counts = voronoi.link_region(
            voronoi.Sets.from_lists(region["shingles"]), visits, copies, ratio
        )
        return pa.table(
            {"doc_id": ids, "root": ids[roots], "partners": link_counts}
        ).filter(link_counts > 0)

    return members.groupBy("region").applyInArrow(
        self_join_region, "doc_id bigint, root bigint, partners bigint"
    )
