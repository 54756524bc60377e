"""Shallow decision trees that choose each split by Gini impurity from a random subset of features.

Any number of trees are trained together, with one grouped count per level. ``pyspark.ml``'s tree
would need separate scans for each tree, and merges leaves that predict the same class, which
discards the differences in risk needed for ranking.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from lapsewatch.functions.sql import (
    nested_literal,
    finite_or_null,
    magnitude_bucket,
    quote_identifier,
)
from lapsewatch.ml.base import FitSpec, RiskModel, select_training_columns
from lapsewatch.ml.encoding import Encoding
from lapsewatch.ml.preprocessing import CategoryLevels
from lapsewatch.schema import LABEL, SEED

# Raw values are initially binned at a relative precision of 1 / RESOLUTION. A bin that could contain a split
# better by more than TOLERANCE in Gini impurity is divided into RESOLUTION sub-bins, until no such bin remains.
RESOLUTION = 1024
TOLERANCE = 1e-3

# Trees are passed to Spark as data. A reader describes how to extract one feature from the shared
# array of raw values: scale the number at ``position``, or compare the category there with ``code``.
# ``zooms`` are the ranges of a sampled feature that use finer bins, narrowest first.
_READER_SCHEMA = (
    "input int, position int, center double, spread double, code int, is_fill boolean"
)
_SAMPLED_FEATURE_SCHEMA = (
    f"struct<{_READER_SCHEMA}, zooms array<struct<lo double, hi double>>>"
)
_NODE_SCHEMA = f"struct<node int, risk double, test struct<{_READER_SCHEMA}>, threshold double, left int, drawn array<{_SAMPLED_FEATURE_SCHEMA}>>"
_TREES_SCHEMA = f"array<struct<tree int, held_out int, nodes array<{_NODE_SCHEMA}>>>"


class Node(NamedTuple):
    """Node ``i`` routes rows whose feature value is at most the threshold to ``2i``, the rest to ``2i + 1``."""

    number: int
    rows: int
    positives: int
    input: int | None = None
    threshold: float | None = None

    @property
    def risk(self) -> float:
        return self.positives / self.rows if self.rows else 0.0


@dataclass(frozen=True)
class TreeModel(RiskModel):
    """A decision tree that scores each shopper by the fraction of declined training rows in their leaf."""

    family = "tree"
    nodes: list[Node]

    def by_number(self) -> dict[int, Node]:
        return {node.number: node for node in self.nodes}

    def transform(self, df: DataFrame) -> DataFrame:
        nodes = self.by_number()

        def build_risk_expr(node_id: int) -> Column:
            node = nodes[node_id]
            if node.input is None:
                return lit(node.risk)
            goes_left = self.encoding.input(node.input) <= node.threshold
            return when(goes_left, build_risk_expr(2 * node_id)).otherwise(
                build_risk_expr(2 * node_id + 1)
            )

        return df.withColumn(
            "risk", when(self.encoding.is_complete(), build_risk_expr(1))
        )


def grow_trees(
    rows: DataFrame, fits: Sequence[FitSpec], seed: int = SEED
) -> list[TreeModel]:
    """Train one tree per fit. Each result is independent of partitioning and of the other fits."""
    points_df, readers = _build_shared_points(rows, fits)
    trees = [{1: Node(1, 0, 0)} for _ in fits]
    max_depth = max(fit.candidate.max_depth for fit in fits)
    for depth in range(max_depth):
        pending = {
            tree_id: {
                node_id: [tree_readers[i] for i in indices]
                for node_id, indices in _sample_features(
                    fit, nodes, depth, seed
                ).items()
            }
            for tree_id, (fit, nodes, tree_readers) in enumerate(
                zip(fits, trees, readers)
            )
            if depth < fit.candidate.max_depth
        }
        refined = False
        while pending:
            serialized = [
                _serialize_tree(i, fits[i], trees[i], readers[i], sampled)
                for i, sampled in pending.items()
            ]
            to_refine = {}
            # Always route to the full depth so that every level reuses the same compiled code.
            for tree_id, node_id, n, positives, best, coarse_bins in _best_splits(
                points_df, serialized, max_depth - 1, refined
            ):
                if coarse_bins:
                    to_refine.setdefault(tree_id, {})[node_id] = [
                        _refine_bins(reader, coarse_bins)
                        for reader in pending[tree_id][node_id]
                    ]
                    continue
                trees[tree_id][node_id] = Node(
                    node_id,
                    n,
                    positives,
                    *((best.input, best.threshold) if best else ()),
                )
                if best:
                    left, right = 2 * node_id, 2 * node_id + 1
                    trees[tree_id][left] = Node(left, best.left_n, best.left_positives)
                    trees[tree_id][right] = Node(
                        right, n - best.left_n, positives - best.left_positives
                    )
            pending, refined = to_refine, True
    return [
        TreeModel(fit.encoding, sorted(nodes.values()))
        for fit, nodes in zip(fits, trees)
    ]


def held_out_tree_scores(rows: DataFrame, fits: Sequence[FitSpec]) -> DataFrame:
    """Train the trees and score each one's held-out fold, returning ``(fit, declined, score)`` rows."""
    points_df, readers = _build_shared_points(rows, fits)
    serialized = [
        _serialize_tree(tree_id, fit, tree.by_number(), tree_readers, {})
        for tree_id, (fit, tree, tree_readers) in enumerate(
            zip(fits, grow_trees(rows, fits), readers)
        )
    ]
    routed_df = _route_to_leaves(
        points_df,
        serialized,
        "fold = held_out",
        max(fit.candidate.max_depth for fit in fits),
    )
    return routed_df.selectExpr("tree AS fit", LABEL, "nodes[at].risk AS score")


def _build_shared_points(
    rows: DataFrame, fits: Sequence[FitSpec]
) -> tuple[DataFrame, list[list[dict]]]:
    """Return raw rows as arrays of category codes and numeric values, with each fit's feature readers."""
    first_encoding = fits[0].encoding
    levels = {
        name: {value for fit in fits for value in fit.encoding.levels[name].kept}
        for name in first_encoding.levels
    }
    union_encoding = Encoding(
        {name: CategoryLevels(None, sorted(values)) for name, values in levels.items()},
        {},
    )
    codes = {source: code for code, source in enumerate(union_encoding.inputs)}
    error_message = "Training rows need finite numeric inputs."
    point = array(
        *(
            expr(f"IF({quote_identifier(name)} IS NULL, NULL, _codes[{position}])")
            for position, name in enumerate(levels)
        ),
        *(
            expr(f"coalesce({finite_or_null(name)}, raise_error('{error_message}'))")
            for name in first_encoding.scalings
        ),
    )

    def build_reader(fit: FitSpec, index: int, name: str, value: str | None) -> dict:
        location = {"input": index, "position": first_encoding.columns.index(name)}
        if value is None:
            return location | fit.encoding.scalings[name]._asdict()
        return location | {
            "code": codes[name, value],
            "is_fill": value == fit.encoding.levels[name].fill,
        }

    readers = [
        [
            build_reader(fit, index, *source)
            for index, source in enumerate(fit.encoding.inputs)
        ]
        for fit in fits
    ]
    return (
        union_encoding.with_codes(select_training_columns(rows, fits)).select(
            point.alias("point"), LABEL, "fold"
        ),
        readers,
    )


def _refine_bins(reader: dict, coarse_bins: list[Row]) -> dict:
    """Return a copy of a sampled feature's reader with its coarse bins marked for subdivision."""
    ranges = [
        {"lo": coarse_bin.lo, "hi": coarse_bin.hi}
        for coarse_bin in coarse_bins
        if coarse_bin.input == reader["input"]
    ]
    return reader | {"zooms": ranges + reader.get("zooms", [])}


def _sample_features(
    fit: FitSpec, nodes: dict[int, Node], depth: int, seed: int
) -> dict[int, list[int]]:
    """Sample candidate features for each impure node at this depth."""
    feature_indices = range(len(fit.encoding.inputs))
    sample_size = min(
        fit.candidate.max_features or len(feature_indices), len(feature_indices)
    )
    return {
        node_id: random.Random(f"{seed}:{node_id}").sample(feature_indices, sample_size)
        for node_id, node in nodes.items()
        if depth == 0 or (node_id >= 2**depth and 0 < node.positives < node.rows)
    }


def _serialize_tree(
    tree_id: int,
    fit: FitSpec,
    nodes: dict[int, Node],
    readers: list[dict],
    sampled: dict[int, list[dict]],
) -> dict:
    """Serialise a tree for use as a lookup literal, so that generated code size is independent of the trees."""
    node_ids = sorted(nodes)
    entries = []
    for node in map(nodes.get, node_ids):
        entry = {
            "node": node.number,
            "risk": node.risk,
            "drawn": sampled.get(node.number, []),
        }
        if node.input is not None:
            entry |= {
                "test": readers[node.input],
                "threshold": node.threshold,
                "left": node_ids.index(2 * node.number),
            }
        entries.append(entry)
    return {"tree": tree_id, "held_out": fit.held_out, "nodes": entries}


def _feature_value_expr(reader: str) -> str:
    raw = f"point[{reader}.position]"
    indicator = f"DOUBLE(coalesce({raw} = {reader}.code, {reader}.is_fill))"
    return f"IF({reader}.code IS NULL, ({raw} - {reader}.center) / {reader}.spread, {indicator})"


def _route_to_leaves(
    points_df: DataFrame, trees: list[dict], row_filter: str, depth: int
) -> DataFrame:
    """Return one row per (point, tree) pair matching ``row_filter``, where ``nodes[at]`` is the leaf reached."""
    routed_df = points_df.select(
        "*", inline(nested_literal(trees, _TREES_SCHEMA)), lit(0).alias("at")
    ).filter(row_filter)
    next_node = expr(
        f"coalesce(nodes[at].left + INT({_feature_value_expr('nodes[at].test')} > nodes[at].threshold), at)"
    )
    for _ in range(depth):
        routed_df = routed_df.withColumn("at", next_node)
    return routed_df


def _best_splits(
    points_df: DataFrame, trees: list[dict], depth: int, refined: bool
) -> list[Row]:
    """Return a ``(tree, node, n, positives, best, crowded)`` row for each node awaiting a split.

    ``best`` is the best split between bins, or null, and ``crowded`` lists the bins that could contain a better
    one. Impurity is concave, so perfectly separating a bin's classes gives a lower bound for any split within it.
    """
    bin_expr = magnitude_bucket(
        "coalesce(value * drawn.spread + drawn.center, value)", RESOLUTION
    )
    if refined:
        sub_bin_expr = f"array(zoom.lo, zoom.hi, floor({RESOLUTION} * ((value - zoom.lo) / (zoom.hi - zoom.lo))))"
        matching_ranges = (
            "filter(drawn.zooms, zoom -> value >= zoom.lo AND value <= zoom.hi)"
        )
        bin_expr = f"coalesce(get(transform({matching_ranges}, zoom -> {sub_bin_expr}), 0), array(DOUBLE({bin_expr})))"
    histogram_df = (
        _route_to_leaves(points_df, trees, "NOT fold <=> held_out", depth)
        .selectExpr(
            "tree",
            "point",
            LABEL,
            "nodes[at].node AS node",
            "explode(nodes[at].drawn) AS drawn",
        )
        .selectExpr(
            "tree",
            "node",
            "drawn",
            "drawn.input",
            LABEL,
            f"{_feature_value_expr('drawn')} AS value",
        )
        .groupBy("tree", "node", "input", expr(f"{bin_expr} AS cell"))
        .agg(
            *map(
                expr,
                (
                    "count(*) AS size",
                    f"count_if({LABEL}) AS hits",
                    "min(value) AS lo",
                    "max(value) AS hi",
                ),
            )
        )
        .repartition("tree", "node")
    )
    feature_window = Window.partitionBy("tree", "node", "input")
    cumulative_window = feature_window.orderBy("lo")
    splits_df = histogram_df.withColumns(
        {
            "n": F.sum("size").over(feature_window),
            "positives": F.sum("hits").over(feature_window),
            "left_n": F.sum("size").over(cumulative_window),
            "left_positives": F.sum("hits").over(cumulative_window),
            "next_lo": lead("lo").over(cumulative_window),
        }
    ).withColumn("impurity", _impurity("left_n", "left_positives"))
    lower_bound = least(
        _impurity("left_n - size + hits", "left_positives"),
        _impurity("left_n - hits", "left_positives - hits"),
    )
    refine_cutoff = (
        F.min("impurity").over(Window.partitionBy("tree", "node")) - TOLERANCE
    )
    threshold = "IF((hi + next_lo) / 2 < next_lo, (hi + next_lo) / 2, hi)"
    split = f"struct(impurity, input, {threshold} AS threshold, left_n, left_positives)"
    return (
        splits_df.withColumn(
            "crowded",
            when(
                expr("lo < hi") & (lower_bound < refine_cutoff),
                struct("input", "lo", "hi"),
            ),
        )
        .groupBy("tree", "node", "n", "positives")
        .agg(expr(f"min(IF(left_n < n, {split}, NULL))"), collect_list("crowded"))
        .collect()
    )


def _impurity(left_n: str, left_positives: str) -> Column:
    """Return the weighted Gini impurity of a split, given its left child's row and positive counts."""
    children = (
        (f"({left_positives})", f"({left_n})"),
        (f"(positives - ({left_positives}))", f"(n - ({left_n}))"),
    )
    return (
        sum(
            expr(f"{positives} * (1 - {positives} / greatest({size}, 1))")
            for positives, size in children
        )
        * 2
        / col("n")
    )
