"""Exact ROC curve and AUC metrics."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx

from lapsewatch.functions.sql import (
    column,
    double_literal,
    finite_or_null,
    quote_identifier,
)
from lapsewatch.operators.batches import rebatch
from lapsewatch.operators.ordering import (
    exclusive_prefix_sum,
    assign_range_buckets,
    with_exclusive_prefix_sums,
)
from lapsewatch.schema import SEED
from lapsewatch.sources.storage import materialize

# Rows counted per batch, target rows per score bucket of a group, and rows sampled per bucket to estimate its bounds.
BLOCK_ROWS = 1 << 19
SLICE_ROWS = 1 << 19
SAMPLE_PER_SLICE = 1000

_CLASS_SUFFIXES = ("_negative", "_positive")
_TIED_WINS_EXPR = "n_positive * (n_negative / 2)"

# Score bucket boundaries, either shared by all groups or keyed by a tuple of group keys.
type Bounds = Sequence[float] | Mapping[tuple, Sequence[float]]


class BatchScorer(NamedTuple):
    """A lazy scoring step: ``compute`` maps a task's Arrow batches of ``rows`` to batches with ``schema``."""

    rows: DataFrame
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: str

    def frame(self) -> DataFrame:
        return self.rows.mapInArrow(self.compute, self.schema)


def roc_auc(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    tie_break: str | None = None,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auc`` per group for a score and a boolean label.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher (a "win"),
    with ties counting as half. It is null unless both classes are present. Rows with a null label or
    without a finite score are ignored. The ``tie_break`` column orders scores that are equal as doubles.

    Pairs are never enumerated. Class counts are aggregated by distinct score, then by score bucket,
    then by group, and each merge adds the wins between the ranges it combines.
    """
    order = ["_score", *([tie_break] if tie_break else [])]
    score_counts = _class_counts_by_score(
        _with_score_and_label(df, score, label), [*by, *order]
    )
    return _auc_from_slices(
        _merge(assign_range_buckets(score_counts, by, order), ["_slice", *by], order),
        by,
    )


def sliced_roc_auc(
    df: DataFrame, score: str, label: str, by: Sequence[str], bounds: Bounds
) -> DataFrame:
    """Compute :func:`roc_auc` for a few large groups, using approximate score quantiles as ``bounds``.

    Each task pre-aggregates a batch at a time and emits its distinct scores and counts as arrays, one row
    per group and bucket. Scores are therefore shuffled once, without per-row overhead, and a repeated
    score is sent only once per batch.
    """
    scored = _with_score_and_label(df, score, label).select(
        *map(quote_identifier, by), "_score", "_label"
    )
    identity_scorer = BatchScorer(
        scored, lambda batches: batches, scored.schema.toDDL()
    )
    return batch_roc_auc(identity_scorer, "_score", "_label", by, bounds)


def batch_roc_auc(
    scorer: BatchScorer, score: str, label: str, by: Sequence[str], bounds: Bounds
) -> DataFrame:
    """Compute :func:`sliced_roc_auc`, scoring and counting in the same Python worker.

    Two Python steps in one task would start two workers per core. Executors keep both and reuse them in turn,
    so each would eventually retain as much memory as the largest later task needs.
    """
    compute, by, dtypes = scorer.compute, list(by), dict(scorer.frame().dtypes)

    def score_and_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scored = (batch.select([*by, score, label]) for batch in compute(batches))
        return _count_scores(
            by,
            bounds,
            (batch.rename_columns([*by, "_score", "_label"]) for batch in scored),
        )

    key_schema = (
        "".join(f"{quote_identifier(name)} {dtypes[name]}, " for name in by)
        + "_slice bigint"
    )
    array_schema = ", ".join(
        f"{class_name}_scores array<double>, {class_name}_counts array<int>"
        for class_name in _CLASS_SUFFIXES
    )
    partial_counts = scorer.rows.mapInArrow(
        score_and_count, f"{key_schema}, {array_schema}"
    )
    bucket_stats = partial_counts.groupBy(
        *map(quote_identifier, by), "_slice"
    ).applyInArrow(
        lambda table: _count_wins(table),
        f"{key_schema}, _wins double, n_positive bigint, n_negative bigint",
    )
    return _auc_from_slices(bucket_stats, by)


def score_bounds(
    df: DataFrame, score: str, by: Sequence[str], rows: int
) -> dict[tuple, list[float]]:
    """Estimate score quantiles ``SLICE_ROWS`` rows apart for each group, given the approximate group size ``rows``.

    The bounds only affect partitioning. If a group fits in one bucket, none are needed and ``df`` is not read.
    """
    num_buckets = math.ceil(rows / SLICE_ROWS)
    if num_buckets < 2:
        return {}
    sample = df.sample(min(1.0, SAMPLE_PER_SLICE / SLICE_ROWS), SEED)
    quantiles = percentile_approx(
        expr(finite_or_null(score)),
        [i / num_buckets for i in range(1, num_buckets)],
        20 * num_buckets,
    )
    return {
        tuple(group_keys): bounds or []
        for *group_keys, bounds in sample.groupBy(*map(quote_identifier, by))
        .agg(quantiles)
        .collect()
    }


def _count_scores(
    by: list[str], bounds: Bounds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each class's sorted distinct scores and their counts per batch, group and bucket."""
    for batch in rebatch(batches, BLOCK_ROWS):
        scores = batch["_score"].to_numpy(zero_copy_only=False)
        labels = batch["_label"].cast(pa.int8())
        labels = np.where(np.isfinite(scores), labels.fill_null(-1).to_numpy(), -1)
        for group_keys, row_indices in _iter_groups(batch, by):
            group_bounds = (
                bounds.get(tuple(key.as_py() for key in group_keys), [])
                if isinstance(bounds, Mapping)
                else bounds
            )
            edges = np.unique([-np.inf, *group_bounds, np.inf])
            columns = {
                name: pa.repeat(key, len(edges) - 1)
                for name, key in zip(by, group_keys)
            }
            columns["_slice"] = np.arange(len(edges) - 1)
            for label, class_name in enumerate(_CLASS_SUFFIXES):
                distinct_scores, counts = np.unique(
                    scores[row_indices][labels[row_indices] == label],
                    return_counts=True,
                )
                offsets = np.searchsorted(distinct_scores, edges)
                columns[f"{class_name}_scores"] = pa.ListArray.from_arrays(
                    offsets, distinct_scores
                )
                columns[f"{class_name}_counts"] = pa.ListArray.from_arrays(
                    offsets, counts.astype(np.int32)
                )
            yield pa.record_batch(columns)


def _iter_groups(
    batch: pa.RecordBatch, by: list[str]
) -> Iterator[tuple[list[pa.Scalar], np.ndarray]]:
    """Yield each group's keys and row indices."""
    if not by:
        yield [], np.arange(len(batch))
        return
    indexed = pa.table(
        {name: batch[name] for name in by}
        | {"_row": np.arange(len(batch), dtype=np.int32)}
    )
    grouped = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
    for *group_keys, row_indices in zip(*grouped.select([*by, "_row_list"]).columns):
        yield group_keys, row_indices.values.to_numpy()


def _count_wins(partial_counts: pa.Table) -> pa.Table:
    """Count a bucket's rows per class and the pairs where the positive scores higher, with ties counting as half."""
    array_cols = [
        f"{class_name}_{field}"
        for class_name in _CLASS_SUFFIXES
        for field in ("scores", "counts")
    ]
    neg_scores, neg_counts, pos_scores, pos_counts = (
        pc.list_flatten(partial_counts[name]).to_numpy() for name in array_cols
    )
    neg_order = np.argsort(neg_scores)
    pos_order = np.argsort(pos_scores)
    neg_scores, neg_cumulative = neg_scores[neg_order], np.append(
        0, neg_counts[neg_order].cumsum()
    )
    wins_per_score = (
        sum(
            neg_cumulative[np.searchsorted(neg_scores, pos_scores[pos_order], side)]
            for side in ("left", "right")
        )
        / 2
    )
    totals = {
        "_wins": wins_per_score @ pos_counts[pos_order],
        "n_positive": pos_counts.sum(),
        "n_negative": neg_counts.sum(),
    }
    keys = partial_counts.drop_columns(array_cols).slice(0, 1)
    return pa.table(
        dict(zip(keys.column_names, keys.columns))
        | {name: [total] for name, total in totals.items()}
    )


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Return metrics for the prediction ``score >= cutoff``, one row per distinct score, ranked highest first.

    ``tp`` and ``fp`` count true and false positives, and ``auc`` is the area under the whole curve.
    The result is empty unless both classes are present.
    """
    score_counts = _class_counts_by_score(
        _with_score_and_label(df, score, label), ["_score"]
    ).filter("n_positive + n_negative > 0")
    score_counts = materialize(
        score_counts.selectExpr(
            "-_score AS _order", "n_positive", "n_negative", "1L AS _one"
        )
    )
    sum_cols = {
        "_places": "_one",
        "_positives": "n_positive",
        "_negatives": "n_negative",
    }
    curve = materialize(
        with_exclusive_prefix_sums(score_counts, sum_cols, [], ["_order"])
    )
    total_exprs = (
        "sum(n_positive)",
        "sum(n_negative)",
        "sum(n_negative * (_positives + n_positive / 2))",
    )
    positives, negatives, wins = (
        total or 0 for total in curve.selectExpr(*total_exprs).first()
    )
    counts = {
        "tp": expr("_positives + n_positive"),
        "fp": expr("_negatives + n_negative"),
    }
    return (
        curve.filter(lit(positives * negatives > 0))
        .withColumns(counts)
        .selectExpr(
            "_places + 1 AS place",
            "-_order AS cutoff",
            "tp",
            "fp",
            "tp / (tp + fp) AS precision",
            f"tp / {positives} AS recall",
            f"fp / {negatives} AS false_positive_rate",
            f"2 * tp / (tp + fp + {positives}) AS f1",
            f"{double_literal(wins / max(positives * negatives, 1))} AS auc",
        )
    )


def _class_counts_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = scored.groupBy(*map(quote_identifier, keys)).agg(
        expr("count_if(_score IS NOT NULL AND _label) AS n_positive"),
        expr("count_if(_score IS NOT NULL AND NOT _label) AS n_negative"),
    )
    return counts.withColumn("_wins", expr(_TIED_WINS_EXPR))


def _with_score_and_label(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.withColumns(
        {"_score": expr(finite_or_null(score)), "_label": column(label)}
    )


def _auc_from_slices(bucket_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    auc_expr = "try_divide(_wins, DOUBLE(n_positive) * n_negative) AS auc"
    return _merge(bucket_stats, by, ["_slice"]).selectExpr(
        *map(quote_identifier, by), "n_positive", "n_negative", auc_expr
    )


def _merge(
    partial_stats: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge consecutive score ranges, adding the wins of each range's positives over all lower ranges' negatives."""
    return (
        partial_stats.withColumn(
            "_below", exclusive_prefix_sum("n_negative", group_cols, order)
        )
        .groupBy(*map(quote_identifier, group_cols))
        .agg(
            expr("sum(_wins + DOUBLE(n_positive) * _below) AS _wins"),
            expr("coalesce(sum(n_positive), 0) AS n_positive"),
            expr("coalesce(sum(n_negative), 0) AS n_negative"),
        )
    )
