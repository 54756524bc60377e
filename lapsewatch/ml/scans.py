"""Shared scans that aggregate array-valued training statistics for multiple fits at once."""

import math
from collections.abc import Callable, Generator, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from lapsewatch.ml.base import FitSpec, select_training_columns
from lapsewatch.ml.encoding import DesignMatrix
from lapsewatch.schema import LABEL

FAN_IN = 32

# Size limit for a task's partial sums and for the collected result, unless a single statistic is larger.
MAX_BYTES_PER_SCAN = 128 << 20

# A statistic maps encoded rows (sorted by level) and their labels to a flat array that is additive over rows.
type Statistic = Callable[[DesignMatrix, np.ndarray], np.ndarray]

# A solver is a generator that yields the next statistic it needs, receives its total, and returns its result.
type Solver[T] = Generator[Statistic, np.ndarray, T]


def solve_together[T](
    rows: DataFrame, fits: Sequence[FitSpec], solvers: Sequence[Solver[T]]
) -> list[T]:
    """Run iterative solvers in lockstep so that all unfinished solvers share each scan.

    ``rows`` should be materialised. Every scan re-reads it in small batches, so an executor holds
    one batch per task regardless of table or partition size.
    """
    results = {}
    pending = {index: next(solver) for index, solver in enumerate(solvers)}
    train_df = select_training_columns(rows, fits)
    num_partitions = train_df.rdd.getNumPartitions()
    while pending:
        totals = _sum_statistics(
            train_df,
            num_partitions,
            [(fits[index], statistic) for index, statistic in pending.items()],
        )
        for index, total in zip(list(pending), totals):
            try:
                pending[index] = solvers[index].send(total)
            except StopIteration as stop:
                results[index] = stop.value
                del pending[index]
    return [results[index] for index in range(len(solvers))]


def _sum_statistics(
    rows: DataFrame, num_partitions: int, requests: Sequence[tuple[FitSpec, Statistic]]
) -> list[np.ndarray]:
    """Sum each statistic over its fit's training rows, in a single scan if the size limit allows.

    Each scan transfers raw rows to Python once and encodes them there once per encoding and fold.
    """
    totals = [
        statistic(
            DesignMatrix(
                np.zeros(0, int), np.zeros((0, np.sum(~fit.encoding.in_widest)))
            ),
            np.zeros(0, bool),
        )
        for fit, statistic in requests
    ]
    total_bytes = sum(total.nbytes for total in totals)
    midpoint = len(requests) // 2
    if midpoint and total_bytes > MAX_BYTES_PER_SCAN:
        return _sum_statistics(
            rows, num_partitions, requests[:midpoint]
        ) + _sum_statistics(rows, num_partitions, requests[midpoint:])

    request_groups = {}
    for slot, ((_, encoding, held_out), statistic) in enumerate(requests):
        request_groups.setdefault((id(encoding), held_out), (encoding, held_out, []))[
            2
        ].append((slot, statistic))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            labels = batch[LABEL].to_numpy(zero_copy_only=False)
            folds = batch["fold"].to_numpy()
            for encoding, held_out, statistics in request_groups.values():
                train_indices = np.flatnonzero(folds != held_out)
                train_indices = train_indices[
                    np.argsort(
                        encoding.level_numbers(batch, encoding.widest)[train_indices]
                    )
                ]
                design = encoding.design(batch.take(train_indices))
                y = labels[train_indices]
                if y.dtype != bool or not np.isfinite(design.x).all():
                    raise ValueError(
                        "Training rows need a label and finite numeric inputs."
                    )
                for slot, statistic in statistics:
                    sums[slot] = sums.get(slot, 0) + statistic(design, y)
        if sums:
            yield pa.record_batch(
                {
                    "slot": list(sums),
                    "total": [total.tobytes() for total in sums.values()],
                }
            )

    max_partitions = np.clip(MAX_BYTES_PER_SCAN // total_bytes, 1, FAN_IN)
    sums_df = rows.mapInArrow(aggregate_partition, "slot bigint, total binary")
    for slot, total in _tree_aggregate(
        sums_df, num_partitions, max_partitions
    ).collect():
        totals[slot] += np.frombuffer(total)
    return totals


def _tree_aggregate(
    sums_df: DataFrame, num_partitions: int, max_partitions: int
) -> DataFrame:
    """Merge partial sums on the executors, ``FAN_IN`` at a time, until at most ``max_partitions`` remain per slot."""

    def merge_sums(group: pa.Table) -> pa.Table:
        total = sum(map(np.frombuffer, group["total"].to_pylist()))
        return (
            group.slice(0, 1)
            .drop_columns("total")
            .append_column("total", [[total.tobytes()]])
        )

    sums_df = sums_df.withColumn("part", spark_partition_id())
    while num_partitions > max_partitions:
        grouped = sums_df.withColumn("part", expr(f"part DIV {FAN_IN}")).groupBy(
            "slot", "part"
        )
        sums_df = grouped.applyInArrow(
            merge_sums, "slot bigint, part bigint, total binary"
        )
        num_partitions = math.ceil(num_partitions / FAN_IN)
    return sums_df.select("slot", "total")
