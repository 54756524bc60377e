"""Order-dependent operations on groups that are too large for one window partition.

A window over a whole class or category runs in a single task. These helpers split the sort order into
range buckets instead: windows run per bucket, and only the bucket totals are combined per group.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from lapsewatch.functions.sql import nested_literal, magnitude_bucket, quote_identifier
from lapsewatch.sources.storage import materialize

SLICE_RESOLUTION = 256


def assign_range_buckets(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a bucket id, ``_slice``, that increases with ``order`` within a group. The first sort column must be a double.

    Range partitioning bounds the bucket size for any distribution. Subdividing the ranges by magnitude
    gives many small windows, which sort faster and spread evenly across tasks. Range boundaries are
    resampled on each execution, so materialize the result before reading it twice.
    """
    sub_bucket = (
        f"coalesce({magnitude_bucket(quote_identifier(order[0]), SLICE_RESOLUTION)}, 0)"
    )
    partitioned = df.repartitionByRange(*map(quote_identifier, [*by, *order]))
    return partitioned.withColumn(
        "_slice", expr(f"shiftleft(BIGINT(spark_partition_id()), 32) + {sub_bucket}")
    )


def exclusive_prefix_sum(
    value_col: str, partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    """Return the running sum of a column within a window partition, excluding the current row."""
    window = Window.partitionBy(*map(quote_identifier, partition_cols)).orderBy(
        *map(quote_identifier, order)
    )
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(value_col)


def with_exclusive_prefix_sums(
    df: DataFrame, sum_cols: Mapping[str, str], by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add exclusive prefix sums per group. ``sum_cols`` maps each output name to the column to sum.

    Rows are range partitioned, so a window holds only one group's rows in one range, or its per-range totals.
    Null keys form a group too. Pass a materialized DataFrame, since sampling the ranges takes an extra scan.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    join_key = struct(*by, "_range").alias("_part")
    totals = partitioned.groupBy(*by, "_range").agg(
        *(F.sum(value_col).alias(name) for name, value_col in sum_cols.items())
    )
    offsets = struct(
        *(exclusive_prefix_sum(name, by, ["_range"]).alias(name) for name in sum_cols)
    )
    joined = partitioned.select("*", join_key).join(
        totals.select(join_key, offsets.alias("_offsets")), "_part"
    )
    prefix_sums = {
        name: col("_offsets")[name] + exclusive_prefix_sum(value_col, ["_part"], order)
        for name, value_col in sum_cols.items()
    }
    return joined.withColumns(prefix_sums).drop("_part", "_range", "_offsets")


def with_count_below(
    df: DataFrame, value_col: str, bounds: Sequence[float], data_type: str
) -> DataFrame:
    """Binary search sorted ``bounds``, adding ``_below`` (count of smaller bounds) and ``_on_bound`` (exact match)."""
    bounds_array = nested_literal(list(bounds), f"array<{data_type}>")
    result = df.withColumn("_below", lit(0))
    count_below = col("_below")
    for stride in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        exceeds_bound = get(bounds_array, count_below + stride - 1) < col(value_col)
        result = result.withColumn(
            "_below", when(exceeds_bound, count_below + stride).otherwise(count_below)
        )
    return result.withColumn(
        "_on_bound", get(bounds_array, count_below).eqNullSafe(col(value_col))
    )


class DigestOrder:
    """An ordering of each group's rows by hexadecimal digest, with ties broken by key.

    Digests are uniformly distributed, so their prefixes bucket a group evenly without sampling. The
    constructor collects the row count of each bucket, at most 65,536 counts per group. The instance can
    then number any DataFrame with the same rows, so the counts can come from a narrower, cheaper projection.
    """

    def __init__(
        self,
        df: DataFrame,
        digest: Column,
        key: str,
        group: Column | None = None,
        groups: int = 1,
    ):
        """``group`` is the row's group index, from 0 to ``groups - 1``. A null group gives a null position."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._digits = next(
            (digits for digits in (2, 3) if 16**digits >= 8 * num_partitions), 4
        )
        self._group = lit(0) if group is None else group
        self._digest, self._key = digest, key
        self._counts = np.zeros((groups, 16**self._digits), np.int64)
        bucket_counts = (
            self._sliced(df)
            .filter("_group IS NOT NULL")
            .groupBy("_group", "_slice")
            .count()
        )
        for group_id, bucket_id, count in bucket_counts.collect():
            self._counts[group_id, bucket_id] = count

    @property
    def sizes(self) -> list[int]:
        """The number of rows in each group."""
        return self._counts.sum(axis=1).tolist()

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``_position``, the zero-based row number within each group."""
        offsets = nested_literal(
            (self._counts.cumsum(axis=1) - self._counts).tolist(),
            "array<array<bigint>>",
        )
        rank_in_bucket = row_number().over(
            Window.partitionBy("_slice", "_group").orderBy(
                "_digest", quote_identifier(self._key)
            )
        )
        position = offsets[col("_group")][col("_slice")] + rank_in_bucket - 1
        return (
            self._sliced(df)
            .withColumn("_position", position)
            .drop("_digest", "_group", "_slice")
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        digest_prefix = expr(f"INT(conv(left(_digest, {self._digits}), 16, 10))")
        return df.withColumns(
            {"_digest": self._digest, "_group": self._group}
        ).withColumn("_slice", digest_prefix)
