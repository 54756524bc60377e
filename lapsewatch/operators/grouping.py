"""Aggregation over high-cardinality keys, in tasks of bounded size.

Spark sizes tasks by compressed bytes, but a hash table of narrow rows needs many times that memory.
These operators pre-aggregate each batch before the shuffle and size partitions by row count.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from lapsewatch.functions.sql import quote_identifier

TASK_ROWS = 500_000
BUCKETS_PER_TASK = 64


def spread(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Repartition a DataFrame of at most ``max_rows`` rows by a new hash bucket column, ``_lane``.

    Grouping by ``_lane`` and the keys then needs no further shuffle. Partitioning by the keys
    themselves would not achieve this, since Spark normalises doubles before grouping by them.
    """
    num_partitions = max(
        math.ceil(max_rows / TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism
    )
    bucket = pmod(
        xxhash64(*map(quote_identifier, keys)), lit(BUCKETS_PER_TASK * num_partitions)
    )
    return df.withColumn("_lane", bucket).repartition(num_partitions, "_lane")


def aggregate_partitioned(
    df: DataFrame, keys: Sequence[str], max_rows: int, *aggregates: Column
) -> DataFrame:
    """Aggregate a DataFrame of at most ``max_rows`` rows. Pre-aggregate hot keys, e.g. with :func:`sum_per_batch`."""
    return (
        spread(df, keys, max_rows)
        .groupBy("_lane", *map(quote_identifier, keys))
        .agg(*aggregates)
        .drop("_lane")
    )


def sum_per_batch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group each Arrow batch by ``keys`` and sum the other columns, which must be bigints."""
    keys, sum_cols = list(keys), [name for name in df.columns if name not in keys]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "sum") for name in sum_cols])
            )
            yield from sums.rename_columns(keys + sum_cols).to_batches()

    return df.mapInArrow(
        combine, df.select(*map(quote_identifier, keys + sum_cols)).schema.toNullable()
    )
