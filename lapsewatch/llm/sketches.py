"""Mergeable quantile sketches of non-negative measures, stored as DataFrame rows.

Implements DDSketch (Masson, Rim and Lee, 2019): values are counted in buckets whose boundaries grow
geometrically. Merging sums the counts, so a sketch does not depend on how its input was partitioned,
and sketches of separate batches can be stored and merged later.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, log, when

RELATIVE_ERROR = 0.005
_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Return sketch rows ``(*group_cols, measure, bucket, n)``. Nulls are skipped, and zeros get a null bucket."""
    wide_df = df.select(
        *group_cols,
        *(value.cast("double").alias(name) for name, value in measures.items())
    )
    long_df = wide_df.unpivot(
        list(group_cols), list(measures), "measure", "value"
    ).filter("value IS NOT NULL")
    bucket = when(col("value") > 0, ceil(log("value") / math.log(_GROWTH)))
    return long_df.groupBy(*group_cols, "measure", bucket.alias("bucket")).agg(
        count("*").alias("n")
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one per measure and ``group_cols`` key."""
    return sketches.groupBy(*group_cols, "measure", "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return rows ``(*group_cols, measure, n, *probabilities)`` with quantiles accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*group_cols, "measure")
    cumulative_df = merge(sketches, group_cols).withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )
    bucket_value = coalesce(2 * F.pow(lit(_GROWTH), "bucket") / (_GROWTH + 1), lit(0.0))
    quantile_cols = [
        F.min(when(col("reached") >= p * col("total"), bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return cumulative_df.groupBy(*group_cols, "measure").agg(
        F.sum("n").alias("n"), *quantile_cols
    )
