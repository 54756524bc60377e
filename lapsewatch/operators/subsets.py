"""Aggregate overlapping row subsets, such as each fold's training rows, in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

MAX_SUBSETS = 63


def with_subset_bitmask(df: DataFrame, subsets: Sequence[str]) -> DataFrame:
    """Add an ``_in`` bitmask column whose bit ``i`` is set if the row meets the ``i``-th SQL condition."""
    if len(subsets) > MAX_SUBSETS:
        raise ValueError(f"At most {MAX_SUBSETS} subsets fit in one scan.")
    bits = (
        f"IF({condition}, {1 << index}L, 0L)" for index, condition in enumerate(subsets)
    )
    return df.selectExpr("*", f"{' + '.join(bits)} AS _in")


def subset_counts(subsets: Sequence[str]) -> str:
    """Build a SQL aggregate expression that returns an array of a group's row counts per subset."""
    return f"array({', '.join(f'sum(getbit(_in, {index}))' for index in range(len(subsets)))})"
