"""Memory-efficient exact quantiles, linearly interpolated at position ``p * (n - 1)``.

Spark's ``percentile`` buffers all distinct values of a group in one task, and ``summary`` does not
interpolate. Null, NaN and infinite values are ignored throughout.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lapsewatch.functions.sql import (
    double_literal,
    finite_or_null,
    is_finite,
    magnitude_bucket,
    quote_identifier,
)
from lapsewatch.operators.ordering import exclusive_prefix_sum, assign_range_buckets
from lapsewatch.operators.reshape import join_group_stats
from lapsewatch.operators.subsets import subset_counts, with_subset_bitmask
from lapsewatch.sources.storage import materialize

# Initial histogram cells have relative width 1 / FIRST_RESOLUTION; later scans split a cell into CELLS_PER_SPLIT.
FIRST_RESOLUTION = 64
CELLS_PER_SPLIT = 8192

type Quantiles = dict[str, list[float | None]]


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> Quantiles:
    """Return exact quantiles keyed by column name. Quantiles are ``None`` for a column with no finite values.

    The first scan builds a histogram whose cells group values by magnitude. Each later scan splits only
    the cells containing a target rank, until those hold a single distinct value. All columns share the
    scans: usually two, and about four for a trillion rows. Only cell counts are shuffled, and
    their number does not grow with the data.
    """
    return subset_quantiles(df, columns, probs, ["true"])[0]


def subset_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    subsets: Sequence[str],
) -> list[Quantiles]:
    """Compute :func:`exact_quantiles` for each subset of rows, given as a SQL predicate."""
    results = [{name: [None] * len(probs) for name in columns} for _ in subsets]
    if not columns:
        return results
    cast_exprs = (
        f"DOUBLE({quote_identifier(name)}) AS c{index}"
        for index, name in enumerate(columns)
    )
    numeric_df = with_subset_bitmask(df, subsets).selectExpr("_in", *cast_exprs)
    finite_filters = {index: is_finite(f"c{index}") for index in range(len(columns))}
    cells = _count_cells(
        numeric_df, subsets, finite_filters, magnitude_bucket("value", FIRST_RESOLUTION)
    )
    while True:
        quantile_locations = {
            (subset, index): _locate_quantiles(column_cells[f"n{subset}"], probs)
            for index, column_cells in cells.sort_values("lo").groupby("column")
            for subset in range(len(subsets))
            if column_cells[f"n{subset}"].any()
        }
        target_cells = cells.loc[
            sorted(
                {
                    cell
                    for locations in quantile_locations.values()
                    for *pair, _ in locations
                    for cell in pair
                }
            )
        ]
        unresolved_cells = target_cells[target_cells.lo < target_cells.hi]
        if unresolved_cells.empty:
            break
        cells = pd.concat(
            [
                cells.drop(unresolved_cells.index),
                _split_cells(numeric_df, subsets, unresolved_cells),
            ],
            ignore_index=True,
        )

    for (subset, index), locations in quantile_locations.items():
        intervals = [
            (float(cells.lo[lower]), float(cells.lo[upper]), weight)
            for lower, upper, weight in locations
        ]
        results[subset][columns[index]] = [
            min(hi, lo + (hi - lo) * weight) for lo, hi, weight in intervals
        ]
    return results


def _count_cells(
    numeric_df: DataFrame,
    subsets: Sequence[str],
    filters: dict[int, str],
    cell_expr: str,
) -> pd.DataFrame:
    """Return each cell's min, max and counts. ``filters`` maps column indices to predicates for the values to count."""
    stack_args = ", ".join(
        f"{index}, IF({condition}, c{index}, NULL)"
        for index, condition in filters.items()
    )
    agg_exprs = (
        "min(value) AS lo",
        "max(value) AS hi",
        "count(*) AS n",
        f"{subset_counts(subsets)} AS counts",
    )
    return (
        numeric_df.where(" OR ".join(filters.values()))
        .selectExpr("_in", f"stack({len(filters)}, {stack_args}) AS (column, value)")
        .where("value IS NOT NULL")
        .groupBy("column", expr(cell_expr))
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "column",
            "lo",
            "hi",
            "n",
            *(f"counts[{subset}] AS n{subset}" for subset in range(len(subsets))),
        )
        .toArrow()
        .to_pandas()
    )


def _locate_quantiles(
    cell_counts: pd.Series, probs: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Return the cells of the two values bracketing each quantile, and the interpolation weight."""
    cumulative_counts = cell_counts.to_numpy().cumsum()
    locations = []
    for prob in probs:
        position = Fraction(str(prob)) * (int(cumulative_counts[-1]) - 1)
        lower, upper = cell_counts.index[
            np.searchsorted(
                cumulative_counts, [math.floor(position), math.ceil(position)], "right"
            )
        ]
        locations.append((lower, upper, float(position % 1)))
    return locations


def _split_cells(
    numeric_df: DataFrame, subsets: Sequence[str], cells: pd.DataFrame
) -> pd.DataFrame:
    """Split large cells into equal-width ranges and small cells into their distinct values."""
    range_filters = {
        index: " OR ".join(
            f"c{index} >= {double_literal(lo)} AND c{index} <= {double_literal(hi)}"
            for lo, hi in zip(column_cells.lo, column_cells.hi)
        )
        for index, column_cells in cells.groupby("column")
    }
    branches = []
    for cell in cells[cells.n > CELLS_PER_SPLIT].itertuples():
        lo, hi, span = (
            double_literal(cell.lo),
            double_literal(cell.hi),
            double_literal(cell.hi - cell.lo),
        )
        edge = f"least({hi}, {lo} + floor((value - {lo}) / {span} * {CELLS_PER_SPLIT}) / {CELLS_PER_SPLIT} * {span})"
        branches.append(
            f"IF(column = {cell.column} AND value >= {lo} AND value <= {hi}, {edge}, NULL)"
        )
    refined_cells = _count_cells(
        numeric_df,
        subsets,
        range_filters,
        f"coalesce({', '.join([*branches, 'value'])})",
    )
    if refined_cells.n.sum() != cells.n.sum():
        raise RuntimeError(
            "The values changed between scans; store the frame before taking its quantiles."
        )
    return refined_cells


def group_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float]
) -> DataFrame:
    """Compute ``n``, ``mean`` and a ``quantiles`` array in ``probs`` order for each group with finite values.

    ``df`` is read once and may have any number of groups. Rows are first counted by distinct value. The
    counts are then split into range buckets, and only buckets containing a target rank are sorted.
    """
    group_cols = [quote_identifier(name) for name in by]
    values = df.selectExpr(*group_cols, f"{finite_or_null(value)} AS _value").where(
        "_value IS NOT NULL"
    )
    bucketed = materialize(
        assign_range_buckets(
            values.groupBy(*group_cols, "_value").agg(expr("count(*) _count")),
            by,
            ["_value"],
        )
    )

    positions = [f"({double_literal(prob)} * (n - 1))" for prob in probs]
    ranks = [
        f"{round_fn}{position}"
        for position in positions
        for round_fn in ("floor", "ceil")
    ]
    group_window = Window.partitionBy(*group_cols)
    target_buckets = (
        bucketed.groupBy(*group_cols, "_slice")
        .agg(expr("sum(_count) AS _rows"), expr("sum(_count * _value) AS _sum"))
        .select(
            "*",
            exclusive_prefix_sum("_rows", by, ["_slice"]).alias("_offset"),
            F.sum("_rows").over(group_window).alias("n"),
            F.sum("_sum").over(group_window).alias("_total"),
        )
        .where(
            " OR ".join(
                f"{rank} BETWEEN _offset AND _offset + _rows - 1" for rank in ranks
            )
        )
    )
    first_rank = col("_offset") + exclusive_prefix_sum(
        "_count", ["_slice", *by], ["_value"]
    )
    ranked = join_group_stats(bucketed, target_buckets, ["_slice", *by]).withColumn(
        "_first", first_rank
    )

    def value_at_rank(rank: str) -> str:
        return f"max(IF({rank} BETWEEN _first AND _first + _count - 1, _value, NULL))"

    quantile_exprs = (
        f"{value_at_rank(f'floor{position}')} + ({value_at_rank(f'ceil{position}')} - {value_at_rank(f'floor{position}')}) * ({position} % 1)"
        for position in positions
    )
    return ranked.groupBy(*group_cols, "n").agg(
        expr("max(_total) / n AS mean"),
        expr(f"array({', '.join(quantile_exprs)}) AS quantiles"),
    )
