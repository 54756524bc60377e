"""Imputation, encoding and scaling: fit on one DataFrame and apply to any other.

Spark ML's built-in stages differ from what analysts expect here: its imputer rejects strings, and its
scalers use the sample standard deviation, approximate quartiles and 0.5 for a constant column.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from lapsewatch.functions.sql import (
    column,
    double_literal,
    finite_or_null,
    quote_identifier,
)
from lapsewatch.operators.quantiles import subset_quantiles
from lapsewatch.operators.reshape import join_group_stats
from lapsewatch.operators.subsets import subset_counts, with_subset_bitmask
from lapsewatch.session import run_concurrently

SCALERS = ("standard", "minmax", "robust", "none")

# (subset index, column name, center, spread)
type _Statistics = Iterator[tuple[int, str, float, float]]


class CategoryLevels(NamedTuple):
    """A categorical column's mode (``fill``) and its sorted levels with the first dropped (``kept``)."""

    fill: str | None
    kept: Sequence[str]


class Scaling(NamedTuple):
    """Parameters for scaling a column as ``(x - center) / spread``; the result is null if there was no data to fit."""

    center: float | None
    spread: float

    def sql(self, name: str) -> str:
        return f"(({finite_or_null(name)} - {double_literal(self.center)}) / {double_literal(self.spread)})"


UNSCALED = Scaling(0.0, 1.0)
_UNFITTED = Scaling(None, 1.0)


def category_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count each non-null value of the categorical columns, returning ``(feature, category_value, n)`` rows."""
    long_df = df.unpivot(
        [], [quote_identifier(name) for name in names], "feature", "category_value"
    ).dropna()
    return long_df.groupBy("feature", "category_value").agg(count("*").alias("n"))


def learn_modes(counts_df: DataFrame) -> dict[str, str]:
    """Return each column's mode from :func:`category_counts` output, breaking ties by the smallest value."""
    mode = expr("min(struct(-n, category_value)).category_value")
    return dict(counts_df.groupBy("feature").agg(mode).collect())


def impute(df: DataFrame, modes: Mapping[str, str]) -> DataFrame:
    """Fill nulls with the fitted modes and record the number of imputed values per row in ``n_filled``."""
    null_count_sql = " + ".join(
        ["0", *(f"INT({quote_identifier(name)} IS NULL)" for name in modes)]
    )
    imputed_cols = {
        name: coalesce(column(name), lit(mode)) for name, mode in modes.items()
    }
    return df.withColumn("n_filled", expr(null_count_sql)).withColumns(imputed_cols)


def one_hot_long(
    df: DataFrame, id_cols: Sequence[str], names: Sequence[str], counts_df: DataFrame
) -> DataFrame:
    """One-hot encode in long format as ``(*id_cols, feature, category_value, indicator)``.

    Levels come from :func:`category_counts`. Each column's smallest level is dropped, so it is encoded
    as all zeros, like unseen values. Levels stay in a DataFrame, so there is no limit on cardinality.
    """
    reference_levels_df = counts_df.groupBy("feature").agg(
        F.min("category_value").alias("category_value")
    )
    levels_df = counts_df.join(
        reference_levels_df, ["feature", "category_value"], "left_anti"
    ).drop("n")
    long_df = df.unpivot(
        [quote_identifier(name) for name in id_cols],
        [quote_identifier(name) for name in names],
        "feature",
        "own",
    )
    # There is only one join key value per column, so salt the join to spread each across all tasks.
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return join_group_stats(
        long_df, levels_df, ["feature"], salts=num_salts
    ).selectExpr(
        *map(quote_identifier, id_cols),
        "feature",
        "category_value",
        "INT(own <=> category_value) AS indicator",
    )


def learn_levels(
    df: DataFrame, names: Sequence[str], subsets: Sequence[str]
) -> list[dict[str, CategoryLevels]]:
    """Collect the levels of categorical columns for each row subset, given as a SQL predicate.

    Levels are collected to the driver because a model has a weight for each. To encode without a
    model, use :func:`one_hot_long`.
    """
    value_counts = {name: {} for name in names}
    if names:
        long_df = with_subset_bitmask(df, subsets).unpivot(
            "_in", [quote_identifier(name) for name in names], "feature", "value"
        )
        counts_df = (
            long_df.dropna()
            .groupBy("feature", "value")
            .agg(expr(subset_counts(subsets)))
        )
        for name, value, counts in counts_df.collect():
            value_counts[name][value] = counts

    def get_levels(name: str, subset: int) -> CategoryLevels:
        level_counts = {
            value: counts[subset]
            for value, counts in sorted(value_counts[name].items())
            if counts[subset]
        }
        return CategoryLevels(
            max(level_counts, key=level_counts.get, default=None),
            list(level_counts)[1:],
        )

    return [
        {name: get_levels(name, subset) for name in names}
        for subset in range(len(subsets))
    ]


def learn_scaling(
    df: DataFrame, names: Sequence[str], scaler: str
) -> dict[str, Scaling]:
    """Fit scaling parameters for numeric columns. A spread of zero is replaced with 1.

    ``minmax`` uses the range, ``standard`` the mean and population standard deviation, ``robust`` the
    exact median and interquartile range, and ``none`` leaves values unchanged.
    """
    return learn_scalings(df, names, [scaler], ["true"])[scaler][0]


def learn_scalings(
    df: DataFrame,
    names: Sequence[str],
    scalers: Collection[str],
    subsets: Sequence[str],
) -> dict[str, list[dict[str, Scaling]]]:
    """Fit scalings like :func:`learn_scaling` for multiple scalers and row subsets, sharing scans across subsets."""
    if unknown := set(scalers) - set(SCALERS):
        raise ValueError(f"Unknown scalers {sorted(unknown)}; choose from {SCALERS}")
    stats_fns = {"minmax": _ranges, "standard": _moments, "robust": _quartiles}
    scalers_to_fit = [scaler for scaler in scalers if scaler in stats_fns and names]
    scalings = {
        scaler: [
            dict.fromkeys(names, UNSCALED if scaler == "none" else _UNFITTED)
            for _ in subsets
        ]
        for scaler in scalers
    }
    jobs = [
        partial(list, stats_fns[scaler](df, names, subsets))
        for scaler in scalers_to_fit
    ]
    for scaler, statistics in zip(
        scalers_to_fit, run_concurrently(df.sparkSession, jobs)
    ):
        for subset, name, center, spread in statistics:
            scalings[scaler][subset][name] = Scaling(center, spread or 1.0)
    return scalings


def _ranges(df: DataFrame, names: Sequence[str], subsets: Sequence[str]) -> _Statistics:
    for subset, name, (minima, maxima) in _aggregate_subsets(
        df, names, subsets, ("min", "max")
    ):
        yield subset, name, min(minima), max(maxima) - min(minima)


def _moments(
    df: DataFrame, names: Sequence[str], subsets: Sequence[str]
) -> _Statistics:
    for subset, name, (means, variances, counts) in _aggregate_subsets(
        df, names, subsets, ("avg", "var_pop", "count")
    ):
        mean = fmean(means, counts)
        variance = fmean(
            [
                group_var + (group_mean - mean) ** 2
                for group_var, group_mean in zip(variances, means)
            ],
            counts,
        )
        # A constant column has zero variance in every group, but group means may differ by floating-point error.
        is_constant = not any(variances) and math.isclose(min(means), max(means))
        yield subset, name, mean, 0.0 if is_constant else math.sqrt(variance)


def _quartiles(
    df: DataFrame, names: Sequence[str], subsets: Sequence[str]
) -> _Statistics:
    for subset, quartiles in enumerate(
        subset_quantiles(df, names, (0.25, 0.5, 0.75), subsets)
    ):
        for name, (lower, median, upper) in quartiles.items():
            if median is not None:
                yield subset, name, median, upper - lower


def _aggregate_subsets(
    df: DataFrame, names: Sequence[str], subsets: Sequence[str], agg_fns: Sequence[str]
) -> Iterator[tuple]:
    """Yield per-group partial aggregates for each subset and column that has values.

    Rows are grouped by subset membership bitmask, so each row is aggregated only once.
    """
    numeric_df = with_subset_bitmask(df, subsets).selectExpr(
        "_in",
        *(f"{finite_or_null(name)} AS {quote_identifier(name)}" for name in names),
    )
    struct_fields = (
        ", ".join(f"{agg_fn}({quote_identifier(name)})" for agg_fn in agg_fns)
        for name in names
    )
    groups = sorted(
        numeric_df.groupBy("_in")
        .agg(*(expr(f"struct({fields})") for fields in struct_fields))
        .collect()
    )
    for subset, (position, name) in product(range(len(subsets)), enumerate(names, 1)):
        if partial_aggs := [
            group[position]
            for group in groups
            if group[0] >> subset & 1 and group[position][0] is not None
        ]:
            yield subset, name, tuple(zip(*partial_aggs))


def scale(df: DataFrame, scalings: Mapping[str, Scaling]) -> DataFrame:
    """Replace columns with their scaled values. Values are not clipped, and missing values become null."""
    return df.withColumns(
        {name: expr(scaling.sql(name)) for name, scaling in scalings.items()}
    )
