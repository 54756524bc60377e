"""Operators for dropping incomplete rows, deduplicating and fixing known data quality issues."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lit, replace, row_number, when

from lapsewatch.functions.sql import (
    column,
    finite_or_null,
    is_finite,
    missing_to_null,
    quote_identifier,
)
from lapsewatch.operators.columns import normalize_names
from lapsewatch.operators.grouping import spread, sum_per_batch
from lapsewatch.operators.quantiles import exact_quantiles


def is_complete(df: DataFrame) -> Column:
    """Return a non-null predicate matching the rows of ``df`` with no null, NaN or infinite values."""
    conditions = [f"{quote_identifier(name)} IS NOT NULL" for name in df.columns]
    conditions += [
        is_finite(quote_identifier(name))
        for name, data_type in df.dtypes
        if data_type in ("float", "double")
    ]
    return expr(" AND ".join(conditions))


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows with null, NaN or infinite values. The filter is pushed down to the file scan."""
    return df.filter(is_complete(df))


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every column."""
    return df.selectExpr(
        *(
            f"{missing_to_null(name, data_type)} AS {quote_identifier(name)}"
            for name, data_type in df.dtypes
        )
    )


def drop_duplicates(
    df: DataFrame, copies_by: str | None = None, rows: int | None = None
) -> DataFrame:
    """Deduplicate rows, with a map-side pass before the shuffle.

    If a single column identifies duplicates, pass it as the deduplication key ``copies_by``. The
    result is then partitioned by that column, and a join on it needs no further shuffle.
    If ``rows`` gives an upper bound on the row count, a batch DataFrame is instead repartitioned
    into tasks of bounded size.
    """
    if rows is not None:
        keys = [copies_by] if copies_by else df.columns
        return (
            spread(sum_per_batch(df, df.columns), keys, rows)
            .dropDuplicates(["_lane", *keys])
            .drop("_lane")
        )
    if df.isStreaming:
        # Spark performs map-side deduplication only in batch jobs.
        df = df.mapInArrow(_distinct_per_batch, df.schema)
    return df.dropDuplicates([copies_by] if copies_by else None)


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def clean_table(
    df: DataFrame, copies_by: str | None = None, rows: int | None = None
) -> DataFrame:
    """Drop incomplete rows, deduplicate, and normalise the column names."""
    return normalize_names(drop_duplicates(drop_missing(df), copies_by, rows))


def corrected_spelling(col_name: str, replacements: Mapping[str, str]) -> Column:
    """Return a string column with each misspelt substring replaced in one left-to-right pass."""
    text = column(col_name)
    for misspelling, correction in replacements.items():
        text = replace(text, lit(misspelling), lit(correction))
    return text


def fix_spelling(
    df: DataFrame, col_name: str, replacements: Mapping[str, str]
) -> DataFrame:
    """Replace misspelt values in a column with their correct spellings."""
    return df.withColumn(col_name, corrected_spelling(col_name, replacements))


def is_above(col_name: str, threshold: float) -> Column:
    """Return a non-null predicate matching finite values strictly above ``threshold``."""
    return coalesce(expr(finite_or_null(col_name)) > threshold, lit(False))


def replace_outliers(
    df: DataFrame,
    col_name: str,
    threshold: float,
    action: Literal["median", "drop"] = "median",
) -> DataFrame:
    """Replace values above ``threshold`` with the column's exact median, or drop their rows.

    The median includes the outliers. Computing it scans ``df``, so pass a materialised table.
    """
    if action == "drop":
        return df.filter(~is_above(col_name, threshold))
    if action != "median":
        raise ValueError(f"Unknown action {action!r}")
    [median] = exact_quantiles(df, [col_name], [0.5])[col_name]
    return df.withColumn(
        col_name,
        when(is_above(col_name, threshold), median).otherwise(column(col_name)),
    )


def filter_active(df: DataFrame, col_name: str, threshold: float = 0) -> DataFrame:
    """Keep the rows whose activity metric is finite and strictly above ``threshold``."""
    return df.filter(
        expr(is_finite(quote_identifier(col_name))) & (column(col_name) > threshold)
    )


def filter_nonzero(
    df: DataFrame, col_names: Sequence[str], how: Literal["any", "all"] = "any"
) -> DataFrame:
    """Keep the rows in which any, or all, of the columns are nonzero."""
    return df.filter(
        {"any": " OR ", "all": " AND "}[how].join(
            f"{quote_identifier(name)} != 0" for name in col_names
        )
    )


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, treating nulls as oldest.

    Spark also applies the one-row limit before the shuffle, so hot keys shuffle little data.
    """
    newest_first = Window.partitionBy(column(key)).orderBy(
        *(column(name).desc() for name in order_by)
    )
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )
