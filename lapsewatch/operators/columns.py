"""Operators for selecting, renaming and recoding columns."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, expr, lit, try_element_at
from pyspark.sql.types import NumericType

from lapsewatch.functions.sql import column, is_finite, quote_identifier


def columns_by_type(
    df: DataFrame, numeric: bool, exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of either the numeric or the non-numeric columns."""
    fields = [field for field in df.schema if field.name not in exclude]
    return [
        field.name
        for field in fields
        if isinstance(field.dataType, NumericType) == numeric
    ]


def normalize_names(df: DataFrame, separator: str = "-") -> DataFrame:
    """Lower-case the column names and replace their spaces, raising ``ValueError`` on name collisions."""
    col_names = [name.lower().replace(" ", separator) for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(col_names).items() if count > 1
    ):
        raise ValueError(f"Several columns would be called {duplicates}")
    return df.toDF(*col_names)


def drop_columns(df: DataFrame, col_names: Collection[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``ValueError`` if a column does not exist."""
    if unknown_cols := sorted(set(col_names) - set(df.columns)):
        raise ValueError(f"There are no columns called {unknown_cols}")
    return df.drop(*col_names)


def with_pushdown_barrier(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on these columns so that downstream filters do not recompute them.

    Catalyst pushes a filter down by inlining the column's expression at every reference, which
    multiplies the cost of parsing. It cannot push a filter through the generator added here.
    """
    other_cols = [
        quote_identifier(name) for name in df.columns if name not in col_names
    ]
    barrier_df = df.selectExpr(
        *other_cols,
        f"inline(array(struct({', '.join(map(quote_identifier, col_names))})))",
    )
    return barrier_df.selectExpr(*map(quote_identifier, df.columns))


def cast_integer(df: DataFrame, col_name: str) -> DataFrame:
    """Cast a numeric column to bigint, truncating toward zero; NaN and infinite values become null."""
    return df.withColumn(
        col_name,
        expr(
            f"BIGINT(IF({is_finite(quote_identifier(col_name))}, {quote_identifier(col_name)}, NULL))"
        ),
    )


def map_values(
    df: DataFrame, col_name: str, mapping: Mapping, output_col: str
) -> DataFrame:
    """Recode a column into ``output_col``; unmapped values become null."""
    lookup = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return df.withColumn(output_col, try_element_at(lookup, column(col_name)))


def row_total(
    df: DataFrame,
    col_names: Sequence[str],
    output_col: str,
    decimals: int | None = None,
) -> DataFrame:
    """Sum columns row-wise into ``output_col``; the total is null if any input is null."""
    total = expr(" + ".join(map(quote_identifier, col_names)))
    return df.withColumn(
        output_col, total if decimals is None else F.round(total, decimals)
    )
