"""SQL fragments for expressions that are generated once per column or weight.

Only column names and numbers are ever interpolated into SQL. Values that come from the data
enter a plan through ``F.lit`` or :func:`nested_literal`.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit


def quote_identifier(name: str) -> str:
    """Quote a column name so that it can safely contain dots, hyphens and spaces."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.expr(quote_identifier(name))


def double_literal(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"DOUBLE('{float(value)!r}')"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of any size, passed to Spark as a single JSON string."""
    return from_json(lit(json.dumps(value)), lit(data_type))


def is_finite(expr: str) -> str:
    """Return a SQL predicate for finite values; Spark orders NaN above infinity, so NaN is rejected too."""
    return f"({expr} > DOUBLE('-inf') AND {expr} < DOUBLE('inf'))"


def finite_or_null(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing NaN and infinities with null."""
    expr = f"DOUBLE({quote_identifier(name)})"
    return f"IF({is_finite(expr)}, {expr}, NULL)"


def missing_to_null(name: str, data_type: str) -> str:
    """Return SQL that normalizes all missing values to null in a column of any type."""
    return (
        finite_or_null(name)
        if data_type in ("float", "double")
        else quote_identifier(name)
    )


def equal_width_bin(expr: str, min_value: float, max_value: float, n_bins: int) -> str:
    """Return SQL for a value's zero-based equal-width bin index; the last bin includes ``max_value``.

    The epsilon puts a value on a bin edge into the upper bin despite floating-point error.
    """
    span = double_literal((max_value - min_value) or 1.0)
    bin_index = (
        f"floor({n_bins} * ({expr} - {double_literal(min_value)}) / {span} + 1e-9)"
    )
    return f"IF({expr} IS NULL, NULL, INT(least({n_bins - 1}, {bin_index})))"


def magnitude_bucket(expr: str, resolution: int) -> str:
    """Return SQL for an order-preserving bucket whose values differ by at most one part in ``resolution``.

    No statistics about the data are needed. The natural logarithm of a double lies within 750 of zero,
    so there are fewer than ``3000 * resolution`` buckets in total.
    """
    log_bucket = f"floor((ln(abs({expr})) + 750) * {resolution})"
    return f"IF({expr} = 0, 0L, BIGINT(signum({expr})) * {log_bucket})"
