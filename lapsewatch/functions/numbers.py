"""Strict parsing of numbers from text: malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, substring_index, translate, when

# Eighteen digits always fit a 64-bit integer. Only U+0020 counts as padding.
INTEGER_PATTERN = r"\A *-?[0-9]{1,18} *\z"
DECIMAL_PATTERN = r"\A *-?[0-9]{1,18}(?:\.[0-9]+)? *\z"
DECIMAL_COMMA_PATTERN = r"\A *-?[0-9]+(?:[.,][0-9]+)? *\z"


def parse_double(text: Column) -> Column:
    """Parse a number with an optional decimal point; exponents, NaN and units yield null."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse like :func:`parse_double`, but truncate toward zero without an intermediate float."""
    return when(
        text.rlike(DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number with a comma or a point as the decimal separator, such as ``4,16``."""
    return when(
        text.rlike(DECIMAL_COMMA_PATTERN), translate(text, ",", ".").try_cast("double")
    )


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))
