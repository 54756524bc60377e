import math

import pytest
from pyspark.sql.functions import col

from lapsewatch.functions.numbers import (
    parse_decimal_comma,
    parse_double,
    parse_integer,
)
from lapsewatch.operators import cleaning, columns
from lapsewatch.sources.storage import create_small_df


def values(df, column):
    return [row[column] for row in df.collect()]


def test_clean_table_drops_invalid_and_duplicate_rows_and_normalizes_names(spark):
    rows = [
        ("a", 1.0),
        ("a", 1.0),
        ("", 0.0),
        ("", -0.0),
        (None, 1.0),
        ("b", math.nan),
        ("b", -math.inf),
    ]
    cleaned = cleaning.clean_table(
        create_small_df(spark, rows, "`Тип услуги` string, `Net.Sum` double")
    )
    assert cleaned.columns == ["тип-услуги", "net.sum"]
    assert sorted(map(tuple, cleaned.collect())) == [("", 0.0), ("a", 1.0)]


def test_colliding_and_unknown_column_names_raise(spark):
    df = create_small_df(spark, [], "`a b` int, `a-b` int")
    with pytest.raises(ValueError, match="a-b"):
        columns.normalize_names(df)
    with pytest.raises(ValueError, match="typo"):
        columns.drop_columns(df, ["a b", "typo"])


def test_outliers_are_replaced_with_median_or_dropped(spark):
    df = create_small_df(
        spark, enumerate([100, 200, 300, 150000, None]), "id int, x double"
    )
    assert values(cleaning.replace_outliers(df, "x", 100000), "x") == [
        100,
        200,
        300,
        250,
        None,
    ]
    assert values(cleaning.replace_outliers(df, "x", 300, "drop"), "id") == [0, 1, 2, 4]


def test_spelling_is_fixed_in_one_pass(spark):
    df = create_small_df(
        spark, [("standardd",), ("standarddd",), ("Standardd",), (None,)], "kind string"
    )
    fixed = cleaning.fix_spelling(df, "kind", {"standardd": "standard"})
    assert values(fixed, "kind") == ["standard", "standardd", "Standardd", None]


def test_activity_filters(spark):
    df = create_small_df(
        spark,
        [(0, 0, math.nan), (0, 5, 0.0), (1, 2, 0.5)],
        "a int, b int, share double",
    )
    assert values(cleaning.filter_nonzero(df, ["a", "b"]), "b") == [5, 2]
    assert values(cleaning.filter_nonzero(df, ["a", "b"], "all"), "b") == [2]
    assert values(cleaning.filter_active(df, "share"), "b") == [2]


def test_numbers_are_parsed_strictly(spark):
    expected = {
        " 4.9 ": (4, 4.9, 4.9),
        "0,98": (None, None, 0.98),
        "999999999999999999.9": (999999999999999999, 1e18, 1e18),
        **dict.fromkeys(
            ["", "1e3", "NaN", "+1", "5.", "5\n", "\t5", "1,000.5", "5d"],
            (None, None, None),
        ),
    }
    df = create_small_df(spark, [(text,) for text in expected], "text string")
    parsed = df.select(
        *(
            parse(col("text"))
            for parse in (parse_integer, parse_double, parse_decimal_comma)
        )
    )
    assert parsed.collect() == list(expected.values())
