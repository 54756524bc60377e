import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.operators import quantiles, reshape
from lapsewatch.operators.quantiles import (
    exact_quantiles,
    group_quantiles,
    subset_quantiles,
)
from lapsewatch.sources.storage import create_small_df

PROBS = [0, 0.25, 0.5, 0.7, 1]


def test_interpolates_and_ignores_missing_values(spark):
    df = create_small_df(
        spark,
        [(x, None) for x in (1, 2, 3, 10, None, math.nan, math.inf)],
        "`a.b` double, none double",
    )
    actual = exact_quantiles(df, ["a.b", "none"], [0.25, 0.5, 0.7])
    assert actual == {"a.b": pytest.approx([1.75, 2.5, 3.7]), "none": [None] * 3}


def test_dense_buckets_are_split_until_quantiles_are_exact(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "CELLS_PER_SPLIT", 8)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "narrow": 5e9 + rng.integers(0, 10**6, 3000),
            "hot": np.where(rng.random(3000) < 0.4, 7.0, rng.normal(7, 1e-9, 3000)),
            "wide": rng.choice([-1, 0, 1], 3000) * 10.0 ** rng.uniform(-300, 300, 3000),
        }
    )
    actual = exact_quantiles(spark.createDataFrame(pdf), list(pdf), PROBS)
    for column in pdf:
        assert actual[column] == pytest.approx(
            pdf[column].quantile(PROBS).tolist(), rel=1e-12, abs=0
        )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=20))
def test_median_of_odd_count_is_middle_value(spark, values):
    values = values + values[:1] * (1 - len(values) % 2)
    df = create_small_df(spark, [(value,) for value in values], "x double")
    assert exact_quantiles(df, ["x"], [0.5])["x"] == [sorted(values)[len(values) // 2]]


def test_subset_quantiles_handles_overlapping_and_empty_subsets(spark):
    pdf = pd.DataFrame(
        {"x": np.random.default_rng(1).lognormal(size=500), "fold": np.arange(500) % 3}
    )
    conditions = ["fold != 0", "fold != 1", "fold == 2", "fold == 9"]
    *results, empty_result = subset_quantiles(
        spark.createDataFrame(pdf), ["x"], PROBS, conditions
    )
    assert empty_result == {"x": [None] * len(PROBS)}
    for condition, result in zip(conditions, results):
        assert result["x"] == pytest.approx(
            pdf.query(condition).x.quantile(PROBS).tolist()
        )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_group_quantiles_are_exact_across_range_partitions(
    spark, many_partitions, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(reshape, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(2)
    values = {
        "hot": rng.normal(size=4000).round(2),
        None: 1e6 + rng.random(900),
        "single": np.array([5.0]),
    }
    df = create_small_df(
        spark,
        [(group, x) for group, xs in values.items() for x in xs],
        "g string, x double",
    )
    actual = {row.g: row for row in group_quantiles(df, ["g"], "x", PROBS).collect()}
    assert actual.keys() == values.keys()
    for group, xs in values.items():
        assert (actual[group].n, actual[group].mean) == (
            len(xs),
            pytest.approx(xs.mean()),
        )
        assert actual[group].quantiles == pytest.approx(
            np.quantile(xs, PROBS).tolist(), rel=1e-12
        )
