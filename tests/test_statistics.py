"""Test AUC, splits, distributions, rates and segments on data that can be verified by hand."""

import math
from collections import Counter

import numpy as np
import pytest

from lapsewatch.operators import segments
from lapsewatch.operators.metrics import roc_auc, roc_curve, sliced_roc_auc
from lapsewatch.operators.splitting import StratifiedSplit
from lapsewatch.sources.storage import create_small_df
from tests import brute


def test_auc_gives_half_credit_for_tied_scores(spark):
    rows = [
        (0.1, False),
        (0.4, False),
        (0.4, True),
        (0.8, True),
        (None, True),
        (math.nan, False),
        (0.9, None),
    ]
    assert roc_auc(
        create_small_df(spark, rows, "s double, y boolean"), "s", "y"
    ).collect() == [(2, 2, 0.875)]


@pytest.mark.parametrize("bounds", [[], [0.5], [-1, 0.1, 0.25, 0.5, 0.5, 0.9]])
def test_auc_is_independent_of_slice_bounds(spark, many_partitions, bounds):
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(600) < 1 / 3, 0.5, rng.random(600).round(2))
    labels = rng.random(600) < 0.4
    df = create_small_df(
        spark, [*zip(scores, labels), (None, True), (0.3, None)], "s double, y boolean"
    )
    assert sliced_roc_auc(df, "s", "y", [], bounds).first().auc == pytest.approx(
        brute.auc(scores, labels), abs=1e-12
    )


def test_tied_scores_share_one_roc_curve_point(spark, many_partitions):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (None, True)]
    assert sorted(
        roc_curve(
            create_small_df(spark, rows, "s double, y boolean"), "s", "y"
        ).collect()
    ) == [
        (1, 0.9, 1, 0, 1, 0.5, 0, 2 / 3, 0.875),
        (2, 0.5, 2, 1, 2 / 3, 1, 0.5, 0.8, 0.875),
        (3, 0.1, 2, 2, 0.5, 1, 1, 2 / 3, 0.875),
    ]


def test_grouped_auc_is_exact_across_range_partitions(spark, many_partitions):
    rng = np.random.default_rng(0)
    labels = rng.random(3000) < 0.4
    scores = {
        "spread": rng.normal(labels * 0.5),
        "hot tie": np.where(rng.random(3000) < 0.5, 0.0, rng.normal(labels * 1.0)),
        None: 1 - 1e-9 * rng.random(3000),
    }
    rows = [
        (group, *pair)
        for group, values in scores.items()
        for pair in zip(values, labels)
    ] + [("one class", 1, True)]
    auc_df = roc_auc(
        create_small_df(spark, rows, "g string, s double, y boolean"), "s", "y", ["g"]
    ).select("g", "auc")
    expected = {
        group: pytest.approx(brute.auc(values, labels), abs=1e-12)
        for group, values in scores.items()
    }
    assert dict(auc_df.collect()) == expected | {"one class": None}


def test_stratified_split_preserves_class_proportions_regardless_of_partitioning(spark):
    df = spark.range(100).selectExpr("id", "id < 40 AS declined")
    assignments = sorted(StratifiedSplit(df, "id", "declined").assign(df).collect())
    assert Counter(row.declined for row in assignments if row.is_test) == {
        False: 15,
        True: 10,
    }
    fold_counts = Counter(
        (row.declined, row.fold) for row in assignments if not row.is_test
    )
    assert fold_counts == {
        (declined, fold): 6 if declined else 9
        for declined in (False, True)
        for fold in range(5)
    }

    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert (
            sorted(
                StratifiedSplit(df, "id", "declined")
                .assign(df.repartition(7))
                .collect()
            )
            == assignments
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_segment_includes_all_rows_tied_at_cutoff(spark):
    scored_df = create_small_df(
        spark, [(x, x) for x in (1, 2, 3, 3, 3)], "risk double, worth double"
    )
    cutoffs = segments.exact_cutoffs(scored_df, "worth")
    assert segments.count_segment(scored_df, cutoffs).collect() == [(5, 3, 3, 3)]
