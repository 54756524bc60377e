import pytest

from lapsewatch.operators import reshape
from lapsewatch.sources.storage import create_small_df
from tests.compare import assert_same_rows


@pytest.mark.parametrize("periods", [["a", "b"], None])
def test_pivot_sums_values_and_fills_missing_periods_with_zero(spark, periods):
    rows = [(1, "a", 1), (1, "a", 2), (2, "b", 3), (3, None, 4), (None, "a", 5)]
    wide_df = reshape.pivot_periods(
        create_small_df(spark, rows, "id int, period string, x int"),
        "id",
        "period",
        "x",
        periods,
    )
    assert wide_df.columns == ["id", "x_a", "x_b"]
    assert_same_rows(wide_df.collect(), [(1, 3, 0), (2, 0, 3)])


def test_joins_keep_all_left_rows_and_suffix_only_conflicting_columns(spark):
    base_df = create_small_df(spark, [(1, "p"), (2, "q")], "id int, name string")
    first_df = create_small_df(spark, [(1, 10, 11)], "id int, now int, before int")
    second_df = create_small_df(spark, [(2, 20), (3, 30)], "id int, now int")
    joined_df = reshape.join_features(base_df, [first_df, second_df], "id")
    assert joined_df.columns == ["id", "name", "now_x", "before", "now_y"]
    assert_same_rows(
        joined_df.collect(), [(1, "p", 10, 11, None), (2, "q", None, None, 20)]
    )
    assert_same_rows(
        reshape.lookup_columns(second_df, base_df, ["name"], "id").collect(),
        [(2, 20, "q"), (3, 30, None)],
    )


def test_union_matches_columns_by_name(spark):
    dfs = [
        create_small_df(spark, [(1, "a")], "n int, s string"),
        create_small_df(spark, [("a", 1)], "s string, n int"),
    ]
    assert reshape.union_rows(dfs).collect() == [(1, "a"), (1, "a")]


def test_salted_lookup_matches_left_join(spark):
    skewed_df = create_small_df(
        spark,
        [(key, n) for n, key in enumerate([1] * 200 + [2, 3, None])],
        "id int, n int",
    )
    lookup_df = create_small_df(
        spark, [(1, "hot"), (2, "cold"), (4, "unused")], "id int, word string"
    )
    joined_df = reshape.salted_lookup(skewed_df, lookup_df, "id", "n")
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "id", "left").collect()
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_group_stats_are_broadcast_only_when_small(
    spark, monkeypatch, capsys, limit, strategy
):
    monkeypatch.setattr(reshape, "BROADCAST_ROWS", limit)
    rows = [("hot", n) for n in range(200)] + [(None, 0), ("unknown", 0)]
    stats_df = create_small_df(spark, [("hot", 1), (None, 2)], "g string, fact int")
    joined_df = reshape.join_group_stats(
        create_small_df(spark, rows, "g string, n int"), stats_df, ["g"]
    )
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert_same_rows(
        joined_df.collect(), [("hot", n, 1) for n in range(200)] + [(None, 0, 2)]
    )


@pytest.mark.parametrize("limit", [0, 10])
def test_filter_by_keys_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(reshape, "BROADCAST_KEYS", limit)
    df, keys_df = (
        create_small_df(spark, zip(values), "id long")
        for values in ([1, 1, 2, None], [1, 1, 3, None])
    )
    assert_same_rows(reshape.filter_by_keys(df, keys_df, "id").collect(), [(1,), (1,)])
    assert_same_rows(
        reshape.filter_by_keys(df, keys_df, "id", keep=False).collect(), [(2,), (None,)]
    )
