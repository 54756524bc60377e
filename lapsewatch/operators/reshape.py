"""Pivots, unpivots, unions and joins."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, when, zeroifnull

from lapsewatch.functions.sql import column, finite_or_null, quote_identifier
from lapsewatch.sources.storage import materialize

# The most that is ever broadcast, and the number of tasks that a hot key is spread over.
BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 16 << 20
BROADCAST_KEYS = 4_000_000
NUM_SALTS = 64


def pivot_periods(
    df: DataFrame,
    key: str,
    period: str,
    value: str,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key, with its sum of ``value`` per period in columns ``<value>_<period>``.

    A period without rows is 0. Rows without a key, or in another period, are ignored. Naming the
    periods saves a job that discovers them. Sums are partial before the shuffle, so a hot key
    costs nothing extra.
    """
    rows = df.filter(
        f"{quote_identifier(key)} IS NOT NULL AND {quote_identifier(period)} IS NOT NULL"
    )
    if periods is None:
        periods = rows.groupBy().pivot(quote_identifier(period)).count().columns
    label, amount = column(period), column(value)
    sums = [
        zeroifnull(F.sum(when(label == name, amount))).alias(f"{value}_{name}")
        for name in periods
    ]
    return rows.filter(label.isin(*periods)).groupBy(column(key)).agg(*sums)


def fill_missing(
    df: DataFrame, names: Sequence[str], value: int | float = 0
) -> DataFrame:
    """Fill the gaps that a left join leaves in numeric columns."""
    return df.fillna(value, [quote_identifier(name) for name in names])


def unpivot_numeric(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row ``(*keep, feature, value)`` per row and numeric column; missing values are null."""
    kept = [quote_identifier(name) for name in keep]
    numbers = df.selectExpr(
        *kept,
        *(f"{finite_or_null(name)} AS {quote_identifier(name)}" for name in names),
    )
    return numbers.unpivot(kept, None, "feature", "value")


def union_rows(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of several frames, with columns matched by name."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def union_labelled(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """:func:`union_rows`, with each frame's name in a leading column."""
    return union_rows(
        df.select(lit(name).alias(label), "*") for name, df in frames.items()
    )


def join_features(
    base: DataFrame,
    others: Iterable[DataFrame],
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left-join frames that have one row per key. Only names that clash get the suffixes.

    Every side grows with the keys, so none is broadcast; sides that were just grouped by the key
    are joined where they lie.
    """
    for other in others:
        clashes = set(base.columns) & set(other.columns) - {key}
        left, right = (
            side.withColumnsRenamed({name: name + suffix for name in clashes})
            for side, suffix in zip((base, other), suffixes)
        )
        base = left.join(right.hint("merge"), key, "left")
    return base


def lookup_columns(
    df: DataFrame, source: DataFrame, names: Sequence[str], key: str
) -> DataFrame:
    """Look columns up in a frame that has one row per key, replacing any of the same name."""
    return join_features(
        df.drop(*names), [source.select(*map(quote_identifier, [key, *names]))], key
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key: str, keep: bool = True
) -> DataFrame:
    """Keep, or drop, the rows whose integer key occurs in a stored frame.

    Up to ``BROADCAST_KEYS`` keys are broadcast, so that ``df`` is not shuffled; more are joined.
    """
    listed = keys.select(column(key).alias("_listed"))
    listed = listed.hint(
        "broadcast" if listed.count() <= BROADCAST_KEYS else "shuffle_hash"
    )
    return df.join(
        listed, column(key) == listed["_listed"], "left_semi" if keep else "left_anti"
    )


def salted_lookup(
    df: DataFrame, source: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a large frame with one row per key to stored rows in which a key may be hot.

    Each key's rows are spread over salts by a unique column. The source's row is copied only to
    the salts that its key really uses, and the rows of other keys are dropped before the shuffle.
    """
    source = filter_by_keys(source, df, key)
    salted = df.withColumn(
        "_salt", expr(f"pmod(hash({quote_identifier(spread_by)}), {NUM_SALTS})")
    )
    copies = (
        salted.select(quote_identifier(key), "_salt")
        .distinct()
        .join(source.hint("merge"), key)
    )
    return salted.join(copies.hint("merge"), [key, "_salt"], "left").drop("_salt")


def join_group_stats(
    df: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Give each row its group's row of ``facts``, without gathering a large group in one task.

    Facts that prove to be small are broadcast. Otherwise every group is spread over salts, taken
    from the content of its rows, so ``df`` should hold no mass of copies. Null is a group too.
    """
    return make_group_stats_joiner(facts, by, how, salts)(df)


def make_group_stats_joiner(
    facts: DataFrame, by: Sequence[str], how: str = "inner", salts: int = NUM_SALTS
) -> Callable[[DataFrame], DataFrame]:
    """:func:`join_group_facts` for several frames, with the facts computed once."""
    facts = facts.withColumnsRenamed({name: f"_{name}" for name in by})
    same_group = " AND ".join(
        f"{quote_identifier(name)} <=> {quote_identifier('_' + name)}" for name in by
    )
    helpers = ["_salt", "_copy", *(f"_{name}" for name in by)]
    head = facts.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows <= BROADCAST_ROWS and head.nbytes <= BROADCAST_BYTES:
        small = broadcast(facts.sparkSession.createDataFrame(head, facts.schema))
        return lambda df: df.join(small, expr(same_group), how).drop(*helpers)
    copies = (
        materialize(facts)
        .withColumn("_copy", expr(f"explode(sequence(0, {salts - 1}))"))
        .hint("merge")
    )
    salt = expr(f"pmod(hash(*), {salts})")
    same_salt = expr(f"{same_group} AND _salt = _copy")
    return (
        lambda df: df.withColumn("_salt", salt)
        .join(copies, same_salt, how)
        .drop(*helpers)
    )
