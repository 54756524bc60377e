"""Detect likely misspellings by fuzzy matching against more frequent values."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline, levenshtein, struct

from lapsewatch.functions.sql import nested_literal, quote_identifier
from lapsewatch.sources.storage import materialize

MAX_EDITS = 2
BLOCKS = 12


def suggest_spellings(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Suggest a correction for each value within two edits of a more frequent value in its group.

    Returns ``(*by, spelling, n, suggestion, suggestion_n, distance)`` rows. The suggestion with the
    lowest Levenshtein distance is chosen, with ties broken by highest frequency, then sort order.

    Blocking avoids an all-pairs comparison. Each value is split into blocks, of which two edits can
    change at most two. Candidate pairs come from an equi-join on the text with two blocks masked,
    and edit distance is computed only for those pairs. The cost per value is linear in its length.
    """
    group_cols = [quote_identifier(name) for name in by]
    counts_df = materialize(
        df.filter(f"{quote_identifier(value_col)} IS NOT NULL")
        .groupBy(
            struct(*group_cols).alias("scope"),
            expr(f"{quote_identifier(value_col)} AS spelling"),
        )
        .agg(count("*").alias("n"))
    )
    spellings_df = _with_blocking_signatures(
        counts_df, growths=list(product((-1, 0, 1), repeat=2))
    )
    # A value that occurs once cannot be more frequent than another, so it is never a suggestion.
    suggestions_df = _with_blocking_signatures(
        counts_df.filter("n > 1"), growths=[(0, 0)]
    ).withColumnsRenamed({"spelling": "suggestion", "n": "suggestion_n"})
    return (
        spellings_df.join(suggestions_df.hint("merge"), ["scope", "signature"])
        .filter("suggestion_n > n")
        .withColumn("distance", levenshtein("spelling", "suggestion", MAX_EDITS))
        .filter("distance > 0")
        .groupBy("scope", "spelling", "n")
        .agg(expr("min(struct(distance, -suggestion_n AS rarity, suggestion)) AS best"))
        .selectExpr(
            "scope.*",
            "spelling",
            "n",
            "best.suggestion",
            "-best.rarity AS suggestion_n",
            "best.distance",
        )
    )


def _with_blocking_signatures(
    counts_df: DataFrame, growths: Sequence[tuple[int, int]]
) -> DataFrame:
    """Explode each value into one ``signature`` per pair of masked blocks and entry in ``growths``.

    ``growths`` lists the possible length changes of the two masked blocks. Block boundaries are
    based on the presumed original, whose length is the value's length minus those changes. Two
    edits in one block are covered by masking it together with an adjacent block.
    """
    masks = [
        {"a": block_a, "b": block_b, "grow_a": growth_a, "grow_b": growth_b}
        for block_a, block_b in combinations(range(BLOCKS), 2)
        for growth_a, growth_b in growths
    ]

    def block_offset(block: str) -> str:
        return f"INT(({block}) * size DIV {BLOCKS})"

    prefix = f"substr(spelling, 1, {block_offset('a')})"
    middle = f"substr(spelling, 1 + {block_offset('a + 1')} + grow_a, {block_offset('b')} - {block_offset('a + 1')})"
    suffix = f"right(spelling, INT(size) - {block_offset('b + 1')})"
    return (
        counts_df.select(
            "*",
            inline(
                nested_literal(
                    masks, "array<struct<a int, b int, grow_a int, grow_b int>>"
                )
            ),
        )
        .withColumn("size", expr("BIGINT(length(spelling)) - grow_a - grow_b"))
        .filter("size >= 0")
        .select(
            *counts_df.columns,
            expr(f"xxhash64(size, a, b, {prefix}, {middle}, {suffix}) AS signature"),
        )
    )
