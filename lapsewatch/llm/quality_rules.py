"""Quality rules with adaptive thresholds per language and source.

German words are longer than English ones, and a forum uses more symbols than a newspaper, so a single
fixed threshold is wrong for most of a corpus. Instead, each measure gets a quantile sketch per group,
and a document fails if it falls far outside its group's interquartile range (IQR). Unlike a percentile
cutoff, this drops nothing from a group with no outliers.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    create_map,
    expr,
    greatest,
    lit,
    map_from_entries,
    struct,
    when,
)

from lapsewatch.llm import sketches
from lapsewatch.llm.frames import with_struct_fields
from lapsewatch.llm.text import (
    WHITE_SPACE,
    Words,
    byte_set,
    apply_text_udf,
    struct_array,
)
from lapsewatch.operators.reshape import join_group_stats
from lapsewatch.sources.storage import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
GROUP_COLUMNS = ("lang", "source")

# Base rules, applied to every group.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS = byte_set(b"#*$%&|<>")
_CAPITALS = byte_set(range(ord("A"), ord("Z") + 1))
_CHARACTER_STARTS = byte_set(
    byte for byte in range(256) if byte not in WHITE_SPACE and byte >> 6 != 0b10
)


class Rule(NamedTuple):
    """A measure as a SQL expression, with a minimum IQR because the measure may be 0 for most texts."""

    measure: str
    least_spread: float


RULES = {
    "word_length": Rule("try_divide(word_chars, n_words)", 0.6),
    "symbols_per_word": Rule("try_divide(n_symbols, n_words)", 0.04),
    "capital_share": Rule("try_divide(n_capitals, word_chars)", 0.08),
    "repeated_line_share": Rule("try_divide(n_dup_lines, n_lines)", 0.12),
}


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over the full text (all 0 if null or empty), and ``base_failed``.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``#*$%&|<>`` and
    ``n_capitals`` characters in A-Z. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by 8-grams that occur more than
    once. A text fails the base rules if it has fewer than 20 words or more than 30% repeated words.
    """
    counts_df = with_struct_fields(
        docs,
        apply_text_udf(
            _compute_text_counts, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
        ),
        COUNT_COLUMNS,
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts_df.withColumn("base_failed", expr(failure_condition))


def learn_thresholds(
    counts_df: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    rules: Mapping[str, Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute per-group ``limits``: each rule's ``(low, high)``, ``iqr_multiplier`` IQRs beyond the quartiles.

    Uses all rows from :func:`add_text_counts` that pass the base rules, including duplicates. Null keys
    form their own group. A group with fewer than ``min_documents`` falls back to the merged sketch of
    its parent group: by default its language, then the whole corpus.
    """
    measures = {name: expr(rule.measure) for name, rule in rules.items()}
    sketch_df = materialize(
        sketches.build_sketch(
            counts_df.filter(~col("base_failed")), group_cols, measures
        )
    )

    def compute_quartiles(keys: Sequence[str], name: str) -> DataFrame:
        quantiles_df = sketches.quantiles(
            sketch_df, keys, {"lower": 0.25, "upper": 0.75}
        )
        return quantiles_df.select(
            *keys, "measure", struct("n", "lower", "upper").alias(name)
        )

    quartiles_df = compute_quartiles(group_cols, "own")
    for depth in reversed(range(len(group_cols))):
        quartiles_df = join_group_stats(
            quartiles_df,
            compute_quartiles(group_cols[:depth], "wider"),
            [*group_cols[:depth], "measure"],
        )
        quartiles_df = quartiles_df.withColumn(
            "own", expr(f"IF(own.n < {min_documents}, wider, own)")
        ).drop("wider")
    min_iqr = create_map(
        *(
            lit(item)
            for name, rule in rules.items()
            for item in (name, float(rule.least_spread))
        )
    )
    margin = iqr_multiplier * greatest(
        expr("own.upper - own.lower"), min_iqr[col("measure")]
    )
    limits = struct(
        (col("own.lower") - margin).alias("low"),
        (col("own.upper") + margin).alias("high"),
    )
    return quartiles_df.groupBy(*group_cols).agg(
        map_from_entries(collect_list(struct("measure", limits))).alias("limits")
    )


def apply_thresholds(
    counts_df: DataFrame,
    thresholds: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Join rows from :func:`add_text_counts` to their group's thresholds and add ``failed_rules`` and ``kept``.

    Limits are inclusive. Only the base rules apply to a group without thresholds.
    """
    joined_df = join_group_stats(
        counts_df.drop("_limits"),
        thresholds.withColumnRenamed("limits", "_limits"),
        group_cols,
        "left",
    )

    def flag_violation(name: str, rule: Rule) -> Column:
        limits = col("_limits")[name]
        return when(~expr(rule.measure).between(limits["low"], limits["high"]), name)

    evaluated_df = joined_df.withColumn(
        "failed_rules",
        array_compact(array(*(flag_violation(*rule) for rule in rules.items()))),
    )
    return evaluated_df.withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    ).drop("_limits")


def evaluate_quality_rules(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return each row's ``doc_id``, group, counts and rule results in a single scan; other columns are ignored."""
    counts_df = materialize(
        add_text_counts(docs.select("doc_id", *group_cols, "text")).drop("text")
    )
    return apply_thresholds(
        counts_df, learn_thresholds(counts_df, group_cols), group_cols
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in words.texts
    ]
    return struct_array(
        n_words=words.counts,
        word_chars=words.count_bytes(_CHARACTER_STARTS),
        n_symbols=words.count_bytes(_SYMBOLS),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=_count_repeated_words(words),
        n_lines=np.array([len(lines) for lines in lines_per_text]),
        n_capitals=words.count_bytes(_CAPITALS),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, is_full_window = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(is_full_window)
    keys = hashes[starts] + words.owners[starts].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))
