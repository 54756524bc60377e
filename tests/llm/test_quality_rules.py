import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from lapsewatch.llm import quality_rules, sketches
from tests.llm import corpora


def counts(text):
    words = corpora.words(text)
    lines = [line for line in (text or "").split("\n") if corpora.words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    chars = "".join(words)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, n_uppercase = sum(map(chars.count, "#*$%&|<>")), sum(
        "A" <= char <= "Z" for char in chars
    )
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len(chars),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        n_uppercase,
        failed,
    )


def test_text_counts_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(
            rng.choices(["a ", "a ", "b ", "É#\n", " \n", "A\r"], k=rng.randint(0, 120))
        )
        for _ in range(200)
    ]
    passage = corpora.prose(rng, 9)
    boundary_texts = [
        corpora.prose(rng, 20),
        f"{passage} x {corpora.prose(rng, 40)} y {passage}",
    ]
    rows = [
        *corpora.EDGE_CASE_ROWS,
        *((0, text, None, None) for text in random_texts + boundary_texts),
    ]
    docs = corpora.with_conflicting_columns(corpora.frame(spark, rows))
    added_columns = [*quality_rules.COUNT_COLUMNS, "base_failed"]
    counts_df = quality_rules.add_text_counts(docs)
    corpora.assert_input_preserved(counts_df, docs, added_columns)
    assert all(
        tuple(actual) == counts(text)
        for text, *actual in counts_df.select("text", *added_columns).collect()
    )
    assert not any(counts(text)[-1] for text in boundary_texts)


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(size=2000) * (np.arange(2000) % 5 > 0)
    df = corpora.frame(
        spark, zip(np.arange(2001) % 3, [*values, None]), "part int, value double"
    )
    sketches_df = sketches.build_sketch(df, ["part"], {"x": col("value")})
    probabilities = {"a": 0.1, "b": 0.5, "c": 0.99}
    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    [(_, n, *actual)] = sketches.quantiles(sketches_df, [], probabilities).collect()
    assert n == 2000 and actual == pytest.approx(expected, rel=sketches.RELATIVE_ERROR)


def test_quality_thresholds_vary_by_source(spark):
    rng = random.Random(1)

    def generate_symbol_heavy_text():
        return corpora.prose(rng, 50).replace(" ", "* ")

    baseline_rows = [(0, corpora.prose(rng, 50), "aa", "news") for _ in range(400)]
    baseline_rows += [(0, generate_symbol_heavy_text(), "aa", None) for _ in range(60)]
    groups = [
        ("aa", "news"),
        ("aa", None),
        ("aa", "tiny source"),
        ("tiny language", "news"),
    ]
    test_rows = [
        (doc_id, generate_symbol_heavy_text(), *group)
        for doc_id, group in enumerate(groups, 1)
    ]
    rejected_df = quality_rules.evaluate_quality_rules(
        corpora.frame(spark, baseline_rows + test_rows)
    ).filter("NOT kept")
    assert {
        row.doc_id: row.failed_rules for row in rejected_df.collect()
    } == dict.fromkeys((1, 3, 4), ["symbols_per_word"])


def test_evaluates_rules_on_edge_case_rows(odd_docs):
    rows = quality_rules.evaluate_quality_rules(odd_docs).collect()
    assert Counter((row.doc_id, row.kept) for row in rows) == Counter(
        (doc_id, not counts(text)[-1]) for doc_id, text, *_ in corpora.EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(no_docs):
    assert quality_rules.evaluate_quality_rules(no_docs).collect() == []
