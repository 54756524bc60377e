import random

import pytest
import regex
from pyspark.sql.functions import col, expr

from lapsewatch.llm.fingerprints import STOP_WORDS, SpotSigs, jaccard_similarity
from tests.llm import corpora

SIGNATURES_SCHEMA = "doc_id bigint, signatures array<bigint>"


def reference_spot_signatures(text, chain_length=2, distance=1):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures = set()
    has_few_stop_words = 50 * sum(word in STOP_WORDS for word in words) < len(words)
    for index, anchor in enumerate(["", *words] if words else []):
        if has_few_stop_words or not anchor or anchor in STOP_WORDS:
            content_words = [
                word for word in words[index : index + 100] if word not in STOP_WORDS
            ]
            signatures.add(
                (anchor, *content_words[distance - 1 :: distance][:chain_length])
            )
    return signatures


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_signature_jaccard_similarity_matches_reference(spark, chain, distance):
    rng = random.Random(0)
    spot_sigs = SpotSigs(chain=chain, distance=distance)
    texts = [corpora.prose(rng, 150) for _ in range(20)]
    pairs = [
        (text, corpora.apply_random_edits(rng, text, n_edits))
        for n_edits, text in enumerate(texts)
    ]
    pairs += [
        ("The cat, of THE house", "the cat of the house!"),
        ("the", "of"),
        ("no anchor here", None),
    ]
    left, right = (spot_sigs.signatures(col(name)) for name in "ab")
    df = corpora.frame(spark, pairs, "a string, b string")
    for a, b, jaccard, matches in df.select(
        "*", jaccard_similarity(left, right), spot_sigs.matches(left, right)
    ).collect():
        a = reference_spot_signatures(a, chain, distance)
        b = reference_spot_signatures(b, chain, distance)
        assert (jaccard, matches) == (
            len(a & b) / len(a | b),
            5 * len(a & b) >= 4 * len(a | b),
        )


@pytest.mark.parametrize("opening", ["жила рука", "the жила рука"])
def test_distinguishes_texts_with_shared_prefix_and_few_stop_words(spark, opening):
    # Synthetic word lists: a base list, a near duplicate, one with a different second half, and an unrelated one.
    base, other = (
        [f"{stem}{index}" for index in range(200)] for stem in ("вода", "дело")
    )
    word_lists = [base, [*base[:-1], "коны"], base[:100] + other[100:], other]
    actual = sorted(
        SpotSigs()
        .group(
            corpora.create_documents_df(
                spark, [" ".join([opening, *words]) for words in word_lists]
            )
        )
        .collect()
    )
    assert len({row.fingerprint for row in actual}) == 4
    assert [row.class_id for row in actual] == [0, 0, 2, 3]


def test_threshold_is_inclusive_at_every_set_size(spark):
    df = spark.range(1, 300)
    a, b, c = map(
        expr, ("sequence(1, 4 * id)", "sequence(1, 5 * id)", "sequence(0, 5 * id)")
    )
    assert df.select(
        SpotSigs().matches(a, b), SpotSigs().matches(a, c)
    ).distinct().collect() == [(True, False)]


def test_components_match_brute_force(spark):
    rng, rows = random.Random(1), list(corpora.EDGE_CASE_ROWS)
    for length in (30, 90, 200):
        text = corpora.prose(rng, length)
        rows += [
            (
                length * 100 + index,
                corpora.apply_random_edits(rng, text, index % 9),
                "aa",
                "web",
            )
            for index in range(25)
        ]
    expected = corpora.brute_force_components(
        {
            doc_id: reference_spot_signatures(text)
            for doc_id, text, *_ in rows
            if doc_id is not None
        },
        80,
    )
    actual = (
        SpotSigs()
        .group(corpora.with_conflicting_columns(corpora.frame(spark, rows)))
        .collect()
    )
    assert len(actual) == len(rows)
    assert {row.doc_id: row.class_id for row in actual} == {None: None} | {
        doc_id: root_and_degree[0] for doc_id, root_and_degree in expected.items()
    }


def test_pruning_preserves_matches_at_threshold_and_across_partitions(spark):
    rng, sets = random.Random(2), {}
    for pair_id in range(400):
        n_shared = 4 * rng.randint(1, 15)
        jitter = rng.randint(-1, 1)
        union = range(100 * pair_id, 100 * pair_id + n_shared * 5 // 4 + jitter)
        n_left_only = rng.randint(0, len(union) - n_shared)
        sets[2 * pair_id], sets[2 * pair_id + 1] = set(
            union[: n_left_only + n_shared]
        ), set(union[n_left_only:])
    components_df = SpotSigs().components(
        corpora.frame(
            spark,
            [(doc_id, sorted(signatures)) for doc_id, signatures in sets.items()],
            SIGNATURES_SCHEMA,
        )
    )
    expected = {
        doc_id: root
        for doc_id, (root, degree) in corpora.brute_force_components(sets, 80).items()
        if degree
    }
    assert dict(components_df.collect()) == expected and 400 < len(expected) < 700


def test_templated_pages_that_cannot_match_are_not_indexed(spark):
    rows = [
        (doc_id, [*range(85), *range(100 * doc_id, 100 * doc_id + 15)])
        for doc_id in range(1, 300)
    ]
    postings_df = SpotSigs().inverted_lists(
        corpora.frame(spark, rows, SIGNATURES_SCHEMA)
    )
    assert postings_df.select("indexed", "probes").distinct().collect() == [
        (False, True)
    ]


def test_fingerprints_edge_case_rows_without_python_udfs(odd_docs, capsys):
    result_df = SpotSigs().fingerprint(odd_docs)
    corpora.assert_input_preserved(result_df, odd_docs, ["signatures", "fingerprint"])
    rows_by_id = {
        row.doc_id: row
        for row in result_df.withColumn(
            "same", jaccard_similarity(*[col("signatures")] * 2)
        ).collect()
    }
    assert (
        rows_by_id[1].fingerprint
        == rows_by_id[2].fingerprint
        != rows_by_id[4].fingerprint
    )
    assert rows_by_id[7].fingerprint == rows_by_id[None].fingerprint
    assert all(
        (len(row.signatures), row.same) == (len(reference_spot_signatures(row.text)), 1)
        for row in rows_by_id.values()
    )
    result_df.explain()
    assert not regex.search("Python|Arrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows(no_docs):
    assert SpotSigs().group(no_docs).collect() == []
