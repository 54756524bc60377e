import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import frames, parcels
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.text import Words, chunk_texts
from tests.llm import corpora

TEXTS = st.lists(
    st.none() | st.text("aAb é\n\t\x00", max_size=60) | st.text("ab", min_size=30),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_word_hashes_are_equal_iff_words_are_equal(texts, lower):
    actual = Words(pa.array(texts, pa.string()), lower)
    expected = [corpora.words(text, lower) for text in texts]
    all_words = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert actual.counts.tolist() == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


def test_chunks_cover_each_text_exactly_once():
    texts = pa.array(["x" * 3000, None, "", "y" * 900, "z"] * 3)
    chunks = list(chunk_texts(texts, 2000))
    assert len(chunks) > 3 and [
        row for chunk in chunks for row in range(len(texts))[chunk]
    ] == list(range(len(texts)))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 9))))
def test_pack_unpack_round_trip(rows):
    arrays = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(parcels.unpack(parcels.pack(*arrays)), arrays)


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(12).tolist()
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 60)), (70, 70)]
    actual = dict(
        connected_components(
            corpora.frame(spark, edges * 2, "a long, b long")
        ).collect()
    )
    assert actual == dict.fromkeys(chain, 0) | dict.fromkeys([99, *range(50, 60)], 50)


def test_balanced_sample_respects_limit_and_keeps_rare_label(spark):
    docs = spark.range(0, 3000, 1, 2).selectExpr(
        "id AS doc_id", "'x' AS text", "IF(id < 5, 'rare', 'usual') AS label"
    )
    sample_df = frames.sample_examples(
        docs.union(docs), docs, 40, seed=0, balanced=True
    )
    assert dict(sample_df.groupBy("label").count().collect()) == {
        "rare": 5,
        "usual": 35,
    }
