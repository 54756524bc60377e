import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.bpe import load_tokenizer
from lapsewatch.llm.queries import TOKENIZER_FILE, default_tokenizer
from tests.llm import corpora

FRAGMENTS = [
    *"aab eé1٣'.!=\n\t\x00\x1c\x85 　語\U0001f9f6",
    "'s",
    "'LL",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer():
    return default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


def assert_same_ids(tokenizer, reference_tokenizer, texts):
    for text, actual_ids in zip(
        texts, tokenizer.encode_texts(pa.array(texts)).to_pylist(), strict=True
    ):
        assert (
            actual_ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, library, texts):
    assert_same_ids(tokenizer, library, texts)


def test_encodes_repeated_symbols_and_very_long_words(tokenizer, library):
    runs = [
        symbol * length
        for symbol in ("a", "-", " ", "0", "ab", "é")
        for length in (*range(1, 20), 50_001)
    ]
    assert_same_ids(
        tokenizer,
        library,
        [*runs, "".join(random.Random(0).choices("etaoinshrdlu", k=200_000))],
    )


def test_unicode_pretokenization_matches_reference_tokenizer(tokenizer, library):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    test_chars = {char for char in characters if ord(char) in range(0, 0x20000, 7)}
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        reference = tokenizers.normalizers.Replace(
            tokenizers.Regex(f"[^{char_class}]+"), ""
        ).normalize_str(characters)
        test_chars |= set(reference) ^ set(regex.findall(char_class, characters))
    assert_same_ids(
        tokenizer,
        library,
        [f"a{char}'s 1{char}'s {char} !" for char in sorted(test_chars)],
    )


@pytest.mark.parametrize("at_once", [False, True])
def test_edge_case_rows_round_trip(tokenizer, library, odd_docs, at_once):
    decoded_df = (
        tokenizer.round_trip(odd_docs)
        if at_once
        else tokenizer.decode(tokenizer.encode(odd_docs))
    )
    corpora.assert_input_preserved(decoded_df, odd_docs, ["ids", "n_tokens", "decoded"])
    for row in decoded_df.collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens, row.decoded) == (
            expected,
            len(expected),
            row.text or "",
        )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(300), 50_255, 50_256, 60_000], k=rng.randint(0, 30))
        for _ in range(300)
    ]
    df = corpora.frame(spark, zip([*id_lists, None, [None, -1, 64]]), "ids array<int>")
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in tokenizer.decode(df).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, tokenizer):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        tokenizer.decode(tokenizer.encode(invalid_df)).select("decoded").first().decoded
        == "a�b"
    )


def test_empty_input_returns_no_rows(tokenizer, no_docs):
    assert tokenizer.decode(tokenizer.encode(no_docs)).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
