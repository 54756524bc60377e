"""Byte-level byte-pair encoding and decoding with a given vocabulary.

A task stores the symbols of all distinct words in a batch of texts in one flat array. Each iteration
looks up adjacent pairs by binary search over sorted pair keys, and merges every word's lowest-rank
pairs at once.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size

from lapsewatch.llm.frames import with_struct_fields
from lapsewatch.llm.text import (
    list_array,
    apply_text_udf,
    run_starts,
    slice_by_size,
    struct_array,
)

# The pre-tokenization pattern of byte-level tokenizers, as published with GPT-2.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and digits added after Unicode 16. The tokenizers library does not support them
# yet and splits them like symbols, whereas the regex package may recognize them.
NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER = (
    "["
    + regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_CODE_POINTS)
    + "]"
)

# Sentinel ranks for pairs with no merge rule: those that may still end up in one token, and those that cannot.
_DEFERRED_RANK = np.iinfo(np.int32).max - 1
_NO_MERGE_RANK = np.iinfo(np.int32).max

_ENCODE_BATCH_BYTES = 2 << 20
_DECODE_BATCH_IDS = 1 << 19


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer holding the bytes of each id, and sorted pair keys with their ranks and merged ids."""

    tokens: pa.Array
    added_tokens: dict[str, int]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``ids`` and ``n_tokens`` for each text, without truncation; a null or empty text has no tokens.

        The string of an added token, such as ``<|endoftext|>``, is encoded as that token; none is appended.
        Identical pairs merge left to right. All rows are kept, and columns with these two names are overwritten.
        """
        encoded = docs.withColumn(
            "ids",
            apply_text_udf(
                self.encode_texts, "array<int>", piece_bytes=_ENCODE_BATCH_BYTES
            ),
        )
        return encoded.withColumn("n_tokens", size("ids").cast("long"))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column, which is empty for a null list.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """

        @arrow_udf("binary")
        def decode_ids(ids: pa.Array) -> pa.Array:
            sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
            return pa.concat_arrays(
                [
                    self._decode(ids[chunk])
                    for chunk in slice_by_size(sizes, _DECODE_BATCH_IDS)
                ]
            )

        return encoded.withColumn(
            "decoded", make_valid_utf8(decode_ids("ids").cast("string"))
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode`, using one Python worker per task instead of two."""

        def encode_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            counts = pc.list_value_length(ids).cast(pa.int64())
            decoded = self._decode(ids).cast(pa.string())
            return struct_array(ids=ids, n_tokens=counts, decoded=decoded)

        result = apply_text_udf(
            encode_decode,
            "ids array<int>, n_tokens bigint, decoded string",
            piece_bytes=_ENCODE_BATCH_BYTES,
        )
        return with_struct_fields(docs, result, ["ids", "n_tokens", "decoded"])

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        has_newer_chars = pc.match_substring_regex(texts, _NEWER).to_pylist()
        words = pa.array(
            map(self._splitter(), texts.to_pylist(), has_newer_chars),
            pa.list_(pa.string()),
        )
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _splitter(self) -> Callable[[str, bool], list[str]]:
        word_re = regex.compile(WORD_PATTERN)
        newer_char_re = regex.compile(_NEWER)
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        split_on_added_tokens = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split

        def find_words_masked(part: str) -> list[str]:
            return [
                part[match.start() : match.end()]
                for match in word_re.finditer(newer_char_re.sub("?", part))
            ]

        def pre_tokenize(text: str, has_newer_chars: bool) -> list[str]:
            words = []
            find_words = find_words_masked if has_newer_chars else word_re.findall
            for i, part in enumerate(split_on_added_tokens(text)):
                words += [part] if i % 2 else find_words(part)
            return words

        return pre_tokenize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        lengths = pc.binary_length(words).to_numpy()
        symbols = self.byte_ids[
            np.frombuffer(words.buffers()[2], np.uint8, lengths.sum())
        ]
        ends = np.cumsum(lengths)
        for token, token_id in self.added_tokens.items():
            if (index := pc.index(words, token).as_py()) >= 0:
                symbols[ends[index] - lengths[index] : ends[index]] = [-1] * (
                    lengths[index] - 1
                ) + [token_id]
        word_indices = np.repeat(np.arange(len(words)), lengths)
        self._merge(symbols, word_indices)
        return list_array(
            np.bincount(word_indices[symbols >= 0], minlength=len(words)),
            symbols[symbols >= 0],
        )

    def _merge(self, symbols: np.ndarray, word_indices: np.ndarray) -> None:
        """Apply merges in place: a pair's left symbol is set to the merged id, and its right symbol to -1.

        Adjacent symbols that can never share a token split a word into segments that merge independently,
        which saves most of the iterations for long words.
        """
        active = np.flatnonzero(symbols >= 0)
        ranks = np.full(len(active), _NO_MERGE_RANK, np.int32)
        stale = np.flatnonzero(np.diff(word_indices[active]) == 0)
        while len(active):
            ranks[stale] = self._ranks(
                symbols[active[stale]], symbols[active[stale + 1]]
            )
            segment_ends = np.flatnonzero(ranks == _NO_MERGE_RANK) + 1
            lengths = np.diff(segment_ends, prepend=0)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, segment_ends - lengths), lengths
            )
            pending = min_ranks < _DEFERRED_RANK
            left_idx = _drop_overlaps(np.flatnonzero(pending & (ranks == min_ranks)))
            symbols[active[left_idx]], symbols[active[left_idx + 1]] = (
                self.merged_ids[ranks[left_idx]],
                -1,
            )
            ranks[left_idx] = ranks[left_idx + 1]
            changed = np.zeros(len(active), bool)
            changed[left_idx] = changed[left_idx - 1] = True
            pending[left_idx + 1] = False
            active, ranks = active[pending], ranks[pending]
            stale = np.flatnonzero(changed[pending] & (ranks != _NO_MERGE_RANK))

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE_RANK
        )

    def _decode(self, ids: pa.Array) -> pa.Array:
        flat = ids.flatten().fill_null(-1).to_numpy()
        parts = self.tokens.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self.tokens)))
        ).fill_null(b"")
        return pc.binary_join(
            list_array(pc.list_value_length(ids).fill_null(0).to_numpy(), parts), b""
        )


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a byte-level BPE file in the ``tokenizers`` format; other tokenizer types raise ``ValueError``.

    Truncation and padding settings in the file are ignored.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(spec)
    vocab = spec["model"]["vocab"]
    alphabet = _byte_alphabet()
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
    id_to_bytes = {
        id_: bytes(map(char_to_byte.get, token))
        for token, id_ in vocab.items()
        if token not in added
    }
    id_to_bytes |= {id_: token.encode() for token, id_ in added.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    keys, ranks = np.array(sorted(_pair_ranks(merges).items())).T
    return Tokenizer(
        tokens=pa.array(
            [id_to_bytes.get(id_) for id_ in range(max(id_to_bytes) + 1)], pa.binary()
        ),
        added_tokens=added,
        byte_ids=np.array([vocab[character] for character in alphabet], np.int32),
        pair_keys=np.ascontiguousarray(keys),
        pair_ranks=ranks.astype(np.int32),
        merged_ids=np.array([merged for _, _, merged in merges], np.int32),
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefixes, suffixes or dropout."
        )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused one starting at U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


def _pair_ranks(merges: list[tuple[int, int, int]]) -> dict[int, int]:
    """Map each pair key to its merge rank, or to ``_DEFERRED_RANK`` if other merges can make the pair mergeable."""
    prefixes = {}
    suffixes = {}
    ranks = {np.iinfo(np.int64).max: _NO_MERGE_RANK}
    for left, right, merged in merges:
        prefixes.setdefault(merged, {merged}).update(prefixes.get(left, (left,)))
        suffixes.setdefault(merged, {merged}).update(suffixes.get(right, (right,)))
    for left, right, _ in merges:
        for suffix in suffixes.get(left, (left,)):
            ranks.update(
                (suffix << 32 | prefix, _DEFERRED_RANK)
                for prefix in prefixes.get(right, (right,))
            )
    return ranks | {
        left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
    }


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in ``aaaa``), starting with the first."""
    indices = np.arange(len(positions))
    starts = run_starts(positions - indices)
    return positions[
        (indices - np.repeat(starts, np.diff(starts, append=len(positions)))) % 2 == 0
    ]
