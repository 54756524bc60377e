"""Vectorised tokenisation and hashing of document batches using flat NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Words and n-grams are identified by 64-bit hashes. Null texts are treated as empty.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from lapsewatch.session import set_defaults

WHITE_SPACE = b" \t\n\v\f\r"

# Texts are processed in chunks of about this size, counting ROW_BYTES of overhead per row.
CHUNK_BYTES = 1 << 20
ROW_BYTES = 512

# By default Spark sends Python batches of up to 64 MB, and several copies of each are held in memory.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

# Longer words are hashed individually rather than in vectorised eight-byte blocks.
_SHORT_WORD_BYTES = 32
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_set(members: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps the given bytes to 1 and all others to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


WORD_BYTES = byte_set(byte for byte in range(256) if byte not in WHITE_SPACE)


class Words:
    """A tokenised batch of texts, with each word's byte offsets in ``data`` and the index of its text.

    The words of text ``i`` have indices from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(
        self, texts: pa.Array, lower: bool = False, word_bytes: bytes = WORD_BYTES
    ):
        """Tokenise ``texts``. ``lower`` lowercases A-Z only and leaves all other letters unchanged."""
        self.texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([*self.texts, b"\n" * 8])
        self._bytes = joined.lower() if lower else joined
        self._offsets = np.cumsum([0, *(len(text) + 1 for text in self.texts)])
        self.data = np.frombuffer(self._bytes, np.uint8)
        boundaries = np.flatnonzero(np.diff(self._marks(word_bytes), prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self._offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(self.texts)), self.counts)

    def count_bytes(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes of each text that match a :func:`byte_set`, which must not include the line feed."""
        return np.add.reduceat(
            self._marks(byte_table), self._offsets[:-1], dtype=np.int64
        )

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``stem_bytes`` bytes if given."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self._bytes, strides=(1,))
        lengths = (self.ends - self.starts).clip(0, stem_bytes)
        first_block = blocks[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(splitmix64(lengths.astype(np.uint64)) ^ first_block)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_block = (
                blocks[self.starts[pending] + offset]
                & _LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ next_block)
            pending = pending[remaining > 8]
        for word_index, start in zip(pending, self.starts[pending]):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._bytes[start : start + lengths[word_index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-word window starting at each word, and a mask of complete windows.

        A window truncated by the end of its text is hashed from the words it contains.
        """
        word_hashes = self.hashes()
        remaining = self.bounds[1:][self.owners] - np.arange(len(word_hashes))
        hashes = word_hashes.copy()
        for shift in range(1, width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes[:-shift] += word_hashes[shift:] * (remaining[:-shift] > shift)
        return splitmix64(hashes), remaining >= width

    def _marks(self, byte_table: bytes) -> np.ndarray:
        return np.frombuffer(self._bytes.translate(byte_table), bool)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse[encoded.indices.to_numpy()]


def find_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return each value's index in the duplicate-free ``value_set``, or -1 if it is absent."""
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size, excluding the first row, is below ``limit``."""
    boundaries = [*run_starts(np.cumsum(sizes) // limit).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling about ``chunk_bytes``, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, chunk_bytes
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passing its rows in batches split by :func:`chunk_texts` on ``text``."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
        )

    set_defaults(docs.sparkSession, BATCH_SETTINGS)
    return docs.mapInArrow(apply_in_chunks, schema)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in batches split by :func:`chunk_texts`.

    Before ``func`` is called, nulls are replaced with empty strings and invalid UTF-8 with U+FFFD.
    """

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_texts(texts, piece_bytes)]
        )

    set_defaults(SparkSession.active(), BATCH_SETTINGS)
    # Mark the UDF as non-deterministic so Spark does not re-evaluate it for every filter on its result.
    return apply_in_chunks.asNondeterministic()(
        make_valid_utf8(coalesce(col(text_col), lit("")))
    )
