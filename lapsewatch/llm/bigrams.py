"""The bigrams of a corpus, partitioned over a 2D grid.

A text's tokens are its words, with A-Z lower-cased, plus an end token, which is also the context of its
first word. Words are partitioned into blocks, and a bigram goes to the cell indexed by its two words'
blocks. A frequent word is thus spread over a whole row and column, while a cell looks up its words in
only two blocks. Neither the bigrams nor the vocabulary are ever collected in one place.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from lapsewatch.llm.parcels import (
    PARCEL_SCHEMA,
    batch_matrices,
    map_parcels,
    to_parcels,
)
from lapsewatch.llm.text import Words, map_texts, find_indices, run_starts, splitmix64
from lapsewatch.sources.storage import materialize

# Words making up at least this fraction of all tokens get a short code; the fraction bounds their number.
FREQUENT_WORD_FRACTION = 2**-22

_END_TOKEN = 0
_SIGN_BIT = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Grid:
    """A 2D partitioner with ``side`` blocks and ``side ** 2`` cells.

    A word's code is its rank if it is in ``frequent``, otherwise a negative hash.
    """

    frequent: np.ndarray
    side: int
    task_tokens: int

    def pair_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``(context, word, count)`` parcels keyed by cell, pre-aggregated within each chunk of a partition."""

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cells, contexts, words, _ in self._pairs(batches):
                starts = run_starts(contexts, words)
                counts = np.diff(starts, append=len(words))
                yield pa.record_batch(
                    to_parcels(cells[starts], contexts[starts], words[starts], counts)
                )

        return map_texts(
            docs.selectExpr("0L AS doc_id", "text"), count_pairs, PARCEL_SCHEMA
        )

    def word_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``(word, count)`` parcels counting a word's occurrences per cell in either bigram position."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for codes, indices, cells, _ in self._coded(batches):
                keys = cells.astype(np.int64) * len(codes) + [
                    indices,
                    np.roll(indices, 1),
                ]
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.record_batch(
                    to_parcels(keys // len(codes), codes[keys % len(codes)], counts)
                )

        return map_texts(
            docs.selectExpr("0L AS doc_id", "text"), count_words, PARCEL_SCHEMA
        )

    def tokens(self, docs: DataFrame, salts: dict[int, int]) -> DataFrame:
        """Return ``(context, word, doc_id)`` parcels. Cells in ``salts`` get salted keys ``side ** 2`` apart."""

        def emit_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cells, contexts, words, doc_ids in self._pairs(batches):
                if salts:
                    # The salt depends only on the document id, so routing is deterministic across task retries.
                    n_salts = np.array([*salts.values(), 1], np.uint64)[
                        find_indices(cells, np.array(list(salts)))
                    ]
                    keys = cells + self.side**2 * (
                        splitmix64(doc_ids.view(np.uint64)) % n_salts
                    ).astype(np.int64)
                    order = np.argsort(keys, kind="stable")
                    cells, contexts, words, doc_ids = (
                        array[order] for array in (keys, contexts, words, doc_ids)
                    )
                yield pa.record_batch(to_parcels(cells, contexts, words, doc_ids))

        return map_texts(docs.select("doc_id", "text"), emit_tokens, PARCEL_SCHEMA)

    def to_blocks(self, codes: np.ndarray, *values: np.ndarray, name: str) -> dict:
        """Pack per-word values into parcels keyed by each word's block."""
        order = np.argsort(codes % self.side, kind="stable")
        return to_parcels(
            codes[order] % self.side,
            *(array[order] for array in (codes, *values)),
            name=name,
        )

    def ask(self, cell: int, codes: np.ndarray) -> dict:
        """Build a cell's requests (``questions``) to :func:`lookup_word_values` for the given distinct words."""
        return self.to_blocks(codes, np.full(len(codes), cell), name="questions")

    def _pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the cell, context, word and document id of each token in a partition, in sorted chunks."""
        for codes, indices, cells, doc_ids in self._coded(batches):
            order = np.argsort(np.roll(indices, 1) * len(codes) + indices)
            order = order[np.argsort(cells[order], kind="stable")]
            yield cells[order].astype(np.int64), codes[indices[order - 1]], codes[
                indices[order]
            ], doc_ids[order]

    def _coded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per chunk of whole texts, the distinct codes and each token's code index, cell and document id.

        A chunk finishes with an end token, so its first token's context can wrap around to its last token.
        """

        def tokenize_batch(batch: pa.RecordBatch) -> np.ndarray:
            hashes, counts = _tokenize(batch["text"])
            return np.stack([hashes, np.repeat(batch["doc_id"].to_numpy(), counts)])

        for hashes, doc_ids in batch_matrices(
            map(tokenize_batch, batches), self.task_tokens
        ):
            encoded = pa.array(hashes).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            ranks = find_indices(distinct, self.frequent)
            codes, indices = np.unique(
                np.where(ranks < 0, distinct | _SIGN_BIT, ranks), return_inverse=True
            )
            indices = indices[encoded.indices.to_numpy()]
            blocks = (codes % self.side).astype(np.min_scalar_type(self.side**2))[
                indices
            ]
            yield codes, indices, np.roll(blocks, 1) * self.side + blocks, doc_ids


def plan_grid(docs: DataFrame, task_tokens: int) -> tuple[Grid, int, int]:
    """Return a grid with about ``task_tokens`` tokens per cell, and the total and distinct token counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in batch_matrices(
            (_tokenize(batch["text"])[0] for batch in batches), 4 * task_tokens
        ):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["word", "n"]
            )

    word_counts = map_texts(docs.select("text"), count_words, "word bigint, n bigint")
    word_counts = materialize(word_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_tokens, n_words = word_counts.agg(zeroifnull(F.sum("n")), count("*")).first()
    frequent = word_counts.filter(
        col("n") >= max(2.0, FREQUENT_WORD_FRACTION * n_tokens)
    ).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()
    side = max(
        3,
        math.ceil(math.sqrt(n_tokens / task_tokens)),
        math.ceil(2 * n_words / task_tokens),
    )
    return Grid(frequent, side, task_tokens), n_tokens, n_words


def lookup_word_values(
    blocks: Sequence[DataFrame], requests: DataFrame, func: Callable[..., Sequence]
) -> DataFrame:
    """Look up the requested words and return ``(word, *values)`` parcels keyed by the requesting cell.

    ``func`` receives a block id and that block's parcel from each of ``blocks``, the first of which
    starts with the block's words. It returns arrays of values for those words.
    """

    def lookup_block(block_id: int, *inputs: Iterator[np.ndarray]) -> Iterator[dict]:
        if block_parcels := [parcel for parcels in inputs[:-1] for parcel in parcels]:
            words = block_parcels[0][0]
            values = func(block_id, *block_parcels)
            for codes, cells in inputs[-1]:
                indices = np.searchsorted(words[:-1], codes)
                found = words[indices] == codes
                yield to_parcels(
                    cells[found],
                    codes[found],
                    *(array[indices[found]] for array in values),
                )

    return map_parcels([*blocks, requests], lookup_block, PARCEL_SCHEMA)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, lower=True)
    return (
        np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN),
        words.counts + 1,
    )
