"""Word shingle sets, and an exact prefix filter that rules out documents that cannot have a near-duplicate."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lapsewatch.llm.parcels import (
    PARCEL_SCHEMA,
    batch_matrices,
    map_parcels,
    sum_by_key,
    to_parcels,
    to_shards,
)
from lapsewatch.llm.text import (
    Words,
    list_array,
    map_texts,
    apply_text_udf,
    concat_ranges,
    run_starts,
    splitmix64,
    struct_array,
)

# Number of shingles a task sorts at a time.
TASK_SHINGLES = 1 << 20

# Each counted document emits at least one shingle, so this bounds the documents aggregated per task.
_BUCKETS_PER_SHARD = 4


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and the shingle hashes, sorted within each text.

    Only A-Z are lowercased. A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = Words(texts, lower=True)
    hashes, is_shingle = words.windows(width)
    is_shingle[words.bounds[:-1][words.counts > 0]] = True
    hashes = hashes[is_shingle].view(np.int64)
    text_indices = words.owners[is_shingle]
    for start, stop in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    ):
        hashes[start:stop].sort()
    distinct_indices = run_starts(text_indices, hashes)
    return (
        np.bincount(text_indices[distinct_indices], minlength=len(texts)),
        hashes[distinct_indices],
    )


def shingles(width: int) -> Column:
    """Return an array column with the distinct shingle hashes of ``text``."""
    return apply_text_udf(
        lambda texts: list_array(*shingle_sets(texts, width)), "array<bigint>"
    )


def set_digest(width: int) -> Column:
    """Return a struct column with the ``size`` and a 128-bit hash of the shingle set of ``text``."""

    def compute_digest(texts: pa.Array) -> pa.Array:
        sizes, hashes = shingle_sets(texts, width)
        offsets = np.append(0, np.cumsum(sizes))
        parts = (hashes, splitmix64(hashes.view(np.uint64)).view(np.int64))
        high, low = (np.diff(np.append(0, np.cumsum(part))[offsets]) for part in parts)
        return struct_array(size=sizes, high=high, low=low)

    return apply_text_udf(compute_digest, "size bigint, high bigint, low bigint")


def count_unshared_shingles(
    docs: DataFrame, width: int, threshold: Fraction, n_shingles: int
) -> DataFrame:
    """Return rows ``(doc_id, private)`` counting each document's prefix shingles found in no other row's prefix.

    A set's prefix is its smallest hashes, a fixed fraction of the set somewhat above ``1 - threshold``.
    The number missing from a near-duplicate's prefix is at most ``1 - threshold`` times the set size, plus
    one for rounding, so a document with more unshared shingles has no near-duplicate. Shingles are shuffled
    as a 32-bit hash and a bucket, which is safe because a collision can only lower the count.
    """
    prefix_fraction = min(1.0, 1.7 * float(1 - threshold))
    n_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        int(prefix_fraction * n_shingles) // TASK_SHINGLES + 1,
    )

    def build_postings(batch: pa.RecordBatch) -> np.ndarray:
        sizes, hashes = shingle_sets(batch["text"], width)
        prefix_lengths = np.ceil(prefix_fraction * sizes).astype(np.int64)
        prefix_hashes = splitmix64(
            hashes[concat_ranges(np.cumsum(sizes) - sizes, prefix_lengths)].view(
                np.uint64
            )
        )
        keys = (prefix_hashes >> 32) % n_buckets << 32 | prefix_hashes & 0xFFFFFFFF
        return np.stack(
            [keys.view(np.int64), np.repeat(batch["doc_id"].to_numpy(), prefix_lengths)]
        )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, doc_ids in batch_matrices(
            map(build_postings, batches), TASK_SHINGLES
        ):
            keys, doc_ids, is_shared = _combine_by_key(
                keys, doc_ids, np.zeros_like(keys)
            )
            yield pa.record_batch(to_parcels(keys >> 32, keys, doc_ids, is_shared))

    def count_unshared(_: int, parcels: Iterator[np.ndarray]) -> Iterator[dict]:
        combined = np.zeros((3, 0), np.int64)
        for batch in batch_matrices(parcels, 2 * TASK_SHINGLES):
            combined = _combine_by_key(*np.concatenate([combined, batch], axis=1))
        yield to_shards(
            -(-n_buckets // _BUCKETS_PER_SHARD),
            *np.unique(combined[1, combined[2] == 0], return_counts=True)
        )

    def sum_counts(_: int, parcels: Iterator[np.ndarray]) -> Iterator[dict]:
        yield dict(zip(("doc_id", "private"), sum_by_key(parcels, 1, 2, TASK_SHINGLES)))

    partial_counts = map_parcels(
        [map_texts(docs.select("doc_id", "text"), emit_postings, PARCEL_SCHEMA)],
        count_unshared,
        PARCEL_SCHEMA,
    )
    return map_parcels([partial_counts], sum_counts, "doc_id bigint, private bigint")


def _combine_by_key(
    keys: np.ndarray, doc_ids: np.ndarray, is_shared: np.ndarray
) -> np.ndarray:
    """Return one matrix column per distinct key: the key, one of its document ids, and whether it is shared."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    first = order[starts]
    return np.stack(
        [
            keys[first],
            doc_ids[first],
            is_shared[first] | (np.diff(starts, append=len(keys)) > 1),
        ]
    )
