"""A k-nearest-neighbour classifier for document quality.

Texts are converted to TF-IDF vectors over hashed words and word shapes, then reduced to latent semantic
vectors with a truncated SVD. The labelled vectors are broadcast, and each task multiplies blocks of its
documents against all of them, so the neighbour search is exact and no text is shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewatch.llm.frames import sample_examples
from lapsewatch.llm.text import Words, list_array, map_texts, apply_text_udf

WORD_TERMS = 1024

# A word's shape combines the character classes of its first and last bytes with its bucketed length.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ]
)
_LENGTH_CLASS = np.array([0, 0, 1, 1, 2, 2, 2, 3])
_SHAPES = (len(_CHAR_CLASSES) + 1, len(_CHAR_CLASSES) + 1, 4)

# One extra term counts consecutive duplicate words.
NUM_TERMS = WORD_TERMS + int(np.prod(_SHAPES)) + 1

_BLOCK_PRODUCTS = 1 << 20
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityClassifier:
    """A projection from term weights to latent vectors, plus the training examples' unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, docs: DataFrame, n_neighbours: int = 10) -> DataFrame:
        """Add ``score``, the mean label of the nearest examples weighted by cosine similarity.

        Examples tied with the k-th neighbour are included, and those with a similarity of 0 or less are
        excluded. A text with no neighbours, such as a null or empty one, gets the mean of all labels, or
        0.5 if there are none. Every row, including duplicates, is kept and scored on its full text. An
        existing ``score`` column is overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.projection, self.vectors, self.labels)
        )

        def score_texts(texts: pa.Array) -> pa.Array:
            projection, vectors, labels = broadcast_model.value
            return pa.array(
                knn_vote(
                    _normalize_rows(term_weights(texts) @ projection),
                    vectors,
                    labels,
                    n_neighbours,
                )
            )

        return docs.withColumn("score", apply_text_udf(score_texts, "double"))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    n_components: int = 48,
    seed: int = 0,
) -> QualityClassifier:
    """Fit on at most ``max_examples`` documents labelled 0 or 1 by the ``(doc_id, label)`` rows of ``labels``.

    ``max_examples`` also bounds the broadcast size. Document frequencies are computed over all of
    ``docs``. Null labels and labels with no matching document are ignored.
    """
    idf = _inverse_document_frequencies(docs)

    def vectorize(texts: pa.Array) -> pa.Array:
        return list_array(np.full(len(texts), NUM_TERMS), term_weights(texts).ravel())

    examples = sample_examples(docs, labels, max_examples, seed)
    table = examples.select(
        "doc_id", "label", apply_text_udf(vectorize, "array<float>").alias("weights")
    ).toArrow()
    table = table.sort_by("doc_id")
    blocks = [
        batch["weights"].flatten().to_numpy().reshape(-1, NUM_TERMS)
        for batch in table.to_batches(1024)
    ]
    gram = np.zeros((NUM_TERMS, NUM_TERMS))
    for block in blocks:
        tfidf = _normalize_rows(block * idf)
        gram += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = (
        idf[:, None] * eigenvectors[:, eigenvalues > _EPSILON][:, -n_components:]
    )
    vectors = np.concatenate(
        [projection[:0], *(_normalize_rows(block @ projection) for block in blocks)]
    )
    return QualityClassifier(
        projection, vectors, table["label"].to_numpy().astype(float)
    )


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the term counts, with one row per text."""
    words = Words(texts)
    hashes = words.hashes()
    length_class = _LENGTH_CLASS[
        np.minimum(words.ends - words.starts, len(_LENGTH_CLASS) - 1)
    ]
    first_class = _CHAR_CLASS_BY_BYTE[words.data[words.starts]]
    last_class = _CHAR_CLASS_BY_BYTE[words.data[words.ends - 1]]
    row_offsets = words.owners * NUM_TERMS
    repeat_offsets = row_offsets[1:][
        (hashes[1:] == hashes[:-1]) & (row_offsets[1:] == row_offsets[:-1])
    ]
    flat_indices = [
        row_offsets + (hashes % WORD_TERMS).astype(np.int64),
        row_offsets
        + WORD_TERMS
        + np.ravel_multi_index((first_class, last_class, length_class), _SHAPES),
        repeat_offsets + NUM_TERMS - 1,
    ]
    counts = np.bincount(np.concatenate(flat_indices), minlength=len(texts) * NUM_TERMS)
    return np.sqrt(counts, dtype=np.float32).reshape(-1, NUM_TERMS)


def knn_vote(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each query's nearest vectors. Rows must have L2 norm 1 or 0."""
    if not len(labels):
        return np.full(len(queries), 0.5)
    scores = np.full(len(queries), labels.mean())
    kth = -min(n_neighbours, len(labels))
    block_size = max(1, _BLOCK_PRODUCTS // len(labels))
    for start in range(0, len(queries), block_size):
        similarities = queries[start : start + block_size] @ vectors.T
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _EPSILON, _EPSILON
        )
        query_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= min_similarity), len(labels)
        )
        weights = similarities[query_idx, neighbour_idx]
        positive_weight, total_weight = (
            np.bincount(query_idx, votes, len(similarities))
            for votes in (weights * labels[neighbour_idx], weights)
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + block_size],
            where=total_weight > 0,
        )
    # Round for reproducibility: the low-order bits of a product depend on the row's position in its block.
    return scores.round(9)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in batches:
            counts += np.append(
                np.count_nonzero(term_weights(batch["text"]), axis=0), len(batch)
            )
        yield pa.record_batch({"term": np.arange(NUM_TERMS + 1), "n": counts})

    totals = np.zeros(NUM_TERMS + 1)
    for term, n in (
        map_texts(
            docs.select("text"), count_document_frequencies, "term bigint, n bigint"
        )
        .groupBy("term")
        .sum("n")
        .collect()
    ):
        totals[term] = n
    return 1 + np.log((1 + totals[NUM_TERMS]) / (1 + totals[:NUM_TERMS]))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > _EPSILON)
