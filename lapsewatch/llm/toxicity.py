"""Toxicity classification from positive labels only, using non-negative positive-unlabelled (nnPU) learning.

Moderators confirm toxic documents but rarely label non-toxic ones. The negative-class loss is
therefore estimated as the loss on unlabelled text minus the part that the class prior attributes to
toxic text. A flexible model can drive that estimate below zero by overfitting, so training switches
to gradient ascent on it whenever it turns negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    zeroifnull,
)

from lapsewatch.llm.descent import optimize_adam
from lapsewatch.llm.frames import sample_examples
from lapsewatch.llm.text import (
    Words,
    byte_set,
    list_array,
    apply_text_udf,
    find_indices,
    struct_array,
)
from lapsewatch.sources.storage import materialize

# A text's terms are its lowercased words without punctuation, plus their stems (prefixes of this length).
STEM_BYTES = 4
_TERM_BYTES = byte_set(byte for byte in range(256) if byte > 127 or chr(byte).isalnum())

# Critical value of the G-test at p = 0.001 (chi-square, one degree of freedom).
MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: non-zero ``values``, their ``columns``, and per-row entry counts in ``lengths``."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    # Make NumPy defer ``vector @ rows`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @property
    def shape(self) -> tuple[int, int]:
        return len(self), self.width

    def __len__(self) -> int:
        return len(self.lengths)

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self), vector.dtype)
        non_empty = self.lengths > 0
        starts = np.cumsum(self.lengths) - self.lengths
        sums[non_empty] = np.add.reduceat(
            self.values * vector[self.columns], starts[non_empty]
        )
        return sums

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * np.repeat(vector, self.lengths), self.width
        )


type Matrix = np.ndarray | SparseRows


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear classifier over the :func:`term_densities` of hashed terms."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1], where 0.5 or higher means toxic.

        Null and empty texts score the same as texts with no known terms. All rows are kept, including
        duplicates, and scored on their full text. An existing ``score`` column is overwritten.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(term_densities(texts, self.terms) @ self.weights + self.bias)
            )

        return docs.withColumn("score", apply_text_udf(score_texts, "double"))


def fit_toxicity_classifier(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
    seed: int = 0,
) -> ToxicityClassifier:
    """Fit a classifier with the ``doc_id`` values in ``confirmed`` as positives and ``docs`` as unlabelled data.

    Texts are deduplicated, so ``prior`` is the toxic fraction of distinct texts: see :func:`toxic_fraction`.
    At most ``max_confirmed`` positive and ``max_unlabelled`` unlabelled texts are sampled, and every
    discriminative term becomes a feature. With no confirmed documents or a prior of 0, every text scores 0.
    Null ids are ignored, and duplicate ids count once.
    """
    text_hashes = materialize(_text_hashes(docs))

    def sample_distinct(candidates: DataFrame, label: bool, limit: int) -> DataFrame:
        deduplicated = candidates.groupBy("text_hash").agg(
            F.min("doc_id").alias("doc_id")
        )
        return sample_examples(
            docs,
            deduplicated.select("doc_id", lit(label).alias("label")),
            limit,
            seed + label,
        )

    toxic_hashes = text_hashes.join(confirmed.select("doc_id"), "doc_id", "left_semi")
    examples = materialize(
        sample_distinct(toxic_hashes, True, max_confirmed).union(
            sample_distinct(text_hashes, False, max_unlabelled)
        )
    )
    n_confirmed, n_unlabelled = examples.selectExpr(
        "count_if(label)", "count_if(NOT label)"
    ).first()
    if not n_confirmed or not prior:
        return ToxicityClassifier(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    terms = _select_discriminative_terms(
        examples, n_confirmed / (n_confirmed + n_unlabelled)
    )
    positive, unlabelled = (
        _collect_densities(examples.filter(condition), terms)
        for condition in ("label", "NOT label")
    )
    return ToxicityClassifier(terms, *minimise_risk(positive, unlabelled, prior))


def toxic_fraction(docs: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of distinct labelled texts that are toxic, or 0 if there are none.

    ``labels`` has rows ``(doc_id, label)``, with 1 for toxic and 0 for non-toxic. A text is toxic if any
    of its duplicates is.
    """
    labelled = _text_hashes(docs).join(labels.select("doc_id", "label"), "doc_id")
    return (
        labelled.groupBy("text_hash")
        .agg(F.max("label").alias("label"))
        .agg(avg("label"))
        .first()[0]
        or 0.0
    )


def minimise_risk(
    positive: Matrix,
    unlabelled: Matrix,
    prior: float,
    penalty: float = 0.02,
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk under the sigmoid loss.

    Weights are constrained to be non-negative, so benign words cannot offset toxic ones. ``penalty`` is
    the L1 regularisation strength, in units of one positive example's loss.
    """
    weights = np.zeros(positive.shape[1], np.float32)
    bias = np.zeros(1, np.float32)

    def compute_gradients() -> list[np.ndarray]:
        np.maximum(weights, 0, out=weights)
        positive_scores = _sigmoid(positive @ weights + bias)
        unlabelled_scores = _sigmoid(unlabelled @ weights + bias)
        positive_grad = prior * positive_scores * (1 - positive_scores)
        unlabelled_grad = unlabelled_scores * (1 - unlabelled_scores)
        if unlabelled_scores.mean() - prior * positive_scores.mean() >= 0:
            # Positives count twice: in the positive-class loss and in the correction to the negative-class loss.
            positive_grad *= -2
        else:
            unlabelled_grad *= -1
        weight_grad = positive_grad @ positive / len(
            positive
        ) + unlabelled_grad @ unlabelled / len(unlabelled)
        return [
            weight_grad + penalty * prior / len(positive),
            positive_grad.mean() + unlabelled_grad.mean(),
        ]

    optimize_adam([weights, bias], compute_gradients, steps, rate=0.3)
    return weights.clip(0).astype(float), float(bias[0])


def term_densities(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Return the square root of each term's frequency per 100 words, as one sparse row per text.

    Text length is floored at 100 words to limit the influence of a single word in a short text.
    """
    words, term_hashes = _extract_terms(texts)
    columns = find_indices(term_hashes.ravel(), terms)
    matches = np.flatnonzero(columns >= 0)
    flat_indices, counts = np.unique(
        words.owners[matches // 2] * len(terms) + columns[matches], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(terms))
    frequencies = 100 * counts / np.maximum(words.counts, 100)[rows]
    lengths = np.bincount(rows, minlength=len(texts))
    return SparseRows(
        lengths,
        columns.astype(np.int32),
        np.sqrt(frequencies, dtype=np.float32),
        len(terms),
    )


def _collect_densities(examples: DataFrame, terms: np.ndarray) -> SparseRows:
    """Collect the :func:`term_densities` of the examples to the driver, ordered by ``doc_id``."""

    def extract_features(texts: pa.Array) -> pa.Array:
        densities = term_densities(texts, terms)
        return list_array(
            densities.lengths,
            struct_array(column=densities.columns, value=densities.values),
        )

    features_col = apply_text_udf(
        extract_features, "array<struct<column: int, value: float>>"
    )
    rows = (
        examples.select("doc_id", features_col.alias("row"))
        .toArrow()
        .sort_by("doc_id")["row"]
    )
    columns, values = (field.to_numpy() for field in pc.list_flatten(rows).flatten())
    return SparseRows(
        pc.list_value_length(rows).to_numpy(), columns, values, len(terms)
    )


def _text_hashes(docs: DataFrame) -> DataFrame:
    """Return rows ``(doc_id, text_hash)``, where duplicate texts share a hash."""
    return docs.selectExpr("doc_id", "xxhash64(coalesce(text, '')) AS text_hash")


def _extract_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the tokenised words and two hashes per word: one of the full word and one of its stem."""
    words = Words(pc.utf8_lower(texts), word_bytes=_TERM_BYTES)
    return words, np.column_stack([words.hashes(), ~words.hashes(STEM_BYTES)]).view(
        np.int64
    )


def _select_discriminative_terms(
    examples: DataFrame, positive_fraction: float
) -> np.ndarray:
    """Return the sorted hashes of terms significantly overrepresented in confirmed documents, by the G-test.

    If the sample is too small for any term to reach ``MIN_G_STATISTIC``, fall back to all overrepresented terms.
    """

    def list_terms(texts: pa.Array) -> pa.Array:
        words, term_hashes = _extract_terms(texts)
        return list_array(2 * words.counts, term_hashes.ravel())

    terms = examples.select(
        "label", apply_text_udf(list_terms, "array<bigint>").alias("terms")
    )
    counts = terms.select(
        "label", explode(array_distinct("terms")).alias("term")
    ).groupBy("term")
    counts = counts.agg(count_if("label").alias("toxic"), count("*").alias("n"))
    n_toxic = col("toxic")
    n_unlabelled = col("n") - col("toxic")
    n = col("n")
    log_likelihood_ratio = n_toxic * log(n_toxic / n / positive_fraction)
    log_likelihood_ratio += zeroifnull(
        n_unlabelled * log(n_unlabelled / n / (1 - positive_fraction))
    )
    overrepresented = counts.filter(n_toxic > positive_fraction * n)
    selected = (
        overrepresented.filter(2 * log_likelihood_ratio >= MIN_G_STATISTIC)
        .select("term")
        .toArrow()
    )
    if not len(selected):
        selected = overrepresented.select("term").toArrow()
    return np.sort(selected["term"].to_numpy())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
