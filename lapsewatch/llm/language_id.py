"""Language identification with a small byte-level convolutional network.

The network embeds the bytes of a fixed-length window, then applies convolution filters of several widths,
max pooling and a softmax over languages (Kim, 2014, with bytes instead of words). Each text is split
into windows, and their predicted probabilities are averaged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.llm.descent import optimize_adam
from lapsewatch.llm.frames import sample_examples, with_struct_fields
from lapsewatch.llm.text import list_array, apply_text_udf, concat_ranges, struct_array

UNDETERMINED = "und"

# Filters are applied at WINDOW_SIZE start positions; those wider than one byte overlap the next window.
WINDOW_SIZE = 64
FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_DIM = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOW_BYTES = WINDOW_SIZE + _MAX_FILTER_WIDTH - 1
_BATCH_SIZE = 64

# This byte never occurs in valid UTF-8, so it is safe to use as padding.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class ByteNetwork:
    """Weights of the byte-level CNN. Each filter is a column of ``kernel``, zero-padded beyond its width."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        batches = (
            windows[start : start + _BATCH_SIZE]
            for start in range(0, len(windows), _BATCH_SIZE)
        )
        return self._classify(
            np.concatenate([self._convolve(batch)[2].max(axis=0) for batch in batches])
        )[1]

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each weight array, in field order."""
        ngrams, patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(windows))
        hidden, d_logits = self._classify(feature_maps.max(axis=0))
        d_logits[rows, targets] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (hidden > 0)
        d_kernel = np.einsum(
            "wfp,wf->pf", patches[max_positions, rows[:, None]], d_pooled
        ) * (self.kernel != 0)
        flat_indices = ngrams[max_positions, rows[:, None], :, None].astype(
            np.intp
        ) * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        d_embedding = np.bincount(
            flat_indices.ravel(),
            (d_pooled[:, :, None] * self.kernel.T).ravel(),
            self.embedding.size,
        )
        return [
            d_embedding.reshape(-1, EMBEDDING_DIM),
            d_kernel,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the feature maps, each indexed by position and window."""
        ngrams = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(
            WINDOW_SIZE * len(windows), -1
        )
        shape = (WINDOW_SIZE, len(windows), -1)
        return ngrams, patches.reshape(shape), (patches @ self.kernel).reshape(shape)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.kernel_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language labels of its outputs, in sorted order."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and ``score``, its probability averaged over the text's bytes.

        Ties resolve to the first language in sorted order. Null texts and texts without letters get ``und``
        with score 0, as do all texts if the model has no languages. All rows are preserved, including
        duplicates. Existing ``lang_pred`` and ``score`` columns are overwritten.
        """
        return with_struct_fields(
            docs,
            apply_text_udf(self._predict, "lang_pred string, score double"),
            ["lang_pred", "score"],
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            windows, counts = split_into_windows(texts.filter(has_letters))
            window_lengths = np.count_nonzero(
                windows[:, :WINDOW_SIZE] != _PADDING_BYTE, axis=1, keepdims=True
            )
            prob_sums = np.add.reduceat(
                self.network.probabilities(windows) * window_lengths,
                np.cumsum(counts) - counts,
            )
            lang_indices[has_letters], scores[has_letters] = prob_sums.argmax(
                axis=1
            ), prob_sums.max(axis=1) / prob_sums.sum(axis=1)
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            score=scores.round(6),
        )


def fit_language_identifier(
    docs: DataFrame,
    max_documents: int = 8_000,
    windows_per_document: int = 8,
    filters_per_width: int = 16,
    steps: int = 1_000,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text`` on a class-balanced sample of at most ``max_documents`` rows.

    Each document contributes up to ``windows_per_document`` evenly spaced windows. Rows with a null id, a
    null language or no letters are ignored. Use more filters and steps for many or closely related languages.
    """

    def sample_windows(texts: pa.Array) -> pa.Array:
        windows, counts = split_into_windows(texts)
        n_sampled = np.minimum(counts, windows_per_document)
        offsets = (
            concat_ranges(np.zeros_like(n_sampled), n_sampled) + 0.5
        ) * np.repeat(counts / n_sampled, n_sampled)
        indices = np.repeat(np.cumsum(counts) - counts, n_sampled) + offsets.astype(int)
        return list_array(
            n_sampled * _WINDOW_BYTES, windows[indices].ravel().view(np.int8)
        )

    labels = docs.select("doc_id", col("lang").alias("label"))
    examples = sample_examples(docs, labels, max_documents, seed, balanced=True).filter(
        col("text").rlike(r"\p{L}")
    )
    table = examples.select(
        "doc_id",
        "label",
        apply_text_udf(sample_windows, "array<tinyint>").alias("windows"),
    ).toArrow()
    table = table.sort_by("doc_id")
    languages, targets = np.unique(table["label"].to_numpy(), return_inverse=True)
    windows = (
        pc.list_flatten(table["windows"])
        .to_numpy()
        .view(np.uint8)
        .reshape(-1, _WINDOW_BYTES)
    )
    targets = np.repeat(
        targets, pc.list_value_length(table["windows"]).to_numpy() // _WINDOW_BYTES
    )
    rng = np.random.default_rng(seed)
    network = init_network(len(languages), filters_per_width, rng)

    def compute_batch_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(windows), size=_BATCH_SIZE)
        # Truncate about a quarter of the windows to simulate the padded final window of a text.
        lengths = rng.integers(2, 4 * _WINDOW_BYTES, size=(_BATCH_SIZE, 1))
        return network.gradients(
            np.where(np.arange(_WINDOW_BYTES) < lengths, windows[batch], _PADDING_BYTE),
            targets[batch],
        )

    if len(languages) > 1:
        optimize_adam(
            list(vars(network).values()), compute_batch_gradients, steps, rate=0.02
        )
    return LanguageIdentifier(tuple(languages), network)


def init_network(
    num_languages: int, filters_per_width: int, rng: np.random.Generator
) -> ByteNetwork:
    """Create a network with randomly initialized weights and zero biases."""
    kernel_mask = (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)[:, None]
        < np.repeat(FILTER_WIDTHS, filters_per_width) * EMBEDDING_DIM
    )
    return ByteNetwork(
        embedding=rng.normal(0, 0.3, (256, EMBEDDING_DIM)).astype(np.float32),
        kernel=(rng.normal(0, 0.2, kernel_mask.shape) * kernel_mask).astype(np.float32),
        kernel_bias=np.zeros(kernel_mask.shape[1]),
        output=rng.normal(0, 0.1, (kernel_mask.shape[1], num_languages)),
        output_bias=np.zeros(num_languages),
    )


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split non-empty texts into padded byte windows. Return one row per window and the window count per text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    counts = np.array([-(-len(text) // WINDOW_SIZE) for text in encoded])
    padded = b"".join(
        text.ljust((count + 1) * WINDOW_SIZE, bytes([_PADDING_BYTE]))
        for text, count in zip(encoded, counts)
    )
    all_windows = sliding_window_view(np.frombuffer(padded, np.uint8), _WINDOW_BYTES)[
        ::WINDOW_SIZE
    ]
    return (
        all_windows[concat_ranges(np.cumsum(counts + 1) - (counts + 1), counts)],
        counts,
    )
