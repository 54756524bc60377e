import random

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm.language_id import (
    WINDOW_SIZE,
    ByteNetwork,
    split_into_windows,
    fit_language_identifier,
    init_network,
)
from tests.llm import corpora


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    languages = rng.choices(list(corpora.SYLLABLES), [10, 3, 1], k=500)
    rows = [
        (100 + index, corpora.prose(rng, rng.randint(4, 80), lang), lang, None)
        for index, lang in enumerate(languages)
    ]
    return corpora.with_conflicting_columns(
        corpora.frame(spark, rows + corpora.EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="module")
def identifier(docs):
    return fit_language_identifier(
        docs.filter("NOT doc_id BETWEEN 400 AND 600"), max_documents=150, steps=200
    )


def test_predicts_language_of_held_out_documents(identifier, docs):
    assert identifier.languages == ("aa", "bb", "cc")
    predictions = identifier.predict(
        docs.filter("doc_id BETWEEN 400 AND 600")
    ).collect()
    assert (
        np.mean(
            [row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions]
        )
        >= 0.99
    )


def test_prediction_uses_full_text_not_just_prefix(spark, identifier):
    rng = random.Random(1)
    prefix = corpora.prose(rng, 3000, "aa")
    suffix = corpora.prose(rng, 6000, "bb")
    prediction = identifier.predict(
        corpora.create_documents_df(spark, [f"{prefix} {suffix}"])
    ).first()
    suffix_fraction = len(suffix.encode()) / len((prefix + suffix).encode())
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(suffix_fraction, abs=0.02),
    )


def test_windows_cover_each_byte_exactly_once():
    texts = ["a", "é" * WINDOW_SIZE, "x" * (WINDOW_SIZE + 1)]
    windows, counts = split_into_windows(pa.array(texts))
    assert counts.tolist() == [1, 2, 2]
    assert windows[:, :WINDOW_SIZE].tobytes().replace(b"\xff", b"").decode() == "".join(
        texts
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(weights.astype(float) for weights in vars(init_network(3, 2, rng)).values())
    )
    windows, _ = split_into_windows(pa.array([corpora.prose(random.Random(0), 40)]))
    targets = rng.integers(3, size=len(windows))

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[np.arange(len(windows)), targets]
        ).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(windows, targets)
    ):
        step = 1e-7 * rng.normal(size=weights.shape) * (gradient != 0)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (step * gradient).sum(), rel=1e-3
        )


def test_predicts_language_of_edge_case_rows(identifier, odd_docs):
    predictions_df = identifier.predict(odd_docs)
    corpora.assert_input_preserved(predictions_df, odd_docs, ["lang_pred", "score"])
    predictions = {
        row.doc_id: row[1:]
        for row in predictions_df.select("doc_id", "lang_pred", "score").collect()
    }
    assert {
        doc_id for doc_id, prediction in predictions.items() if prediction == ("und", 0)
    } == {1, 2, 3, 5}
    assert (
        predictions[7] == predictions[None]
        and predictions[7][0] == predictions[2**62 + 1][0] == "aa"
    )


def test_empty_training_set_predicts_undetermined_language(docs, no_docs):
    identifier = fit_language_identifier(no_docs)
    assert (
        identifier.predict(no_docs).collect() == []
        and identifier.predict(docs).first().lang_pred == "und"
    )
