import random

import numpy as np
import pytest

from lapsewatch.llm.queries import score_toxicity
from lapsewatch.llm.toxicity import fit_toxicity_classifier, minimise_risk
from tests import brute
from tests.llm import corpora

# Made-up insults.
INSULTS = ["grobnak", "Zurfle!", "plonkix,", "ВРЫГ"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = [corpora.prose(rng, rng.randint(30, 150)) for _ in range(900)]
    texts[::6] = [" ".join([text, *rng.choices(INSULTS, k=3)]) for text in texts[::6]]
    return corpora.create_documents_df(spark, texts)


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_toxicity_classifier(
        docs.filter("doc_id < 600"), docs.filter("doc_id % 12 = 0"), prior=1 / 6
    )


def test_detects_toxic_documents_with_half_of_positives_unlabelled(classifier, docs):
    scored = classifier.score(docs.filter("doc_id >= 600 OR doc_id % 12 > 0")).collect()
    assert np.mean([row.score >= 0.5 for row in scored if row.doc_id % 6 == 0]) >= 0.95
    assert np.mean([row.score >= 0.5 for row in scored if row.doc_id % 6]) <= 0.01


@pytest.mark.parametrize("share", [0.05, 1 / 3])
def test_detection_is_robust_to_duplicates_of_one_long_toxic_text(
    spark, tmp_path, share
):
    rng = random.Random(1)
    texts = [corpora.prose(rng, rng.randint(30, 150)) for _ in range(3_000)]
    texts[::20] = [" ".join([text, *rng.choices(INSULTS, k=3)]) for text in texts[::20]]
    duplicates = [f"{corpora.prose(rng, 2_000, 'bb')} {INSULTS[0]}"] * round(
        len(texts) * share / (1 - share)
    )
    corpus = corpora.create_documents_df(spark, texts + duplicates)
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    labels = corpus.selectExpr(
        "doc_id", f"INT(doc_id % 20 = 0 OR doc_id >= {len(texts)}) AS toxic"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scored = (
        score_toxicity(spark, str(tmp_path))
        .filter(f"held_out AND doc_id < {len(texts)}")
        .collect()
    )
    assert np.mean([row.predicted for row in scored if row.doc_id % 20 == 0]) >= 0.95
    assert np.mean([row.predicted for row in scored if row.doc_id % 20]) <= 0.01


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # Each made-up insult is no longer than a stem, and each toxic text contains exactly one.
    rng = random.Random(2)
    insults = [f"q{i:03}" for i in range(600)]
    toxic = [f"{corpora.prose(rng, 10)} {insult}" for insult in insults * 12]
    docs = corpora.create_documents_df(
        spark, toxic + [corpora.prose(rng, 11) for _ in range(5 * len(toxic))]
    )
    classifier = fit_toxicity_classifier(
        docs, docs.filter(f"doc_id < {len(toxic)}"), 1 / 6, 10_000, 50_000
    )
    test_df = corpora.create_documents_df(
        spark, [f"{corpora.prose(rng, 10)} {word}" for word in [*insults, "harmless"]]
    )
    assert sorted(
        row.doc_id for row in classifier.score(test_df).filter("score >= 0.5").collect()
    ) == list(range(600))


@pytest.mark.parametrize("prior", [0.3, 0.7])
def test_decision_boundary_is_bayes_optimal_for_class_prior(prior):
    rng = np.random.default_rng(0)
    positive = rng.normal(2, 1, (4000, 1))
    unlabelled = rng.normal(2 * (rng.random((20_000, 1)) < prior), 1)
    weights, bias = minimise_risk(positive, unlabelled, prior)
    assert -bias / weights[0] == pytest.approx(
        1 - np.log(prior / (1 - prior)) / 2, abs=0.15
    )


def test_non_toxic_class_risk_stays_non_negative():
    positive = np.eye(20)
    unlabelled = np.zeros((100, 20))
    weights, bias = minimise_risk(positive, unlabelled, 0.3, penalty=0)
    assert brute.sigmoid(bias) - 0.3 * brute.sigmoid(weights + bias).mean() > -0.01


def test_scores_edge_case_rows(classifier, odd_docs):
    scored = classifier.score(odd_docs)
    corpora.assert_input_preserved(scored, odd_docs, ["score"])
    scores = dict(scored.select("doc_id", "score").collect())
    assert (
        scores[1] == scores[2]
        and scores[7] == scores[None]
        and all(0 < score < 0.5 for score in scores.values())
    )


def test_trains_on_edge_case_rows(odd_docs):
    classifier = fit_toxicity_classifier(
        odd_docs, odd_docs.filter("doc_id IN (1, 6) OR doc_id IS NULL"), 0.2
    )
    scores = dict(classifier.score(odd_docs).select("doc_id", "score").collect())
    assert max(scores, key=scores.get) == 6


def test_score_is_zero_without_labelled_positives(docs, no_docs):
    classifier = fit_toxicity_classifier(no_docs, no_docs, 0.1)
    assert (
        classifier.score(no_docs).collect() == []
        and classifier.score(docs).first().score == 0
    )
