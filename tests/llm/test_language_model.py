import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import seating
from lapsewatch.llm.language_model import fit_language_model
from lapsewatch.llm.parcels import unpack
from lapsewatch.llm.text import Words
from tests.llm import corpora


def tokens(text):
    return [*corpora.words(text, lower=True), None]


def generate_markov_text(rng, length):
    """Generate text from a Markov chain in which each word has three possible successors."""
    steps = np.cumsum(rng.choices([1, 2, 5], [6, 3, 1], k=length))
    return " ".join(f"W{step % 40}" for step in steps)


def enumerate_seatings(n_customers):
    """Yield the table sizes of every Chinese restaurant process seating of ``n_customers``."""
    if not n_customers:
        yield []
    for sizes in enumerate_seatings(n_customers - 1) if n_customers else ():
        yield [*sizes, 1]
        yield from (
            [*sizes[:index], sizes[index] + 1, *sizes[index + 1 :]]
            for index in range(len(sizes))
        )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return (
        [generate_markov_text(rng, 60) for _ in range(80)]
        + ["again " * 9_000, None, "", "Straße é É once"] * 2
        + ["only here"]
    )


@pytest.fixture(scope="module")
def model(spark, texts):
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, texts))
    return fit_language_model(docs, burn_in=1, samples=2, task_tokens=2_000)


def get_stored_seating(model, sample):
    """Return customer and table counts per bigram and parent restaurant table counts per word, keyed by word codes."""
    bigram_tables = {key: unpack(data) for key, data in sample.pairs.collect()}
    word_states = {key: unpack(data) for key, data in sample.words.collect()}
    bigrams, parent_tables = {}, Counter()
    for cell in model.cells.filter("single IS NOT NULL").collect():
        bigrams |= dict.fromkeys(map(tuple, unpack(cell.single).T.tolist()), (1, 1))
        for (context, word, count), n_tables in zip(
            unpack(cell.repeated).T.tolist(), bigram_tables[cell.key][0]
        ):
            bigrams[context, word] = count, n_tables
    for key, data in model.words.collect():
        parent_tables.update(dict(zip(unpack(data)[0].tolist(), word_states[key][2])))
    return bigrams, parent_tables


def build_reference_predictor(model, sample):
    """Return a function that computes the textbook Pitman-Yor predictive probability for one stored seating."""
    (bigrams, parent_tables), (d, d0, theta0), theta = (
        get_stored_seating(model, sample),
        model.prior,
        sample.totals.strength,
    )
    customers = Counter()
    tables = Counter()
    parent_customers = Counter()
    for (context, word), (count, n_tables) in bigrams.items():
        assert 1 <= n_tables <= count
        customers[context] += count
        tables[context] += n_tables
        parent_customers[word] += n_tables
    assert all(
        1 <= parent_tables[word] <= count for word, count in parent_customers.items()
    )
    base_mass = (theta0 + d0 * parent_tables.total()) / (len(parent_tables) + 1)
    normalizer = theta0 + parent_customers.total()

    def predict_probability(context, word):
        parent_prob = (
            parent_customers[word] - d0 * parent_tables[word] + base_mass
        ) / normalizer
        count, n_tables = bigrams.get((context, word), (0, 0))
        return (count - d * n_tables + (theta + d * tables[context]) * parent_prob) / (
            theta + customers[context]
        )

    return predict_probability


def encode_words(model, text):
    ranks = {
        word_hash: rank for rank, word_hash in enumerate(model.grid.frequent.tolist())
    }
    hashes = [
        0,
        *Words(pa.array([text], pa.string()), lower=True)
        .hashes()
        .view(np.int64)
        .tolist(),
        0,
    ]
    return [ranks.get(word_hash, word_hash | -(2**63)) for word_hash in hashes]


def test_sampled_table_counts_match_exact_conditional_distribution():
    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        weights[len(sizes)] += math.prod(
            1.3 * math.gamma(size - 0.6) / math.gamma(0.4) for size in sizes
        )
    samples = seating.sample_table_counts(
        np.full(100_000, 6), np.full(100_000, 1.3), 0.6, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.005
    )


@pytest.mark.parametrize("rate", [0.01, 1, 30, 3000])
def test_asymptotic_sampler_approximates_exact_distribution(rate):
    log_weights = seating.log_stirling_numbers(0.75, 400)[400] + np.arange(
        401
    ) * math.log(rate)
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = pmf @ np.arange(401)
    samples = seating.sample_table_counts(
        np.full(4000, 400), np.full(4000, float(rate)), 0.75, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03, abs=0.15)
    assert samples.std() == pytest.approx(
        math.sqrt(pmf @ (np.arange(401) - mean) ** 2), rel=0.1, abs=0.1
    )


def test_recovers_strength_parameter_from_simulated_data():
    rng = np.random.default_rng(0)
    tables = np.zeros(3000, int)
    for n_customers in range(200):
        tables += rng.random(len(tables)) < (20 + 0.5 * tables) / (20 + n_customers)
    log_likelihood = seating.strength_log_likelihood(
        np.full(len(tables), 200), tables, 0.5
    )
    assert seating.sample_strength(log_likelihood, rng) == pytest.approx(20, rel=0.15)


def test_counts_all_bigrams(model, texts):
    expected = Counter(
        bigram for text in texts for bigram in pairwise(encode_words(model, text))
    )
    assert {
        bigram: count
        for bigram, (count, _) in get_stored_seating(model, model.samples[0])[0].items()
    } == expected


def test_scores_match_predictions_averaged_over_samples(spark, model, texts):
    fluent_text = generate_markov_text(random.Random(1), 300)
    eval_texts = [
        fluent_text,
        " ".join(fluent_text.split()[::-1]),
        *texts[75:],
        " \n",
        "never seen w1 before",
        "w1 w2 " * 30_000,
    ]
    rows = [
        *enumerate(eval_texts),
        (None, fluent_text),
        (-1, fluent_text),
        (-1, fluent_text),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.frame(spark, rows, "doc_id bigint, text string")
    )
    duplicate_id_row, *scored_rows = sorted(model.score(docs).collect())
    counts = Counter(token for text in texts for token in tokens(text))
    predictors = [build_reference_predictor(model, sample) for sample in model.samples]
    assert (model.train_tokens, model.vocabulary_size) == (counts.total(), len(counts))
    for row, text in zip(scored_rows, eval_texts, strict=True):
        doc_tokens, bigram_counts = tokens(text), Counter(
            pairwise(encode_words(model, text))
        )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (model.train_tokens + len(counts) + 1))
            for token in doc_tokens
        )
        score = sum(
            n * math.log10(np.mean([predict(*bigram) for predict in predictors]))
            for bigram, n in bigram_counts.items()
        )
        n_in_vocab = sum(token in counts for token in doc_tokens)
        assert row[1:] == pytest.approx(
            (
                len(doc_tokens),
                n_in_vocab,
                unigram_score,
                score,
                10 ** (-score / len(doc_tokens)),
            )
        )
    assert scored_rows[0].perplexity < 3 and scored_rows[1].perplexity > 100
    assert duplicate_id_row.score == pytest.approx(2 * scored_rows[0].score)


def test_predictive_probabilities_sum_to_one(model, texts):
    vocabulary = {
        code for text in [*texts, "unknown"] for code in encode_words(model, text)
    }
    predict = build_reference_predictor(model, model.samples[-1])
    for context in encode_words(model, "w1 again only unknown"):
        assert sum(predict(context, word) for word in vocabulary) == pytest.approx(1)


def test_empty_training_set_treats_all_tokens_as_out_of_vocabulary(spark, no_docs):
    model = fit_language_model(no_docs, burn_in=0, samples=1)
    assert model.score(corpora.create_documents_df(spark, ["a b"])).collect() == [
        (0, 3, 0, 0, 0, 1)
    ]
    assert model.score(no_docs).collect() == []
