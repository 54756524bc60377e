"""A hierarchical Pitman-Yor bigram language model (Teh, 2006), trained on every token of a corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words
that follow it. Each table contributes one customer to a shared parent restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word. A Gibbs sweep is one Spark job over
the grid of :mod:`bigrams`: blocks sample word weights, cells resample table counts, and blocks then
aggregate those counts and resample the parent. Only a few totals are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from lapsewatch.llm import seating
from lapsewatch.llm.bigrams import Grid, lookup_word_values, plan_grid
from lapsewatch.llm.parcels import (
    PARCEL_SCHEMA,
    batch_matrices,
    concat_matrices,
    map_parcels,
    pack,
    select_parcels,
    sum_by_key,
    to_shards,
)
from lapsewatch.llm.text import factorize, find_indices
from lapsewatch.sources.storage import materialize, create_small_df

# Maximum number of skewed cells that are salted across multiple tasks during scoring.
HOT_CELLS = 1 << 16

# Partial scores are shuffled as fixed-point integers in these units, so their sums are order-independent.
_BASE_UNIT = -(2.0**-34)
_SCORE_UNIT = -(2.0**-24)


class Prior(NamedTuple):
    """Fixed hyperparameters. The strength of the context restaurants is sampled along with the seating."""

    discount: float = 0.75
    parent_discount: float = 0.75
    parent_strength: float = 10.0


class Totals(NamedTuple):
    """Global statistics of a seating, shared by all blocks and cells."""

    strength: float
    parent_customers: int
    parent_tables: int


class Seating(NamedTuple):
    """One state of the Markov chain.

    ``pairs`` holds the table counts of bigrams that occur more than once. ``words`` holds the table
    count of each word's restaurant, and the word's customer and table counts in the parent.
    """

    pairs: DataFrame | None
    words: DataFrame
    totals: Totals


@dataclass(frozen=True)
class LanguageModel:
    """Materialized word and bigram counts, plus the posterior samples whose predictions are averaged."""

    grid: Grid
    prior: Prior
    words: DataFrame
    cells: DataFrame
    samples: tuple[Seating, ...]
    train_tokens: int
    vocabulary_size: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score texts, returning one row per ``doc_id``. Other columns and rows with a null id are ignored.

        ``score`` is the log10 probability of the full text, with each token's probability averaged over
        the samples. ``perplexity`` is the inverse geometric mean of those probabilities. ``base_score``
        is the log10 probability under an add-one smoothed unigram model, and ``n_known`` counts how many
        of the ``n_tokens`` were seen in training. A null or empty text consists of just the end token.
        Rows with the same id are summed.
        """
        texts = docs.select(col("doc_id").cast("long"), "text").where(
            "doc_id IS NOT NULL"
        )
        lookup_requests, salts = self._look_ahead(texts)
        blocks = [self.words, *(sample.words for sample in self.samples)]
        model_dfs = [
            lookup_word_values(
                blocks,
                lookup_requests,
                lambda _, counts, *seatings: [counts[1], *np.vstack(seatings)],
            ),
            select_parcels(self.cells, "single"),
            select_parcels(self.cells, "repeated"),
            *(sample.pairs for sample in self.samples),
        ]
        salts_df = create_small_df(
            docs.sparkSession, salts.items(), "key bigint, salts bigint"
        )
        stride = self.grid.side**2
        salted_keys = f"explode(sequence(key, key + {stride} * (coalesce(salts, 1) - 1), {stride})) AS key"
        model_dfs = [
            df.join(broadcast(salts_df), "key", "left").selectExpr(salted_keys, "data")
            for df in model_dfs
        ]
        batch_size = self.grid.task_tokens // 4
        totals = [sample.totals for sample in self.samples]
        n_shards = max(self.grid.side, 8 * texts.count() // batch_size)
        scorer = _CellScorer(
            self.prior,
            totals,
            self.train_tokens,
            self.vocabulary_size + 1,
            batch_size,
            n_shards,
        )
        partial_scores = map_parcels(
            [*model_dfs, self.grid.tokens(texts, salts)], scorer.score, PARCEL_SCHEMA
        )
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        scored_df = map_parcels(
            [partial_scores], partial(_aggregate_document_scores, batch_size), schema
        )
        return scored_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))

    def _look_ahead(self, texts: DataFrame) -> tuple[DataFrame, dict[int, int]]:
        """Return each cell's word lookup requests and the number of salts for each skewed cell."""
        grid = self.grid

        def summarize_cell(cell: int, parcels: Iterator[np.ndarray]) -> Iterator[dict]:
            codes, counts = sum_by_key(parcels, 1, 2, grid.task_tokens)
            yield grid.ask(cell, codes)
            yield {"key": [cell], "salts": [counts.sum() // (2 * grid.task_tokens)]}

        cells = map_parcels(
            [grid.word_counts(texts)],
            summarize_cell,
            "key bigint, questions binary, salts bigint",
        )
        cells = materialize(cells)
        hot_cells = (
            cells.select("key", "salts")
            .where("salts > 1")
            .orderBy(desc("salts"), "key")
            .limit(HOT_CELLS)
        )
        return select_parcels(cells, "questions"), dict(hot_cells.collect())


@dataclass(frozen=True)
class _CellScorer:
    """Scores a cell's tokens and hash-partitions the per-document partial sums across ``shards``."""

    prior: Prior
    totals: list[Totals]
    train_tokens: int
    choices: int
    portion: int
    shards: int

    def score(self, _: int, *inputs: Iterator[np.ndarray]) -> Iterator[dict]:
        """Score one cell. Lookup arrays end with a zero-count sentinel for unknown words and unseen bigrams."""
        lookup_results, singletons, repeated, *sampled_tables, tokens = inputs
        word_stats = concat_matrices(lookup_results, 2 + 3 * len(self.totals))
        find_word, (counts, *sample_stats) = pd.Index(
            word_stats[0]
        ).get_indexer, np.pad(word_stats[1:], ((0, 0), (0, 1)))
        base_scores = (
            np.log10((counts + 1) / (self.train_tokens + self.choices)) / _BASE_UNIT
        )

        singletons = concat_matrices(singletons, 2)
        repeated = concat_matrices(repeated, 3)
        contexts, words = map(find_word, np.hstack([singletons, repeated[:2]]))
        keys = (contexts + 1) * len(counts) + words + 1
        is_unused = (contexts < 0) | (words < 0)
        find_pair = pd.Index(
            np.where(is_unused, -1 - np.arange(len(keys)), keys)
        ).get_indexer
        ones = np.ones(singletons.shape[1], np.int64)
        context_counts = counts[np.append(contexts, -1)]
        customers = np.concatenate([ones, repeated[2], [0]])
        discount = self.prior.discount

        discounted_probs, backoff_weights, parent_probs = (
            np.zeros(len(customers)),
            [],
            [],
        )
        for totals, parcels, (tables, *parent_counts) in zip(
            self.totals, sampled_tables, batched(sample_stats, 3)
        ):
            pair_tables = np.concatenate([ones, concat_matrices(parcels, 1)[0], [0]])
            discounted_probs += (customers - discount * pair_tables) / (
                totals.strength + context_counts
            )
            backoff_weights.append(
                (totals.strength + discount * tables) / (totals.strength + counts)
            )
            parent_probs.append(
                _parent_probabilities(*parent_counts, self.prior, totals, self.choices)
            )

        def sum_by_document(portion: np.ndarray) -> np.ndarray:
            context_idx, word_idx, (doc_ids, doc_idx) = (
                find_word(portion[0]),
                find_word(portion[1]),
                factorize(portion[2]),
            )
            prob_sums = discounted_probs[
                find_pair((context_idx + 1) * len(counts) + word_idx + 1)
            ]
            prob_sums += sum(
                backoff[context_idx] * parent[word_idx]
                for backoff, parent in zip(backoff_weights, parent_probs)
            )
            terms = (
                None,
                word_idx < 0,
                base_scores[word_idx],
                np.log10(prob_sums / len(self.totals)) / _SCORE_UNIT,
            )
            return np.vstack(
                [
                    doc_ids,
                    *(
                        np.rint(np.bincount(doc_idx, term)).astype(np.int64)
                        for term in terms
                    ),
                ]
            )

        partial_sums = map(sum_by_document, batch_matrices(tokens, self.portion))
        yield to_shards(self.shards, *sum_by_key(partial_sums, 1, 5, self.portion))


def fit_language_model(
    docs: DataFrame,
    prior: Prior = Prior(),
    burn_in: int = 3,
    samples: int = 3,
    task_tokens: int = 1 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model on every token in ``text``, keeping ``samples`` Gibbs sweeps after ``burn_in``.

    The chain starts with one table per distinct bigram and is independent of how ``docs`` is
    partitioned. A task processes about ``task_tokens`` tokens at a time, at roughly 200 bytes each. Set
    it as high as executor memory allows, since larger cells are cheaper to shuffle. If ``docs`` is
    empty, every token maps to the unknown word and has probability 1.
    """
    grid, n_tokens, n_words = plan_grid(docs, task_tokens)
    cells = materialize(_count_pairs(docs, grid))

    def aggregate_word_counts(
        block: int, parcels: Iterator[np.ndarray]
    ) -> Iterator[dict]:
        yield {"key": [block], "data": [pack(*sum_by_key(parcels, 1, 4, task_tokens))]}

    words = materialize(
        map_parcels(
            [select_parcels(cells, "sums")], aggregate_word_counts, PARCEL_SCHEMA
        )
    )
    sampler = _GibbsSampler(grid, prior, words, cells, n_words + 1, seed)
    seatings = [sampler.seat_parent(0, None, n_words)]
    for sweep in range(1, burn_in + samples + 1):
        pair_tables = sampler.seat_pairs(sweep, seatings[-1])
        pair_tables = materialize(pair_tables) if sweep > burn_in else pair_tables
        seatings.append(
            sampler.seat_parent(sweep, pair_tables, seatings[-1].totals.parent_tables)
        )
    return LanguageModel(
        grid, prior, words, cells, tuple(seatings[-samples:]), n_tokens, n_words
    )


def _count_pairs(docs: DataFrame, grid: Grid) -> DataFrame:
    """Count each cell's bigrams, split into ``single`` and ``repeated``; only the latter can have multiple tables.

    ``sums``, keyed by block, holds each word's count and its numbers of distinct successors and contexts.
    """

    def count_cell_pairs(cell: int, parcels: Iterator[np.ndarray]) -> Iterator[dict]:
        pairs = sum_by_key(parcels, 2, 3, grid.task_tokens)
        is_singleton = pairs[2] == 1
        yield {
            "key": [cell],
            "single": [pack(*pairs[:2, is_singleton])],
            "repeated": [pack(*pairs[:, ~is_singleton])],
        }
        codes, indices = factorize(pairs[:2].ravel())
        context_idx, word_idx = indices.reshape(2, -1)
        sums = [
            np.bincount(*args, minlength=len(codes))
            for args in ((word_idx, pairs[2]), (context_idx,), (word_idx,))
        ]
        yield grid.to_blocks(
            codes, *(column.astype(np.int64) for column in sums), name="sums"
        )
        yield grid.ask(cell, factorize(pairs[:2, ~is_singleton].ravel())[0])

    schema = "key bigint, single binary, repeated binary, sums binary, questions binary"
    return map_parcels([grid.pair_counts(docs)], count_cell_pairs, schema)


@dataclass(frozen=True)
class _GibbsSampler:
    """Runs the two phases of a Gibbs sweep. Every draw is seeded by its sweep, step and block or cell."""

    grid: Grid
    prior: Prior
    words: DataFrame
    cells: DataFrame
    choices: int
    seed: int

    def seat_pairs(self, sweep: int, previous: Seating) -> DataFrame:
        """Sample ``tables`` for each repeated bigram; ``sums`` totals those beyond the first by context and by word."""
        grid = self.grid
        prior = self.prior
        vocab_size = self.choices
        seed = self.seed
        totals = previous.totals

        def sample_weights(
            block: int, _: np.ndarray, word_state: np.ndarray
        ) -> list[np.ndarray]:
            rng = np.random.default_rng([seed, sweep, 0, block])
            new_table_weights = seating.sample_new_table_weights(
                word_state[0], totals.strength, prior.discount, rng
            )
            # Sample the parent's Dirichlet posterior as gamma variates divided by their expected sum.
            scale = prior.parent_strength + totals.parent_customers
            parent_probs = (
                rng.gamma(
                    scale
                    * _parent_probabilities(*word_state[1:], prior, totals, vocab_size)
                )
                / scale
            )
            return [
                weights.astype(np.float32).view(np.int32)
                for weights in (new_table_weights, parent_probs)
            ]

        def sample_cell_tables(
            cell: int,
            lookup_results: Iterator[np.ndarray],
            repeated: Iterator[np.ndarray],
        ) -> Iterator[dict]:
            word_weights = concat_matrices(lookup_results, 3)
            pairs = concat_matrices(repeated, 3)
            new_table_weights, parent_probs = (
                word_weights[1:].astype(np.int32).view(np.float32).astype(float)
            )
            context_idx, word_idx = find_indices(
                pairs[:2].ravel(), word_weights[0]
            ).reshape(2, -1)
            rng = np.random.default_rng([seed, sweep, 1, cell])
            tables = seating.sample_table_counts(
                pairs[2],
                new_table_weights[context_idx] * parent_probs[word_idx],
                prior.discount,
                rng,
            )
            yield {"key": [cell], "tables": [pack(tables)]}
            sums = np.array(
                [
                    np.bincount(idx, tables - 1, word_weights.shape[1])
                    for idx in (context_idx, word_idx)
                ],
                np.int64,
            )
            has_extra_tables = sums.any(axis=0)
            yield grid.to_blocks(
                word_weights[0, has_extra_tables],
                *sums[:, has_extra_tables],
                name="sums",
            )

        lookup_results = lookup_word_values(
            [self.words, previous.words],
            select_parcels(self.cells, "questions"),
            sample_weights,
        )
        return map_parcels(
            [lookup_results, select_parcels(self.cells, "repeated")],
            sample_cell_tables,
            "key long, tables binary, sums binary",
        )

    def seat_parent(
        self, sweep: int, pair_tables: DataFrame | None, parent_tables: int
    ) -> Seating:
        """Aggregate bigram tables into parent customer counts, then sample the parent's tables and the strength."""
        prior, seed = self.prior, self.seed
        rng = np.random.default_rng([seed, sweep, 2])
        new_table_weight = seating.sample_new_table_weights(
            parent_tables, prior.parent_strength, prior.parent_discount, rng
        )
        rate = new_table_weight / self.choices

        def sample_block_tables(
            block: int, words: Iterator[np.ndarray], sums: Iterator[np.ndarray] = ()
        ) -> Iterator[dict]:
            codes, counts, tables, customers = concat_matrices(words, 4)
            for updated_codes, extra_tables, extra_customers in sums:
                indices = np.searchsorted(codes, updated_codes)
                tables[indices] += extra_tables
                customers[indices] += extra_customers
            block_rng = np.random.default_rng([seed, sweep, 3, block])
            parent_table_counts = seating.sample_table_counts(
                customers, np.full(len(codes), rate), prior.parent_discount, block_rng
            )
            log_likelihoods = seating.strength_log_likelihood(
                counts, tables, prior.discount
            )
            totals = [
                float(customers.sum()),
                float(parent_table_counts.sum()),
                *log_likelihoods,
            ]
            yield {
                "key": [block],
                "data": [pack(tables, customers, parent_table_counts)],
                "totals": [totals],
            }

        input_dfs = (
            [self.words]
            if pair_tables is None
            else [self.words, select_parcels(pair_tables, "sums")]
        )
        blocks = materialize(
            map_parcels(
                input_dfs, sample_block_tables, f"{PARCEL_SCHEMA}, totals array<double>"
            )
        )
        block_totals = [
            row.totals for row in sorted(blocks.select("key", "totals").collect())
        ]
        sums = np.sum([np.zeros(2 + len(seating.STRENGTHS)), *block_totals], axis=0)
        totals = Totals(
            seating.sample_strength(sums[2:], rng), int(sums[0]), int(sums[1])
        )
        return Seating(
            None if pair_tables is None else select_parcels(pair_tables, "tables"),
            select_parcels(blocks, "data"),
            totals,
        )


def _aggregate_document_scores(
    portion: int, _: int, parts: Iterator[np.ndarray]
) -> Iterator[dict]:
    doc_ids, n_tokens, n_unknown, base_score, score = sum_by_key(parts, 1, 5, portion)
    counts = {"doc_id": doc_ids, "n_tokens": n_tokens, "n_known": n_tokens - n_unknown}
    yield counts | {"base_score": base_score * _BASE_UNIT, "score": score * _SCORE_UNIT}


def _parent_probabilities(
    customers: np.ndarray,
    tables: np.ndarray,
    prior: Prior,
    totals: Totals,
    vocab_size: int,
) -> np.ndarray:
    base_mass = (
        prior.parent_strength + prior.parent_discount * totals.parent_tables
    ) / vocab_size
    return (customers - prior.parent_discount * tables + base_mass) / (
        prior.parent_strength + totals.parent_customers
    )
