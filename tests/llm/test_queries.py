"""Tests for the corpus jobs on the supplied tables."""

import zlib

import pandas as pd
import pytest

from lapsewatch.llm import queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm import corpora


def held_out(job, spark, data_dir, table, fold, num_folds):
    """Run a job, check its IDs and fold assignment, and return its held-out rows joined with ``table``."""
    result = job(spark, data_dir).toPandas()
    assert sorted(result.doc_id) == sorted(
        pd.read_parquet(f"{data_dir}/documents.parquet").doc_id
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in result.doc_id
    ]
    return result[result.held_out].merge(
        pd.read_parquet(f"{data_dir}/{table}.parquet"), on="doc_id"
    )


def test_quality_accuracy_on_held_out_documents(spark, medium_shop):
    result = held_out(queries.score_quality, spark, medium_shop, "labels", 0, 5)
    assert (result.predicted == (result.score >= 0.3)).all() and (
        result.predicted == result.quality
    ).mean() >= 0.95


def test_toxicity_accuracy_on_held_out_documents(spark, medium_shop):
    result = held_out(queries.score_toxicity, spark, medium_shop, "labels", 0, 5)
    assert (result.predicted == (result.score >= 0.5)).all() and (
        result.predicted == result.toxic
    ).mean() >= 0.93


def test_language_accuracy_on_held_out_documents(spark, medium_shop):
    result = held_out(queries.identify_languages, spark, medium_shop, "documents", 2, 4)
    assert (result.lang_pred == result.lang).mean() >= 0.99


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, small_shop):
    result = held_out(queries.score_perplexity, spark, small_shop, "documents", 2, 7)
    total_tokens = sum(
        len(corpora.words(text)) + 1
        for text in pd.read_parquet(f"{small_shop}/documents.parquet").text
    )
    assert set(result.train_tokens) == {total_tokens - result.n_tokens.sum()}
    assert result.score.sum() > result.base_score.sum()


def test_similarity_classes_match_reference_sql(spark, small_shop):
    expected = corpora.query_documents(small_shop, queries_sql.SIMILARITY_CLASSES)
    assert_same_rows(
        queries.join_similar_documents(spark, small_shop).collect(), expected
    )


def test_quality_rules_match_reference_counts_and_labels(spark, medium_shop):
    result = queries.apply_quality_rules(spark, medium_shop).toPandas()
    expected = corpora.query_documents(medium_shop, queries_sql.TEXT_COUNTS)
    assert_same_rows(
        list(result.drop(columns=["kept", "reasons"]).itertuples(index=False)), expected
    )
    labelled = result[~result.base_failed].merge(
        pd.read_parquet(f"{medium_shop}/labels.parquet")
    )
    assert (
        not result.kept[result.base_failed].any()
        and (labelled.kept == labelled.quality).mean() >= 0.98
    )


def test_source_mix_is_close_to_each_target(spark, small_shop):
    result = (
        queries.mix_sources(spark, small_shop)
        .toPandas()
        .merge(pd.read_parquet(f"{small_shop}/documents.parquet"))
    )
    assert result["size"].tolist() == [len(corpora.words(text)) for text in result.text]
    sources = result.groupby("source")
    assert sources.target.first().sum() == pytest.approx(1.5 * result["size"].sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()
    assert (result.taken <= 2 * result["size"]).all()


def test_encode_decode_round_trip_preserves_text(spark, small_shop):
    result = (
        queries.encode_and_decode(spark, small_shop)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert_same_rows(
        result,
        corpora.query_documents(
            small_shop, "SELECT doc_id, sha256(text) FROM documents"
        ),
    )
