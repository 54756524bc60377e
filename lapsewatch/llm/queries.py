"""Jobs that take ``(spark, data_dir)`` and run the corpus operators on the ``documents`` and ``labels`` tables.

Jobs that train a model hold out one fold of the documents, assigned by a checksum of their ids, and
flag those rows so that the results can be evaluated on unseen data.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, expr

from lapsewatch.llm import mixing, quality_rules
from lapsewatch.llm.bpe import Tokenizer, load_tokenizer
from lapsewatch.llm.fingerprints import SpotSigs
from lapsewatch.llm.jaccard_join import similarity_classes
from lapsewatch.llm.language_id import fit_language_identifier
from lapsewatch.llm.language_model import fit_language_model
from lapsewatch.llm.quality_classifier import fit_quality_classifier
from lapsewatch.llm.toxicity import fit_toxicity_classifier, toxic_fraction
from lapsewatch.sources.storage import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"

# Standard mix settings: round-robin source weights, budget relative to corpus size, and epoch cap.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan the standard mix with sizes in words. Quality is the fraction of words that are not repeats or symbols."""
    quality_expr = "greatest(0.05D, 1 - try_divide(n_repeat_words + n_symbols, n_words)) AS quality"
    counts_df = quality_rules.add_text_counts(docs.select("doc_id", "source", "text"))
    doc_sizes = materialize(
        counts_df.selectExpr("doc_id", "source", "n_words AS size", quality_expr)
    )
    budget = BUDGET_RATIO * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
    return mixing.plan_mix(
        doc_sizes, mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS), budget, MAX_EPOCHS
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the k-NN classifier; a score of at least 0.3 is classified as good."""
    docs = read_corpus_table(spark, data_dir)
    classifier = fit_quality_classifier(
        docs, _training_labels(spark, data_dir, "quality")
    )
    return _with_prediction(classifier.score(docs), 0.3)


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SpotSigs fingerprint and group documents with matching fingerprints."""
    return SpotSigs().group(read_corpus_table(spark, data_dir))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and links at a Jaccard threshold of 0.85 on four-word shingles."""
    return similarity_classes(
        read_corpus_table(spark, data_dir), width=4, threshold=0.85
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the positive labels; the others only inform the class prior."""
    docs = read_corpus_table(spark, data_dir)
    labels = _training_labels(spark, data_dir, "toxic")
    prior = toxic_fraction(docs, labels)
    return _with_prediction(
        fit_toxicity_classifier(docs, labels.filter("label = 1"), prior).score(docs),
        0.5,
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the thresholds for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = quality_rules.evaluate_quality_rules(
        read_corpus_table(spark, data_dir)
    )
    return evaluated_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("reasons"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on the ``lang`` labels of three of four folds."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    identifier = fit_language_identifier(docs.filter("NOT held_out"))
    return identifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = default_tokenizer()
    return tokenizer.decode(
        tokenizer.encode(read_corpus_table(spark, data_dir))
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan = standard_mix(read_corpus_table(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor language model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    scored_df = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": expr(f"{model.train_tokens}L")}
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scored_df.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return labels.select("doc_id", col(label_col).alias("label"))


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
