"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is written
to Parquet. All stages except the last preserve the input schema. They fit what they need on ``docs``
itself, so none reads another table from ``sf_dir``. Each processes texts without truncation, passes
through extra columns of any name, and returns an empty table for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from lapsewatch.llm import jaccard_join, mixing, quality_rules
from lapsewatch.llm.language_id import UNDETERMINED, fit_language_identifier
from lapsewatch.llm.queries import default_tokenizer, read_corpus_table, standard_mix
from lapsewatch.sources.storage import ResultFolder

MIN_LANGUAGE_SCORE = 0.6


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the base rules (e.g. null or empty text) or their language and source thresholds.

    A null language or source forms its own group, and duplicate rows get the same result.
    """
    with_counts = quality_rules.add_text_counts(
        _with_row_struct(docs, "lang", "source")
    )
    flagged = quality_rules.apply_thresholds(
        with_counts, quality_rules.learn_thresholds(with_counts)
    )
    return flagged.filter("kept").select("row.*")


def filter_by_language_score(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts without letters, and those in which no language reaches ``MIN_LANGUAGE_SCORE``.

    The model is trained on rows that have a ``lang``; if there are none, no language is identified.
    ``lang`` itself is left unchanged, and duplicate rows get the same result.
    """
    scored = fit_language_identifier(docs).predict(_with_row_struct(docs))
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with a null id or no words never match, and all rows of a retained id are kept.
    """
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, so that each appears zero, one or two times.

    A null source forms its own group. Rows with a null id or no words are dropped.
    """
    return mixing.apply_mix(docs, standard_mix(docs.filter("doc_id IS NOT NULL")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``ids`` and ``n_tokens``; a null or empty text has no tokens.

    ``round_trips`` flags whether the ids decode back to the text. Existing columns with these names are overwritten.
    """
    encoded = default_tokenizer().round_trip(docs)
    return encoded.withColumn("round_trips", expr("decoded = coalesce(text, '')")).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("language_id", filter_by_language_score),
    ("near_duplicates", deduplicate_documents),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. An interrupted run resumes if given the same ``out_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    results = ResultFolder(spark, out_dir).filled_from(docs)
    for name, stage in STAGES:
        docs = results.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the text and ``columns``, plus the full row as a struct to avoid name collisions with added columns."""
    return docs.select("text", *columns, struct("*").alias("row"))
