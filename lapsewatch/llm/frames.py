"""Helpers for selecting, sampling and ordering documents without shuffling their texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from lapsewatch.operators.reshape import join_group_stats
from lapsewatch.sources.storage import materialize


def uniform(*columns: Column | str, seed: int) -> Column:
    """Hash the columns and the seed to a deterministic uniform value strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``limit`` rows ``(doc_id, label, text)`` from the documents in ``labels``, by hashed id.

    Null ids and labels are ignored. Duplicate ids are collapsed to their maximum label and text.
    ``balanced`` samples about the same number of rows per label, where enough are available.
    """
    labelled = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = materialize(labelled.join(docs.select("doc_id"), "doc_id", "left_semi"))
    if balanced:
        labelled = join_group_stats(
            labelled,
            labelled.groupBy("label").agg(count("*").alias("peers")),
            ["label"],
        )
    else:
        labelled = labelled.withColumn("peers", lit(labelled.count()))
    # Estimate each row's rank within its group to avoid sorting far more than ``limit`` rows.
    ranked = labelled.withColumn("place", uniform("doc_id", seed=seed) * col("peers"))
    sampled_ids = (
        ranked.filter(col("place") <= 2 * limit + 100)
        .orderBy("place", "doc_id")
        .limit(limit)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_ids.select("doc_id", "label")), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
