"""Mix sources according to target weights under a token budget.

A source first contributes as many complete epochs as fit in its target. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential random key
divided by its quality, and documents are selected in ascending key order until the target is reached.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lapsewatch.functions.sql import finite_or_null
from lapsewatch.llm.frames import uniform
from lapsewatch.operators.ordering import with_exclusive_prefix_sums
from lapsewatch.operators.reshape import join_group_stats
from lapsewatch.sources.storage import materialize


def cyclic_weights(doc_sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning ``cycle`` round-robin to sources in code-point order, nulls last."""
    sources = (
        doc_sizes.select("source")
        .distinct()
        .selectExpr("source", "source IS NULL AS unnamed", "1 AS one")
    )
    ranked_df = with_exclusive_prefix_sums(
        materialize(sources), {"place": "one"}, [], ["unnamed", "source"]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked_df.select(
        "source", weights[(col("place") % len(cycle)).cast("int")].alias("weight")
    )


def source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``budget`` across sources by weight, returning ``(source, source_size, target)`` rows.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to
    the other sources. Any budget left once all are capped goes unused. A source without a positive
    weight gets a target of 0.
    """
    combined_df = doc_sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    weight = expr(f"greatest(max({finite_or_null('weight')}), 0)").alias("weight")
    sources = materialize(
        combined_df.groupBy("source").agg(
            zeroifnull(F.sum("size")).alias("source_size"), weight
        )
    )
    cap = float(max_epochs) * col("source_size")
    budget_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = budget_per_weight * col("weight") >= cap
        agg_exprs = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        )
        n_capped, capped_total, uncapped_weight = sources.agg(*agg_exprs).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(cap, budget_per_weight * col("weight")).alias("target"),
            )
        budget_per_weight = (budget - (capped_total or 0)) / uncapped_weight
        prev_n_capped = n_capped


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each ``(doc_id, source, size, quality)`` row; other columns are ignored.

    The result has those columns plus ``source_size``, ``target``, ``copies`` and ``taken``
    (``copies * size``). Documents are never split: one that straddles a target is selected if at least
    half of it fits. A null source forms its own group, a null size counts as 0, and zero-size rows are
    never selected. Rows without a positive quality sort last. Ties are broken by id, and duplicate rows
    count as separate documents.
    """
    docs = materialize(
        doc_sizes.selectExpr(
            "doc_id", "source", "greatest(BIGINT(size), 0) AS size", "quality"
        )
    )
    quality = expr(finite_or_null("quality"))
    sampling_key = when(
        quality > 0, -log(uniform("doc_id", seed=seed)) / quality
    ).otherwise(float("inf"))
    cumulative_df = with_exclusive_prefix_sums(
        docs.withColumn("key", sampling_key),
        {"before": "size"},
        ["source"],
        ["key", "doc_id", "size"],
    )
    joined_df = join_group_stats(
        cumulative_df, source_targets(docs, weights, budget, max_epochs), ["source"]
    )
    full_epochs = floor(try_divide("target", "source_size"))
    in_remainder = col("before") + col("size") / 2 <= col("target") - full_epochs * col(
        "source_size"
    )
    copies = when(col("size") > 0, full_epochs + in_remainder.cast("long")).otherwise(0)
    plan = joined_df.select(
        *docs.columns, "source_size", "target", copies.alias("copies")
    )
    return plan.withColumn("taken", col("copies") * col("size"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from :func:`plan_mix`. Rows with a null id are dropped.

    Rows with the same id all use the rounded mean of their copy counts.
    """
    copy_counts = (
        plan.groupBy("doc_id")
        .agg(F.round(avg("copies")).cast("int").alias("copies"))
        .filter("copies > 0")
    )
    joined_df = docs.alias("docs").join(
        copy_counts.alias("plan").hint("shuffle_hash"),
        expr("docs.doc_id = plan.doc_id"),
    )
    return joined_df.select(inline(array_repeat(struct("docs.*"), col("plan.copies"))))
