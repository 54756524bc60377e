"""Prefix filtering to generate candidates for set similarity joins (Chaudhuri et al., 2006)."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, explode, row_number, size

from lapsewatch.sources.storage import materialize


def exact_ratio(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction, so that comparisons at the boundary are exact."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and at most at 1, not at {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def shared_prefixes(
    sets_df: DataFrame, elements_col: str, threshold: Fraction
) -> DataFrame:
    """Return prefix rows ``(doc_id, size, element, rest, indexed)``; sets that meet ``threshold`` share an element.

    A set can be missing at most ``1 - threshold`` of a similar set's elements. Under a global element
    order, their prefixes (that fraction of each set, plus one element) must therefore overlap. Elements
    are ordered by ascending document frequency, so boilerplate comes last. Elements unique to one set
    sort first and are dropped. ``sets_df`` must be materialized.

    ``rest`` is the suffix length including this element, an upper bound on the overlap of two sets from
    their first shared element onward. An element is ``indexed`` if its suffix is long enough to match a
    set of equal size, which must hold in the smaller of two similar sets (Xiao et al., 2008). Pages that
    share a template but differ too much to be similar are therefore not indexed on the template's elements.
    """
    postings = sets_df.select(
        "doc_id",
        size(elements_col).cast("long").alias("size"),
        explode(elements_col).alias("element"),
    )
    shared_elements = materialize(
        postings.groupBy("element")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    suffix_length = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), "element")
    )
    ranked_df = postings.join(shared_elements, "element").withColumn(
        "rest", suffix_length.cast("long")
    )
    in_prefix = col("rest") * threshold.denominator >= col("size") * threshold.numerator
    is_indexed = col("rest") * (threshold.numerator + threshold.denominator) >= col(
        "size"
    ) * (2 * threshold.numerator)
    return ranked_df.filter(in_prefix).select(
        "doc_id", "size", "element", "rest", is_indexed.alias("indexed")
    )
