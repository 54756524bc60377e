"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr

from lapsewatch.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(doc_id, component_id)`` for each id connected to another id in a two-column edge list.

    A component is identified by its smallest id. The number of iterations is logarithmic in component size.
    They never increase the edge count, and stop immediately if every component is already a star around that id.
    """
    edges = edges.toDF("doc_id", "parent")
    while True:
        oriented = edges.selectExpr(
            "greatest(doc_id, parent) AS doc_id", "least(doc_id, parent) AS parent"
        )
        edges = materialize(oriented.filter("doc_id > parent").distinct())
        nodes = edges.union(edges.select("parent", "doc_id")).groupBy("doc_id")
        nodes = materialize(
            nodes.agg(
                expr("least(doc_id, min(parent)) AS lowest"), count("*").alias("degree")
            )
        )
        if nodes.filter("lowest < doc_id AND degree > 1").isEmpty():
            return nodes.selectExpr("doc_id", "lowest AS component_id")
        # Both sides of this join are materialized, which lets Spark split the skewed partition of a star's centre.
        large_star = (
            edges.join(nodes.selectExpr("doc_id AS parent", "lowest"), "parent")
            .drop("parent")
            .distinct()
        )
        roots = large_star.groupBy("doc_id").agg(F.min("lowest").alias("parent"))
        edges = large_star.join(roots, "doc_id").select(
            explode(array("doc_id", "lowest")).alias("doc_id"), "parent"
        )
