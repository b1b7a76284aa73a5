"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.llm.texts import written


def component_labels(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``label``, the smallest node of its component, for
    every node that columns ``a`` and ``b`` of ``links`` name.

    Each round gives a node the smallest label among its neighbours and then
    that label's own label, so labels travel ever longer ways.  Rounds end
    when none changes a label.  Every round's labels are written out, which
    keeps both sides of the next joins splittable where one label is shared
    by very many nodes.
    """
    edges = written(links.unionByName(links.selectExpr("b AS a", "a AS b")).distinct(), "component-links")
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "component-labels")
    moved = not labels.isEmpty()
    while moved:
        nearest = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = written(
            labels.join(nearest, F.col("node") == F.col("a")).select(
                "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
            ),
            "component-labels",
        )
        roots = lower.select(F.col("node").alias("root"), F.col("label").alias("next"))
        jumped = written(
            lower.join(roots, F.col("label") == F.col("root")).select(
                "node", F.col("next").alias("label"), (F.col("next") != F.col("old")).alias("moved")
            ),
            "component-labels",
        )
        moved = not jumped.filter("moved").isEmpty()
        labels = jumped.select("node", "label")
    return labels
