"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that a link names.

    ``links`` has two columns of ids; direction, repeats and self-links do not
    matter and links with a null end are ignored.  Returns (id, component).

    Each round takes the smallest label among a node's neighbours and then
    follows labels one step further, so distances halve.  Neighbours' labels are
    combined before they are shuffled, so hubs do no harm, and every round is
    written to the shared checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    ends = links.where(a.isNotNull() & b.isNotNull() & (a != b))
    both = ends.select(a.alias("id"), b.alias("other")).unionByName(ends.select(b.alias("id"), a.alias("other")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("id").agg(F.min("other").alias("other"))
    labels = labels.select("id", F.least("id", "other").alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "other"), "other")
            .groupBy("id")
            .agg(F.min("component").alias("near"))
        )
        closer = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("root"))
        moved = (
            closer.join(jump, "component").select("id", "before", F.least("component", "root").alias("component"))
        ).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("component != before").isEmpty():
            return labels
