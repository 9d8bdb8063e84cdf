"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.session import checkpointed


def _closer(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _flatter(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``root``.

    ``links`` has two columns of one orderable type; the root is the smallest
    node of its component. Links are rewired towards smaller nodes until all
    components are stars, which takes a number of rounds logarithmic in the
    longest chain. A round only takes minima and joins, so a node with very
    many links is split over tasks like any other skewed join. Each round is
    written to the checkpoint folder; only two sums reach the driver. Null
    ends and self-links are ignored, and an empty table gives no rows.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"),
                         (F.col(a).isNotNull() & F.col(b).isNotNull()).alias("whole"))
    links = checkpointed(links.where("whole and a != b").select("a", "b").distinct())
    state = None
    while True:
        seen = links.agg(F.count("a"), F.sum(F.hash("a", "b").cast("long"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        links = checkpointed(_flatter(_closer(links)))
