"""Connected components of a link table, computed in Spark by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import ensure_checkpoint_dir


def _lowest(links: DataFrame) -> DataFrame:
    """Each left end with the smaller of itself and its lowest right end."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _contracted(links: DataFrame) -> DataFrame:
    """One round: every node hands its larger neighbours, then its smaller ones, to the lowest it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = _lowest(large)
    small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    return small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of `links` (columns a, b) the smallest node it is connected with: (node, root).

    Links count in both directions. Repeated links, self-links and links with
    a null end are harmless; a node only linked to itself, or with null, is
    not returned. An empty table gives an empty one. A hub is reduced to one
    row per task before each shuffle, and each round is cut off by a reliable
    checkpoint, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state, before = links.checkpoint(), None
    while True:
        size = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if size == before or not size[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state, before = _contracted(state).checkpoint(), size
