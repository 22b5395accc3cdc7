"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Reduce undirected links (a, b) to (node, component), the smallest node reachable.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest node in sight (Kiveris et al., "Connected Components in MapReduce and
    Beyond"), until only stars are left. Minimums combine before the shuffle, and
    each round is written to the shared folder. Only nodes with a link are returned.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        seen = state
        stars = stored(_small_star(_large_star(stars)), "stars")


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    """Expects a > b in every row, as a large star leaves them."""
    least = stars.groupBy("a").agg(F.min("b").alias("low"))
    moved = stars.join(least, "a").where("b != low").select(F.col("b").alias("a"),
                                                            F.col("low").alias("b"))
    return moved.union(least).distinct()
