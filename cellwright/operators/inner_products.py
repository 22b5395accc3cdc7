"""Exact top-k by inner product, without scoring every pair.

|x·y| is at most |x| |y|. The longest item vectors are scored first; where the length
of the next ones cannot lift them past a user's k-th score, the search for it is over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEAD = 1024  # items that every user is scored against; they are broadcast
BLOCK = 2048  # users or items that meet in one task at a time
LEVELS, SHRINK = 64, 0.9  # bands of item lengths, each this much shorter than the one before
FOUND = "user int, item int, score float"


def _best(users: np.ndarray, x: np.ndarray, items: np.ndarray, y: np.ndarray, k: int) -> pd.DataFrame:
    """The k best items of each user, equal scores by ascending id."""
    by_id = np.argsort(items, kind="stable")
    items, y = items[by_id], y[by_id]
    scores = (x @ y.T).astype(np.float32)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return pd.DataFrame({"user": np.repeat(users, best.shape[1]), "item": items[best].ravel(),
                         "score": np.take_along_axis(scores, best, 1).ravel()})


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def with_length(factors: DataFrame) -> DataFrame:
    squares = F.aggregate("features", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    return factors.select("id", "features", F.sqrt(squares).alias("length"))


def search_head(users: DataFrame, head: DataFrame, k: int) -> DataFrame:
    """Each user's k best items among ``head``, a table of bounded size."""
    rows = head.select("id", "features").collect()
    items, y = np.array([r.id for r in rows], np.int32), np.array([r.features for r in rows], float)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch) if rows else 0, BLOCK):
                part = batch.iloc[at:at + BLOCK]
                yield _best(part["id"].to_numpy(), _matrix(part["features"]), items, y, k)

    return users.select("id", "features").mapInPandas(score, FOUND)


def open_levels(users: DataFrame, found: DataFrame, longest: float, k: int) -> DataFrame:
    """How many length levels of the other items can still hold one of a user's k best.

    Level n has items of length ``longest`` * SHRINK^n at most. Users without length score
    0 with every item, so the lowest ids win; those are in the head.
    """
    reached = found.groupBy("user").agg(F.when(F.count("*") >= k, F.min("score")).alias("reached"))
    # A shade more than the bound itself, for rounding of scores to single precision.
    share = F.col("reached") / (F.col("length") * longest * (1 + 1e-6))
    levels = (F.when(F.col("length") == 0, 0).when(F.col("reached").isNull() | (share <= 0), LEVELS)
              .when(share > 1, 0).otherwise(F.least(F.lit(LEVELS), F.floor(F.log(share) / np.log(SHRINK)) + 1)))
    return users.join(reached, users["id"] == reached["user"]).select("id", "features", levels.cast("int").alias("levels"))


def top_products(user_factors: DataFrame, item_factors: DataFrame, k: int) -> DataFrame:
    """(user, rank, item, score): the k items with the greatest inner product for each user.

    Both tables hold (id, features), ids once each and vectors of one size. Scores are
    computed in double precision and compared as floats; ties go to the lower item id.
    With fewer than k items, users get all of them.
    """
    users, items = with_length(user_factors).persist(), with_length(item_factors).persist()
    try:
        head = (items.orderBy(F.desc("length"), "id").limit(max(HEAD, k))
                .union(items.orderBy("id").limit(k)).distinct().persist())
        rest = items.join(F.broadcast(head.select("id")), "id", "left_anti")
        found = search_head(users, head, k).checkpoint()
        longest = rest.agg(F.max("length")).first()[0]
        if longest:
            found = found.unionByName(_search_rest(open_levels(users, found, longest, k), rest, longest, k)).checkpoint()
        head.unpersist()
    finally:
        users.unpersist()
        items.unpersist()
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("user", "rank", "item", "score"))


def _search_rest(users: DataFrame, rest: DataFrame, longest: float, k: int) -> DataFrame:
    """The k best items of each block that a user's open levels reach.

    Levels are dealt into blocks, and so are the users of a level: a task holds one
    block of each, however many items share a length or users search a level.
    """
    level = F.when(F.col("length") == 0, LEVELS - 1).otherwise(F.greatest(F.lit(0), F.least(
        F.lit(LEVELS - 1), F.floor(F.log(F.col("length") / longest) / np.log(SHRINK)))))
    leveled = rest.withColumn("level", level.cast("int"))
    asking = users.where("levels > 0").withColumn("level", F.explode(F.sequence(F.lit(0), F.col("levels") - 1)))
    blocks = lambda table, name: table.groupBy("level").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(blocks(leveled, "item_blocks").join(blocks(asking, "user_blocks"), "level"))  # LEVELS rows
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    dealt_items = leveled.join(sizes, "level").select(
        "level", own("item_blocks").alias("i"), every("user_blocks").alias("u"), "id", "features")
    dealt_users = asking.join(sizes, "level").select(
        "level", every("item_blocks").alias("i"), own("user_blocks").alias("u"), "id", "features")

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        return _best(left["id"].to_numpy(), _matrix(left["features"]), right["id"].to_numpy(), _matrix(right["features"]), k)

    keys = ["level", "i", "u"]
    return dealt_users.groupBy(*keys).cogroup(dealt_items.groupBy(*keys)).applyInPandas(score, FOUND)
