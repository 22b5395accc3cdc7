"""Implicit-feedback recommendations (Hu, Koren and Volinsky, 2008) with Spark ML's ALS.

Defaults: rank 1, 5 iterations, regularisation 0.01, alpha 0.01, seed 10,
trained on every rating of the most active users (repeated pairs unmerged).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwright.functions.ids import ITEM_PREFIX, USER_PREFIX, encode_id
from cellwright.operators.behavior import TOP_USERS, top_users, user_activity
from cellwright.operators.cells import BEHAVIOR_TABLE, stored_ratings
from cellwright.operators.inner_products import top_products

# The largest top-user list or candidate list that is shipped to every task.
BROADCAST_ROW_LIMIT = 200_000
ITEM_FACTORS = "id int, features array<float>"


@dataclass(frozen=True)
class AlsSettings:
    rank: int = 1
    max_iter: int = 5
    reg_param: float = 0.01
    alpha: float = 0.01
    seed: int = 10
    num_blocks: int | None = None


def active_user_ratings(ratings: DataFrame, n_users: int = TOP_USERS) -> DataFrame:
    """Every rating of the n most active users, repeats included."""
    users = top_users(user_activity(ratings), n_users).select("user")
    if n_users <= BROADCAST_ROW_LIMIT:
        users = F.broadcast(users)
    return ratings.join(users, "user", "left_semi")


def train(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> ALSModel:
    """Fit implicit-feedback factors on (user, item, rating) rows."""
    als = ALS(userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True,
              rank=settings.rank, maxIter=settings.max_iter, regParam=settings.reg_param,
              alpha=settings.alpha, seed=settings.seed, nonnegative=False)
    if settings.num_blocks:
        als = als.setNumUserBlocks(settings.num_blocks).setNumItemBlocks(settings.num_blocks)
    return als.fit(ratings.select("user", "item", F.col("rating").cast("float")))


def factor_table(model: ALSModel) -> DataFrame:
    """kind ('user' or 'item'), id and the single factor of a rank-1 model."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id",
                                     F.get("features", 0).alias("factor"))
    items = model.itemFactors.select(F.lit("item").alias("kind"), "id",
                                     F.get("features", 0).alias("factor"))
    return users.unionByName(items)


def top_k_rank1(user_factors: DataFrame, item_factors: DataFrame, k: int) -> DataFrame:
    """Exact top-k items per user for rank-1 factors, without scoring every pair.

    A user's score for an item is x * y. In double precision that product is
    exact for float factors, so it orders items exactly as y does when x > 0,
    as -y does when x < 0, and not at all when x = 0 (ties go to the lower item
    id). Three k-row lists of items therefore answer every user; each is a
    distributed top-k, and the 3k rows are broadcast to the user rows.
    """
    items = item_factors.select(F.col("id").alias("item"), F.col("factor").alias("_y"))
    lists = []
    for sign, order in ((1, [F.col("_y").desc(), F.col("item")]),
                        (-1, [F.col("_y").asc(), F.col("item")]),
                        (0, [F.col("item")])):
        best = items.orderBy(*order).limit(k)
        lists.append(best.select(F.lit(sign).alias("_sign"), "item", "_y",
                                 F.row_number().over(Window.orderBy(*order)).cast("int")
                                 .alias("rank")))
    candidates = lists[0].unionByName(lists[1]).unionByName(lists[2])
    if 3 * k <= BROADCAST_ROW_LIMIT:
        candidates = F.broadcast(candidates)
    x = F.col("factor")
    users = user_factors.select(F.col("id").alias("user"), "factor",
                                F.when(x > 0, 1).when(x < 0, -1).otherwise(0).alias("_sign"))
    return (users.join(candidates, "_sign")
            .select("user", "rank", "item",
                    (F.col("factor").cast("double") * F.col("_y").cast("double"))
                    .cast("float").alias("score")))


def fold_in(ratings: DataFrame, item_factors: DataFrame, settings: AlsSettings = AlsSettings()) -> DataFrame:
    """Factors (id, features, ratings) of users by their (user, item, rating) rows, without training.

    With the item factors fixed, a user's factor x solves (Y'Y + sum of a|r| yy' + l n I) x =
    sum of (1 + a r) y over the positive ratings, n being their number: the step that
    training repeats. Rows of unknown items are left out, repeats count each time.
    ``ratings`` is the number of rows used. Sums combine before the shuffle, so an active
    user fills no task; each user's small system is eliminated in place.
    """
    rank = settings.rank
    y = [F.get("features", i).cast("double") for i in range(rank)]
    cells = [(i, j) for i in range(rank) for j in range(i, rank)]
    gram = item_factors.agg(*[F.coalesce(F.sum(y[i] * y[j]), F.lit(0.0)) for i, j in cells]).first()
    weight = settings.alpha * F.abs("rating").cast("double")
    liked = F.when(F.col("rating") > 0, 1.0).otherwise(0.0)
    sums = ratings.join(item_factors, F.col("item") == F.col("id")).groupBy("user").agg(
        F.count("*").alias("ratings"), F.sum(liked).alias("liked"),
        *[F.sum(weight * y[i] * y[j]).alias(f"a{i}_{j}") for i, j in cells],
        *[F.sum(liked * (1 + weight) * y[i]).alias(f"b{i}") for i in range(rank)])
    whole = {cell: F.lit(g) + F.col("a%d_%d" % cell) for cell, g in zip(cells, gram)}
    entry = lambda i, j: whole[min(i, j), max(i, j)] + (settings.reg_param * F.col("liked") if i == j else 0)
    system = sums.select("user", "ratings", F.array(*[
        F.array(*[entry(i, j) for j in range(rank)], F.col(f"b{i}")) for i in range(rank)]).alias("rows"))
    for i in range(rank):  # the matrix is positive definite, so no pivot is zero unless all factors are
        pivot = F.transform(F.get("rows", i), lambda v: F.try_divide(v, F.get(F.get("rows", i), i)))
        system = system.withColumn("pivot", pivot).withColumn("rows", F.transform("rows", lambda row, at: F.when(
            at == i, F.col("pivot")).otherwise(F.zip_with(row, "pivot", lambda v, p: v - F.get(row, i) * p))))
    solved = F.transform("rows", lambda row: F.coalesce(F.element_at(row, -1), F.lit(0.0)))
    return system.select(F.col("user").alias("id"), solved.alias("features"), "ratings")


def recommend_live(ratings: DataFrame, item_factors: DataFrame, k: int = 3) -> DataFrame:
    """(Uid, results, ratings) for every user of the rows, new ones included, from stored rank-1 factors."""
    users = fold_in(ratings, item_factors).withColumn("factor", F.get("features", 0)).persist()
    try:
        items = item_factors.select("id", F.get("features", 0).alias("factor"))
        best = format_recommendations(top_k_rank1(users.select("id", "factor"), items, k))
        return best.join(users.select(encode_id(F.col("id"), USER_PREFIX).alias("Uid"), "ratings"), "Uid").checkpoint()
    finally:
        users.unpersist()


def recommend_everyone(ratings: DataFrame, settings: AlsSettings, n_users: int = TOP_USERS, k: int = 3) -> DataFrame:
    """(user, rank, item, score) for every user, from item factors trained on the n most active ones."""
    training = active_user_ratings(ratings, n_users).persist()
    try:
        if training.isEmpty():
            return ratings.sparkSession.createDataFrame([], "user int, rank int, item int, score float")
        items = train(training, settings).itemFactors
        return top_products(fold_in(ratings, items, settings).select("id", "features"), items, k)
    finally:
        training.unpersist()


def top_k(model: ALSModel, k: int) -> DataFrame:
    """Each trained user's k best items among the trained items: (user, rank, item, score)."""
    if model.rank == 1:
        users = model.userFactors.select("id", F.get("features", 0).alias("factor"))
        items = model.itemFactors.select("id", F.get("features", 0).alias("factor"))
        return top_k_rank1(users, items, k)
    return top_products(model.userFactors, model.itemFactors, k)


def format_recommendations(recs: DataFrame) -> DataFrame:
    """(Uid, results): 'U0000001' and the items best first as 'D0000010, D0000002, ...'.

    Rows whose user or items cannot be formatted are dropped.
    """
    per_user = recs.groupBy("user").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item"))).alias("_items"))
    uid = encode_id(F.col("user"), USER_PREFIX)
    items = F.transform("_items", lambda r: encode_id(r["item"], ITEM_PREFIX))
    return (per_user.select(uid.alias("Uid"),
                            F.when(F.forall(items, lambda t: t.isNotNull()),
                                   F.array_join(items, ", ")).alias("results"))
            .where(F.col("Uid").isNotNull() & F.col("results").isNotNull()))


def recommend(ratings: DataFrame, n_users: int = TOP_USERS, k: int = 3,
              settings: AlsSettings = AlsSettings()) -> tuple[DataFrame, ALSModel] | None:
    """Train on the most active users and return (user, rank, item, score) rows and the model.

    Returns None when there are no ratings to train on.
    """
    training = active_user_ratings(ratings, n_users).persist()
    try:
        if training.isEmpty():
            return None
        model = train(training, settings)
        return top_k(model, k), model
    finally:
        training.unpersist()


def evaluate(cells: DataFrame, n_users: int = TOP_USERS, k: int = 3, settings: AlsSettings = AlsSettings(),
             table: str = BEHAVIOR_TABLE) -> DataFrame:
    """Hold out each active user's newest rating and see whether k recommendations contain its item.

    The newest is the row whose cells have the greatest version, then the greatest row
    key. Users with a single rating only train. ``popular_hit`` tells whether the k items
    with most training rows, ties by item id, contain the held item.
    """
    put = cells.where(F.col("tablename") == table).groupBy("rowkey").agg(F.max("version").alias("version"))
    rated = active_user_ratings(stored_ratings(cells, table), n_users).join(put, "rowkey").persist()
    try:
        held = (rated.groupBy("user").agg(F.max(F.struct("version", "rowkey", "item")).alias("newest"),
                                          (F.count("*") - 1).alias("trained")).where("trained > 0")
                .select("user", "newest.rowkey", F.col("newest.item").alias("held_item"), "trained")
                .checkpoint())
        training = rated.join(held.select("rowkey"), "rowkey", "left_anti")
        popular = [row.item for row in training.groupBy("item").count()
                   .orderBy(F.desc("count"), "item").limit(k).collect()]
        if not popular:
            return held.selectExpr("user", "held_item", "trained", "cast(array() as array<int>) items", "false hit",
                                   "false popular_hit")
        best = top_k(train(training, settings), k).groupBy("user").agg(
            F.sort_array(F.collect_list(F.struct("rank", "item")))["item"].alias("items"))
    finally:
        rated.unpersist()
    return held.join(best, "user").select(
        "user", "held_item", "trained", "items", F.array_contains("items", F.col("held_item")).alias("hit"),
        F.col("held_item").isin(popular).alias("popular_hit"))


def hit_rates(evaluated: DataFrame) -> DataFrame:
    """One row: evaluated users, and the share of hits of the model and of the popular items."""
    share = lambda name: F.avg(F.col(name).cast("int")).alias(name + "_rate")
    return evaluated.agg(F.count("*").alias("users"), share("hit"), share("popular_hit"))
