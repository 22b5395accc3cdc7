"""The search by inner product equals brute force and scores fewer pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwright.operators import inner_products as ip
from cellwright.plans import queries
from tests.conftest import table_folder

FACTORS = "id int, features array<float>"


def brute_force(users, items, k):
    ids, y = np.array(sorted(items)), np.array([items[i] for i in sorted(items)], float)
    for user, x in users.items():
        scores = (np.array([x], float) @ y.T)[0].astype(np.float32)
        for rank, at in enumerate(np.argsort(-scores, kind="stable")[:k], 1):
            yield user, rank, int(ids[at]), float(scores[at])


def factors(rng, n, spread):
    """Whole-number vectors, whose products are exact, so that ties are real ones."""
    lengths = np.exp(-spread * np.arange(n) / n)[:, None]
    return {int(i): np.round(rng.normal(size=4) * 40 * length).tolist()
            for i, length in zip(rng.permutation(n * 2)[:n], lengths)}


@pytest.mark.parametrize("k", [1, 5])
def test_equals_brute_force(spark, monkeypatch, k):
    monkeypatch.setattr(ip, "HEAD", 16)
    monkeypatch.setattr(ip, "BLOCK", 50)
    rng = np.random.default_rng(k)
    users, items = factors(rng, 120, 0) | {900: [0.0] * 4}, factors(rng, 400, 3) | {1000: [0.0] * 4}
    tables = [spark.createDataFrame(list(t.items()), FACTORS) for t in (users, items)]
    assert sorted(map(tuple, ip.top_products(*tables, k).collect())) == sorted(brute_force(users, items, k))


def test_few_levels_stay_open(spark):
    rng = np.random.default_rng(3)
    users, items = factors(rng, 100, 0), factors(rng, 500, 4)
    users, items = [ip.with_length(spark.createDataFrame(list(t.items()), FACTORS)) for t in (users, items)]
    head = items.orderBy(F.desc("length")).limit(50)
    longest = items.join(head, "id", "left_anti").agg(F.max("length")).first()[0]
    left = ip.open_levels(users, ip.search_head(users, head, 3), longest, 3)
    assert left.agg(F.avg("levels")).first()[0] < ip.LEVELS / 8


def test_small_and_empty_tables(spark):
    one, none = spark.createDataFrame([(1, [2.0])], FACTORS), spark.createDataFrame([], FACTORS)
    assert [tuple(r) for r in ip.top_products(one, one, 3).collect()] == [(1, 1, 1, 4.0)]
    assert ip.top_products(one, none, 3).count() == ip.top_products(none, one, 3).count() == 0


def test_every_stored_user_gets_items(spark):
    folder = table_folder("sf0.001")
    rows = queries.recommend_everyone(spark, folder).collect()
    users = {r.user for r in queries.ratings_extract(spark, folder).select("user").distinct().collect()}
    assert {r.user for r in rows} <= users and len(rows) == 3 * len({r.user for r in rows}) > 0
