import os

import numpy as np

from cellwright.llm import embedding_dedup
from cellwright.llm.cover_tree import build_tree, close_pairs
from cellwright.llm.embedding_dedup import embedding_groups
from tests.conftest import data_root
from tests.llm.test_simhash import components


def expected(rows, threshold=0.93):
    usable = {k: (label, np.array(v, float)) for k, v, label in rows
              if k is not None and label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {k: (label, v / np.linalg.norm(v)) for k, (label, v) in usable.items()}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a][0] == unit[b][0]
             and len(unit[a][1]) == len(unit[b][1]) and unit[a][1] @ unit[b][1] >= threshold]
    roots = components([k for k, _, _ in rows], links)
    return {(k, sum(k in x for x in links), roots[k], roots[k] == k) for k in roots}


def test_groups_match_brute_force(spark):
    table = spark.read.parquet(os.path.join(data_root(), "sf0.001", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    assert {tuple(r) for r in embedding_groups(table).collect()} == expected(rows)


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, None, 1),
            (6, [0.0, 0.0], 1), (7, [1.0, None], 1), (8, [inf, 1.0], 1), (9, [nan, 1.0], 1), (10, [1.0, 0.0], None),
            (11, [], 1), (12, [1.0, 0.0, 0.0], 1), (13, [1.0, 0.3], 1), (14, [1.0, 0.6], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert {tuple(r) for r in embedding_groups(table).collect()} == expected(rows)
    assert embedding_groups(table.limit(0)).count() == 0


def clustered(rng, n, clusters=12, size=16):
    widths = np.linspace(0, 0.6, clusters)
    which = rng.integers(0, clusters, n)
    return rng.normal(size=(clusters, size))[which] + rng.normal(size=(n, size)) * widths[which][:, None]


def test_dual_traversal_finds_all_pairs():
    rng = np.random.default_rng(8)
    points = np.vstack([clustered(rng, 400), rng.normal(size=(40, 16)), np.ones((5, 16))])
    points /= np.linalg.norm(points, axis=1)[:, None]
    rng.shuffle(points)
    for cut in (1, 7, 200):
        (one, a), (two, b) = build_tree(points[:cut]), build_tree(points[cut:])
        for x, y, p, q in ((a, b, points[:cut][one], points[cut:][two]), (b, b, points[cut:][two], points[cut:][two])):
            i, j, _ = close_pairs(x, y, 0.93)
            assert set(zip(i, j)) == set(zip(*np.nonzero(p @ q.T >= 0.93)))


def test_trees_save_products_on_clustered_vectors():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(40, 32))[rng.integers(0, 40, 2000)] + rng.normal(size=(2000, 32)) * 0.05
    points /= np.linalg.norm(points, axis=1)[:, None]
    a, b = build_tree(points[:1000])[1], build_tree(points[1000:])[1]
    assert close_pairs(a, b, 0.93)[2] < 1000 * 1000 / 10


def test_many_trees_match_brute_force(spark, monkeypatch):
    for name, size in (("BLOCK", 40), ("PART", 150), ("PIVOTS", 8)):
        monkeypatch.setattr(embedding_dedup, name, size)
    rng = np.random.default_rng(2)
    vectors = clustered(rng, 700).astype(np.float32)
    vectors[600:] = vectors[:100]  # copies
    rows = [(i + 1, v.tolist(), int(i % 5 == 0)) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert {tuple(r) for r in embedding_groups(table).collect()} == expected(rows)


def test_a_repeated_key_keeps_all_its_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, None, 1), (1, [0.0, 1.0], 2), (2, [1.0, 0.1], 1), (3, [1.0, 1.0], 2)]
    got = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, got.collect())) == [(1, 0, 1, True)] * 2 + [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
