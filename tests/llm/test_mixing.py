import numpy as np
import pytest

from pyspark.sql import functions as F

from cellwright.llm.mixing import probability, rake, reachable, tempered_targets, token_estimate, topic_of
from cellwright.llm.queries import TOPICS, mix
from tests.conftest import table_folder


def independent(cells, targets, keep, rounds=3000):
    """The same fit on a dense numpy array, without any limit on the factors."""
    axes = [sorted(t) for t in targets]
    tokens = np.zeros([len(a) for a in axes])
    for cell, n in cells.items():
        tokens[tuple(a.index(c) for a, c in zip(axes, cell))] = n
    needs = [np.array([reachable(t, cells, d, keep)[c] for c in axes[d]]) for d, t in enumerate(targets)]
    logs = [np.zeros(len(a)) for a in axes]
    chance = lambda: np.exp(np.minimum(0, sum(np.expand_dims(x, [i for i in range(len(axes)) if i != d])
                                              for d, x in enumerate(logs))))
    for _ in range(rounds):
        for d, need in enumerate(needs):
            now = (tokens * chance()).sum(tuple(i for i in range(len(axes)) if i != d))
            logs[d] += np.where(now > 0, np.log(np.maximum(need, 1e-300) / np.maximum(now, 1e-300)), 0)
    return axes, tokens, chance()


def skewed(seed):
    """Made-up token sums: a few large sources, many small ones, and uneven languages."""
    rng = np.random.default_rng(seed)
    cells = {(f"s{i}", f"l{j}"): float(10 ** rng.uniform(0, 6)) for i in range(12) for j in range(4) if rng.random() < 0.7}
    targets = []
    for d in range(2):
        sums = {}
        for cell, n in cells.items():
            sums[cell[d]] = sums.get(cell[d], 0) + n
        powers = {c: n**0.5 for c, n in sums.items()}
        targets.append({c: p / sum(powers.values()) for c, p in powers.items()})
    return cells, targets


@pytest.mark.parametrize("seed", range(6))
def test_raking_agrees_with_an_independent_fit(seed):
    cells, targets = skewed(seed)
    factors = rake(cells, targets, 0.5)
    axes, tokens, chance = independent(cells, targets, 0.5)
    total = (tokens * chance).sum()
    kept = sum(n * probability(factors, cell) for cell, n in cells.items())
    for d, names in enumerate(axes):
        want = (tokens * chance).sum(1 - d) / total
        for c, share in zip(names, want):
            got = sum(n * probability(factors, cell) for cell, n in cells.items() if cell[d] == c) / kept
            assert abs(got - share) < 0.005


def test_the_mix_meets_its_targets(spark):
    """Expected and drawn token shares of every source, language and topic lie within a point of their targets."""
    docs = spark.read.parquet(f"{table_folder('sf0.1')}/documents.parquet")
    measured = docs.select("source", "lang", topic_of(F.col("text"), TOPICS).alias("topic"),
                           token_estimate(F.col("text")).alias("tokens")).cache()
    names = ["source", "lang", "topic"]
    targets, sample = tempered_targets(measured, names, keep=0.8), mix(docs).select(*names, "tokens").cache()
    kept = sample.agg(F.sum("tokens")).first()[0]
    assert abs(kept / measured.agg(F.sum("tokens")).first()[0] - 0.8) < 0.02
    for name in names:
        before = {r[0]: r[1] for r in measured.groupBy(F.coalesce(name, F.lit("*"))).agg(F.sum("tokens")).collect()}
        got = {r[0]: r[1] / kept for r in sample.groupBy(F.coalesce(name, F.lit("*"))).agg(F.sum("tokens")).collect()}
        assert all(abs(got[c] - share) < 0.01 for c, share in targets[name].items()), (name, got, targets[name])
        largest = max(before, key=before.get)
        assert targets[name][largest] < before[largest] / sum(before.values())
