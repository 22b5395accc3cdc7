from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from cellwright.llm.sharding import minimax_cuts, shard_documents


def runs(sizes, cuts):
    edges = [0, *cuts, len(sizes)]
    return [sum(sizes[a:b]) for a, b in zip(edges, edges[1:])]


def test_cuts_minimise_the_largest_run():
    random = Random(5)
    for _ in range(150):
        sizes = [random.choice([1, 2, 5, 9, 40]) for _ in range(random.randint(1, 9))]
        parts = random.randint(1, 5)
        best = min(max(runs(sizes, cut)) for cut in combinations(
            sorted(list(range(len(sizes) + 1)) * parts), parts - 1))
        cuts = minimax_cuts(sizes, parts)
        assert len(cuts) == parts - 1 and cuts == sorted(cuts)
        assert max(runs(sizes, cuts)) == best
    assert minimax_cuts([], 4) == []


def test_an_oversized_group_leaves_no_run_empty():
    assert min(runs([1] * 50 + [60] + [1] * 50, minimax_cuts([1] * 50 + [60] + [1] * 50, 6))) > 15


def test_shards_hold_every_document_once(documents):
    placed = shard_documents(documents, shards=6).cache()
    assert placed.count() == documents.count()
    for row in placed.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect():
        assert row.slots == list(range(len(row.slots)))
    assert placed.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    sizes = [r[0] for r in placed.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    largest = placed.groupBy("text").agg(F.sum("size").alias("s")).agg(F.max("s")).first()[0]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 2 * largest


def test_odd_rows(odd_documents):
    rows = shard_documents(odd_documents, shards=3).collect()
    assert len(rows) == odd_documents.count()
    assert {r.size for r in rows if r.doc_id in (3, 4)} == {8}
    assert all(0 <= r.shard < 3 and r["row"] == 7 for r in rows)  # its own shard column is replaced
    assert shard_documents(odd_documents.limit(0)).count() == 0
