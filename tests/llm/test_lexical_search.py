import math
import re
from collections import Counter

from cellwright.llm.lexical_search import search_documents


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, queries, k):
    """Score every document for every query, in plain Python."""
    counts = [(key, Counter(terms(text))) for key, text in docs]
    number = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * n + 1))) for t, n in holders.items()}
    found = set()
    for item, text in queries:
        scores = []
        for key, count in counts:
            norm = 50 + 50 * sum(count.values()) * number // total if total else 0
            score = sum(weight[t] * (10**9 * count[t] // (1000 * count[t] + 20 * norm))
                        for t in set(terms(text)) if t in count)
            if score:
                scores.append((-score, key is None, key))
        found |= {(item, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(scores)[:k])}
    return found


def check(docs, queries, k=50):
    got = [tuple(r) for r in search_documents(docs, queries, k).collect()]
    want = expected([tuple(r) for r in docs.select("doc_id", "text").collect()],
                    [tuple(r) for r in queries.select("item_id", "text").collect()], k)
    assert set(got) == want
    return got


def test_matches_brute_force(spark, documents, benchmark_items):
    assert check(documents, benchmark_items)
    spread = documents.repartition(7)
    check(spread, benchmark_items, k=3)


def test_odd_rows(spark, odd_documents):
    queries = spark.createDataFrame(
        [(1, "quick FOX fox"), (2, None), (3, ""), (4, "ß ÄÖ word7"), (5, "nowhere"), (6, "the and7 and8 tree two"),
         (None, "lazy dog")], "item_id long, text string")
    check(odd_documents, queries)
    check(odd_documents, queries, k=1)
    assert search_documents(odd_documents.limit(0), queries).count() == 0
    assert search_documents(odd_documents, queries.limit(0)).count() == 0
    # Rows that repeat an id are one query.
    twice = spark.createDataFrame([(1, "quick"), (1, "fox"), (1, "fox")], "item_id long, text string")
    once = spark.createDataFrame([(1, "fox quick")], "item_id long, text string")
    assert (sorted(map(str, search_documents(odd_documents, twice).collect()))
            == sorted(map(str, search_documents(odd_documents, once).collect())))
