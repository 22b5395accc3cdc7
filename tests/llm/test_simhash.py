import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cellwright.llm.components import connected_components
from cellwright.llm.simhash import fingerprint_links, simhash_groups


def fingerprint(text, size=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def expected(rows):
    prints = {key: fingerprint(text) for key, text in rows}
    links = [(a, b) for a in prints for b in prints
             if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    roots = components(prints, links)
    return {(key, f"{p:016x}", roots[key]) for key, p in prints.items()}


def test_groups_match_brute_force(documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    assert {tuple(r) for r in simhash_groups(documents).collect()} == expected(rows)


def test_odd_rows(odd_documents):
    got = simhash_groups(odd_documents).collect()
    assert len(got) == odd_documents.count()
    groups = {r.doc_id: r.component_id for r in got}
    assert groups[None] == groups[2] == 1  # a null key joins its copies
    assert groups[4] == groups[5] == 3 and {r.fingerprint for r in got if r.doc_id in (3, 4, 5)} == {"0" * 16}
    assert simhash_groups(odd_documents.limit(0)).count() == 0


def test_links_lose_no_pair(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40)
    flips = [int(b) ^ sum(1 << int(k) for k in rng.choice(63, size=d, replace=False))
             for b in base for d in (0, 1, 2, 3, 4, 5)]
    values = sorted(set(flips))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {tuple(r) for r in fingerprint_links(prints, 3).distinct().collect()}
    assert got == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = components({n for link in links for n in link}, links)
    assert {(r.node, r.component) for r in got} == {(n, c) for n, c in want.items()}
    assert len(got) == len(want)
    empty = spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))
    assert connected_components(empty).count() == 0
