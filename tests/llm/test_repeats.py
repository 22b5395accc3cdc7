import numpy as np

from cellwright.llm.repeats import remove_repeats
from cellwright.llm.suffixes import repeats_previous, suffix_array


def expected(rows, length):
    """Keep the smallest key of every window, then mark what a smaller key has too."""
    last = lambda key: 2**63 if key is None else key
    texts = [(last(key), (text or "").encode()) for key, text in rows]
    least = {}
    for key, text in texts:
        for i in range(len(text) - length + 1):
            window = text[i:i + length]
            least[window] = min(least.get(window, key), key)
    found = []
    for (key, _), (order, text) in zip(rows, texts):
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if least[text[i:i + length]] < order:
                gone[i:i + length] = b"\1" * length
        spans = [i for i in range(len(text) + 1) if gone[i] != (gone[i - 1] if i else 0)]
        kept = bytes(b for b, g in zip(text, gone) if not g)
        found.append((key, len(text), kept, tuple(zip(spans[::2], spans[1::2]))))
    return sorted(found, key=str)


def check(docs, length=50):
    got = [(r.doc_id, r.size, bytes(r.kept), tuple(map(tuple, r.removed))) for r in remove_repeats(docs, length).collect()]
    want = expected([tuple(r) for r in docs.select("doc_id", "text").collect()], length)
    assert sorted(got, key=str) == want
    return sum(len(r[3]) for r in got)


def test_matches_brute_force(documents):
    assert check(documents.where("length(text) < 20000").repartition(5))


def test_odd_rows(spark, odd_documents):
    check(odd_documents.where("doc_id is null or doc_id <> 6"))
    long = remove_repeats(odd_documents).where("doc_id = 6").collect()
    assert len(long) == 2 and all(not r.removed for r in long)  # equal keys take nothing from each other
    assert remove_repeats(odd_documents.limit(0)).count() == 0


def test_made_up_repeats(spark):
    """Periodic texts, passages at the very ends, zero bytes, and one passage in every document."""
    rng = np.random.default_rng(5)
    word = lambda n: "".join(chr(97 + c) for c in rng.integers(0, 26, n))
    common, other, period = word(60), word(49), word(7) * 30
    texts = [common, other, other + word(1), "\0" * 80, "\0" * 120 + word(9), period, word(3) + period, word(70)]
    texts += [word(int(n)) + common + word(5) for n in rng.integers(0, 40, 30)] + ["é" * 40, "xé" + "é" * 40]
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for parts in (1, 6):
        assert check(docs.repartition(parts))
    check(docs, 24)
    # Batches of three rows: one anchor fills many shards.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        check(docs.repartition(2))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_suffix_array_sorts_to_its_depth():
    rng = np.random.default_rng(2)
    for size, letters in ((0, 2), (1, 2), (7, 2), (600, 2), (600, 1), (3000, 4)):
        data = rng.integers(1, letters + 1, size).astype(np.uint8)
        raw = data.tobytes()
        order = suffix_array(data, 50)
        prefixes = [raw[i:i + 50] for i in order]
        assert prefixes == sorted(prefixes) and sorted(order) == list(range(size))
        same = repeats_previous(data, order, 50)
        assert [bool(x) for x in same] == [i > 0 and len(p) == 50 and p == prefixes[i - 1] for i, p in enumerate(prefixes)]
