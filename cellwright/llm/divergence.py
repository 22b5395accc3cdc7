"""How much the sources of a language differ in their use of terms, and which terms set each apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwright.llm.tables import column, stored
from cellwright.llm.terms import shards, term_bytes, terms

SCALE = 1_000_000_000
FIRST_PREFIX = 4  # bytes; every level doubles it
WHOLE, GROUP = 0, -1  # sizes of rows for complete terms, and for groups
TALLY = "lang string, source string, size int, term binary, docs long, count long"


def _pairs(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of two columns of numbers, the right one below ``width``, and their counts."""
    found, counts = np.unique(left * max(width, 1) + right, return_counts=True)
    return found // max(width, 1), found % max(width, 1), counts


def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the documents of every term and term prefix, shard by shard (columns lang, source, text).

    Each document is in one shard, so these counts of distinct documents add up.
    """
    letters = term_bytes(digits=False)

    def rows(lang, source, size, term, docs, count):
        number = len(docs)
        return pa.record_batch([lang, source, pa.array(np.full(number, size, np.int32)), term.cast(pa.binary()),
                                pa.array(docs, pa.int64()), pa.array(count, pa.int64())],
                               ["lang", "source", "size", "term", "docs", "count"])

    for shard in shards(batches):
        langs, sources = (shard.column(c).dictionary_encode() for c in ("lang", "source"))
        lang, source = (x.indices.to_numpy().astype(np.int64) for x in (langs, sources))
        group_lang, group_source, docs = _pairs(lang, source, len(sources.dictionary))
        yield rows(langs.dictionary.take(group_lang), sources.dictionary.take(group_source), GROUP,
                   pa.nulls(len(docs), pa.binary()), docs, np.zeros(len(docs), np.int64))
        doc, term, dictionary = terms(shard.column("text"), letters)
        doc, term, count = _pairs(doc, term, len(dictionary))

        group = lang[doc] * len(sources.dictionary) + source[doc]
        order = np.lexsort((term, group))
        key = np.stack([group[order], term[order]])
        first = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(0)])) if len(order) else order
        yield rows(langs.dictionary.take(key[0, first] // max(len(sources.dictionary), 1)),
                   sources.dictionary.take(key[0, first] % max(len(sources.dictionary), 1)), WHOLE,
                   dictionary.take(key[1, first]), np.diff(np.append(first, len(order))),
                   np.add.reduceat(count[order], first) if len(first) else first)

        lengths, size = pc.binary_length(dictionary).to_numpy(), FIRST_PREFIX
        while len(lengths) and lengths.max() >= size:
            long = lengths[term] >= size
            prefixes = pc.binary_slice(dictionary.cast(pa.binary()), 0, size).dictionary_encode()
            prefix = prefixes.indices.to_numpy().astype(np.int64)[term[long]]
            in_doc, prefix, _ = _pairs(doc[long], prefix, len(prefixes.dictionary))
            in_lang, prefix, docs = _pairs(lang[in_doc], prefix, len(prefixes.dictionary))
            yield rows(langs.dictionary.take(in_lang), pa.nulls(len(docs), pa.string()), size,
                       prefixes.dictionary.take(prefix), docs, np.zeros(len(docs), np.int64))
            size *= 2


def kept_terms(tallied: DataFrame, min_docs: int) -> DataFrame:
    """Occurrences (lang, source, term, count) of the terms in ``min_docs`` documents of their language or more.

    Prefixes grow level by level. Those of fewer documents are dropped, and with them all
    that begins with them, before anything longer is shuffled.
    """
    longest = tallied.agg(F.max("size")).first()[0] or 0
    whole = tallied.where(F.col("size") == WHOLE)
    start = lambda size: F.substring("term", 1, size)
    size, alive, kept = FIRST_PREFIX, None, whole.where(F.octet_length("term") < FIRST_PREFIX)
    while size <= longest:
        level = tallied.where(F.col("size") == size)
        if alive is not None:
            level = level.withColumn("head", start(size // 2)).join(alive, ["lang", "head"], "left_semi")
        alive = stored(level.groupBy("lang", F.col("term").alias("head")).agg(F.sum("docs").alias("docs"))
                       .where(F.col("docs") >= min_docs).select("lang", "head"), "prefixes")
        ripe = whole.where(F.octet_length("term").between(size, 2 * size - 1)).withColumn("head", start(size))
        kept = kept.unionByName(ripe.join(alive, ["lang", "head"], "left_semi").drop("head"))
        size *= 2
    found = stored(kept.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"),
                                                              F.sum("count").alias("count")), "terms")
    frequent = found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    return found.drop("docs").join(frequent.select("lang", "term"), ["lang", "term"], "left_semi")


def share(count: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a term in billionths, plus one."""
    wide = "decimal(38,0)"
    return F.call_function("div", (count.cast(wide) + 2) * F.lit(SCALE).cast("decimal(10,0)"),
                           total.cast(wide) + 2 * kept.cast("decimal(19,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the divergence of all pairs of sources over the terms (rows lang, shares) of this task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for at, lang in enumerate(langs.dictionary.to_pylist()):
            shares = batch.column("shares").filter(pc.equal(langs.indices, at))
            p = shares.flatten().to_numpy().reshape(len(shares), -1)
            total = sums.setdefault(lang, np.zeros((p.shape[1],) * 2, np.int64))
            for a in range(p.shape[1] - 1):
                one, others = p[:, a:a + 1], p[:, a + 1:]
                total[a, a + 1:] += ((one - others) ** 2 // (one + others)).sum(0)
    for lang, total in sums.items():
        a, b = np.triu_indices(len(total), 1)
        yield pa.record_batch([pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()),
                               pa.array(b, pa.int32()), pa.array(total[a, b])], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms that ``min_docs`` of its documents hold.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every other source
    of the language with the divergence of the two, part ``term`` the ``top_terms`` terms that
    the source uses more than its language does. A share p is a term's smoothed share in
    billionths; two shares differ by (p - q)^2 / (p + q), rounded down.

    Null texts, languages and sources are empty ones. Every row is a document, also when it
    repeats another. Sources without kept terms are compared too; a language of one source
    has no pairs. An empty table gives an empty result; other columns are ignored. Each
    task holds one number for every pair of sources of a language, as the result does.
    """
    texts = docs.select(*[F.coalesce(column(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    tallied = stored(texts.mapInArrow(tally, TALLY), "tally")
    used = stored(kept_terms(tallied, min_docs), "kept")

    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sizes = used.groupBy("lang").agg(F.count_distinct("term").alias("kept"), F.sum("count").alias("all"))
    none = F.lit(0).cast("long")
    groups = stored(tallied.where(F.col("size") == GROUP).select("lang", "source").distinct()
                    .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, none).alias(c) for c in ("total", "kept", "all")]), "groups")

    whole = lambda value: value.cast("long")
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", whole(share(F.col("count"), F.col("total"), F.col("kept"))).alias("p"))
    in_lang = used.groupBy("lang", "term").agg(F.sum("count").alias("count")).join(sizes, "lang").select(
        "lang", "term", whole(share(F.col("count"), F.col("all"), F.col("kept"))).alias("q"))
    ranked = lambda table, part: table.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    telling = ranked(shares.join(in_lang, ["lang", "term"]).where("p > q").select(
        "lang", "source", F.decode("term", "UTF-8").alias("item"),
        divergence(F.col("p"), F.col("q")).alias("value")), "term").where(F.col("rank") <= top_terms)

    # One array per language: its sources in order, each with the share of a term it never uses.
    absent = F.when(F.col("kept") > 0, whole(share(none, F.col("total"), F.col("kept"))))
    orders = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", absent.alias("p")))).alias("all"))
    known = shares.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "p"))).alias("own"))
    rows = known.join(orders, "lang").select("lang", F.transform(
        "all", lambda s: F.coalesce(F.try_element_at("own", s["source"]), s["p"])).alias("shares"))
    sums = rows.mapInArrow(_summed, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))
    named = orders.select("lang", F.posexplode("all").alias("at", "s")).select("lang", "at", "s.source")
    a, b = (named.select("lang", F.col("at").alias(x), F.col("source").alias(x + "_source")) for x in "ab")
    pairs = a.join(b, "lang").where("a < b").join(sums, ["lang", "a", "b"], "left").select(
        "lang", "a_source", "b_source", F.coalesce("value", none).alias("value"))
    both = pairs.select("lang", F.explode(F.array(
        F.struct(F.col("a_source").alias("source"), F.col("b_source").alias("item")),
        F.struct(F.col("b_source").alias("source"), F.col("a_source").alias("item")))).alias("s"), "value")
    return ranked(both.select("lang", "s.*", "value"), "pair").unionByName(telling)
