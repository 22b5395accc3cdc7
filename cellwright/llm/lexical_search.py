"""Ranked search for the documents that share the most telling terms with each query.

MaxScore with pair bounds: query terms come in pairs, and the index knows for every
pair the greatest joint impact that one document has. That is usually less than the two
terms' own maxima together, so more documents can be passed over unscored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellwright.llm.tables import column, stored
from cellwright.llm.terms import shards, term_bytes, terms

LAST_KEY = 2**63 - 1  # stands for a null key, which ranks last among equal scores
BLOCK = 10_000  # queries answered in one pass over the index


@dataclass
class Queries:
    """A block of queries: their ids, and the places of their terms in the vocabulary."""

    ids: list
    vocabulary: pa.Array
    terms: list[np.ndarray]


def query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """Read the queries block by block; rows that repeat an id are one query."""
    rows = queries.groupBy(column(key).alias("id")).agg(
        F.array_join(F.sort_array(F.collect_set(column(text))), "\n").alias("text")).toLocalIterator()
    while block := list(islice(rows, BLOCK)):
        owner, term, vocabulary = terms(pa.array([r.text for r in block], pa.string()), term_bytes(digits=True))
        yield Queries([r.id for r in block], vocabulary, [np.unique(term[owner == i]) for i in range(len(block))])


def index_documents(docs: DataFrame, vocabulary: pa.Array, key: str, text: str) -> DataFrame:
    """For every document with a term: ``key``, ``length`` in terms, and the vocabulary's terms in it with counts."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = term_bytes(digits=True)
        for shard in shards(batches):
            doc, term, dictionary = terms(shard.column("text"), table)
            length = np.bincount(doc, minlength=len(shard))
            known = pc.index_in(dictionary, value_set=vocabulary).fill_null(-1).to_numpy()[term]
            size = max(len(vocabulary), 1)
            found, counts = np.unique(doc[known >= 0] * size + known[known >= 0], return_counts=True)
            ends = np.searchsorted(found // size, np.arange(len(shard) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (found % size, counts)]
            yield pa.record_batch([shard.column("key"), pa.array(length), *lists],
                                  ["key", "length", "terms", "counts"]).filter(pa.array(length > 0))

    return docs.select(F.coalesce(column(key).cast("long"), F.lit(LAST_KEY)).alias("key"),
                       column(text).alias("text")).mapInArrow(
        indexed, "key long, length long, terms array<int>, counts array<int>")


@dataclass
class Impacts:
    """What a document's term adds to its score, from figures of the whole collection."""

    documents: int
    occurrences: int
    weights: np.ndarray

    @classmethod
    def of(cls, index: DataFrame, size: int) -> Impacts:
        documents, occurrences = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        holders = np.zeros(size, np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holders[row.term] = row["count"]
        return cls(documents, occurrences, np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders], np.int64))

    def postings(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents and impacts in the order of terms, and where each term begins."""
        lists = batch.column("terms")
        doc = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        term, count = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
        norm = 50 + 50 * batch.column("length").to_numpy() * self.documents // self.occurrences
        impact = self.weights[term] * (1_000_000_000 * count // (1000 * count + 20 * norm[doc]))
        order = np.argsort(term, kind="stable")
        return doc[order], impact[order], np.searchsorted(term[order], np.arange(len(self.weights) + 1))


def pair_lists(index: DataFrame, impacts: Impacts, pairs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For every pair of terms, the greatest impact of a document, and one that ``k`` documents reach.

    The first counts the terms together where a document has both, and alone otherwise.
    """
    def intersected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most, reached = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        for batch in batches:
            doc, impact, at = impacts.postings(batch)
            for i, (a, b) in enumerate(pairs):
                joint = np.zeros(len(batch), np.int64)
                for t in {a, b}:
                    joint[doc[at[t]:at[t + 1]]] += impact[at[t]:at[t + 1]]
                most[i] = max(most[i], joint.max(initial=0))
                if len(batch) >= k:
                    reached[i] = max(reached[i], np.partition(joint, -k)[-k])
        yield pa.record_batch([pa.array(np.arange(len(pairs))), pa.array(most), pa.array(reached)],
                              ["pair", "most", "reached"])

    most, reached = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    for row in (index.mapInArrow(intersected, "pair long, most long, reached long").groupBy("pair")
                .agg(F.max("most").alias("most"), F.max("reached").alias("reached")).toLocalIterator()):
        most[row.pair], reached[row.pair] = row.most, row.reached
    return most, reached


@dataclass
class Plan:
    """A query's pairs of terms, greatest bound first, and a score that ``k`` documents reach."""

    pairs: list[tuple[int, int]]
    bounds: np.ndarray
    least: int

    def search(self, doc: np.ndarray, impact: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block that may reach ``least``, with their scores."""
        # What the pairs from each one on can add at most.
        rest = np.append(np.cumsum(self.bounds[::-1])[::-1], 0)
        needed = int(np.argmax(rest < max(self.least, 1)))
        scores = np.zeros(size, np.int64)
        for pair in self.pairs[:needed]:
            for t in set(pair):
                scores[doc[at[t]:at[t + 1]]] += impact[at[t]:at[t + 1]]
        found = np.flatnonzero(scores)
        for i in range(needed, len(self.pairs)):
            found = found[scores[found] + rest[i] >= self.least]
            for t in set(self.pairs[i]):
                holders = doc[at[t]:at[t + 1]]
                place = np.searchsorted(holders, found)
                place[place == len(holders)] = 0
                held = holders[place] == found if len(holders) else np.zeros(len(found), bool)
                scores[found[held]] += impact[at[t]:at[t + 1]][place[held]]
        found = found[scores[found] >= max(self.least, 1)]
        return found, scores[found]


def best_documents(index: DataFrame, impacts: Impacts, plans: list[Plan], k: int) -> DataFrame:
    """The ``k`` best documents of each task for every query (columns query, key, score)."""
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in plans]
        for batch in batches:
            doc, impact, at = impacts.postings(batch)
            keys = batch.column("key").to_numpy()
            for q, plan in enumerate(plans):
                found, scores = plan.search(doc, impact, at, len(batch))
                if len(found):
                    scores, found = np.append(best[q][0], scores), np.append(best[q][1], keys[found])
                    order = np.lexsort((found, -scores))[:k]
                    best[q] = scores[order], found[order]
                    if len(order) == k:
                        plan.least = max(plan.least, int(best[q][0][-1]))
        for q, (scores, found) in enumerate(best):
            yield pa.record_batch([pa.array(np.full(len(found), q)), pa.array(found), pa.array(scores)],
                                  ["query", "key", "score"])

    return index.mapInArrow(ranked, "query long, key long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id",
                     query_key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for every query: its key, ``rank`` from 1, the document's key and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII; case matters only there.
    Rare terms weigh more, repeats count less and less, and long documents need more of
    them. Equal scores rank by ascending key, a null key last. Documents without a common
    term are not listed, nor are queries without any. Each row is a document, also when it
    repeats another; queries that repeat a key are one. Keys of documents are whole numbers.

    The collection is read once for every 10,000 queries, whose terms are all that the driver holds.
    """
    schema = StructType([StructField("number", LongType()), StructField("query", queries.schema[query_key].dataType)])
    answers = []
    for block in query_blocks(queries, query_key, text):
        index = stored(index_documents(docs, block.vocabulary, key, text), "index")
        impacts = Impacts.of(index, len(block.vocabulary))
        if not impacts.occurrences:
            break
        # Terms of similar weight make a pair, which is where documents seldom have both at their best.
        ordered = [t[np.argsort(-impacts.weights[t], kind="stable")] for t in block.terms]
        split = [[(int(t[i]), int(t[min(i + 1, len(t) - 1)])) for i in range(0, len(t), 2)] for t in ordered]
        pairs = sorted({pair for own in split for pair in own})
        most, reached = pair_lists(index, impacts, np.array(pairs, np.int64).reshape(-1, 2), k)
        place = {pair: i for i, pair in enumerate(pairs)}
        plans = []
        for own in split:
            own = sorted(own, key=lambda pair: -most[place[pair]])
            at = [place[pair] for pair in own]
            plans.append(Plan(own, most[at], int(reached[at].max(initial=0))))
        names = docs.sparkSession.createDataFrame(list(enumerate(block.ids)), schema)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
        top = best_documents(index, impacts, plans, k).withColumn("rank", F.row_number().over(order)).where(
            F.col("rank") <= k).withColumnRenamed("query", "number")
        answers.append(top.join(names, "number").select(
            F.col("query").alias(query_key), "rank", F.when(F.col("key") != LAST_KEY, F.col("key")).alias(key), "score"))
    if not answers:
        empty = docs.sparkSession.createDataFrame([], schema)
        return empty.select(F.col("query").alias(query_key), F.lit(0).alias("rank"),
                            F.lit(0).cast("long").alias(key), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.union, answers)
