"""Training-data queries over a folder of tables: ``documents``, ``pages``, ``embeddings``, ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm.divergence import source_divergence
from cellwright.llm.embedding_dedup import embedding_groups
from cellwright.llm.lexical_search import search_documents
from cellwright.llm.licenses import find_licences
from cellwright.llm.line_dedup import drop_shared_lines
from cellwright.llm.mixing import KEEP, mix_documents, tempered_targets, token_estimate, topic_of
from cellwright.llm.packing import pack_documents
from cellwright.llm.quality_model import score_quality
from cellwright.llm.quality_rules import BASE, STRICT, passes, rule_ledger
from cellwright.llm.repeats import remove_repeats
from cellwright.llm.sharding import shard_documents
from cellwright.llm.simhash import simhash_groups
from cellwright.llm.tables import stored
from cellwright.llm.url_rules import UrlRule, judge_urls
from cellwright.sources.tables import read_table

URL_RULES = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"),
             UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es/"),
             UrlRule("block", "net", "/fr/")]

# Topics by tell-tale pieces of text.
TOPICS = {"licensing": ["icensed under", "License", "Copyright", "copyright"], "contact": ["@"]}


def checksum(content: Column) -> Column:
    return F.crc32(content).cast("long")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 24 shards of nearly equal size; equal texts stay together."""
    placed = shard_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", checksum(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
                         .alias("text_crc32"), F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the longest host and path rule that fits its URL."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens; one row per piece."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, folder, "documents"), ranks).select(
        "doc_id", "piece", "start", "length", checksum(F.col("ids")).alias("ids_crc32"),
        "sequence_id", "offset")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document states, with how often it does."""
    found = find_licences(read_table(spark, folder, "documents"))
    return found.where(F.size("licences") > 0).select(
        "doc_id", "source", F.explode(F.array_distinct("licences")).alias("licence"),
        "licences").select("doc_id", "source", "licence", F.size(F.filter(
            "licences", lambda x: x == F.col("licence"))).alias("mentions"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, learning from the labels of four fifths of the ids."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select(
        "doc_id", F.col("quality").alias("label"))
    return score_quality(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and keep those that pass all quality rules."""
    return rule_ledger(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STRICT).alias("kept"), "failures")


def mix(docs: DataFrame) -> DataFrame:
    """Sample documents so that sources, languages and topics have less unequal token shares.

    Adds ``topic``, ``tokens`` and ``probability``. Measured once, the narrow columns
    serve both the targets and the raking.
    """
    docs = docs.withColumns({"topic": topic_of(F.col("text"), TOPICS), "tokens": token_estimate(F.col("text"))})
    narrow = stored(docs.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")), "shares")
    return mix_documents(docs, tempered_targets(narrow, ["source", "lang", "topic"], keep=KEEP), keep=KEEP)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample all documents towards tempered shares of sources, languages and topics."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by fingerprints within three bits."""
    return simhash_groups(read_table(spark, folder, "documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that three or more sources share."""
    return drop_shared_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "text", "removed_lines")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings of each label that have a cosine of 0.93 or more."""
    return embedding_groups(read_table(spark, folder, "embeddings"))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the sources of each language: how far apart they are, and which terms tell them apart."""
    return source_divergence(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that come closest to each benchmark item, to find leaked ones."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Take from each document the passages of 50 bytes or more that an earlier one has."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("size").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
