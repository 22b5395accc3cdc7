"""Prepare a document corpus for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder) and returns a table that is written as
Parquet and read again for the next one. All stages but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm.line_dedup import drop_shared_lines
from cellwright.llm.packing import pack_documents
from cellwright.llm.quality_rules import STRICT, passes, rule_ledger
from cellwright.llm.queries import mix
from cellwright.llm.simhash import simhash_groups
from cellwright.llm.tables import column, stored
from cellwright.sources.tables import read_table


def with_document(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and each whole row in ``document``, safe from their outputs."""
    return docs.select("doc_id", "text", "lang", "source",
                       F.struct(*[column(c).alias(c) for c in docs.columns]).alias("document"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule; null and empty texts fail."""
    return rule_ledger(with_document(docs)).where(passes(STRICT)).select("document.*")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that three or more sources share from all documents but one."""
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return drop_shared_lines(with_document(docs)).select(
        *[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def simhash_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that repeat a document id stay or go together.
    """
    kept = simhash_groups(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have less unequal token shares."""
    return mix(with_document(docs)).select("document.*")


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("simhash near-dedup", simhash_dedup),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
