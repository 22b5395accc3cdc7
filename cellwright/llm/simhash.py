"""Near-duplicate documents by SimHash fingerprints, linked exactly up to a bit distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.functions.json import let
from cellwright.llm.components import connected_components
from cellwright.llm.tables import ascii_lower, column, stored, whole_text, words

LOW_BITS = 0x5555555555555555
SEGMENTS = 32


def shingle_hashes(text: Column, size: int) -> Column:
    """XXH64 (seed 42) of every run of ``size`` lower-cased words; of all words when fewer."""
    def hashed(w: Column) -> Column:
        run = lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(w, i + k) for k in range(size)]))
        return (F.when(F.size(w) >= size, F.transform(F.sequence(F.lit(0), F.size(w) - size), run))
                .when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))
                .otherwise(F.array().cast("array<long>")))
    return let(words(ascii_lower(whole_text(text))), hashed)


def _majority(hashes: np.ndarray) -> int:
    """The signed 64-bit number whose bits are set in over half of the hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        rows = np.ascontiguousarray(hashes[at:at + (1 << 16)], "<i8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(hashed: DataFrame) -> DataFrame:
    """Replace the array ``hashes`` of each row, beside its ``key``, by its ``fingerprint``."""
    def majority(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            values, ends = hashes.flatten().to_numpy(), hashes.offsets.to_numpy() - hashes.offsets[0].as_py()
            found = [_majority(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([batch.column("key"), pa.array(found, pa.int64())], ["key", "fingerprint"])

    kind = hashed.schema["key"].dataType.simpleString()
    return hashed.mapInArrow(majority, f"key {kind}, fingerprint long")


def segment_counts(fingerprint: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each written in unary (00, 01, 11).

    The Manhattan distance of two count vectors is the number of differing bits of
    their unary codes, and never exceeds the distance of the fingerprints.
    """
    low = fingerprint.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(max_bits: int) -> list[int]:
    """Masks of the segments that make up the cells of each grid.

    The segments form 2d groups. Counts at Manhattan distance d or less differ in
    at most d groups, so they agree on d others and share a cell in the grid over those.
    """
    groups = [sum(3 << (2 * s) for s in range(g, SEGMENTS, 2 * max_bits))
              for g in range(2 * max_bits)]
    masks = [sum(chosen) for chosen in combinations(groups, max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (a, b) of the distinct ``fingerprint`` values at ``max_bits`` or fewer bits."""
    if max_bits == 0:
        return prints.selectExpr("fingerprint a", "fingerprint b").where("false")
    masks = F.array(*[F.lit(m) for m in grid_masks(max_bits)])
    cells = (prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
             .select("fingerprint", "counts", F.posexplode(masks).alias("grid", "mask"))
             .select("grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"),
                     "fingerprint", "counts"))
    a, b = cells.alias("a"), cells.alias("b")
    apart = lambda name: F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")))
    near = ((F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
            & (F.col("a.fingerprint") < F.col("b.fingerprint"))
            & (apart("counts") <= max_bits) & (apart("fingerprint") <= max_bits))
    return a.join(b, near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per document: its key, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are linked;
    ``component_id`` is the smallest key reachable. Null, empty and blank texts
    have fingerprint zero and are linked like any other. Repeated rows are equal
    documents; null keys take part but never name a component that has another
    key. An empty table gives no rows.

    Equal fingerprints collapse before the search, so groups of copies cost one
    row. Candidates share a grid cell of segment bit counts, and their exact
    distance is checked in the join. A fingerprint has at most 43,744 others
    within three bits, whatever the size of its group.
    """
    prints = stored(fingerprints(docs.select(
        column(key).alias("key"), shingle_hashes(column(text), shingle).alias("hashes"))), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct")
    joined = connected_components(fingerprint_links(distinct, max_bits))
    classes = distinct.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("class"))
    # Only classes of several fingerprints need a common smallest key.
    shared = classes.join(joined.select("component").distinct(),
                          F.col("class") == F.col("component"), "left_semi")
    least = shared.groupBy("class").agg(F.min("least").alias("lowest"))
    named = classes.join(least, "class", "left").select(
        "fingerprint", F.coalesce("lowest", "least").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
