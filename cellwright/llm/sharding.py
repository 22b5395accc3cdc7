"""Cut a document table into contiguous shards of nearly equal size."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwright.llm.tables import boxed, unboxed, whole_text

GROUP_BITS = 16
ROWS_PER_CELL = 100_000


def shard_documents(docs: DataFrame, shards: int = 24, text: str = "text", key: str = "doc_id",
                    row_bytes: int = 8) -> DataFrame:
    """Add ``shard`` (0 to shards-1), ``slot`` (gapless from 0 in each shard) and ``size``.

    Documents are ordered by a hash of their text and fall into at most 2**16
    atomic groups of neighbouring hashes, so equal texts share a shard. The cuts
    between shards minimise the largest shard (see ``minimax_cuts``). Only the
    group sizes, at most 65,536 numbers, reach the driver.

    A document's size is its UTF-8 length plus ``row_bytes``; null text counts as
    empty. Every row is placed, repeated rows and null keys too; an empty table
    gives an empty result. Input columns named like an output are replaced.
    """
    own = F.col("row")
    rows = boxed(docs).select(
        "row", (F.octet_length(whole_text(own[text])) + F.lit(row_bytes)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(whole_text(own[text])), 64 - GROUP_BITS).cast("int").alias("group"))
    groups = rows.groupBy("group").agg(F.sum("size"), F.count("*")).sort("group").collect()
    cuts = minimax_cuts([g[1] for g in groups], shards)
    starts = [groups[c][0] for c in cuts if c < len(groups)]
    shard = sum(((F.col("group") >= s).cast("int") for s in starts), F.lit(0))

    # Number the rows inside small cells of each shard, then add the rows of earlier cells.
    cells = max(64, sum(g[2] for g in groups) // (shards * ROWS_PER_CELL))
    rows = rows.select("row", "size", shard.alias("shard"),
                       F.pmod(F.xxhash64(own[key], "group", "size"), F.lit(cells)).alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(own[key], "size"))
    placed = rows.withColumn("inside", inside).join(offsets, ["shard", "cell"])
    return unboxed(placed, shard=F.col("shard"), slot=F.col("earlier") + F.col("inside") - 1,
                   size=F.col("size"))


def minimax_cuts(sizes: list[int], parts: int) -> list[int]:
    """Where to cut ordered sizes into ``parts`` runs so that the largest run is smallest.

    Binary search finds the smallest capacity that a greedy filling can meet.
    Within that capacity each cut goes nearest to an even share of what is left,
    so one oversized group does not leave later runs empty.
    """
    if not sizes:
        return []
    ends, n = [0, *accumulate(sizes)], len(sizes)

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(parts):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == n

    low, high = max(max(sizes), -(-ends[n] // parts)), ends[n]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    # must[k]: the first k runs have to reach at least here, or the rest would not fit.
    must = [n]
    for _ in range(parts - 1):
        must.append(bisect_left(ends, ends[must[-1]] - low))
    cuts, at = [], 0
    for left in range(parts, 1, -1):
        even = ends[at] + (ends[n] - ends[at]) / left
        near = bisect_left(ends, even)
        if near > at + 1 and even - ends[near - 1] < ends[min(near, n)] - even:
            near -= 1
        most = bisect_right(ends, ends[at] + low) - 1
        at = min(max(near, must[left - 1]), most)
        cuts.append(at)
    return cuts
