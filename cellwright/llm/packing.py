"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import column, whole_text

TEXT_PER_TASK, MOST_TASKS = 16 << 20, 100_000
# How byte-level BPE splits a text before merging, and the end-of-text token's id.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
# White space of which all but the last character before a word is one token run. The split
# pattern cannot look ahead over about a million characters, so such runs are cut out first.
LONG_RUN = 1 << 16
LONG_SPACE = re.compile(r"((?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{%d,}(?:\Z|(?=[^\S\x1c-\x1f][\S\x1c-\x1f])))" % LONG_RUN)


def byte_encoder(ranks: bytes) -> Callable[[str], bytes]:
    """Encodes a text to little-endian unsigned 32-bit ids, given a file of base64 tokens and ranks."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL)

    def encode(text: str) -> bytes:
        parts = LONG_SPACE.split(text) if len(text) > LONG_RUN else [text]
        return b"".join(encoding.encode_to_numpy(part, allowed_special="all").astype("<u4", copy=False).tobytes()
                        for part in parts)

    return encode


class OpenBins:
    """A bounded number of open bins; one bitset tells which amounts of free space exist."""

    def __init__(self, size: int, limit: int, first: int = 0):
        self.size, self.limit, self.next = size, limit, first
        self.rooms: list[list[int]] = [[] for _ in range(size + 1)]
        self.bits = self.open = 0

    def place(self, length: int) -> tuple[int, int]:
        """The (bin, offset) of a piece: the fullest open bin that still has room for it."""
        fitting = self.bits >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(room)
        else:
            if self.open == self.limit:  # the fullest closes first
                self._take((self.bits & -self.bits).bit_length() - 1)
            room, chosen, self.next = self.size, self.next, self.next + 1
        if room > length:
            self.rooms[room - length].append(chosen)
            self.bits |= 1 << (room - length)
            self.open += 1
        return chosen, self.size - room

    def _take(self, room: int) -> int:
        chosen = self.rooms[room].pop()
        self.open -= 1
        if not self.rooms[room]:
            self.bits ^= 1 << room
        return chosen


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 2048, end_id: int = 0,
                   open_bins: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise documents and place their pieces in sequences of at most ``length`` ids.

    A document is its ids followed by ``end_id``; null text is empty. Only longer
    documents are cut: the first piece takes the remainder, all others are full.
    Returns one row per piece: the key, ``piece``, ``start`` (ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset``. Null keys and repeated rows are packed like any other row; an
    empty table gives no rows.

    Pieces are dealt evenly over tasks of about 16 MB of text. Each task packs by
    best fit with a bounded number of open bins, long pieces first within lots
    small enough for the bins, so that short pieces remain to fill the gaps.
    """
    with open(ranks_path, "rb") as file:  # travels with the tasks
        ranks = file.read()
    names = ["piece", "start", "length", "ids"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    source = docs.select(column(key).alias("key"), whole_text(column(text)).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    volume = docs.agg(F.sum(F.octet_length(column(text)) + 4)).first()[0] or 0
    lot = open_bins * length // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(ranks)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts, rows, held = batch.column("text"), [], 0
            for i in range(batch.num_rows):
                ids = encode(texts[i].as_py()) + end
                total, at, piece = len(ids) // 4, 0, 0
                while at < total:
                    size = (total - at) % length or length
                    rows.append((i, piece, at, size, ids[4 * at:4 * (at + size)]))
                    at, piece = at + size, piece + 1
                held += len(ids)
                if held > 16 << 20 or i == batch.num_rows - 1:
                    which, *columns = map(pa.array, zip(*rows), [pa.int64(), *kinds])
                    yield pa.record_batch([batch.column("key").take(which), *columns], ["key", *names])
                    rows, held = [], 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        bins = OpenBins(length, open_bins, first)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            sequences, offsets = zip(*placed) if placed else ((), ())
            yield pa.record_batch([*[batch.column(c) for c in ("key", *names)],
                                   pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                                  ["key", *names, "sequence_id", "offset"])

    schema = f"key {kind}, piece int, start long, length long, ids binary"
    tasks = min(MOST_TASKS, max(1, round(volume / TEXT_PER_TASK)))
    lots = max(1, round(volume / 2.5 / tasks / lot))
    pieces = (source.mapInArrow(cut, schema).repartition(tasks)
              .withColumn("lot", F.pmod(F.xxhash64("key", "piece"), F.lit(lots)))
              .sortWithinPartitions("lot", F.desc("length"), "key", "piece"))
    return pieces.mapInArrow(pack, schema + ", sequence_id long, offset long").withColumnRenamed(
        "key", key)
