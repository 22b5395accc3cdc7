"""Terms of many texts at once: byte tables split UTF-8 without decoding it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cellwright.llm.tables import LOWER, UPPER

SHARD_BYTES = 16 << 20


def term_bytes(digits: bool) -> np.ndarray:
    """For every byte, the byte that stands for it in a term, or 0 where it separates terms.

    Terms hold A to Z (lower-cased), a to z, everything beyond ASCII and, if asked for, digits.
    """
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0
    for kept, written in [(UPPER, LOWER), (LOWER, LOWER)] + [("0123456789",) * 2] * digits:
        table[list(kept.encode())] = list(written.encode())
    return table


def shards(batches: Iterator[pa.RecordBatch], size: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in runs of at most ``size`` bytes of ``text``; a longer text is a run of its own."""
    for batch in batches:
        ends = raw(batch.column("text"))[1]
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data if data else b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def terms(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every occurrence of a term: its text's position, its place in the dictionary, and that dictionary."""
    data, ends = raw(texts)
    data = table[data]
    inside = data != 0
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[ends] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    stops = np.flatnonzero(inside & (~after | edge[1:])) + 1
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    found = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    return (np.searchsorted(ends, starts, "right") - 1, found.indices.to_numpy().astype(np.int64),
            found.dictionary)
