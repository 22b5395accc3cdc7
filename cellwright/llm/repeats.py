"""Remove passages that an earlier document has too, byte by byte and without missing any.

Suffix arrays find the repeats inside a shard. Across shards, every window of
``length`` bytes goes by its anchor, the 20 bytes in it with the smallest hash: equal
windows have equal anchors. Only anchors that two documents share lead to text being
shuffled; copies of whole texts are set aside before, and of a passage that many
documents of a shard have, only the first copy goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwright.llm.suffixes import repeats_previous, suffix_array, words
from cellwright.llm.tables import column
from cellwright.llm.terms import raw, shards

ANCHOR = 20
SHARD = 3 << 19  # bytes of text in one suffix array
LAST_KEY = 2**63 - 1  # stands for a null key, which no other key is greater than
PIECES = "anchor long, key long, digest int, start long, stop long, piece binary"


def windows(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: where each run begins, how many windows it has, and the anchor."""
    eight = words(data)
    hashed = eight * np.uint64(0x9E3779B97F4A7C15)
    hashed ^= hashed >> np.uint64(29)
    for step in (8, ANCHOR - 8):
        hashed[:-step] += eight[step:] * np.uint64(0xC2B2AE3D27D4EB4F)
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        hashed ^= hashed >> np.uint64(32)
    hashed >>= np.uint64(16)  # six bytes tell enough anchors apart, and shuffle faster than eight
    wide, covered = length - ANCHOR + 1, 1
    while covered < wide:  # the least of the hashes from each place on
        step = min(covered, wide - covered)
        hashed[:-step] = np.minimum(hashed[:-step], hashed[step:])
        covered += step
    whole = np.zeros(len(data) + 1, np.int64)  # windows that end inside their text
    long = np.diff(ends) >= length
    np.add.at(whole, ends[:-1][long], 1)
    np.add.at(whole, ends[1:][long] - length + 1, -1)
    inside = np.cumsum(whole[:-1]) > 0
    fresh = np.append(True, hashed[1:] != hashed[:-1])[:len(data)]
    fresh[ends[:-1][long]] = True
    starts = np.flatnonzero(inside & (fresh | np.append(True, ~inside[:-1])[:len(data)]))
    stops = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True)[:len(data)]) + 1
    return starts, stops - starts, hashed[starts].astype(np.int64)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``starts``, one run after the other."""
    shift = starts - np.append(0, np.cumsum(sizes)[:-1])[:len(starts)]
    return np.arange(sizes.sum()) + np.repeat(shift, sizes)


def earlier_elsewhere(data: np.ndarray, keys: np.ndarray, length: int) -> np.ndarray:
    """Which windows a smaller key has too. ``keys`` has one for each place; -1 where no window begins."""
    order = suffix_array(data, length)
    same = repeats_previous(data, order, length)
    chosen = keys[order] >= 0
    # Places without a window split no group: they are passed over with their neighbours' links kept.
    group = np.cumsum(~same)[chosen]
    order = order[chosen]
    found = np.zeros(len(data), bool)
    if len(order):
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.minimum.reduceat(keys[order], first)
        found[order] = keys[order] > np.repeat(least, np.diff(np.append(first, len(order))))
    return found


def repeated_windows(pieces: pa.Array, anchor: np.ndarray, key: np.ndarray, length: int) -> np.ndarray:
    """For every byte of the pieces, whether a window that a smaller key has too begins there.

    Equal pieces need no comparison. Of the others, those that have their anchor to themselves repeat nothing.
    """
    code = pieces.dictionary_encode()
    code, texts = code.indices.to_numpy().astype(np.int64), code.dictionary
    order = np.lexsort((key, code))
    first = order[np.append(True, np.diff(code[order]) > 0)[:len(order)]]  # of each text, in order of codes
    _, group, number = np.unique(anchor[first], return_inverse=True, return_counts=True)
    rivals = np.flatnonzero(number[group] > 1)

    all_ends = raw(texts)[1]
    found = np.zeros(all_ends[-1], bool)
    data, ends = raw(texts.take(pa.array(rivals)))
    keys = np.full(len(data), -1)
    sizes = np.diff(ends) - length + 1
    keys[spread(ends[:-1], sizes)] = np.repeat(key[first][rivals], sizes)
    found[spread(all_ends[rivals], np.diff(ends))] = earlier_elsewhere(data, keys, length)

    sizes = np.diff(all_ends)[code]
    result = found[spread(all_ends[code], sizes)]
    begin = np.append(0, np.cumsum(sizes))[:-1]
    later = key > key[first][code]
    result[spread(begin[later], sizes[later] - length + 1)] = True
    return result


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of true flags begin and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def copies(texts: DataFrame) -> DataFrame:
    """The spans of texts that a smaller key has whole."""
    hashed = texts.select("key", "digest", F.octet_length("text").cast("long").alias("stop"),
                          F.sha2("text", 256).alias("content"))
    first = hashed.groupBy("content").agg(F.min("key").alias("first"))
    return hashed.join(first, "content").where("key > first").select(
        "key", "digest", F.lit(0).cast("long").alias("start"), "stop")


def shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """The anchors (key, anchors) of each document that another one has too.

    A shard sends one row for an anchor to its task. What it knows to be shared goes by
    document instead, so an anchor in a third of all documents fills no task.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            parts = []
            for part in shards([shard], SHARD):
                data, ends = raw(part.column("text"))
                starts, _, anchor = windows(data, ends, length)
                parts.append((anchor, part.column("key").to_numpy()[np.searchsorted(ends, starts, "right") - 1]))
            anchor, key = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((key, anchor))
            anchor, key = anchor[order], key[order]
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1]))[:len(key)]
            anchor, key = anchor[new], key[new]
            first = np.append(True, anchor[1:] != anchor[:-1])[:len(key)]
            known = ~first | ~np.append(first[1:], True)[:len(key)]
            order = np.argsort(key, kind="stable")  # neighbours with one key shuffle as fewer bytes
            anchor, key, first, known = anchor[order], key[order], first[order], known[order]
            yield pa.record_batch([pa.array(np.where(first, anchor, key)), pa.array(key),
                                   pa.array(anchor, mask=first), pa.array(known)], ["route", "key", "anchor", "known"])

    others = Window.partitionBy("route").orderBy("key")
    return (docs.select("key", "text").mapInArrow(found, "route long, key long, anchor long, known boolean")
            .withColumn("shared", F.col("known") | F.lag("key").over(others).isNotNull()
                        | F.lead("key").over(others).isNotNull())
            .where("shared").groupBy("key").agg(F.collect_list(F.coalesce("anchor", "route")).alias("anchors")))


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Texts of the given sizes, one after the other in ``data``."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _span_rows(key, digest, start, stop) -> pa.RecordBatch:
    empty = pa.nulls(len(key), pa.binary())
    return pa.record_batch([pa.array(key), pa.array(key), pa.array(digest), pa.array(start), pa.array(stop), empty],
                           ["anchor", "key", "digest", "start", "stop", "piece"])


def repeats_in_shards(docs: DataFrame, length: int) -> DataFrame:
    """Spans that a shard knows to repeat (no piece), and pieces of text to compare across shards."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, SHARD):
            data, ends = raw(shard.column("text"))
            starts, sizes, anchor = windows(data, ends, length)
            shared = np.isin(anchor, shard.column("anchors").flatten().to_numpy())
            starts, sizes, anchor = starts[shared], sizes[shared], anchor[shared]
            doc = np.searchsorted(ends, starts, "right") - 1
            key, digest = (shard.column(c).to_numpy() for c in ("key", "digest"))
            places = spread(starts, sizes + length - 1)
            pieces = _binary(data[places], sizes + length - 1)
            repeated = np.zeros(len(data), bool)
            repeated[places[repeated_windows(pieces, anchor, key[doc], length)]] = True

            begin, end = runs(repeated)
            owner = np.searchsorted(ends, begin, "right") - 1
            yield _span_rows(key[owner], digest[owner], begin - ends[owner], end + length - 1 - ends[owner])

            # What is left of each run of windows goes to the task of its anchor.
            label = np.full(len(data) + 1, -1)
            label[spread(starts, sizes)] = np.repeat(np.arange(len(starts)), sizes)
            label[:-1][repeated] = -1
            begin = np.flatnonzero((label[:-1] >= 0) & (label[:-1] != np.append(-1, label[:-2])))
            end = np.flatnonzero((label[:-1] >= 0) & (label[:-1] != label[1:])) + 1
            run, widths = label[begin], end - begin + length - 1
            pieces = _binary(data[spread(begin, widths)], widths)
            yield pa.record_batch([pa.array(anchor[run]), pa.array(key[doc[run]]), pa.array(digest[doc[run]]),
                                   pa.array(begin - ends[doc[run]]), pa.nulls(len(run), pa.int64()), pieces.cast(pa.binary())],
                                  ["anchor", "key", "digest", "start", "stop", "piece"])

    return docs.select("key", "digest", "text", "anchors").mapInArrow(found, PIECES)


def repeats_across_shards(pieces: DataFrame, length: int) -> DataFrame:
    """The spans of all windows that a document with a smaller key has too (key, digest, start, stop).

    A task takes its anchors in order, with ascending keys, and builds a suffix array for
    each shard of pieces. Where an anchor fills more than one shard, the sorted windows
    of the earlier ones stay, and binary search finds the later ones among them.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_anchor, seen, seen_keys = None, np.zeros(0, f"S{length}"), np.zeros(0, np.int64)
        for batch in batches:
            ready = batch.filter(batch.column("piece").is_null())
            yield ready.select(["key", "digest", "start", "stop"])
            batch = batch.filter(batch.column("piece").is_valid())
            for shard in shards([batch.rename_columns([*batch.schema.names[:-1], "text"])], SHARD):
                data, ends = raw(shard.column("text"))
                anchor, key, digest, start = (shard.column(c).to_numpy() for c in ("anchor", "key", "digest", "start"))
                sizes = np.diff(ends) - length + 1
                place, owner = spread(ends[:-1], sizes), np.repeat(np.arange(len(shard)), sizes)
                keys = np.zeros(len(data), np.int64)
                keys[place] = key[owner]
                repeated = repeated_windows(shard.column("text").cast(pa.large_binary()), anchor, key, length)

                texts = lambda at: np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(
                    data, length)[at]).view(f"S{length}").ravel()
                if len(seen) and anchor[0] == seen_anchor:
                    at = place[anchor[owner] == seen_anchor]
                    near = np.minimum(np.searchsorted(seen, texts(at)), len(seen) - 1)
                    repeated[at] |= (seen[near] == texts(at)) & (seen_keys[near] < keys[at])
                else:
                    seen, seen_keys = seen[:0], seen_keys[:0]
                if anchor[-1] != seen_anchor:
                    seen, seen_keys = seen[:0], seen_keys[:0]
                seen_anchor = anchor[-1]
                at = place[(anchor[owner] == seen_anchor) & ~repeated[place]]
                both, both_keys = np.append(seen, texts(at)), np.append(seen_keys, keys[at])
                order = np.lexsort((both_keys, both))
                order = order[np.append(True, both[order[1:]] != both[order[:-1]])[:len(order)]]
                seen, seen_keys = both[order], both_keys[order]

                begin, end = runs(repeated)
                owner = np.searchsorted(ends, begin, "right") - 1
                begin, end = (x - ends[owner] + start[owner] for x in (begin, end + length - 1))
                yield pa.record_batch([pa.array(x) for x in (key[owner], digest[owner], begin, end)],
                                      ["key", "digest", "start", "stop"])

    return pieces.repartition("anchor").sortWithinPartitions("anchor", "key").mapInArrow(
        found, "key long, digest int, start long, stop long")


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without its spans, and the spans with those joined that touch."""
    joined: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(stop, joined[-1][1])
        else:
            joined.append((start, stop))
    edges = [0, *(x for span in joined for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), joined


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also stand in a document with a smaller key.

    Returns one row per document: its key, ``size`` in bytes, ``kept``, the bytes that are left, and ``removed``,
    the spans taken out, ascending and apart. Matches are judged on the texts as
    given, overlap freely and never cross from one text into the next. Cuts can fall inside
    a character, so ``kept`` is binary.

    Keys are whole numbers and ``length`` is 24 or more. Null texts are empty. Documents
    with the same key take nothing from each other, nor from a null key, which counts as the
    greatest. An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.coalesce(column(key).cast("long"), F.lit(LAST_KEY)).alias("key"),
                        F.coalesce(column(text), F.lit("")).alias("text")).withColumn("digest", F.hash("text"))
    copied = copies(texts.where(F.octet_length("text") >= length))
    marked = copied.groupBy("key").agg(F.collect_set("digest").alias("copies"))
    fresh = texts.join(marked, "key", "left").where(
        ~F.coalesce(F.array_contains("copies", F.col("digest")), F.lit(False))).select(*texts.columns)
    pieces = repeats_in_shards(fresh.join(shared_anchors(fresh, length), "key"), length)
    spans = repeats_across_shards(pieces, length).unionByName(copied).groupBy("key").agg(
        F.collect_list(F.struct("digest", "start", "stop")).alias("spans"))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, text, digest, spans = (batch.column(c) for c in ("key", "text", "digest", "spans"))
            text = text.cast(pa.binary()).to_pylist()
            found = [cut(t, [(s["start"], s["stop"]) for s in own or () if s["digest"] == d])
                     for t, d, own in zip(text, digest.to_pylist(), spans.to_pylist())]
            removed = [[{"start": a, "stop": b} for a, b in spans] for _, spans in found]
            yield pa.record_batch([
                key, pa.array([len(t) for t in text], pa.int64()),
                pa.array([kept for kept, _ in found], pa.binary()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                ["key", "size", "kept", "removed"])

    result = texts.join(spans, "key", "left").mapInArrow(
        without, "key long, size long, kept binary, removed array<struct<start:long,stop:long>>")
    return result.select(F.when(F.col("key") != LAST_KEY, F.col("key")).alias(key), "size", "kept", "removed")
