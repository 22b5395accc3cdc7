"""Suffix arrays in numpy, sorted as deep as needed to find repeated passages."""

from __future__ import annotations

import numpy as np

BITS = 21  # three numbers of so many bits sort as one


def words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one little-endian number; zeros follow the end."""
    padded = np.append(data, np.zeros(16, np.uint8))
    found = np.empty(len(data) + 8, np.uint64)
    for shift in range(8):
        part = padded[shift:shift + (len(padded) - shift) // 8 * 8].view("<u8")
        found[shift::8] = part[:len(found[shift::8])]
    return found[:len(data)]


def _sorted(group: np.ndarray, then: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
    """The order of the rows by group, then by ``then``, then by place."""
    if width < 1 << BITS:
        return np.sort(group << 2 * BITS | then << BITS | place) & (1 << BITS) - 1
    return place[np.lexsort((place, then, group))]


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``data`` in the order of the ``depth`` bytes from there on, equal ones by place.

    Larsson and Sadakane's refinement: suffixes in groups of equal prefixes are sorted by
    the group of the suffix that follows the prefix, which doubles its length. Groups of
    one suffix are never touched again. Behind zero bytes the end of ``data`` can sort late,
    which never parts equal suffixes.
    """
    size = len(data)
    start = (words(data).byteswap() >> np.uint64(24)).astype(np.int64)  # five bytes
    place = np.arange(size)
    order = _sorted(start >> BITS, start & (1 << BITS) - 1, place, size)
    first = np.append(True, start[order[1:]] != start[order[:-1]])[:size]
    group = np.maximum.accumulate(np.where(first, place, 0))
    rank = np.zeros(size + 1, np.int64)  # the last one stands for the end
    rank[order] = group + 1
    sorted_to = 5
    while sorted_to < depth:
        alone = first & np.append(first[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        step = min(sorted_to, depth - sorted_to)
        place = order[open_]
        order[open_] = place = _sorted(group[open_], rank[np.minimum(place + step, size)], place, size + 1)
        then = rank[np.minimum(place + step, size)]
        first[open_] |= np.append(True, then[1:] != then[:-1])
        group[open_] = np.maximum.accumulate(np.where(first[open_], open_, 0))
        rank[place] = group[open_] + 1
        sorted_to += step
    return order


def _common(data: np.ndarray, eight: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """The length of the common prefix of the suffixes at a and b, counted up to ``most`` or a little more."""
    found = np.zeros(len(a), np.int64)
    left = np.arange(len(a))
    for done in range(0, most, 8):
        inside = np.maximum(a[left], b[left]) + done < len(data)
        left = left[inside]
        apart = eight[a[left] + done] ^ eight[b[left] + done]
        lowest = apart & (~apart + np.uint64(1))
        equal = np.where(apart == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        found[left] += equal
        left = left[apart == 0]
        if not len(left):
            break
    return np.minimum(found, len(data) - np.maximum(a, b))


def repeats_previous(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of ``order`` begins with the same ``length`` bytes as the one before it.

    Kasai's rule: where two neighbours have h bytes in common, the suffixes one byte
    further on have h - 1. So only the heads of such runs are compared, and every
    ``length`` bytes another one, which bounds the comparison.
    """
    place = np.arange(len(data))
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    eight = words(data)
    follows = np.append(False, (before[1:] == before[:-1] + 1) & (before[:-1] >= 0))[:len(data)]
    follows &= place % length != 0
    head = np.maximum.accumulate(np.where(follows, 0, place))
    common = np.zeros(len(data), np.int64)
    heads = np.flatnonzero(~follows & (before >= 0))
    common[heads] = _common(data, eight, heads, before[heads], 2 * length)
    common = common[head] - (place - head)
    rest = np.flatnonzero(follows & (common <= 0))
    common[rest] = _common(data, eight, rest, before[rest], length)
    return common[order] >= length
