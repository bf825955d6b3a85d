"""Sorting suffixes by hash comparison, for whole arrays of suffixes at a time.

Prefix sums of a polynomial hash give the hash of any stretch of text in a few
operations.  Binary search over stretch lengths then finds how far two suffixes
agree, so a comparison takes a logarithmic number of steps however long the
common part is.  A merge sort built on that comparison orders the suffixes.  The
result is checked byte by byte, and groups that a hash collision left unsorted
are sorted again by their bytes."""

from __future__ import annotations

import numpy as np

SPAN = 1 << 20  # windows hashed at a time
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


class PrefixHashes:
    """Hashes of stretches of ``data``, modulo 2**64."""

    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))  # one random number per byte
    up, down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(data) >= len(self.up):  # kept for the next, as all start with the same powers
            PrefixHashes.up = _powers(_BASE, len(data) + SPAN // 4)
            PrefixHashes.down = _powers(pow(_BASE, -1, 1 << 64), len(data) + SPAN // 4)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.down[start]

    def of_all(self, length: int) -> np.ndarray:
        """Mixed hashes of every stretch of one length."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length])


def common_length(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes agree from ``a[i]`` and ``b[i]`` on, up to ``most``."""
    agreed = np.zeros(len(a), dtype=np.int64)
    step = 1 << (most.bit_length() - 1)
    while step:
        fits = np.flatnonzero(agreed + step <= most)
        start = agreed[fits]
        same = hashes.of(a[fits] + start, step) == hashes.of(b[fits] + start, step)
        agreed[fits[same]] += step
        step >>= 1
    return agreed


def _merge_sort(data: np.ndarray, at: np.ndarray, first: np.ndarray, size: np.ndarray, most: int) -> np.ndarray:
    """The order that sorts the suffixes at ``at`` inside each group; element
    i's group starts at ``first[i]`` and has ``size[i]`` elements."""
    hashes = PrefixHashes(data)
    order = np.arange(len(at))
    width = 1
    while True:
        active = np.flatnonzero(size > width)
        if not len(active):
            return order
        begin, end = first[active], first[active] + size[active]
        block = (active - begin) // width
        low = np.minimum(begin + (block ^ 1) * width, end)
        high = np.minimum(low + width, end)
        other, left, own = low.copy(), block % 2 == 0, order[active]
        while len(open_ := np.flatnonzero(low < high)):  # where each element belongs in the run beside its own
            middle = (low[open_] + high[open_]) // 2
            a, b = at[own[open_]], at[order[middle]]
            agreed = common_length(hashes, a, b, most)
            equal = agreed == most
            where = np.where(equal, 0, agreed)
            after = np.where(equal, ~left[open_], data[b + where] < data[a + where])
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        place = begin + (block & ~1) * width + (active - begin - block * width) + (low - other)
        order[place] = own
        width *= 2


def _in_order(data: np.ndarray, at: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each neighbouring pair: is it in order, and is it equal, by its bytes."""
    ordered, equal = np.ones(len(at) - 1, dtype=bool), np.ones(len(at) - 1, dtype=bool)
    for i in range(0, len(at) - 1, 1 << 16):
        rows = data[at[i : i + (1 << 16) + 1, None] + np.arange(most)]
        differ = rows[1:] != rows[:-1]
        where = differ.argmax(axis=1)
        pair = np.arange(len(where))
        equal[i : i + len(where)] = ~differ[pair, where]
        ordered[i : i + len(where)] = rows[:-1][pair, where] <= rows[1:][pair, where]
    return ordered, equal


def sort_suffixes(data: np.ndarray, at: np.ndarray, groups: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` that start at ``at``, inside each of
    ``groups``, by their first ``most`` bytes (at least 8; all must be there).

    Returns the order, and for each place in it a class number: suffixes have
    the same class if they share group and ``most`` bytes."""
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    head = np.zeros(len(at), dtype=np.uint64)
    for i in range(8):
        head = (head << np.uint64(8)) | data[at + i]
    order = np.lexsort((head, groups))
    edge = np.ones(len(at), dtype=bool)
    edge[1:] = (groups[order][1:] != groups[order][:-1]) | (head[order][1:] != head[order][:-1])
    number = np.cumsum(edge) - 1
    first = np.flatnonzero(edge)
    size = np.diff(np.append(first, len(at)))
    order = order[_merge_sort(data, at[order], first[number], size[number], most)]
    ordered, equal = _in_order(data, at[order], most)
    for group in np.unique(number[1:][~ordered & ~edge[1:]]):  # after a collision
        rows = slice(first[group], first[group] + size[group])
        order[rows] = sorted(order[rows], key=lambda i: data[at[i] : at[i] + most].tobytes())
        _, equal[first[group] : first[group] + size[group] - 1] = _in_order(data, at[order[rows]], most)
    return order, np.cumsum(np.append(True, edge[1:] | ~equal)) - 1
