"""Burrows-Wheeler transforms of short byte strings, and merging two of them by interleave refinement.

The strings of a shard stand one after the other, each with an end of its own.
They are UTF-8, which has no byte 255, so a byte plus one fits a byte again.
A merge starts with all suffixes of the first shard before those of the second.
One pass of the transform's own mapping over the interleave sorts them by one
byte more, and shows where neighbours differ in it. After ``depth`` passes, the
suffixes that share ``depth`` bytes stand in one interval; none was sorted anew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Transform:
    """``suffixes``: positions in order of what follows them. ``before``: the byte before each, plus one; 0 at a start."""

    strings: int
    suffixes: np.ndarray
    before: np.ndarray


def transform(flat: np.ndarray, sizes: np.ndarray, depth: int) -> Transform:
    """The transform of strings with ``sizes`` bytes each; position of string s's end: after its bytes, plus s.

    Suffixes are sorted by their first ``depth`` bytes at least, which is all that a merge to that depth reads.
    """
    ends = np.cumsum(sizes + 1) - 1
    symbols = np.zeros(len(flat) + len(sizes), np.int64)
    inner = np.ones(len(symbols), bool)
    inner[ends] = False
    symbols[inner] = flat.astype(np.int64) + len(sizes)
    symbols[ends] = np.arange(len(sizes))
    rank, width = np.unique(symbols, return_inverse=True)[1], 1
    while width < depth:
        follow = np.zeros(len(rank), np.int64)
        follow[:-width] = rank[width:] + 1
        rank = np.unique(rank * (len(rank) + 1) + follow, return_inverse=True)[1]
        width *= 2
    suffixes = np.argsort(rank, kind="stable")
    before = np.zeros(len(symbols), np.int64)
    before[1:] = np.where(inner[:-1], symbols[:-1] - len(sizes) + 1, 0)
    return Transform(len(sizes), suffixes, before[suffixes].astype(np.uint8))


def merge(one: Transform, two: Transform, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``(second, interval)`` for the merged order: which shard each suffix is from, and its interval at ``depth`` bytes."""
    strings = one.strings + two.strings
    second = np.r_[np.zeros(len(one.before), bool), np.ones(len(two.before), bool)]
    second[:strings] = np.arange(strings) >= one.strings
    second[strings:] = np.arange(strings, len(second)) >= strings + len(one.before) - one.strings
    following = second.copy()
    interval = np.zeros(len(second), np.int32)
    counts = np.bincount(one.before, minlength=256) + np.bincount(two.before, minlength=256)
    bytes_start = np.cumsum(counts)[:-1][counts[1:] > 0] - strings
    before, new = np.empty(len(second), np.uint8), np.ones(len(second) - strings, bool)
    for _ in range(depth):
        before[~second], before[second] = one.before, two.before
        order = np.argsort(before, kind="stable")[strings:]
        came = interval[order]
        np.not_equal(came[1:], came[:-1], out=new[1:])
        new[bytes_start] = True
        np.take(second, order, out=following[strings:], mode="clip")
        second, following = following, second
        np.cumsum(new, out=interval[strings:])
        # Every end is an interval of its own.
        interval[:strings] = -1 - np.arange(strings)
    return second, interval


def shared_intervals(rows: list[bytes] | np.ndarray, sizes: np.ndarray, depth: int) -> np.ndarray:
    """For every byte of the strings, a number that is equal where the next ``depth`` bytes are.

    ``rows`` is their bytes one after the other. Numbers of suffixes shorter than ``depth`` are their own.
    """
    half = len(sizes) // 2
    cut = int(sizes[:half].sum())
    shards = [transform(rows[:cut], sizes[:half], depth), transform(rows[cut:], sizes[half:], depth)]
    second, interval = merge(*shards, depth)
    out = np.empty(len(rows) + len(sizes), np.int64)
    out[:cut + half][shards[0].suffixes] = interval[~second]
    out[cut + half:][shards[1].suffixes] = interval[second]
    ends = np.cumsum(sizes + 1) - 1
    inner = np.ones(len(out), bool)
    inner[ends] = False
    return out[inner]
