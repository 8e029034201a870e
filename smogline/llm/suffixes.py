"""Suffix sorting by induction, in whole batches.

A suffix whose neighbours to the left are larger (an "LMS" suffix) starts a block of the text.
Once these few suffixes are in order, all others follow from them: reading the sorted
suffixes bucket by bucket, each one queues the suffix one character longer in the bucket of
that character. Each bucket's queue is an array, so one step moves many suffixes.
"""

from __future__ import annotations

import numpy as np


def _types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the end of the text counts as smallest."""
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    up = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    return np.repeat(up, np.diff(np.concatenate(([-1], change))))


def _queued(queues: list[list[np.ndarray]], text: np.ndarray, before: np.ndarray) -> None:
    chars = text[before]
    order = np.argsort(chars, kind="stable")
    bounds = np.concatenate(([0], np.cumsum(np.bincount(chars, minlength=256))))
    before = before[order]
    for c in np.flatnonzero(np.diff(bounds)):
        queues[c].append(before[bounds[c] : bounds[c + 1]])


def _induced(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    buckets = np.split(seeds, np.cumsum(np.bincount(text[seeds], minlength=256))[:-1])
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    large: list[np.ndarray] = []
    if not small[-1]:
        queues[text[-1]].append(np.array([len(text) - 1]))
    for c in range(256):  # larger-than-next suffixes, from the smallest character up
        done = []
        while queues[c]:
            here = np.concatenate(queues[c])
            queues[c] = []
            done.append(here)
            before = here[here > 0] - 1
            _queued(queues, text, before[~small[before]])
        large.append(np.concatenate(done) if done else seeds[:0])
        before = buckets[c][buckets[c] > 0] - 1
        _queued(queues, text, before[~small[before]])
    queues = [[] for _ in range(256)]
    out: list[np.ndarray] = []
    for c in range(255, -1, -1):  # the others, from the largest character down, each queue in descending order
        while queues[c]:
            here = np.concatenate(queues[c])
            queues[c] = []
            out.append(here)
            before = here[here > 0] - 1
            _queued(queues, text, before[small[before]])
        here = large[c][::-1]
        out.append(here)
        before = here[here > 0] - 1
        _queued(queues, text, before[small[before]])
    return np.concatenate(out)[::-1]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` (bytes) in order; those that agree on ``depth`` bytes may come in any order."""
    if not len(text):
        return np.zeros(0, np.int64)
    small = _types(text)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) > 1:
        rough = _induced(text, small, lms[np.argsort(text[lms], kind="stable")])
        is_lms = np.zeros(len(text), bool)
        is_lms[lms] = True
        rough = rough[is_lms[rough]]
        length = np.append(np.diff(lms) + 1, len(text) - lms[-1])
        size = np.zeros(len(text), np.int64)
        size[lms] = length
        a, b = rough[:-1], rough[1:]
        same = size[a] == size[b]
        same &= (a != lms[-1]) & (b != lms[-1])
        open_pairs, k = np.flatnonzero(same), 0
        while len(open_pairs):
            open_pairs = open_pairs[size[a[open_pairs]] > k]
            differ = text[a[open_pairs] + k] != text[b[open_pairs] + k]
            same[open_pairs[differ]] = False
            open_pairs, k = open_pairs[~differ], k + 1
        rank = np.zeros(len(text), np.int64)
        rank[rough] = np.concatenate(([0], np.cumsum(~same))) + 1
        rank, reach = rank[lms], 1
        while rank.max() < len(rank) and reach < depth:  # names of twice as many blocks each time
            pair = rank * (len(rank) + 2)
            pair[: len(rank) - reach] += rank[reach:]
            order = np.argsort(pair, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.append(True, pair[order][1:] != pair[order][:-1]))
            reach *= 2
        lms = lms[np.argsort(rank, kind="stable")]
    return _induced(text, small, lms)
