"""Comparing any two places of a long sequence in logarithmic time.

A sequence is rewritten level by level: first each run of one symbol becomes a
single symbol, then chosen pairs of neighbours do. Equal stretches are rewritten
alike but for a few symbols at their ends, so two places are compared by a few
steps on each level: up while they agree, and down again to where they differ.
"""

from __future__ import annotations

import numpy as np


class Grammar:
    """Levels of one rewritten sequence. Symbols below zero are unique: they end every comparison."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = [symbols.astype(np.int64)]  # by level
        self.left: list[np.ndarray] = []  # by level: symbols from each one on that are taken in a single step
        self.up: list[np.ndarray] = []  # by level: the symbol of the next level that begins here, or -1
        self.first: list[np.ndarray] = []  # by level: where each symbol of the next level begins
        while True:
            now = self.symbols[-1]
            inner = now[now >= 0]
            if not len(inner) or len(np.unique(inner)) == len(inner):
                break
            if len(self.first) % 2 == 0:
                begins = np.append(True, now[1:] != now[:-1])
            else:
                begins = np.append(True, ~_pairs(now))
                if begins.all():  # no symbols left side by side
                    break
            self._rewrite(now, begins, len(self.first) % 2 == 0)
        self.left.append(np.ones(len(self.symbols[-1]), np.int64))

    def _rewrite(self, now: np.ndarray, begins: np.ndarray, runs: bool) -> None:
        first = np.flatnonzero(begins)
        size = np.diff(np.append(first, len(now)))
        last = now[first + size - 1]
        second = size if runs else np.where(size == 2, last + 1, 0)
        key = now[first] * (int(second.max()) + 1) + second
        new = now[first].copy()
        inner = new >= 0
        new[inner] = np.unique(key[inner], return_inverse=True)[1]
        up = np.full(len(now), -1)
        up[first] = np.arange(len(first))
        stop = np.repeat(first + size, size)
        self.left.append(stop - np.arange(len(now)) if runs else np.ones(len(now), np.int64))
        self.up.append(up)
        self.first.append(first)
        self.symbols.append(new)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols are equal from places a and b on, for pairs of different places."""
        left, right = a.astype(np.int64), b.astype(np.int64)
        level = np.zeros(len(a), np.int64)
        top = len(self.up)
        moving = np.arange(len(a))
        for height in range(top):
            moving = self._until(height, moving, left, right, self.up[height])
            if not len(moving):
                break
            left[moving], right[moving] = self.up[height][left[moving]], self.up[height][right[moving]]
            level[moving] = height + 1
        for height in range(top, -1, -1):
            here = np.flatnonzero(level >= height)
            self._until(height, here, left, right, None)
            if height:
                left[here], right[here] = self.first[height - 1][left[here]], self.first[height - 1][right[here]]
        return left - a

    def _until(self, height: int, moving: np.ndarray, left: np.ndarray, right: np.ndarray, up: np.ndarray | None) -> np.ndarray:
        """Step both places over equal symbols, up to a difference or where both begin a symbol of the next level; those that do."""
        symbols, step, done = self.symbols[height], self.left[height], []
        while len(moving):
            a, b = left[moving], right[moving]
            if up is not None:
                both = (up[a] >= 0) & (up[b] >= 0)
                done.append(moving[both])
                moving, a, b = moving[~both], a[~both], b[~both]
            equal = symbols[a] == symbols[b]
            moving, a, b = moving[equal], a[equal], b[equal]
            taken = np.minimum(step[a], step[b])
            left[moving], right[moving] = a + taken, b + taken
        return np.concatenate(done) if done else moving


def _pairs(now: np.ndarray) -> np.ndarray:
    """Which symbols but the first join the one before them.

    Symbols are dealt to two sides by a hash, and a left one joins a right one
    after it. Of a few hashes, that which joins most is taken.
    """
    best = np.zeros(len(now) - 1, bool)
    side_by_side = (now[1:] >= 0) & (now[:-1] >= 0)
    if not side_by_side.any():
        return best
    mixed = now.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    for bit in range(8):
        right = (mixed >> np.uint64(bit)) & np.uint64(1) == 1
        for joined in (side_by_side & right[1:] & ~right[:-1], side_by_side & ~right[1:] & right[:-1]):
            if joined.sum() > best.sum():
                best = joined
    if not best.any():  # join the first two symbols wherever they stand
        at = int(np.argmax(side_by_side))
        best = (now[:-1] == now[at]) & (now[1:] == now[at + 1])
    return best
