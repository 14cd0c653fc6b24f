"""Windows of symbols, grouped by anchors that depend on their content alone.

Texts are sequences of symbols, such as bytes or words, and a window is a fixed
number of consecutive symbols of one text. Comparing every window with all
others would need a row per symbol. Instead each window is assigned to its
anchor: the place of the smallest hash among its short runs of symbols, its
seeds. Equal windows have their anchor at the same place within them and hence
the same seed. Neighbouring windows mostly share an anchor, so a text gives only
a few groups of windows, each with a seed, and most are settled as a group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import mixed

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE_BITS = 31  # a text in Spark has fewer symbols than 2^31
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse, kept for later calls."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class RunHashes:
    """64-bit hashes of any runs of symbols, from one pass of prefix sums."""

    def __init__(self, symbols: np.ndarray):
        power, self.inverse = _power_tables(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * power[: len(symbols)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all(self, width: int) -> np.ndarray:
        """Hashes of all runs of ``width`` symbols, by their start."""
        n = len(self.sums) - width
        return mixed((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


@dataclass
class WindowGroups:
    """Neighbouring windows that share an anchor: their text, first and last start (within all symbols), seed and a
    hash of everything they cover."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    seed: np.ndarray
    cover: np.ndarray


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    done, n = 1, len(x) - width + 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:n], x[width - done : width - done + n])


def window_groups(symbols: np.ndarray, offsets: np.ndarray, width: int, seed_width: int) -> tuple[RunHashes, WindowGroups]:
    """Group all windows of ``width`` symbols of texts that lie one after the other, at ``offsets``."""
    hashes = RunHashes(symbols)
    none = np.empty(0, np.int64)
    if len(symbols) < width:
        return hashes, WindowGroups(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    seeds = hashes.all(seed_width)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    # The place in the low bits makes the leftmost of equal seeds the smallest.
    smallest = _sliding_min((seeds & ~low) | np.arange(len(seeds), dtype=np.uint64), width - seed_width + 1)
    anchors = (smallest & low).astype(np.int64)
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), np.maximum(0, sizes - width + 1))
    rank = np.arange(len(text)) - np.repeat(np.cumsum(np.maximum(0, sizes - width + 1)) - np.maximum(0, sizes - width + 1), np.maximum(0, sizes - width + 1))
    starts = offsets[:-1][text] + rank  # windows that lie within one text
    anchors = anchors[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    finish = np.append(begin[1:], len(starts)) - 1 if len(begin) else begin
    first, last, anchor = starts[begin], starts[finish], anchors[begin]
    cover = mixed(hashes.of(first, last + width) + (anchor - first).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + (last - first).astype(np.uint64))
    return hashes, WindowGroups(text[begin], first, last, seeds[anchor], cover)
