"""Hashes and content-defined samples of fixed-length byte strings.

A window is a string of ``window`` bytes. Each window is represented by its
anchor: the leftmost of the ``anchor``-byte strings inside it with the
smallest hash. Equal windows have their anchor at the same place, and
neighbouring windows mostly share one, so a text needs about one sampled
suffix for every ``(window - anchor) / 2`` bytes. All windows of one anchor
form a run of consecutive starts, and the bytes they span are the run's
context.

Hashes are polynomials modulo 2**64 over random values per byte, so that any
substring's hash comes from two prefix sums.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Window starts handled at a time; bounds memory whatever a text's length.
STEP = 1 << 19
_POSITION_BITS = np.uint64(20)
_POSITION_MASK = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_ORDER = np.uint64(0xD6E8FEB86659FD93)


class Runs(NamedTuple):
    """Runs of windows; ``start`` counts bytes from the buffer's start."""

    start: np.ndarray
    length: np.ndarray
    anchor_hash: np.ndarray
    context_hash: np.ndarray


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    def run(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


class SubstringHashes:
    """Hashes of any substring of a byte array of at most STEP + 1000 bytes."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _powers(STEP + 1001)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * power[:len(data)], out=self._prefix[1:])

    def at(self, start: np.ndarray, length) -> np.ndarray:
        return (self._prefix[start + length] - self._prefix[start]) * self._inverse[start]

    def every(self, length: int) -> np.ndarray:
        """The hash of the string of this length at each start."""
        return ((self._prefix[length:] - self._prefix[:-length])
                * self._inverse[:len(self._prefix) - length])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, in two passes over blocks."""
    n = len(x)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def window_runs(data: np.ndarray, bounds: np.ndarray, window: int, anchor: int) -> list[Runs]:
    """Runs of all windows inside the texts that lie end to end in ``data``.

    ``bounds`` holds the texts' start offsets and the end of the last one.
    """
    found = []
    if len(data) < window:
        return found
    first, last = bounds[:-1], bounds[1:] - window + 1
    for begin in range(0, len(data) - window + 1, STEP):
        part = data[begin:begin + STEP + window - 1]
        n = len(part) - window + 1
        lo = np.clip(first - begin, 0, n)
        hi = np.clip(last - begin, 0, n)
        inside = hi > lo
        if not inside.any():
            continue
        hashes = SubstringHashes(part)
        of_anchor = hashes.every(anchor)
        order = ((of_anchor * _ORDER) & ~_POSITION_MASK) | np.arange(len(of_anchor), dtype=np.uint64)
        chosen = (_sliding_min(order, window - anchor + 1) & _POSITION_MASK).astype(np.int64)
        # Windows across two texts count for none; they part the texts' runs.
        steps = np.zeros(n + 1, np.int8)
        steps[lo[inside]] += 1
        steps[hi[inside]] -= 1
        chosen[np.cumsum(steps[:-1], dtype=np.int8) == 0] = -1
        cuts = np.flatnonzero(np.diff(chosen, prepend=-2))
        lengths = np.diff(cuts, append=n)
        real = chosen[cuts] >= 0
        cuts, lengths = cuts[real], lengths[real]
        found.append(Runs(cuts + begin, lengths, of_anchor[chosen[cuts]],
                          hashes.at(cuts, lengths + window - 1)))
    return found
