"""Hashes of words and of runs of words, over whole batches of texts at once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD_BASE, RUN_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so that they have inverses modulo 2**64


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@dataclass
class Words:
    """The words of several texts, as positions in their UTF-8 bytes laid end to end.

    A word is a run of bytes other than the six ASCII white spaces. The words of
    text k are those from `edges[k]` to `edges[k + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, np.uint8)[offsets[0]:offsets[-1]] if held and len(texts) else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
        # Whether a word may begin at, or end before, each byte.
        breaks = np.ones(len(data) + 1, bool)
        breaks[1:-1] = ~solid[:-1] | ~solid[1:]
        breaks[offsets] = True
        starts = np.flatnonzero(solid & breaks[:-1])
        ends = np.flatnonzero(solid & breaks[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        size = 1 << max(10, int(len(self.data)).bit_length())
        base = WORD_BASE + 2 * seed
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers(base, size)[:len(self.data)], out=sums[1:])
        inverse = _powers(pow(base, -1, 2**64), size)
        return mixed((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` words, by doubling: a run is two runs of half its length.

    Runs are taken across texts too; the caller leaves those out.
    """
    if length == 1 or len(hashes) < length:
        return hashes if length == 1 else hashes[:0]
    half = length // 2
    shorter = run_hashes(hashes, half)
    joined = shorter[:len(hashes) - 2 * half + 1] * np.uint64(pow(RUN_BASE, half, 2**64)) + shorter[half:]
    if length % 2:
        joined = joined[:-1] * np.uint64(RUN_BASE) + hashes[length - 1:]
    return joined
