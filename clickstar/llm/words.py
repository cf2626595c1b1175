"""Words of many texts as arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes of text that are turned into arrays together (one longer text is taken alone).
BYTES_AT_ONCE = 500_000

#: ASCII white space ends a word; or everything in ASCII but letters and digits does.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_STEP = np.uint64(0x9E3779B97F4A7C17)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(64).integers(1, 1 << 63, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: the same bytes give the same hash wherever they stand."""
    if len(_powers[0]) <= len(data):
        for i, step in enumerate((_STEP, _BACK)):
            powers = np.full(2 * len(data) + 1, step, np.uint64)
            powers[0] = 1
            _powers[i] = np.multiply.accumulate(powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[0][:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers[1][start])


@dataclass
class Words:
    """Words of neighbouring texts: byte spans in ``data``; text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    texts: np.ndarray  #: where each text starts in data, and the end
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, breaks: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
        texts = texts.fill_null("").cast(pa.large_string())
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[at[0]:at[-1]] if raw is not None and at[-1] > at[0] else np.empty(0, np.uint8)
        data, at = _LOWER[data] if lower else data, at - at[0]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~breaks[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[at] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        return cls(data, at, start, end, np.searchsorted(start, at))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The words with one space behind each, and where each word starts there, and the end."""
        at = np.concatenate([[0], np.cumsum(self.end - self.start + 1)])
        joined = np.append(self.data, np.uint8(32))[gather(self.start, at)]
        joined[at[1:] - 1] = 32
        return joined, at

    def whole(self, width: int) -> np.ndarray:
        """For each run of ``width`` neighbouring words, whether it lies in one text."""
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        n = max(0, len(text) - width + 1)
        return text[:n] == text[width - 1:width - 1 + n]


def gather(start: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Indexes that copy spans beginning at ``start`` to the places from ``at``, one behind the other."""
    return np.repeat(start - at[:-1], np.diff(at)) + np.arange(at[-1])


def blocks(texts: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Cut a column of texts into slices of about ``size`` bytes, ``BYTES_AT_ONCE`` if not given."""
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // (size or BYTES_AT_ONCE))) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b)


def by_blocks(texts: pa.Array, of_block: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> pa.Array:
    """Apply a function to one block of texts after another, so that little is in memory at a time."""
    done = [of_block(texts[part]).cast(kind) for part in blocks(texts)]
    return pa.concat_arrays(done) if done else pa.array([], kind)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbouring values."""
    low, covered = values, 1
    while 2 * covered <= width:
        low, covered = np.minimum(low[:-covered], low[covered:]), 2 * covered
    return np.minimum(low[:len(low) - width + covered], low[width - covered:]) if covered < width else low


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A well-mixed hash for every run of ``width`` neighbouring words."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * _STEP + hashes[i:i + n]
    return mix(total)


def majority_bits(counts: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    """Fingerprints from bit counts (..., 64): a bit is set if more than half of ``n`` have it."""
    bits = 2 * counts > np.asarray(n)[..., None]
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")[..., 0]


def hash_bits(hashes: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash, lowest first, as an array (n, 64) of zeros and ones."""
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
