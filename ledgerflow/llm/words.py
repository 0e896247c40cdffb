"""Words and word shingles of whole Arrow text columns, hashed without a Python loop.

Tasks read texts as Arrow batches.  These helpers work on the batch's UTF-8 buffer with numpy, so a
document costs a few passes over its bytes however many words it has.  A word is a run of bytes
other than space, tab, line feed, vertical tab, form feed and carriage return; letters A-Z are
lowered.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; index arrays take about 30 times as much.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# The five primes of the XXH64 hash.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579,
    2870177450012600261))


@dataclass
class Words:
    """The words of several texts: ``data`` holds them lowered, each followed by one space."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # for each text the index of its first word, then the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes (at least one row each)."""
    offsets, _ = _buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text of a column."""
    offsets, data = _buffers(texts)
    space = _SPACE[data]
    filled = offsets[1:] > offsets[:-1]
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    before[offsets[:-1][filled]] = True
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    after[offsets[1:][filled] - 1] = True
    starts = np.flatnonzero(~space & before)
    lengths = np.flatnonzero(~space & after) + 1 - starts
    firsts = np.searchsorted(starts, offsets)

    ends = np.cumsum(lengths + 1) - 1
    joined = np.full(ends[-1] + 1 if len(ends) else 0, 32, np.uint8)
    letters = _LOWER[data[~space]]
    joined[np.arange(len(letters)) + np.repeat(np.arange(len(lengths)), lengths)] = letters
    return Words(joined, ends - lengths, ends, firsts)


def shingle_hashes(words: Words, size: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``size`` words joined by a space, and the number of runs of each text.

    Repeats are kept.  A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    n = words.counts
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.repeat(words.firsts[:-1] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    last = np.minimum(first + size, np.repeat(words.firsts[1:], runs)) - 1
    return xxh64(words.data, words.starts[first], words.ends[last], seed), runs


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(acc, lane: np.ndarray) -> np.ndarray:
    return _rotate(acc + lane * _P2, 31) * _P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42,
          block: int = 1 << 15) -> np.ndarray:
    """XXH64 of many byte ranges of one buffer, as unsigned 64-bit integers."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), block):
        out[at:at + block] = _xxh64_block(data, starts[at:at + block], ends[at:at + block], seed)
    return out


def _xxh64_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    # Every byte offset as the start of an 8-byte or 4-byte little-endian number.
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    fours = np.ndarray(len(data) - 7, "<u4", data, strides=(1,))
    size = ends - starts
    mod = 1 << 64
    h = np.full(len(size), np.uint64((seed + int(_P5)) % mod))

    # Ranges of 32 bytes or more go through four accumulators; longest first, so that those with
    # stripes left stay a prefix.
    long = np.flatnonzero(size >= 32)
    if len(long):
        long = long[np.argsort(-size[long], kind="stable")]
        stripes = size[long] // 32
        begins = (seed + int(_P1) + int(_P2), seed + int(_P2), seed, seed - int(_P1))
        acc = [np.full(len(long), np.uint64(v % mod)) for v in begins]
        for stripe in range(int(stripes[0])):
            active = int(np.searchsorted(-stripes, -stripe, side="left"))
            at = starts[long[:active]] + 32 * stripe
            for lane, v in enumerate(acc):
                v[:active] = _round(v[:active], eights[at + 8 * lane])
        total = _rotate(acc[0], 1) + _rotate(acc[1], 7) + _rotate(acc[2], 12) + _rotate(acc[3], 18)
        for v in acc:
            total = (total ^ _round(np.uint64(0), v)) * _P1 + _P4
        h[long] = total
    h += size.astype(np.uint64)

    rest = (size & 31).astype(np.uint8)
    order = np.argsort(rest, kind="stable")[::-1]
    h, rest = h[order], rest[order]
    at = (starts + (size & ~31))[order]
    for _ in range(3):
        active = int(np.count_nonzero(rest >= 8))
        if not active:
            break
        h[:active] = _rotate(h[:active] ^ _round(np.uint64(0), eights[at[:active]]), 27) * _P1 + _P4
        at[:active] += 8
        rest[:active] -= 8
    some = np.flatnonzero(rest >= 4)
    h[some] = _rotate(h[some] ^ (fours[at[some]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[some] += 4
    rest[some] -= 4
    for k in range(3):
        some = np.flatnonzero(rest > k)
        h[some] = _rotate(h[some] ^ (data[at[some] + k].astype(np.uint64) * _P5), 11) * _P1
    h ^= h >> np.uint64(33)
    h *= _P2
    h ^= h >> np.uint64(29)
    h *= _P3
    h ^= h >> np.uint64(32)
    out = np.empty_like(h)
    out[order] = h
    return out
