"""Elias-Fano coding of ascending integers, read at random positions without decoding the rest.

The low bits of each number are packed side by side.  The high bits are kept in unary: number ``i``
sets bit ``high + i``.  A count of the set bits before each 64-bit word finds the ``i``-th of them.
All parts are plain arrays, so they can lie in memory-mapped files.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Code ascending unsigned integers below 2**63; repeats are allowed."""
    n = len(values)
    values = values.astype(np.uint64)
    bits = max(0, int(values[-1]) // n).bit_length() - 1 if n else 0
    bits = max(bits, 0)
    place = np.arange(n, dtype=np.uint64)
    ones = (values >> np.uint64(bits)) + place
    words = int(ones[-1] >> np.uint64(6)) + 1 if n else 1
    high = np.zeros(words, np.uint64)
    np.bitwise_or.at(high, (ones >> np.uint64(6)).astype(np.int64), _ONE << (ones & np.uint64(63)))
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
    low = np.zeros(n * bits // 64 + 2, np.uint64)
    if bits:
        part = values & np.uint64((1 << bits) - 1)
        at = place * np.uint64(bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        np.bitwise_or.at(low, word, part << shift)
        over = shift + np.uint64(bits) > np.uint64(64)
        np.bitwise_or.at(low, word[over] + 1, part[over] >> (np.uint64(64) - shift[over]))
    return {"bits": np.array([bits]), "high": high, "before": before, "low": low}


def access(code: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The numbers at positions ``at``."""
    at = at.astype(np.int64)
    bits = int(code["bits"][0])
    word = np.searchsorted(code["before"], at, side="right") - 1
    bit = _select(code["high"][word], at - code["before"][word])
    high = (word.astype(np.uint64) * np.uint64(64) + bit - at.astype(np.uint64)) << np.uint64(bits)
    return high | _low(code, at)


def _low(code: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The low bits of the numbers at positions ``at``."""
    bits = int(code["bits"][0])
    if not bits:
        return np.zeros(len(at), np.uint64)
    start = at.astype(np.uint64) * np.uint64(bits)
    word, shift = (start >> np.uint64(6)).astype(np.int64), start & np.uint64(63)
    # Shifting in two steps keeps each step below 64.
    rest = (code["low"][word + 1] << _ONE) << (np.uint64(63) - shift)
    return ((code["low"][word] >> shift) | rest) & np.uint64((1 << bits) - 1)


def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The place of the set bit number ``rank`` (from 0) of each word."""
    place = np.zeros(len(words), np.uint64)
    rank = rank.astype(np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        low = words & np.uint64((1 << half) - 1)
        ones = np.bitwise_count(low).astype(np.int64)
        up = rank >= ones
        rank = np.where(up, rank - ones, rank)
        words = np.where(up, words >> np.uint64(half), low)
        place += up.astype(np.uint64) * np.uint64(half)
    return place


def _up_to(code: dict[str, np.ndarray], high: np.ndarray) -> np.ndarray:
    """How many numbers have high bits of ``high`` or less: the set bits before the unset bit of that rank."""
    unset = 64 * np.arange(len(code["before"])) - code["before"]
    word = np.searchsorted(unset, high, side="right") - 1
    inside = np.minimum(word, len(code["high"]) - 1)
    bit = _select(~code["high"][inside], high - unset[inside]).astype(np.int64)
    return np.where(word == inside, 64 * word + bit - high, code["before"][-1])


def successor(code: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each query the first position in ``[low, high)`` whose number is ``value`` or more, else ``high``."""
    bits = np.uint64(code["bits"][0])
    top = (value >> bits).astype(np.int64)
    part = value & ((_ONE << bits) - _ONE)
    # Only numbers with the same high bits are searched, by their low bits.
    first = np.where(top > 0, _up_to(code, np.maximum(top - 1, 0)), 0)
    low, high = (np.clip(x, low, high).astype(np.int64) for x in (first, _up_to(code, top)))
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        less = _low(code, middle) < part[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    return low
