"""Word and shingle hashes of many texts at once, with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Each word gets a 64-bit polynomial hash over random byte values, taken
from running sums, so the cost is a few array operations per block of text rather than
Python work per word.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1), modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if count <= 4 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:count]


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of one block."""
    space = np.concatenate(([True], IS_SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), starts, ends


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (in bytes) of every word of ``text``, block by block.

    Blocks are cut at white space, so memory stays bounded for texts of any length
    and no word is split.
    """
    found, at = [], 0
    data = np.frombuffer(text, dtype=np.uint8)
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data):
            spaces = np.flatnonzero(IS_SPACE[data[end:end + BLOCK_BYTES]])
            if len(spaces):
                end += int(spaces[0])
                break
            end += BLOCK_BYTES
        hashes, starts, ends = _block_words(data[at:end])
        found.append((hashes, starts + at, ends + at))
        at = end
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(parts) for parts in zip(*found))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(BASE) + words[k:k + count])
    return out


def many_word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """Word hashes of each text; short texts are hashed together."""
    joined = b"\n".join(texts)
    hashes, starts, _ = word_hashes(joined)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    bounds = np.searchsorted(starts, np.cumsum(lengths))
    return np.split(hashes, bounds[:-1]) if texts else []


def in_portions(rows: list, size_of, limit: int = 4 * BLOCK_BYTES):
    """Split ``rows`` into consecutive lists of about ``limit`` bytes, one row at least."""
    portion, held = [], 0
    for row in rows:
        portion.append(row)
        held += size_of(row)
        if held >= limit:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion
