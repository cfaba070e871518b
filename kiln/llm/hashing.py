"""64-bit hashes of the words and word n-grams of a text, computed on its bytes with NumPy.

Words are runs without ASCII white space.  A word's hash is a polynomial in a fixed odd
base over random values of its bytes, so that prefix sums give all words of a text at once.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20
BASE = 0x5851F42D4C957F2D
MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]

_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = 1 << max(16, n.bit_length())
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that any of them can serve as a bucket."""
    h = (h ^ (h >> SHIFT)) * MIX
    return h ^ (h >> SHIFT)


def _block_hashes(data: np.ndarray, values: np.ndarray, longest: int | None) -> np.ndarray:
    up, down = _power_table(len(data))
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if longest:
        ends = np.minimum(ends, starts + longest)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[data] * up[: len(data)], dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None, lower: bool = False, longest: int | None = None) -> np.ndarray:
    """One hash per word, in order.

    ``lower`` ignores the case of A to Z; ``longest`` reads only so many bytes of each word.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    values = LOWER_VALUES if lower else BYTE_VALUES
    parts, at = [], 0
    while len(data) - at > BLOCK_BYTES:
        spaces = np.flatnonzero(SPACE[data[at : at + BLOCK_BYTES]])
        end = at + int(spaces[-1]) + 1 if len(spaces) else at + BLOCK_BYTES
        while not len(spaces) and end < len(data) and not SPACE[data[end]]:
            end += 1
        parts.append(_block_hashes(data[at:end], values, longest))
        at = end
    parts.append(_block_hashes(data[at:], values, longest))
    return np.concatenate(parts)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words; a shorter text counts as one run, an empty one as none."""
    n = min(n, len(words))
    if n == 0:
        return words
    out = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        out = out * MIX + words[i : len(words) - n + 1 + i]
    return mixed(out + np.uint64(n))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values (faster here than ``np.unique``)."""
    out = np.sort(hashes)
    return out[np.concatenate(([True], out[1:] != out[:-1]))] if len(out) else out


def shingle_set(text: str | None, n: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's n-word runs, ignoring the case of A to Z."""
    return distinct(gram_hashes(word_hashes(text, lower=True), n))
