"""64-bit hashes of all words of a text at once, without a Python object for each word."""

from __future__ import annotations

import string

import numpy as np

BASE = 0x9E3779B97F4A7C15
WHITE = b" \t\n\x0b\x0c\r"
# Bytes hashed at a time; longer texts are cut between words.
STEP = 1 << 20


def byte_table(between: bytes) -> np.ndarray:
    """Maps bytes that separate words to 0, A to Z to lower case, and others to themselves plus 1."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] += 32
    table[np.frombuffer(between, dtype=np.uint8)] = 0
    return table


# Words end at white space only, or at ASCII punctuation as well.
BY_WHITE_SPACE = byte_table(WHITE)
BY_PUNCTUATION = byte_table(WHITE + string.punctuation.encode())

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(max(n, STEP + 1), base, dtype=np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None, table: np.ndarray, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """One row of hashes of the words of ``text``, then one of their first bytes for each length in ``prefixes``."""
    codes = table[np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)]
    parts, at = [], 0
    while at < len(codes):
        end = min(at + STEP, len(codes))
        if end < len(codes):
            gaps = np.flatnonzero(codes[at:end] == 0)
            later = np.flatnonzero(codes[end:] == 0) if not len(gaps) else gaps
            end = at + int(gaps[-1]) + 1 if len(gaps) else end + int(later[0]) if len(later) else len(codes)
        part = codes[at:end]
        inside = np.concatenate([[False], part != 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = powers(len(part) + 1)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(part * up[:len(part)], dtype=np.uint64)])
        stops = [ends, *[np.minimum(starts + k, ends) for k in prefixes]]
        parts.append(np.stack([mixed((sums[s] - sums[starts]) * down[starts]) for s in stops]))
        at = end
    return np.concatenate(parts, axis=1) if parts else np.zeros((1 + len(prefixes), 0), dtype=np.uint64)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words; a shorter text that has words is one run."""
    if 0 < len(words) < n:
        n = len(words)
    size = max(0, len(words) - n + 1) if len(words) else 0
    out = np.zeros(size, dtype=np.uint64)
    for i in range(n if size else 0):
        out = mixed(out + words[i:i + size] + np.uint64(i + 1))
    return out
