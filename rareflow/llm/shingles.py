"""Shingle sets of texts as arrays of 64-bit hashes, and min-hashes over them."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
#: Hashes made at once, which stay in the processor's cache.
CACHED = 8192


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = out = xxhash.xxh3_64_intdigest(word)
        return out


_words = _WordHashes()


def _rolled(codes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of `width` neighbouring codes."""
    n = len(codes) - width + 1
    out = np.zeros(n, dtype=np.uint64)
    high = np.empty(min(n, CACHED), dtype=np.uint64)
    for start in range(0, n, CACHED):
        part = out[start:start + CACHED]
        for k in range(start, start + width):
            part ^= codes[k:k + len(part)]
            part *= MIX
            part ^= np.right_shift(part, HALF, out=high[:len(part)])
    return out


def word_sequence(text: str, width: int = 5) -> np.ndarray:
    """Hashes of the runs of `width` words in order; a shorter text has its words as one run."""
    words = text.split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    return _rolled(np.fromiter(map(_words.__getitem__, words), np.uint64, len(words)), min(width, len(words)))


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes. For short arrays this takes a small part of the time of `np.unique`."""
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def word_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of five words."""
    return [_distinct(word_sequence(text)) for text in texts]


def line_codes(lines: list[str], width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `width` characters of many lines at once, and where each line's
    begin. A line of fewer characters is filled up, so every line has at least one run."""
    filled = [x if len(x) >= width else x + "\0" * (width - len(x)) for x in lines]
    codes = np.frombuffer("".join(filled).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, filled), np.int64, len(filled))
    ends = np.cumsum(sizes)
    inside = np.ones(len(codes), dtype=bool)
    for k in range(1, width):
        inside[ends - k] = False  # runs that would reach into the next line
    runs = np.append(_rolled(codes, width), np.zeros(width - 1, dtype=np.uint64))[inside]
    begins = np.cumsum(sizes - width + 1) - (sizes - width + 1)
    return runs, begins


def character_sets(lines: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of each line's runs of eight characters."""
    runs, begins = line_codes(lines)
    return [_distinct(runs[a:b]) for a, b in zip(begins, [*begins[1:], len(runs)])]


def multipliers(n: int, bits: int = 64) -> np.ndarray:
    """n fixed odd factors, each of which reorders hashes in its own way."""
    raw = [xxhash.xxh3_64_intdigest(f"order {k}") | 1 for k in range(n)]
    return np.array([x % 2 ** bits for x in raw], dtype=np.uint64 if bits == 64 else np.uint32)
