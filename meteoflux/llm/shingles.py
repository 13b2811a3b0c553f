"""Hashes of words and of word shingles for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words per shingle; a text with fewer is one shingle as a whole.
WORDS = 5
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C55
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _blocks(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Blocks that end between words, with their positions."""
    at = 0
    while at < len(text):
        end = min(len(text), at + _BLOCK)
        while end < len(text) and not _SPACES[text[end]]:
            end += 1
        yield at, text[at:end]
        at = end


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every run of characters other than blank, tab, newline, and the like."""
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for at, block in _blocks(text):
        data = np.frombuffer(block, dtype=np.uint8)
        inside = ~_SPACES[data]
        first = np.flatnonzero(inside & np.r_[True, ~inside[:-1]])
        if not len(first):
            continue
        letters = np.flatnonzero(inside)
        word = np.cumsum(np.r_[True, ~inside[:-1]][letters]) - 1
        begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        place = np.arange(len(letters)) - begins[word]
        values = (data[letters].astype(np.uint64) + np.uint64(1)) * _powers(int(place.max()) + 1)[place]
        hashes.append(mix(np.add.reduceat(values, begins)))
        starts.append(first + at)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text, in ascending order, A-Z read as a-z.  No words, no shingles."""
    raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    words, starts = word_hashes(b"\n".join(raw))
    ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.r_[0, np.searchsorted(starts, ends)])
    joined = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for i, factor in enumerate(_powers(WORDS + 1)[1:]):
        joined += words[i : i + len(joined)] * factor
    joined = mix(joined)
    out, at = [], 0
    for n in counts.tolist():
        if n >= WORDS:
            out.append(np.unique(joined[at : at + n - WORDS + 1]))
        elif n:
            short = np.add.reduce(words[at : at + n] * _powers(WORDS + 1)[1 : n + 1]) + np.uint64(n)
            out.append(mix(np.array([short], dtype=np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
        at += n
    return out
