"""Words at one edit from each other, found with a suffix index over a delimited vocabulary."""

from __future__ import annotations

import numpy as np


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and each word's length."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return points, np.array([len(w) for w in words], dtype=np.int64)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1`` and so on, ``size`` numbers for each start."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class SuffixIndex:
    """Suffix ranks of a vocabulary, each word followed by a delimiter.

    Rows are the places of the text in the order of what follows there, up to
    the delimiter; an interval of rows stands for all words' parts that begin
    alike.  ``before`` is the letter to the left of each row, and one search in
    ``_steps`` extends an interval by a letter to its left.  Words must be
    distinct and in order, so that extending a whole word by the delimiter gives
    its number.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, n_letters: int):
        ends = np.cumsum(sizes + 1) - 1
        text = np.zeros(int(sizes.sum()) + len(sizes), dtype=np.int64)
        inside = np.ones(len(text), dtype=bool)
        inside[ends] = False
        text[inside] = points
        to_end = np.repeat(ends, sizes + 1) - np.arange(len(text))
        rows = self._order(text, to_end, int(sizes.max(initial=0)), n_letters)
        self.n_words, self.n_letters, self._width = len(sizes), n_letters, len(text) + 1
        self.before = text[rows - 1]
        self._steps = np.sort(self.before * self._width + np.arange(len(text)))

    @staticmethod
    def _order(text: np.ndarray, to_end: np.ndarray, longest: int, n_letters: int) -> np.ndarray:
        bits = int(n_letters).bit_length()
        seen = 62 // bits
        padded = np.r_[text, np.zeros(seen, dtype=np.int64)]
        value = np.zeros(len(text), dtype=np.int64)
        for j in range(seen):
            value = value << bits | np.where(j < to_end, padded[j : j + len(text)], 0)
        while True:
            rows = np.argsort(value, kind="stable")
            if seen > longest:
                return rows
            # longer words: ranks by what was seen so far, paired with the rank of what comes after it
            rank = np.empty(len(text), dtype=np.int64)
            rank[rows] = np.cumsum(np.r_[1, value[rows][1:] != value[rows][:-1]])
            after = np.where(seen <= to_end, np.r_[rank, np.zeros(seen, np.int64)][seen:], 0)
            value, seen = rank * (len(text) + 1) + after, 2 * seen

    def step(self, letter: np.ndarray | int, row: np.ndarray) -> np.ndarray:
        """Where an interval's border moves when ``letter`` is put to the left."""
        return np.searchsorted(self._steps, letter * self._width + row)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each distinct interval, the letters to its left: owner, letter, and the interval that each leads to."""
        at = _spans(low, high - low)
        owner = np.repeat(np.arange(len(low)), high - low)
        keys, n = np.unique(owner * (self.n_letters + 1) + self.before[at], return_counts=True)
        owner, letter = keys // (self.n_letters + 1), keys % (self.n_letters + 1)
        left = self.step(letter, low[owner])
        return owner, letter, left, left + n


def _one_error(index: SuffixIndex, letters: np.ndarray, ends: np.ndarray, sizes: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and an indexed word that differ in one edit and agree in the query's last ``exact`` letters.

    Queries are read from their last letter to the first.  After the exact part,
    every letter found in the index is followed on, as the one allowed error
    where it differs.  Among edits with the same result (within a run of equal
    letters) only the last one is made, so that no pair is found twice.
    """
    letter_at = lambda q, t: letters[np.maximum(ends[q] - 1 - t, 0)]
    query = np.arange(len(sizes))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), index.n_words)
    for t in range(int(exact.max(initial=0))):
        go = np.flatnonzero(exact[query] > t)
        c = letter_at(query[go], t)
        low[go], high[go] = index.step(c, low[go]), index.step(c, high[go])
        alive = low < high
        query, low, high = query[alive], low[alive], high[alive]
    done, at = exact[query], (query, low, high)
    off = tuple(np.empty(0, np.int64) for _ in range(4))  # with their error: query, letters read, interval
    found = []
    while len(at[0]) or len(off[0]):
        # those with an error behind them must end here or match on
        q, t, low, high = off
        over = t == sizes[q]
        c = np.where(over, 0, letter_at(q, t))
        low, high = index.step(c, low), index.step(c, high)
        hit = over & (low < high)
        found.append((q[hit], low[hit]))
        on = ~over & (low < high)
        off = (q[on], t[on] + 1, low[on], high[on])
        if not len(at[0]):
            continue
        q, low, high = at
        t, size = done, sizes[q]
        wanted = np.where(t < size, letter_at(q, t), -1)
        # the word lacks this letter
        skip = (t < size) & ((t + 1 >= size) | (letter_at(q, t + 1) != wanted))
        new = [(q[skip], t[skip] + 1, low[skip], high[skip])]
        # queries that agree so far share their interval, which is then looked at once
        spans, same = np.unique(low * index._width + high, return_inverse=True)
        owner, letter, left, right = index.branches(spans // index._width, spans % index._width)
        first = np.searchsorted(owner, np.arange(len(spans) + 1))
        n = np.diff(first)[same]
        branch, state = _spans(first[:-1][same], n), np.repeat(np.arange(len(q)), n)
        letter, left, right = letter[branch], left[branch], right[branch]
        equal = letter == wanted[state]
        other = ~equal & (letter > 0)
        s, low, high = state[other], left[other], right[other]
        new.append((q[s], t[s], low, high))  # the word has one letter more
        inner = t[s] < size[s]
        new.append((q[s][inner], t[s][inner] + 1, low[inner], high[inner]))  # the word has another letter
        off = tuple(np.concatenate(x) for x in zip(off, *new))
        s = state[equal]
        at, done = (q[s], left[equal], right[equal]), t[s] + 1
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_pairs(words: list[str], exact: np.ndarray, slice_letters: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of entries of ``words`` at one edit from each other that agree in their last ``exact[i]`` letters.

    A word may be listed several times, with several ``exact`` lengths; ``j`` is
    then its first entry.  The index covers ``slice_letters`` letters at a time,
    and every word is looked up in each slice.
    """
    own, first = np.unique(np.array(words, dtype=object), return_index=True)
    points, sizes = _letters(words)
    alphabet, coded = np.unique(points, return_inverse=True)
    coded = coded.astype(np.int64) + 1
    ends = np.cumsum(sizes)
    cuts = np.unique(np.r_[np.searchsorted(np.cumsum(sizes[first]), np.arange(0, sizes[first].sum(), slice_letters)), len(own)])
    left, right = [], []
    for a, b in zip(cuts, cuts[1:]):
        part = first[a:b]
        text = coded[_spans(ends[part] - sizes[part], sizes[part])]
        i, j = _one_error(SuffixIndex(text, sizes[part], len(alphabet)), coded, ends, sizes, exact)
        left.append(i)
        right.append(part[j])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, np.int64),) * 2
