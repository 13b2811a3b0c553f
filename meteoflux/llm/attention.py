"""A small causal self-attention model over token ids, trained and applied with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np

#: Tokens that every prediction sees before its window begins, and tokens scored in a window.
CONTEXT, SCORED = 24, 32
#: Numbers by which tokens find each other, and next-token distributions that are mixed.
WIDTH, MIXED = 8, 56
EPOCHS = 2
#: Windows scored at once, those that one step of training sees at first, and those that it sees later.
_BATCH, _STEP, _LATER_STEP = 256, 32, 256
#: How far the first later steps move what they change.
_LATER_RATE = 0.03
#: Added for tokens that must not be attended to.
_FAR = -1e4
#: Bounds of what is learnt about attention and about votes, so that no exponential overflows.
_BOUNDS = (2, 2, 12, 12, 12, 8)
_TABLES = ("ask", "answer", "vote", "own", "previous")


def window_starts(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of every window, and the text it belongs to.

    Text i lies from ``starts[i]`` to ``ends[i]`` in a row of tokens and begins
    with one that is given, not scored.  A window scores the ``SCORED`` tokens
    after its first place, so that every token is scored once.
    """
    n = -(-np.maximum(ends - starts - 1, 0) // SCORED)
    text = np.repeat(np.arange(len(n)), n)
    return starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * SCORED, text


def cut_windows(tokens: np.ndarray, first: np.ndarray, start: np.ndarray, end: np.ndarray, absent: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of windows, and the place of each scored one, or -1.

    A window overlaps those before it by ``CONTEXT`` tokens.  ``absent`` stands
    for what lies outside its text, which reaches from ``start`` to ``end``.
    """
    at = first[:, None] + np.arange(-CONTEXT, SCORED + 1)
    inside = (at >= start[:, None]) & (at < end[:, None])
    return np.where(inside, tokens[np.where(inside, at, 0)], absent), np.where(inside, at, -1)[:, CONTEXT + 1 :]


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row of ``table``."""
    rows, values = rows.ravel(), values.reshape(-1, values.shape[-1])
    order = np.argsort(rows.astype(np.min_scalar_type(len(table))), kind="stable")  # short numbers sort faster
    rows = rows[order]
    first = np.flatnonzero(np.r_[True, np.diff(rows) != 0])
    table[rows[first]] += np.add.reduceat(values.take(order, axis=0), first, axis=0)


class AttentionModel:
    """One layer of causal attention that chooses a mixture of next-token distributions.

    Every token of the context votes for the distributions, as strongly as the
    last token attends to it; the last two tokens vote once more by themselves.  As the
    layer reads tokens and distances alone, what each token asks, answers and
    votes is looked up.
    """

    def __init__(self, n_tokens: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda size, columns: (rng.standard_normal((size, columns)) * 0.3).astype(np.float32)
        self.n_tokens = n_tokens  # the id after the last one stands for absent tokens
        self.ask, self.answer = draw(n_tokens + 1, WIDTH), draw(n_tokens + 1, WIDTH)
        self.vote, self.own = draw(n_tokens + 1, MIXED), draw(n_tokens + 1, MIXED)
        self.previous = draw(n_tokens + 1, MIXED)
        self.distance = np.zeros(CONTEXT + SCORED, dtype=np.float32)
        self.next = np.full((n_tokens + 1, MIXED), 1 / n_tokens, dtype=np.float32)
        back = np.arange(CONTEXT, CONTEXT + SCORED)[:, None] - np.arange(CONTEXT + SCORED)
        self._back, self._ahead = np.maximum(back, 0), back < 0

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """How strongly tokens are attended to, how strongly distributions are mixed, both with their sums, and the wanted tokens' places in them."""
        seen, last, wanted = windows[:, :-1], windows[:, CONTEXT:-1], windows[:, CONTEXT + 1 :]
        attention = self.ask.take(last, axis=0) @ self.answer.take(seen, axis=0).transpose(0, 2, 1)
        attention += np.where(self._ahead, np.float32(_FAR), self.distance[self._back])
        outside = windows[:, 0] == self.n_tokens
        attention[outside] += np.where(seen[outside] == self.n_tokens, np.float32(_FAR), np.float32(0))[:, None]
        np.exp(attention, out=attention)
        heard = attention.sum(axis=2, keepdims=True)
        gates = attention @ self.vote.take(seen, axis=0)
        gates /= heard
        gates += self.own.take(last, axis=0)
        gates += self.previous.take(windows[:, CONTEXT - 1 : -2], axis=0)
        np.exp(gates, out=gates)
        return attention, heard, gates, gates.sum(axis=2), self.next.take(wanted, axis=0)

    def log10_scores(self, tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each token of texts, given those before it; 0 for each text's first."""
        out = np.zeros(len(tokens))
        first, text = window_starts(starts, ends)
        for i in range(0, len(first), _BATCH):
            own = text[i : i + _BATCH]
            windows, at = cut_windows(tokens, first[i : i + _BATCH], starts[own], ends[own], self.n_tokens)
            _, _, gates, total, likely = self._forward(windows)
            real = at >= 0
            out[at[real]] = np.log10((np.einsum("wtm,wtm->wt", gates, likely) / total)[real])
        return out

    def fit(self, windows: np.ndarray, epochs: int = EPOCHS, seed: int = 3) -> AttentionModel:
        """Learn from windows: the distributions by expected counts, all else by Adam."""
        if not len(windows):
            return self
        used = np.unique(windows[windows < self.n_tokens])
        small = AttentionModel(len(used), seed)
        small._learn(np.searchsorted(used, np.minimum(windows, self.n_tokens)), epochs, seed)
        for mine, learnt in zip(self._by_token(), small._by_token()):
            mine[:] = learnt[:-1].mean(axis=0)  # a token never met behaves like the average one
            mine[used] = learnt[:-1]
        self.distance = small.distance
        # one count in every distribution is left to tokens that were not met
        rest = np.float32(1 / (1 + (windows[:, CONTEXT + 1 :] < self.n_tokens).sum() / MIXED))
        self.next[:] = rest / self.n_tokens
        self.next[used] += (1 - rest) * small.next[:-1]
        return self

    def _by_token(self) -> tuple[np.ndarray, ...]:
        return tuple(getattr(self, name) for name in _TABLES)

    def _first_counts(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """What learners' counts are added to: one by the distributions so far, and one left to tokens that are not met."""
        return self.next[rows].astype(np.float64) + 1 / self.n_tokens

    def merge(self, rows: np.ndarray, learnt: np.ndarray) -> AttentionModel:
        """This model after learners went on from it, by their ``changes`` added up for each row."""
        out, at = copy(self), 1
        tokens, moved = rows <= self.n_tokens, learnt[:, 1:] / np.maximum(learnt[:, :1], 1)
        for name, table in zip(_TABLES, self._by_token()):
            table = table.copy()
            table[rows[tokens]] += moved[tokens, at - 1 : at - 1 + table.shape[1]]
            setattr(out, name, table)
            at += table.shape[1]
        out.distance = self.distance + moved[~tokens, : len(self.distance)].sum(axis=0).astype(np.float32)
        counts = self._first_counts()
        counts[rows[tokens]] += learnt[tokens, at:]
        out.next = (counts / counts.sum(axis=0)).astype(np.float32)
        return out

    def _learn(self, windows: np.ndarray, epochs: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        wanted = windows[:, CONTEXT + 1 :]
        plain = np.bincount(wanted[wanted < self.n_tokens], minlength=self.n_tokens) + 0.1
        plain = np.r_[plain / plain.sum(), 0][:, None].astype(np.float32)
        counts = plain * rng.gamma(1.0, size=(self.n_tokens + 1, MIXED)).astype(np.float32) * 100
        tables = [self.ask, self.answer, self.vote, self.own, self.previous, self.distance]
        means, squares, step = [0 * t for t in tables], [0 * t for t in tables], 0
        steps = epochs * -(-len(windows) // _STEP)
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), _STEP):
                self.next = (counts + plain) / (counts + plain).sum(axis=0)
                batch = windows[order[at : at + _STEP]]
                grads, expected = self._gradients(batch)
                step += 1
                keep = 1 - 1 / min(step + 3, 300)
                counts = keep * counts + expected
                rate = 0.03 * (1 - step / steps) + 0.001
                for table, g, m, s, most in zip(tables, grads, means, squares, _BOUNDS):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    table -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
                    np.clip(table, -most, most, out=table)
        self.next = (counts + plain) / (counts + plain).sum(axis=0)

    def _gradients(self, windows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        seen, last, wanted = windows[:, :-1], windows[:, CONTEXT:-1], windows[:, CONTEXT + 1 :]
        attention, heard, gates, total, likely = self._forward(windows)
        attention /= heard
        gates /= total[:, :, None]
        real = wanted < self.n_tokens
        share = gates * likely
        share *= (real / np.where(real, share.sum(axis=2), 1))[:, :, None]
        expected = np.zeros_like(self.next)
        _add_rows(expected, wanted, share)
        to_gates = (gates * real[:, :, None] - share) / np.float32(real.sum())
        to_vote = attention.transpose(0, 2, 1) @ to_gates
        to_attention = to_gates @ self.vote.take(seen, axis=0).transpose(0, 2, 1)
        to_attention -= (attention * to_attention).sum(axis=2, keepdims=True)
        to_attention *= attention
        grads = [np.zeros_like(t) for t in self._by_token()]
        _add_rows(grads[0], last, to_attention @ self.answer.take(seen, axis=0))
        _add_rows(grads[1], seen, to_attention.transpose(0, 2, 1) @ self.ask.take(last, axis=0))
        _add_rows(grads[2], seen, to_vote)
        _add_rows(grads[3], last, to_gates)
        _add_rows(grads[4], windows[:, CONTEXT - 1 : -2], to_gates)
        by_distance = np.bincount(self._back.ravel(), np.where(self._ahead, 0, to_attention.sum(axis=0)).ravel(), len(self.distance))
        return [*grads, by_distance.astype(np.float32)], expected


class AttentionLearner:
    """Goes on from a model over any number of windows, and tells what changed, so that several learners' changes can be merged.

    A step reads and changes the rows of the tokens that it meets alone, so its
    work does not follow the size of the vocabulary.
    """

    def __init__(self, start: AttentionModel):
        self._start, self.windows, self._steps = start, 0, 0
        # rows are filled in when their token is first met; until then their memory stays untouched
        self._tables = [np.zeros(t.shape, dtype=np.float32) for t in start._by_token()] + [start.distance.copy()]
        self._squares = [np.zeros(t.shape, dtype=np.float32) for t in self._tables]
        self._counts = np.zeros(start.next.shape)
        self._totals = start._first_counts().sum(axis=0)
        self._met, self._place = (np.zeros(start.n_tokens + 1, dtype=np.int64) for _ in range(2))

    def learn(self, windows: np.ndarray) -> None:
        for at in range(0, len(windows), _LATER_STEP):
            self._step(windows[at : at + _LATER_STEP])

    def _step(self, windows: np.ndarray) -> None:
        start, absent = self._start, self._start.n_tokens
        met = np.bincount(windows.ravel(), minlength=absent + 1)
        met[absent] += 1
        used = np.flatnonzero(met)
        new = used[self._met[used] == 0]
        for table, first in zip(self._tables, start._by_token()):
            table[new] = first[new]
        self._counts[new] = start._first_counts(new)
        self._met += met
        self._place[used] = np.arange(len(used))
        part = copy(start)
        part.n_tokens = len(used) - 1
        part.ask, part.answer, part.vote, part.own, part.previous = (t.take(used, axis=0) for t in self._tables[:-1])
        part.distance = self._tables[-1]
        part.next = (self._counts[used] / self._totals).astype(np.float32)
        grads, expected = part._gradients(self._place[windows])
        for table, squares, grad, most, rows in zip(self._tables, self._squares, grads, _BOUNDS, [used] * 5 + [slice(None)]):
            seen = squares[rows] + grad * grad
            squares[rows] = seen
            table[rows] = np.clip(table[rows] - _LATER_RATE * grad / (np.sqrt(seen) + 1e-8), -most, most)
        self._counts[used] += expected
        self._totals += expected.sum(axis=0)
        self._steps += 1
        self.windows += len(windows)

    def changes(self, parts: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Rows to be added up with those of other learners, one part of the tokens after the other.

        For each token met: how often, its changes times that, and what it gained
        in the distributions.  The row after the last token tells the same of
        distances: the windows, and the changes times their number.
        """
        start, n_met = self._start, self._met.copy()
        n_met[start.n_tokens] -= self._steps  # every step counts the absent token once more
        met = np.flatnonzero(n_met)
        for part in range(parts if self.windows else 0):
            tokens = met[met % parts == part]
            often = n_met[tokens, None]
            moved = [(new[tokens] - old[tokens]) * often for new, old in zip(self._tables, start._by_token())]
            learnt = np.hstack([often, *moved, self._counts[tokens] - start._first_counts(tokens)]).astype(np.float32)
            if (start.n_tokens + 1) % parts == part:
                last = np.zeros((1, learnt.shape[1]), dtype=np.float32)
                last[0, 0], last[0, 1 : 1 + len(start.distance)] = self.windows, (self._tables[-1] - start.distance) * self.windows
                tokens, learnt = np.append(tokens, start.n_tokens + 1), np.vstack([learnt, last])
            if len(tokens):
                yield part, tokens, learnt
