"""Byte-pair merges compiled into a finite-state transducer that is determinised while it runs.

Merging pairs by rank looks at a whole word at once. The transducer reads the
same word left to right: of all tokens ending at a position exactly one can be
the last token of that prefix's encoding, namely the one that stays whole when
it is merged together with the last token before it. A state therefore holds
the starting points from which a token may still be completed, each with its
place in the token trie and the token that ends there. States and transitions
are built when a text first needs them and reused from then on.
"""

from __future__ import annotations

import numpy as np

START = -1
MISSING = -1


class MergeTransducer:
    """Encodes words, given as rows of symbols, for one set of merges.

    ``tokens`` maps each token's symbols to its id; ``rank`` gives the priority
    of merging two neighbouring symbol tuples, or None where they do not merge.
    The transition table is started afresh when it reaches ``max_states`` rows,
    which bounds memory and changes no result. With ``counting``, transitions also
    carry the number of tokens they add.
    """

    def __init__(self, tokens: dict[tuple[int, ...], int], rank, counting: bool = False, max_states: int = 120_000):
        self._rank, self._counting, self._max_states = rank, counting, max_states
        self._symbols = {i: s for s, i in tokens.items()}
        self._ids = tokens
        self.length = np.zeros(max(tokens.values()) + 1, np.int32)
        self._children: list[dict[int, int]] = [{}]
        self._token_at: list[int] = [START]
        for symbols, token in tokens.items():
            self.length[token] = len(symbols)
            node = 0
            for s in symbols:
                node = self._children[node].setdefault(s, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._token_at.append(START)
            self._token_at[node] = token
        self._pairs: dict[tuple[int, int], bool] = {}
        self._column = np.full(max(max(s) for s in tokens) + 1, MISSING, np.int64)
        self._restart()

    def _restart(self) -> None:
        self._states: dict[tuple, int] = {}
        self._live: list[tuple] = []
        self._column[:] = MISSING
        self._seen: list[int] = []
        self._next = np.full((1024, 32), MISSING, np.int32)
        self._last = np.full(1024, START, np.int32)
        self._gain = np.zeros(1024, np.int32)
        self._state(((0, START, 0),), START, 0)

    def merge(self, symbols: tuple[int, ...]) -> list[int]:
        """Token ids of a short word by merging the best-ranked pair until none is left."""
        parts = [(s,) for s in symbols]
        while len(parts) > 1:
            ranked = [(r, i) for i in range(len(parts) - 1) if (r := self._rank(parts[i], parts[i + 1])) is not None]
            if not ranked:
                break
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self._ids[p] for p in parts]

    def _stays(self, left: int, right: int) -> bool:
        """Whether two tokens next to each other are the encoding of their joined symbols."""
        known = self._pairs.get((left, right))
        if known is None:
            if left == START:
                known = self.merge(self._symbols[right]) == [right]
            else:
                known = self._stays(START, right) and self.merge(self._symbols[left] + self._symbols[right]) == [left, right]
            self._pairs[left, right] = known
        return known

    def _state(self, live: tuple, last: int, gain: int) -> int:
        key = (live, gain)
        state = self._states.get(key)
        if state is None:
            state = self._states[key] = len(self._live)
            self._live.append(live)
            if state == len(self._next):
                self._next = np.concatenate([self._next, np.full_like(self._next, MISSING)])
                self._last = np.concatenate([self._last, np.full_like(self._last, START)])
                self._gain = np.concatenate([self._gain, np.zeros_like(self._gain)])
            self._last[state], self._gain[state] = last, gain
        return state

    def _build(self, state: int, symbol: int) -> None:
        """Adds the transition of a state on a symbol.

        Each live start is (trie node, token ending there, tokens emitted up to
        there less those up to the current position).
        """
        moved, last, count = [], START, 0
        for node, before, behind in self._live[state]:
            child = self._children[node].get(symbol)
            if child is None:
                continue
            moved.append((child, before, behind))
            token = self._token_at[child]
            if token != START and last == START and self._stays(before, token):
                last, count = token, behind + 1
        if not self._counting:
            count = 0
        live = tuple((n, b, (c - count) * self._counting) for n, b, c in moved if self._children[n]) + ((0, last, 0),)
        self._next[state, self._column[symbol]] = self._state(live, last, count)

    def _columns(self, symbols: np.ndarray) -> np.ndarray:
        """The table columns of symbols; those not met before get new ones."""
        for symbol in np.flatnonzero(np.bincount(symbols, minlength=len(self._column))[: len(self._column)] * (self._column == MISSING)):
            if len(self._seen) == self._next.shape[1]:
                self._next = np.concatenate([self._next, np.full_like(self._next, MISSING)], axis=1)
            self._column[symbol] = len(self._seen)
            self._seen.append(int(symbol))
        return self._column[symbols]

    def run(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reads many words side by side, one symbol of each per step.

        Returns, per symbol, the token that ends the encoding of the word up to
        there, and per word its number of tokens: the sum of the counts that the
        transitions emit.
        """
        if len(self._live) > self._max_states:
            self._restart()
        symbols = self._columns(symbols)
        last = np.empty(len(symbols), np.int32)
        counts = np.zeros(len(starts), np.int64)
        order = np.argsort(-lengths, kind="stable")
        begin, size = starts[order], lengths[order]
        state = np.zeros(len(order), np.int32)
        total = np.zeros(len(order), np.int64)
        alive = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), side="right")
        for step, n in enumerate(alive):
            at = begin[:n] + step
            read = symbols[at]
            now = state[:n]
            to = self._next[now, read]
            if (missing := to == MISSING).any():
                for key in np.unique(now[missing].astype(np.int64) * len(self._seen) + read[missing]):
                    at_state, column = divmod(int(key), len(self._seen))
                    self._build(at_state, self._seen[column])
                to = self._next[now, read]
            state[:n] = to
            last[at] = self._last[to]
            total[:n] += self._gain[to]
        counts[order] = total
        return last, counts

    def tokens(self, last: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids in text order with the position after each, read back from every word's end."""
        ends = np.zeros(len(last) + 1, bool)
        at, begin = (starts + lengths)[lengths > 0], starts[lengths > 0]
        while len(at):
            ends[at] = True
            at = at - self.length[last[at - 1]]
            at, begin = at[open_ := at > begin], begin[open_]
        after = np.flatnonzero(ends)
        return last[after - 1], after
