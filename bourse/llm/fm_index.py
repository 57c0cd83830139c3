"""A searchable index of a vocabulary: suffix-rank intervals over the delimited words."""

from __future__ import annotations

import numpy as np


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in one array, and each word's offset in it."""
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return flat, np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)


class WordIndex:
    """Finds words from their ends, one symbol further to the left at a time.

    The text is every word of a sorted vocabulary of distinct words between
    delimiters. The suffixes that start with a given string are neighbours in
    sorted order, so a string is an interval of suffix ranks, and one more symbol
    on its left leads to another interval. Building takes about 100 bytes of
    memory for each symbol.
    """

    def __init__(self, words: list[str]):
        flat, offsets = code_points(words)
        self.alphabet, letters = np.unique(flat, return_inverse=True)
        n = len(flat) + len(words) + 1
        within = np.arange(len(flat)) + np.repeat(np.arange(len(words)), np.diff(offsets)) + 1
        text = np.zeros(n, np.int64)
        text[within] = letters + 1
        ranks = self._suffix_ranks(text, len(words))
        order = np.argsort(ranks)
        self.before = text[order - 1]
        self.n, self.words, self.symbols = n, len(words), len(self.alphabet) + 1
        by_symbol = np.argsort(self.before, kind="stable")
        self._steps = self.before[by_symbol] * n + by_symbol

    @staticmethod
    def _suffix_ranks(text: np.ndarray, words: int) -> np.ndarray:
        """Ranks of all suffixes, by doubling the number of symbols compared.

        A delimiter ranks by the word after it, which the sorted vocabulary tells,
        so no comparison goes beyond a word's end.
        """
        ranks = text + words
        ends = np.flatnonzero(text == 0)
        ranks[ends[:-1]], ranks[ends[-1]] = np.arange(1, words + 1), 0
        reach, distinct = 1, 0
        while distinct < len(text):
            further = np.zeros_like(ranks)
            further[:-reach] = ranks[reach:]
            further[ends] = 0
            found, ranks = np.unique(ranks * (ranks.max() + 1) + further, return_inverse=True)
            distinct, reach = len(found), min(2 * reach, len(text) - 1)
        return ranks

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more symbol on the left; empty where no word has it there."""
        base = symbols * self.n
        return np.searchsorted(self._steps, base + low), np.searchsorted(self._steps, base + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of an interval's number and a letter that stands to its left."""
        size = high - low
        wide = np.flatnonzero(size > self.symbols)
        narrow = np.flatnonzero(size <= self.symbols)
        size = size[narrow]
        ranks = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low[narrow], size)
        seen = np.unique(np.repeat(narrow, size) * self.symbols + self.before[ranks])
        every = (wide[:, None] * self.symbols + np.arange(self.symbols)).ravel()
        interval, symbol = np.divmod(np.concatenate([seen, every]), self.symbols)
        return interval[symbol > 0], symbol[symbol > 0]


def one_error_apart(index: WordIndex, queries: list[str], exact: list[int] | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and an indexed word that differ by one symbol inserted, deleted or replaced.

    The last ``exact`` symbols of each query must match; the error lies before
    them. Returns the numbers of the query and of the word, each pair once.
    """
    flat, offsets = code_points(queries)
    place = np.minimum(np.searchsorted(index.alphabet, flat), len(index.alphabet) - 1)
    text = np.where(index.alphabet[place] == flat, place + 1, index.symbols) if index.words else flat.astype(np.int64)
    start, left = offsets[:-1], np.diff(offsets)

    # Columns of a state: query, symbols of it left to match, interval of suffix ranks.
    state = np.stack([np.arange(len(queries)), left, np.zeros_like(left), np.full_like(left, index.words + 1)])
    need = np.asarray(exact, np.int64)

    def matched(state: np.ndarray) -> np.ndarray:
        query, left, low, high = state
        low, high = index.extend(text[start[query] + left - 1], low, high)
        return np.stack([query, left - 1, low, high])[:, high > low]

    ready = [state[:, need == 0]]
    state = state[:, need > 0]
    done = 0
    while state.shape[1]:
        state, done = matched(state), done + 1
        ready.append(state[:, need[state[0]] == done])
        state = state[:, need[state[0]] > done]

    clean, spoilt, found = np.concatenate(ready, axis=1), state, []
    while clean.shape[1] or spoilt.shape[1]:
        interval, symbol = index.choices(clean[2], clean[3])
        query, left, low, high = clean[:, interval]
        low, high = index.extend(symbol, low, high)
        inserted = np.stack([query, left, low, high])
        other = (left > 0) & (text[start[query] + left - (left > 0)] != symbol)
        replaced = inserted[:, other] - np.array([[0], [1], [0], [0]])
        clean = clean[:, clean[1] > 0]
        deleted = clean - np.array([[0], [1], [0], [0]])
        whole = spoilt[1] == 0
        if whole.any():
            query, _, low, high = spoilt[:, whole]
            low, high = index.extend(np.zeros_like(low), low, high)
            # Rank 0 is the last delimiter, after which no word begins.
            found.append((query * index.words + low - 1)[(high > low) & (low > 0)])
        spoilt = np.concatenate([matched(spoilt[:, ~whole]), inserted, replaced, deleted], axis=1)
        clean = matched(clean)
    pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
    return np.divmod(pairs, max(index.words, 1))
