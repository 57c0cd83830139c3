"""Scores texts byte by byte in the state of the longest known context.

A context is written as a number: its latest byte lowest, with a leading 1 that
marks its length. Each text ends with a line feed, the only one in it, and no
context reaches back over one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

END = 0x0A
CHUNK = 256


def shortened(context: np.ndarray | int, length: int):
    """The latest ``length`` bytes of contexts that have at least as many."""
    return (context & ((1 << 8 * length) - 1)) | (1 << 8 * length)


def context_lengths(contexts: np.ndarray) -> np.ndarray:
    return sum((contexts >= 1 << 8 * n).astype(np.int64) for n in range(1, 7))


def _without_inner_ends(contexts: np.ndarray) -> np.ndarray:
    """Whether no byte but the oldest of a context is a line feed."""
    lengths = context_lengths(contexts)
    inner = [(lengths > back + 1) & (contexts >> 8 * back & 255 == END) for back in range(int(lengths.max(initial=0)))]
    return ~np.any([np.zeros(len(contexts), bool), *inner], axis=0)


def count_matrix(pairs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts by length, their next-byte counts with a last column for bytes never met, and the column of each byte."""
    pairs = pairs[_without_inner_ends(pairs["context"].to_numpy())]
    contexts, row = np.unique(np.append(pairs["context"].to_numpy(), 1), return_inverse=True)
    met = np.unique(pairs["next"].to_numpy())
    column = np.full(256, len(met))
    column[met] = np.arange(len(met))
    counts = np.zeros((len(contexts), len(met) + 1), np.float32)
    counts[row[:-1], column[pairs["next"].to_numpy()]] = pairs["n"].to_numpy()
    return contexts, counts, column


def parents(contexts: np.ndarray) -> np.ndarray:
    """The place of each context's next shorter one among ascending contexts; the empty one is its own."""
    lengths = np.maximum(context_lengths(contexts) - 1, 0)
    return np.searchsorted(contexts, (contexts & ((1 << 8 * lengths) - 1)) | (1 << 8 * lengths))


class SuffixAutomaton:
    """States for a set of contexts that holds the beginnings of each of its members.

    ``log_probs`` has a row per context and a column for each value of ``column``,
    which names the column of every byte.
    """

    def __init__(self, contexts: np.ndarray, log_probs: np.ndarray, column: np.ndarray):
        order = np.argsort(contexts)
        contexts, self._log_probs, self._column = contexts[order], log_probs[order].astype(np.float32, copy=False), column.astype(np.int64)
        lengths = context_lengths(contexts)
        self.depth = int(lengths.max())
        width = log_probs.shape[1]
        self._next = np.zeros((len(contexts), width), np.int32)
        for number in range(width):
            byte = int(np.flatnonzero(column == number)[0])
            grown = contexts << 8 | byte
            open_ = np.ones(len(contexts), bool)
            for length in range(self.depth, 0, -1):
                at = np.flatnonzero(open_ & (lengths + 1 >= length))
                wanted = shortened(grown[at], length)
                place = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
                known = contexts[place] == wanted
                self._next[at[known], number] = place[known]
                open_[at[known]] = False

    def log10_sums(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Sum of log10 probabilities of each text; ``ends`` are the positions after their line feeds.

        Stretches of the data are read side by side. Each begins a few bytes
        early, after which its state no longer depends on where it began.
        """
        if not len(ends):
            return np.zeros(0)
        rows = -(-len(data) // CHUNK)
        padded = np.full(self.depth + rows * CHUNK, END, np.uint8)
        padded[self.depth : self.depth + len(data)] = data
        column, width = self._column[padded], self._next.shape[1]
        onward, log_probs = self._next.ravel(), self._log_probs.ravel()
        state, begin = np.zeros(rows, np.int64), np.arange(rows) * CHUNK
        scores = np.empty((CHUNK, rows), np.float32)
        for step in range(-self.depth, CHUNK):
            cell = state * width + column[begin + step + self.depth]
            if step >= 0:
                scores[step] = log_probs[cell]
            state = onward[cell].astype(np.int64)
        running = np.concatenate([[0.0], np.cumsum(scores.T.ravel()[: len(data)], dtype=np.float64)])
        return np.diff(running[np.concatenate([[0], ends])])
