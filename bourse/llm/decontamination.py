"""Benchmark passages in training documents.

A passage that is like an item shares most of its word shingles, so it holds at
least one of any fifth of them. The fifth that the fewest other items hold is
looked up for every word of a document; where one stands, the passages around it
are decided by the weighted similarity of their shingles.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bourse.llm.words import PUNCTUATED, lower_words, mixed, slices, tidy


@dataclass(frozen=True)
class Leak:
    """A passage as long as an item is a leak when its shingles of ``words`` words are ``percent`` or more like the item's."""

    words: int = 5
    percent: int = 80


def _folded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with case differences of every script removed, and each text's offset among them."""
    folded = [text and text.casefold() for text in texts.to_pylist()]
    return lower_words(pa.array(folded, pa.large_string()), PUNCTUATED)


class PassageFinder:
    """Looks for a set of benchmark items in texts."""

    def __init__(self, ids: list, texts: list[str], like: Leak):
        self._like = like
        words, offsets = _folded_words(pa.array(texts, pa.string()))
        items = [(i, words[a:b]) for i, a, b in zip(ids, offsets[:-1], offsets[1:]) if b - a >= like.words]
        self._items = [(i, *np.unique(self._shingles(w), return_counts=True)) for i, w in items]
        holders = Counter(s for _, shingles, _ in self._items for s in shingles.tolist())
        marks = [self._marks(shingles, times, holders) for _, shingles, times in self._items]
        owner = np.repeat(np.arange(len(marks)), [len(m) for m in marks])
        marks = np.concatenate([np.zeros(0, np.uint64), *marks])
        order = np.argsort(marks, kind="stable")
        self._owner = owner[order]
        self._marked, self._first, self._n = np.unique(marks[order], return_index=True, return_counts=True)

    def _marks(self, shingles: np.ndarray, times: np.ndarray, holders: Counter) -> np.ndarray:
        """The item's rarest shingles, so many that a passage without any of them is less than ``percent`` like it."""
        order = np.argsort([holders[s] for s in shingles.tolist()], kind="stable")
        spare = times.sum() * (100 - self._like.percent) // 100
        return shingles[order[: np.searchsorted(np.cumsum(times[order]), spare, side="right") + 1]]

    def _shingles(self, words: np.ndarray) -> np.ndarray:
        n = self._like.words
        total = np.zeros(max(len(words) - n + 1, 0), np.uint64)
        for k in range(n):
            total = mixed(total + words[k : k + len(total)])
        return total

    def _best(self, passage: np.ndarray, shingles: np.ndarray, times: np.ndarray) -> tuple[float, int, int]:
        """The best weighted Jaccard similarity of a run as long as the item, where it begins, and its shingles.

        A shingle's weight is the number of times it occurs. Runs are tried by
        their number of shingles that the item has, which bounds the similarity.
        """
        size = int(times.sum())
        length = min(size, len(passage))
        place = np.minimum(np.searchsorted(shingles, passage), len(shingles) - 1)
        shared = shingles[place] == passage
        before = np.concatenate([[0], np.cumsum(shared)])
        most = np.minimum(before[length:] - before[:-length], size)
        starts = np.flatnonzero(most * 100 >= self._like.percent * (length + size - most))
        best = (0, 0)
        for at in starts[np.argsort(-most[starts], kind="stable")].tolist():
            if (most[at], -at) <= best:
                break
            here = np.bincount(place[at : at + length][shared[at : at + length]], minlength=len(times))
            best = max(best, (int(np.minimum(here, times).sum()), -at))
        return best[0] / (length + size - best[0]), -best[1], length

    def find(self, texts: pa.Array) -> list[tuple]:
        """Rows (text number, item id, similarity, first word, words) of leaks, the best for each text and item."""
        words, offsets = _folded_words(texts)
        shingles, best = self._shingles(words), {}
        if not len(shingles) or not len(self._marked):
            return []
        place = np.minimum(np.searchsorted(self._marked, shingles), len(self._marked) - 1)
        hits = np.flatnonzero(self._marked[place] == shingles)
        text = np.searchsorted(offsets, hits, side="right") - 1
        whole = hits + self._like.words <= offsets[text + 1]
        hits, text = hits[whole], text[whole]
        n = self._n[place[hits]]
        item = self._owner[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - self._first[place[hits]], n)]
        hits, text = np.repeat(hits, n), np.repeat(text, n)
        order = np.lexsort((hits, item, text))
        hits, text, item = hits[order], text[order], item[order]
        size = np.array([times.sum() for _, _, times in self._items])[item]
        new = np.ones(len(hits), bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (np.diff(hits) >= 2 * size[1:])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(hits))[: len(first)] - 1
        begin = np.maximum(hits[first] - size[first] + 1, offsets[text[first]])
        end = np.minimum(hits[last] + size[first], offsets[text[first] + 1] - self._like.words + 1)
        for owner, number, a, b in zip(text[first].tolist(), item[first].tolist(), begin.tolist(), end.tolist()):
            name, *bag = self._items[number]
            alike, at, length = self._best(shingles[a:b], *bag)
            if alike * 100 >= self._like.percent and alike > best.get((owner, name), (0,))[0]:
                best[owner, name] = (alike, int(a - offsets[owner] + at), length + self._like.words - 1)
        return [(owner, name, *row) for (owner, name), row in best.items()]


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, like: Leak = Leak(), key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", most_items: int = 20_000,
) -> DataFrame:
    """Documents that hold a benchmark item: key, item, ``similarity``, ``first_word`` and ``n_words`` of the passage.

    Words are runs of letters and digits, whatever their case. Items with fewer
    words than a shingle, which ordinary phrases would match, and NULL texts are
    never found. Items go to the tasks in groups of ``most_items``; a larger
    benchmark takes one pass over the documents for each group.
    """
    names = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item), F.col(item_text)).distinct()
    rows = docs.select(F.col(key), F.col(text))
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((docs, key), (benchmark, item))]
    schema = f"`{key}` {kinds[0]}, `{item}` {kinds[1]}, similarity double, first_word bigint, n_words bigint"

    def search(items):
        def run(batches):
            finder = PassageFinder(*zip(*items), like) if items else None
            for batch in batches:
                for part in slices(batch, text, 1 << 20):
                    found = finder.find(part.column(text)) if finder else []
                    owner, *columns = zip(*found) if found else ([], [], [], [], [])
                    yield pa.RecordBatch.from_arrays(
                        [part.column(key).take(pa.array(owner, pa.int64())), pa.array(columns[0], to_arrow_type(benchmark_type)),
                         pa.array(columns[1], pa.float64()), *(pa.array(c, pa.int64()) for c in columns[2:])],
                        [key, item, "similarity", "first_word", "n_words"],
                    )

        return run

    benchmark_type = benchmark.schema[item].dataType
    rest = map(tuple, names.toLocalIterator())
    groups = iter(lambda: list(islice(rest, most_items)), [])
    found = [rows.mapInArrow(tidy(search(group)), schema) for group in groups] or [rows.mapInArrow(tidy(search([])), schema)]
    return reduce(DataFrame.unionByName, found)
