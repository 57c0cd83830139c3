"""Words of whole texts as arrays: boundaries and 64-bit hashes of many texts at once."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATED = np.zeros(256, bool)
PUNCTUATED[[b for b in range(128) if not chr(b).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, parts: int = 1) -> np.ndarray:
    """Hashes of non-empty, disjoint spans of bytes in ascending order; with two ``parts`` 128 bits, as two rows."""
    if not len(starts):
        return np.zeros(0 if parts == 1 else (parts, 0), np.uint64)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weights = mixed(np.arange(1, lengths.max() + 1, dtype=np.uint64) << np.uint64(9)) | np.uint64(1)
    values = BYTE_VALUES[data[np.repeat(starts, lengths) + within]] * weights[within]
    first, size = np.cumsum(lengths) - lengths, lengths.astype(np.uint64)
    low = mixed(np.add.reduceat(values, first) + size)
    if parts == 1:
        return low
    return np.stack([low, mixed(np.add.reduceat(mixed(values), first) + size)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, NULL as empty, and the offsets of its rows in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(texts: pa.Array, gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes with A-Z in lower case, the starts and ends of the words in them, and each row's offset among the words.

    Words are runs of bytes outside ``gaps``: ASCII white space, or with
    ``PUNCTUATED`` every ASCII character but letters and digits.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = np.concatenate([[False], ~gaps[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    starts, ends = (np.sort(np.concatenate([edges[side::2], joined]), kind="stable") for side in (0, 1))
    return data, starts, ends, np.searchsorted(starts, offsets)


def lower_words(texts: pa.Array, gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and each row's offset among them; see :func:`word_spans`."""
    data, starts, ends, offsets = word_spans(texts, gaps)
    return span_hashes(data, starts, ends - starts), offsets


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``most`` bytes of text, to bound the memory of array work."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(a, b - a)


def tidy(run: Callable) -> Callable:
    """``run``, a function for ``mapInArrow``, that hands freed memory back to the system when its task ends.

    Python workers live on between tasks, and what they keep is missing to the executor's next stages.
    """

    def task(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return task
