"""Which 64-bit codes occur often: a table of counts by hash, built page by page in tasks and sent as bits.

The bits take 64 MB at most, whatever the input. A code that is often enough
always passes; the fuller the table, the more rare ones pass with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bourse.llm.words import mixed
from bourse.session import brief_shuffles

PAGE = 1 << 16
MOST_PAGES = 1 << 13
# Codes sorted at once. A page gets one run of cells from each lot, so small lots would make many tiny runs.
LOT = 1 << 22


def _cells(codes: np.ndarray, pages: int) -> np.ndarray:
    return (codes.view(np.uint64) % np.uint64(pages * PAGE)).astype(np.int64)


def _lots(batches: Iterator[pa.RecordBatch], pages: int) -> Iterator[np.ndarray]:
    """The cells of all codes, about ``LOT`` at a time."""
    lot, size = [], 0
    for batch in batches:
        lot.append(_cells(batch.column(0).to_numpy(), pages).astype(np.uint32))
        size += len(lot[-1])
        if size >= LOT:
            yield np.concatenate(lot)
            lot, size = [], 0
    if size:
        yield np.concatenate(lot)


def _by_page(codes: Callable, pages: int):
    """The cells of each lot of codes, repeated ones as often as they occur."""

    def run(batches):
        for cells in _lots(codes(batches), pages):
            cells.sort()
            page = cells // PAGE
            first = np.concatenate([[0], np.flatnonzero(page[1:] != page[:-1]) + 1])
            cuts = np.split((cells % PAGE).astype(np.uint16), first[1:])
            names = page[first].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([c.tobytes() for c in cuts], pa.binary())], ["page", "cells"])

    return run


def _often(least: int):
    """One bitmap a page: the cells counted at least ``least`` times."""

    def run(batches):
        pages: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, cells in zip(batch.column("page").to_pylist(), batch.column("cells").to_pylist()):
                counts = pages.setdefault(page, np.zeros(PAGE, np.uint8))
                cell, n = np.unique(np.frombuffer(cells, np.uint16), return_counts=True)
                counts[cell] = np.minimum(counts[cell] + n, least)
        bitmaps = [np.packbits(counts >= least, bitorder="little").tobytes() for counts in pages.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(pages), pa.int64()), pa.array(bitmaps, pa.binary())], ["page", "bitmap"])

    return run


def frequent_codes(rows: DataFrame, cells: int, least: int = 1, codes: Callable = iter) -> np.ndarray:
    """The filter of codes that occur ``least`` times (255 at most), for :func:`may_be_frequent`.

    ``codes`` turns batches of ``rows`` into batches whose first column is the code.
    """
    pages = min(MOST_PAGES, cells // PAGE + 1)
    joined = np.zeros((pages, PAGE // 8), np.uint8)
    found = rows.mapInArrow(_by_page(codes, pages), "page bigint, cells binary").repartition("page")
    with brief_shuffles(rows.sparkSession):
        bitmaps = found.mapInArrow(_often(least), "page bigint, bitmap binary").collect()
    for page, bitmap in bitmaps:
        joined[page] = np.frombuffer(bitmap, np.uint8)
    return joined.ravel()


def may_be_frequent(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """False for codes that surely occurred less often."""
    cells = _cells(codes, len(bitmap) * 8 // PAGE)
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


def _three_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [batch.column(0).to_numpy()]
        for _ in range(2):
            codes.append(mixed(codes[-1].view(np.uint64)).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(codes))], ["code"])


def known_codes(rows: DataFrame, cells: int) -> np.ndarray:
    """The filter of all codes in ``rows``, for :func:`may_be_known`.

    Each code marks three cells. With 16 cells a code, one unknown code in 200 passes.
    """
    return frequent_codes(rows, cells, codes=_three_cells)


def may_be_known(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The places in ``codes`` of those that may be known; the others surely are not."""
    at = np.flatnonzero(may_be_frequent(bitmap, codes))
    codes = codes[at]
    for _ in range(2):
        codes = mixed(codes.view(np.uint64)).view(np.int64)
        passed = may_be_frequent(bitmap, codes)
        at, codes = at[passed], codes[passed]
    return at
