"""Removal of lines that repeat across documents.

Two Bloom filters over the hashes of all lines, one for hashes seen and one for
hashes seen again, tell which lines may repeat. Only those are shuffled, to count
their documents exactly and to find their first one; all others stay where they
are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bourse.llm.stored import stored
from bourse.llm.words import LOWER, WHITE_SPACE, slices, span_hashes, text_bytes, tidy
from bourse.operators.joins import bounded_broadcast

PAGE_BITS = 1 << 16
DOCUMENTS_PER_PAGE = 500
MOST_PAGES = 1 << 13


def line_hashes(texts: pa.Array, min_chars: int = 1, long_chars: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """128-bit hashes of all lines' keys as two rows, and each text's offset among the lines.

    A key is the line without ASCII white space at its ends, A-Z in lower case.
    Keys of fewer than ``min_chars`` characters have the hash 0. With
    ``long_chars`` the lowest bit of the second row tells keys at least that long.
    """
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A)
    n = np.diff(np.searchsorted(breaks, offsets)) + 1
    before = np.concatenate([[0], np.cumsum(n)])
    last = np.zeros(before[-1], bool)
    last[before[1:] - 1] = True
    ends = np.empty(len(last), np.int64)
    ends[last], ends[~last] = offsets[1:], breaks
    starts = np.empty_like(ends)
    starts[before[:-1]] = offsets[:-1]
    starts[np.flatnonzero(~last) + 1] = breaks + 1
    solid = np.flatnonzero(~WHITE_SPACE[data])
    first, end = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = end > first
    begin, size = solid[first[full]], solid[end[full] - 1] + 1 - solid[first[full]]
    chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    n_chars = chars[begin + size] - chars[begin]
    kept = n_chars >= min_chars
    found = span_hashes(LOWER[data], begin[kept], size[kept], parts=2)
    if long_chars is not None:
        found[1] = found[1] & ~np.uint64(1) | (n_chars[kept] >= long_chars)
    hashes = np.zeros((2, len(ends)), np.uint64)
    hashes[:, np.flatnonzero(full)[kept]] = found
    return hashes, before


def _document_lines(key: str, text: str, min_chars: int, long_chars: int | None):
    """Each document's distinct line hashes."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                hashes, before = line_hashes(part.column(text), min_chars, long_chars)
                owner = np.repeat(np.arange(part.num_rows), np.diff(before))
                order = np.lexsort((hashes[0], owner))
                order = order[hashes[0][order] != 0]
                hashes, owner = hashes[:, order], owner[order]
                new = np.ones(len(owner), bool)
                new[1:] = (hashes[0, 1:] != hashes[0, :-1]) | (owner[1:] != owner[:-1])
                columns = [part.column(key).take(pa.array(owner[new])), *(pa.array(h[new].view(np.int64)) for h in hashes)]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "line", "check"])

    return run


def _slots(lines: np.ndarray, pages: int) -> np.ndarray:
    """Two bit positions per hash, both in the page that the hash names."""
    h = lines.view(np.uint64)
    page = (h % np.uint64(pages)) * np.uint64(PAGE_BITS)
    return np.stack([page + (h >> np.uint64(48)), page + ((h >> np.uint64(32)) & np.uint64(PAGE_BITS - 1))]).astype(np.int64)


def _partial_filters(pages: int):
    """Filter pages of a run of lines: positions set, and whether more than one line set them."""

    def run(batches):
        for batch in batches:
            low, high = _slots(batch.column("line").to_numpy(), pages)
            bits, times = np.unique(np.concatenate([low, high[high != low]]), return_counts=True)
            page = bits // PAGE_BITS
            for again in (False, True):
                mine = (times > 1) == again
                names, first = np.unique(page[mine], return_index=True)
                cuts = np.split((bits[mine] % PAGE_BITS).astype(np.uint16), first[1:]) if len(names) else []
                columns = [pa.array(names), pa.array([c.tobytes() for c in cuts], pa.binary()), pa.array([again] * len(names), pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["page", "bits", "again"])

    return run


def _seen_again(batches):
    """Joins the partial filters page by page and returns the filter of repeated hashes."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for page, bits, again in zip(*(batch.column(c).to_pylist() for c in ("page", "bits", "again"))):
            at = np.frombuffer(bits, np.uint16)
            seen = once.setdefault(page, np.zeros(PAGE_BITS, bool))
            twice.setdefault(page, np.zeros(PAGE_BITS, bool))[at] |= seen[at] | again
            seen[at] = True
    bitmaps = [np.packbits(bits, bitorder="little").tobytes() for bits in twice.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int64()), pa.array(bitmaps, pa.binary())], ["page", "bitmap"])


def _repeat_filter(lines: DataFrame, pages: int) -> np.ndarray:
    """The filter of hashes seen at least twice: 8 KB a page, 64 MB at most, whatever the input."""
    partial = lines.select("line").mapInArrow(_partial_filters(pages), "page bigint, bits binary, again boolean")
    joined = np.zeros((pages, PAGE_BITS // 8), np.uint8)
    for page, bitmap in partial.repartition("page").mapInArrow(_seen_again, "page bigint, bitmap binary").collect():
        joined[page] = np.frombuffer(bitmap, np.uint8)
    return joined.ravel()


def _suspects(seen_again, pages: int):
    """The lines whose hash may have been seen before."""

    def run(batches):
        bitmap = seen_again.value
        for batch in batches:
            likely = np.ones(batch.num_rows, bool)
            for slot in _slots(batch.column("line").to_numpy(), pages):
                likely &= (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
            yield batch.filter(pa.array(likely))

    return run


def _without_lines(text: str, min_chars: int):
    """Drops the listed lines of each document and counts."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text).to_pylist()
                n_lines = [t.count("\n") + 1 if t else 1 for t in texts]
                n_dropped = [0] * len(texts)
                listed = np.flatnonzero(part.column("dropped_lines").is_valid().to_numpy(zero_copy_only=False))
                hashes, before = line_hashes(part.column(text).take(pa.array(listed)), min_chars)
                for k, i in enumerate(listed.tolist()):
                    gone = np.isin(hashes[0, before[k] : before[k + 1]].view(np.int64), part.column("dropped_lines")[i].values.to_numpy())
                    if gone.any():
                        texts[i] = "\n".join(line for line, drop in zip(texts[i].split("\n"), gone.tolist()) if not drop)
                        n_dropped[i] = int(gone.sum())
                part = part.drop_columns(["dropped_lines"])
                part = part.set_column(part.schema.get_field_index(text), text, pa.array(texts, pa.string()))
                yield part.append_column("n_lines", pa.array(n_lines, pa.int64())).append_column("n_dropped", pa.array(n_dropped, pa.int64()))

    return run


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False, key: str = "doc_id", text: str = "text",
    long_chars: int | None = None, long_docs: int = 2,
) -> DataFrame:
    """``docs`` without the lines whose key occurs in ``min_docs`` documents or more.

    Returns all columns with the shortened text, ``n_lines`` before dropping and
    ``n_dropped`` (columns of these names are replaced). With ``keep_first`` the
    document with the smallest key keeps such a line. With ``long_chars``, lines
    of that many characters go from ``long_docs`` documents on: a short line may
    recur by chance, a whole passage is a copy. A NULL or empty text is one
    empty line and stays as it is; every row counts as a document, also one that
    repeats a key, and rows without a key are shortened like others.
    """
    docs = docs.drop("n_lines", "n_dropped", "dropped_lines")
    kind = docs.schema[key].dataType.simpleString()
    lines = docs.select(F.col(key), F.col(text)).mapInArrow(tidy(_document_lines(key, text, min_chars, long_chars)), f"doc {kind}, line bigint, check bigint")
    lines = stored(lines, "line-hashes")
    pages = min(MOST_PAGES, docs.count() // DOCUMENTS_PER_PAGE + 1)
    seen_again = docs.sparkSession.sparkContext.broadcast(_repeat_filter(lines, pages))
    suspects = stored(lines.mapInArrow(_suspects(seen_again, pages), lines.schema), "suspected-lines")

    common = suspects.groupBy("line", "check").agg(F.count("*").alias("n"), F.min("doc").alias("first"))
    least = F.lit(min_docs)
    if long_chars is not None:
        least = F.when(F.col("check").bitwiseAND(1) == 1, long_docs).otherwise(min_docs)
    common = stored(common.where(F.col("n") >= least).drop("n"), "common-lines")
    drops = suspects.join(bounded_broadcast(common, common.count()), ["line", "check"])
    if keep_first:
        drops = drops.where(~F.col("doc").eqNullSafe(F.col("first")))
    drops = stored(drops.groupBy("doc").agg(F.collect_set("line").alias("dropped_lines")), "dropped-lines")
    marked = docs.join(bounded_broadcast(drops, drops.count()), docs[key].eqNullSafe(drops["doc"]), "left").drop(drops["doc"])
    counts = [StructField(c, LongType()) for c in ("n_lines", "n_dropped")]
    return marked.mapInArrow(tidy(_without_lines(text, min_chars)), StructType([*docs.schema, *counts]))
