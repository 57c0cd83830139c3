"""Splitting a corpus into shards of nearly equal size that keep groups of documents together.

Groups stand in one fixed order and every shard is a run of them. The smallest
capacity that lets all groups fit is found by bisection: each try fills shard after
shard greedily. The driver holds a bounded grid of the groups' running sizes and
reads finer ones only where a cut falls.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.stored import stored
from bourse.sources.sinks import number_rows

# Running sizes that the driver reads at a time.
GRID = 1 << 18


def running_sizes(groups: DataFrame) -> DataFrame:
    """Groups (``grp``, ``size``) numbered from 1 in order, with the total size up to and with each (``end``)."""
    ordered = stored(groups.orderBy("grp").withColumn("part", F.spark_partition_id()), "ordered-groups")
    parts = ordered.groupBy("part").agg(F.sum("size").alias("sizes"), F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the sort.
    parts = parts.select("part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("sizes", "n")))
    within = Window.partitionBy("part").orderBy("grp").rowsBetween(Window.unboundedPreceding, 0)
    end, place = F.sum("size").over(within), F.row_number().over(within)
    rows = ordered.withColumns({"end": end, "place": place}).join(F.broadcast(parts), "part")
    return rows.select("grp", "size", (F.col("place") + F.col("n_before")).alias("place"), (F.col("end") + F.col("sizes_before")).alias("end"))


class GroupEnds:
    """Where groups end, by total size from the start; a grid of them, finer where it was asked for."""

    def __init__(self, groups: DataFrame, grid: int = GRID):
        self._groups, self._grid = groups, grid
        n, total, self.largest = groups.agg(F.count("*"), F.max("end"), F.max("size")).first()
        self.total = total or 0
        self._places, self._ends = np.array([0, n]), np.array([0, self.total])
        if n:
            self._read(0, n)

    def _read(self, first: int, last: int) -> None:
        step = max((last - first - 1) // self._grid, 1)
        inside = self._groups.where(F.col("place").between(first + 1, last) & ((F.col("place") - first) % step == 0))
        found = np.array(inside.select("place", "end").collect(), np.int64).reshape(-1, 2)
        self._places, kept = np.unique(np.concatenate([self._places, found[:, 0]]), return_index=True)
        self._ends = np.concatenate([self._ends, found[:, 1]])[kept]

    def around(self, size: int) -> tuple[int, int]:
        """The last end at or before ``size`` and the first one after it, or the very last."""
        while True:
            i = int(np.searchsorted(self._ends, size, "right")) - 1
            after = min(i + 1, len(self._ends) - 1)
            if self._places[after] - self._places[i] <= 1:
                return int(self._ends[i]), int(self._ends[after])
            self._read(int(self._places[i]), int(self._places[after]))


def smallest_capacity(ends: GroupEnds, shards: int) -> int:
    """The least size into which all shards fit, found by bisection."""

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = ends.around(at + capacity)[0]
        return at == ends.total

    low = max(-(-ends.total // shards), ends.largest or 0)
    high = low + (ends.largest or 0)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def balanced_cuts(ends: GroupEnds, shards: int) -> list[int]:
    """Ends of all shards but the last, each as even as the smallest capacity lets it be."""
    capacity = smallest_capacity(ends, shards)
    # The earliest cuts after which the rest still fits.
    earliest = [ends.total]
    for _ in range(shards - 1):
        earliest.append(ends.around(max(earliest[-1] - capacity, 0) - 1)[1] if earliest[-1] > capacity else 0)
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        even = at + (ends.total - at) // left
        at = min(ends.around(even), key=lambda end: abs(end - even))
        furthest = ends.around((cuts[-1] if cuts else 0) + capacity)[0]
        at = min(max(at, earliest[left - 1]), furthest)
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int, size: Column | str, group: Column | str, order: str = "doc_id", grid: int = GRID) -> DataFrame:
    """``docs`` with ``shard``, from 0, and ``slot``, the row's place in it from 0 without gaps.

    Rows with an equal value of ``group`` (NULL equal to NULL) share a shard, whose
    largest total ``size`` is as small as whole groups in the order of their values
    allow; hash the values for a mixed order. Sizes are positive. A shard's rows are
    ordered by group, then by ``order``. A group larger than an even share fills a
    shard of its own, and others may stay empty. Columns named shard and slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    kept = [F.col(f"row.`{c}`") for c in docs.columns]
    group, size = (F.col(c) if isinstance(c, str) else c for c in (group, size))
    rows = docs.select(F.coalesce(group.cast("string"), F.lit("")).alias("grp"), size.cast("bigint").alias("size"), F.col(order).alias("by"), F.struct("*").alias("row"))
    rows = stored(rows, "rows-to-shard")
    groups = stored(running_sizes(rows.groupBy("grp").agg(F.sum("size").alias("size"))), "groups-to-shard")
    cuts = balanced_cuts(GroupEnds(groups, grid), shards)

    # The first group of each shard; a shard without one begins after the last group.
    starts = dict(groups.where((F.col("end") - F.col("size")).isin(cuts)).select(F.col("end") - F.col("size"), "grp").collect())
    shard = reduce(Column.__add__, ((F.col("grp") >= F.lit(starts[c])).cast("int") for c in cuts if c in starts), F.lit(0))
    rows = rows.select("grp", "by", "row", shard.alias("shard"))
    counts = dict(rows.groupBy("shard").count().collect())
    before = np.cumsum([0, *(counts.get(s, 0) for s in range(shards))]).tolist()
    numbered = number_rows(rows, [F.col("grp"), F.col("by")], "number")
    slot = F.col("number") - 1 - F.element_at(F.array(*map(F.lit, before)), F.col("shard") + 1)
    return numbered.select(*kept, "shard", slot.cast("bigint").alias("slot"))
