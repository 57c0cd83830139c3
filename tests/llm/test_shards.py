"""Shards against trying every way to cut a row of groups."""

import random
from collections import defaultdict
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from bourse.llm.shards import assign_shards

COLUMNS = "doc_id bigint, grp string, bytes bigint, size string, slot int"


def least_largest(sizes: list[int], shards: int) -> int:
    cuts = combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)


@pytest.mark.parametrize("grid", [2, 1000])
@pytest.mark.parametrize("largest", [9, 200])
def test_capacity_is_the_least_possible(spark, grid, largest):
    rng = random.Random(largest)
    rows = [(i, f"g{rng.randint(0, 25):02}" if i % 9 else None, rng.randint(1, 9), "x", i) for i in range(90)] + [(7, "g03", largest, "x", 0)] * 2
    docs = spark.createDataFrame(rows, COLUMNS).repartition(4)
    found = assign_shards(docs, 4, "bytes", "grp", grid=grid).collect()
    groups, shards, slots = defaultdict(int), defaultdict(int), defaultdict(list)
    for r in found:
        groups[r.grp or ""] += r.bytes
        shards[r.shard] += r.bytes
        slots[r.shard].append(r.slot)
    assert sorted((r.doc_id, r.grp, r.bytes, r.size) for r in found if r.grp) == sorted(r[:4] for r in rows if r[1])
    assert len({(r.grp, r.shard) for r in found}) == len(groups)
    assert max(shards.values()) == least_largest([groups[g] for g in sorted(groups)], 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_or_no_documents(spark):
    docs = spark.createDataFrame([(2, "a", 5, "x", 0), (1, "a", 5, "x", 0)], COLUMNS)
    assert [(r.doc_id, r.slot) for r in assign_shards(docs, 8, "bytes", F.md5("grp")).orderBy("doc_id").collect()] == [(1, 0), (2, 1)]
    assert assign_shards(docs.limit(0), 8, "bytes", "grp").count() == 0
