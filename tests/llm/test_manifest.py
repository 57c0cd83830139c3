"""The manifest against a tree built in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bourse.llm import manifest
from bourse.llm.manifest import merkle_manifest, path_digest, root_from, row_hash


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def path(levels: list[list[str]], at: int) -> str:
    out = ""
    for level in levels[:-1]:
        run = at // 3 * 3
        out += "".join(node for i, node in enumerate(level[run : run + 3], run) if i != at)
        at //= 3
    return out


# Small blocks make trees of several tiers.
@pytest.mark.parametrize("levels", [1, 2, 5])
def test_manifest_equals_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    parts = {None: 1, "": 2, "a": 3, "b": 4, "é": 30, "ab": 10, "z": 82}
    rows = [(i, p, f"{p} {i}" if i % 7 else None, i, "x") for p, n in parts.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, root int, item string").repartition(5)
    docs = docs.withColumn("leaf", row_hash(["doc_id", "text"]))
    received = F.when(F.col("doc_id") == 3, digest("changed")).otherwise(F.col("leaf"))
    found = merkle_manifest(docs).select("source", "doc_id", "item", "leaf", "subroot", "root", path_digest(), root_from(received) == F.col("root"))

    leaves = defaultdict(list)
    for i, p, text, *_ in rows:
        leaves[p].append(digest(f"{len(str(i))}:{i}", "-" if text is None else f"{len(text.encode())}:{text}"))
    order = sorted(leaves, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: levels_of(leaves[p]) for p in order}
    top = levels_of([trees[p][-1][0] for p in order])
    want = [
        (p, i, "x", leaf, trees[p][-1][0], top[-1][0], digest(path(trees[p], i) + path(top, k)), i != 3)
        for k, p in enumerate(order)
        for i, leaf in enumerate(leaves[p])
    ]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "l"), (1, "a", "l"), (None, "a", "k")], "doc_id bigint, source string, leaf string")
    found = merkle_manifest(docs).collect()
    assert {r.root for r in found} == {r.subroot for r in found} == {digest("k", "l", "l")}
    assert merkle_manifest(docs.limit(0)).count() == 0
    single = merkle_manifest(docs.limit(1)).first()
    assert (single.root, single.siblings) == (single.leaf, [])
