"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

1. Each text becomes its set of word shingles. Equal sets are one *set* from
   here on, known by the smallest document id.
2. MinHash samples cut into bands give candidate buckets.
3. In each bucket every set is first compared with the bucket's hub, the member
   with most bucket neighbours. That joins a group of copies with one comparison
   per copy.
4. Only members that are still in different components are compared with each
   other, in blocks of bounded size.

An odd sketch, the parity bitmap of a set's MinHash samples, sorts out unlike
pairs by the population count of an XOR; the rest is decided on the full sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.components import connected_components
from bourse.llm.stored import stored
from bourse.llm.words import lower_words, mixed, slices, tidy

SKETCH_WORDS = 8


@dataclass(frozen=True)
class Likeness:
    """What counts as near: shingles of ``words`` words with a Jaccard similarity of ``percent`` or more.

    With 30 bands of 5 samples a pair at 80 % shares no band once in 150,000 times.
    """

    words: int = 5
    percent: int = 80
    bands: int = 30
    rows: int = 5

    def most_flips(self) -> int:
        """XOR population count above which a pair is sorted out: five standard deviations from the limit."""
        samples, share, bits = self.bands * self.rows, self.percent / 100, 64 * SKETCH_WORDS
        differing = min(samples, samples * (1 - share) + 5 * sqrt(samples * share * (1 - share)))
        return round(bits / 2 * (1 - exp(-4 * differing / bits)) + sqrt(bits) / 2)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text in ascending order, and each text's offset among them.

    A text with fewer than ``words`` words has its whole sequence as one shingle; one without words has none.
    """
    hashes, offsets = lower_words(texts)
    count = np.diff(offsets)
    taken = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), taken)
    at = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken - offsets[:-1], taken)
    shingles = np.zeros(len(at), np.uint64)
    for k in range(words):
        word = np.minimum(at + k, max(len(hashes) - 1, 0))
        inside = k < count[text]
        shingles = np.where(inside, mixed(shingles + hashes[word] if len(hashes) else shingles), shingles)
    order = np.argsort(shingles)
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(count))), kind="stable")]
    shingles, text = shingles[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _samples(sets: np.ndarray, starts: np.ndarray, number: int) -> np.ndarray:
    """MinHash samples, one row per hash function, of non-empty sets."""
    factors = mixed(np.arange(1, number + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack([np.minimum.reduceat(sets * f, starts) for f in factors])


def _sketches(samples: np.ndarray) -> np.ndarray:
    """Odd sketches: each sample flips one bit."""
    number = np.arange(len(samples), dtype=np.uint64)[:, None]
    bit = mixed(samples + number) % np.uint64(64 * SKETCH_WORDS)
    sketch = np.zeros((SKETCH_WORDS, samples.shape[1]), np.uint64)
    for row in bit:
        sketch[row >> np.uint64(6), np.arange(len(row))] ^= np.uint64(1) << (row & np.uint64(63))
    return sketch


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int64)))


def _fingerprints(like: Likeness, key: str, text: str):
    """Per document: shingle count, a digest of the set, the band keys and the odd sketch."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                sets, offsets = shingle_sets(part.column(text), like.words)
                size, n = np.diff(offsets), part.num_rows
                full = size > 0
                digest, bands, sketch = np.zeros(n, np.uint64), np.zeros((n, 0), np.uint64), np.zeros((n, SKETCH_WORDS), np.uint64)
                if full.any():
                    starts = offsets[:-1][full]
                    digest[full] = mixed(np.add.reduceat(mixed(sets), starts))
                    samples = _samples(sets, starts, like.bands * like.rows)
                    sketch[full] = _sketches(samples).T
                    rows = samples.reshape(like.bands, like.rows, -1)
                    keys = np.repeat(np.arange(like.bands, dtype=np.uint64)[:, None], rows.shape[2], axis=1)
                    for r in range(like.rows):
                        keys = mixed(keys + rows[:, r])
                    bands = keys.T
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(key),
                        pa.array(size.astype(np.int64)),
                        pa.array(digest.astype(np.int64)),
                        _lists(bands.ravel(), np.concatenate([[0], np.cumsum(full * like.bands * bool(bands.size))])),
                        _lists(sketch.ravel(), np.arange(n + 1) * SKETCH_WORDS),
                    ],
                    [key, "n_shingles", "set", "bands", "sketch"],
                )

    return run


def _full_sets(like: Likeness, text: str):
    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                sets, offsets = shingle_sets(part.column(text), like.words)
                yield pa.RecordBatch.from_arrays([part.column("set"), part.column("sketch"), _lists(sets, offsets)], ["set", "sketch", "shingles"])

    return run


def _flips(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_WORDS)), F.lit(0))


def _linked(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) that are near: first by sketch, then by the full sets."""
    side = lambda name, column: sets.select(F.col("set").alias(name), F.col(column).alias(f"{column}_{name}"))
    likely = pairs.join(side("a", "sketch"), "a").join(side("b", "sketch"), "b").where(_flips("sketch_a", "sketch_b") <= like.most_flips())
    likely = stored(likely.select("a", "b"), "likely-pairs")
    both = likely.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return both.where(100 * common >= like.percent * union).select("a", "b")


def _links_in_block(like: Likeness):
    """Compares the strays of a bucket block with a block of its members until they are linked or all are tried."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        component = rows["component"].to_numpy().copy()
        sketch = np.stack(rows["sketch"].to_numpy()).astype(np.int64)
        names, shingles, found = rows["set"].to_numpy(), rows["shingles"].to_numpy(), []
        members = np.flatnonzero(~rows["stray"].to_numpy())
        full = lru_cache(maxsize=None)(lambda i: frozenset(shingles[i].tolist()))
        for x in np.flatnonzero(rows["stray"].to_numpy()):
            flips = np.bitwise_count(sketch[members] ^ sketch[x]).sum(axis=1)
            near = members[flips <= like.most_flips()]
            for y in near[np.argsort(flips[flips <= like.most_flips()], kind="stable")]:
                if component[x] != component[y]:
                    common = len(full(x) & full(y))
                    if 100 * common >= like.percent * (len(full(x)) + len(full(y)) - common):
                        found.append((names[x], names[y]))
                        component[component == component[y]] = component[x]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _rest_links(members: DataFrame, hubs: DataFrame, links: DataFrame, sets: DataFrame, like: Likeness, block: int) -> DataFrame:
    """Links between bucket members that the hubs have not brought together."""
    component = connected_components(links).withColumnRenamed("node", "set")
    placed = stored(members.join(component, "set", "left").withColumn("component", F.coalesce("component", "set")), "placed-members")
    hub = hubs.join(component.withColumnRenamed("set", "hub"), "hub", "left").select("bucket", F.coalesce("component", "hub").alias("main"))
    marked = stored(placed.join(hub, "bucket").withColumn("stray", F.col("component") != F.col("main")).drop("main"), "marked-members")
    size = marked.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("stray").alias("n_stray"))
    size = stored(size.where("n_stray > 0 and n > 2"), "open-buckets")
    blocks = lambda n: F.ceil(F.col(n) / block).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    own = lambda n: F.pmod("set", blocks(n)).cast("int")
    open_ = marked.join(size, "bucket")
    strays = open_.where("stray").select("bucket", "set", "component", "stray", own("n_stray").alias("i"), spread("n").alias("j"))
    others = open_.select("bucket", "set", "component", F.lit(False).alias("stray"), spread("n_stray").alias("i"), own("n").alias("j"))
    rows = stored(strays.unionByName(others), "block-members").join(sets, "set")
    return rows.groupBy("bucket", "i", "j").applyInPandas(_links_in_block(like), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, like: Likeness = Likeness(), key: str = "doc_id", text: str = "text", block: int = 500
) -> DataFrame:
    """Every document with its group of near duplicates.

    Returns the key, ``n_shingles`` (size of the shingle set), ``component_id``
    (the smallest key reachable over links) and ``kept`` (whether that is the
    row's own). Texts without words, NULL texts and rows without a key are
    linked with nothing. Rows that repeat a key are judged by their own texts.
    """
    rows = docs.select(F.col(key), F.col(text))
    kind = docs.schema[key].dataType.simpleString()
    prints = rows.mapInArrow(
        tidy(_fingerprints(like, key, text)),
        f"`{key}` {kind}, n_shingles bigint, set bigint, bands array<bigint>, sketch array<bigint>",
    )
    prints = stored(prints, "fingerprints")
    usable = prints.where((F.col("n_shingles") > 0) & F.col(key).isNotNull())
    banded = usable.select("set", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low != high").select("bucket")
    members = stored(banded.join(stored(buckets, "shared-buckets"), "bucket").distinct(), "bucket-members")
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("n")), "bucket-sizes")
    mates = members.join(sizes, "bucket").groupBy("set").agg(F.sum("n").alias("mates"))
    hubs = members.join(stored(mates, "bucket-mates"), "set").groupBy("bucket").agg(F.max_by("set", F.struct("mates", "set")).alias("hub"))
    hubs = stored(hubs, "hubs")

    first = stored(usable.groupBy("set").agg(F.min(key).alias("first"), F.count("*").alias("copies")), "sets")
    wanted = first.join(members.select("set").distinct(), "set", "left_semi").select("set", F.col("first").alias(key))
    wanted = wanted.join(usable.select("set", key, "sketch"), ["set", key]).dropDuplicates(["set"])
    sets = rows.join(stored(wanted, "compared-sets"), key).mapInArrow(
        tidy(_full_sets(like, text)), "set bigint, sketch array<bigint>, shingles array<bigint>"
    )
    sets = stored(sets, "shingles")

    pairs = members.join(hubs, "bucket").select(F.col("set").alias("a"), F.col("hub").alias("b")).where("a != b").distinct()
    links = stored(_linked(stored(pairs, "hub-pairs"), sets, like), "hub-links")
    rest = stored(_rest_links(members, hubs, links, sets, like, block), "rest-links")

    named = lambda side: first.select(F.col("set").alias(side), F.col("first").alias(f"{side}_id"))
    every = links.union(rest).distinct().join(named("a"), "a").join(named("b"), "b")
    component = connected_components(every.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    groups = first.join(component, F.col("first") == F.col("node"), "left")
    groups = groups.where("copies > 1 or component is not null").select("set", F.coalesce("component", "first").alias("component_id"))
    found = prints.select(key, "n_shingles", F.when((F.col("n_shingles") > 0) & F.col(key).isNotNull(), F.col("set")).alias("set"))
    found = found.join(stored(groups, "groups"), "set", "left")
    group = F.coalesce("component_id", key)
    return found.select(key, "n_shingles", group.alias("component_id"), F.coalesce(group == F.col(key), F.lit(True)).alias("kept"))
