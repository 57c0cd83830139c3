"""Exact top-k search by integer inner product.

Every pass scores all candidates against all queries, in blocks, and counts the
scores of each query in a histogram. The bin that holds the k-th best score is
cut into finer bins until it is one score wide. A last pass keeps what lies above
that score and, among equals, the smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.stored import stored

BLOCK = 1024
BINS = 256


def integer_vectors(vectors: DataFrame, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Columns ``id`` and ``v`` with components floor(scale * x).

    Vectors that are NULL or hold a NULL or non-finite component are left out, and so are rows without a key.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    whole = whole.where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", bad))
    return whole.select("id", F.transform("v", lambda x: F.floor(x * scale)).alias("v"))


def _packed(extra: list[str]):
    """Packs runs of vectors of equal length, with their ``extra`` numbers, into matrices."""

    def run(batches):
        for batch in batches:
            lists = batch.column("v")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for part in np.split(at, range(BLOCK, len(at), BLOCK)):
                    matrix = lists.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                    numbers = [batch.column(c).to_numpy()[part].astype(np.int64) for c in extra]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(size)]), *(pa.array([x.tobytes()]) for x in (matrix, *numbers))], ["size", "matrix", *extra]
                    )

    return run


def _blocks(vectors: DataFrame, prefix: str, extra: list[str]) -> DataFrame:
    schema = ", ".join(["size bigint", "matrix binary", *(f"{c} binary" for c in extra)])
    packed = vectors.mapInArrow(_packed(extra), schema)
    return packed.toDF(*(prefix + c for c in packed.columns))


def _scored(batch: pa.RecordBatch):
    """For each pair of blocks: query ids, floors, candidate ids and scores; a query's own row scores lowest."""
    for row in batch.to_pylist():
        queries, low, ids = (np.frombuffer(row[c], np.int64) for c in ("q_id", "q_low", "c_id"))
        left = np.frombuffer(row["q_matrix"], np.float64).reshape(len(queries), -1)
        scores = left @ np.frombuffer(row["c_matrix"], np.float64).reshape(len(ids), -1).T
        scores[queries[:, None] == ids] = -np.inf
        yield queries, low[:, None], ids, scores


def _histograms(k: int, span: int, width: int):
    """Counts of the scores within ``span`` above each query's floor, by bin, from the highest bin down to
    where a block alone has k of them."""

    def run(batches):
        for batch in batches:
            for queries, low, _, scores in _scored(batch):
                inside = (scores >= low) & (scores < low + span)
                cell = (np.where(inside, scores - low, 0) // width).astype(np.int64) + np.arange(len(queries))[:, None] * BINS
                counts = np.bincount(cell[inside], minlength=len(queries) * BINS).reshape(-1, BINS)
                higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                query, bins = np.nonzero((counts > 0) & (higher < k))
                yield pa.RecordBatch.from_arrays([pa.array(queries[query]), pa.array(bins), pa.array(counts[query, bins])], ["id", "bin", "n"])

    return run


def _best(k: int):
    """Each query's best rows of a block among those that reach its k-th best score, ties to smaller ids."""

    def run(batches):
        for batch in batches:
            for queries, low, ids, scores in _scored(batch):
                query, at = np.nonzero(scores >= low)
                score, found = scores[query, at].astype(np.int64), ids[at]
                order = np.lexsort((found, -score, query))
                query, score, found = query[order], score[order], found[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                columns = (queries[query], found, score)
                yield pa.RecordBatch.from_arrays([pa.array(c[place < k]) for c in columns], ["query_id", "vec_id", "score"])

    return run


def _refined(queries: DataFrame, counts: DataFrame, k: int, width: int) -> DataFrame:
    """Moves each query's floor to the bin that holds its k-th best score; with fewer than k scores it stays."""
    down = Window.partitionBy("id").orderBy(F.desc("bin"))
    total = counts.groupBy("id", "bin").agg(F.sum("n").alias("n")).join(queries.select("id", "taken"), "id")
    total = total.withColumn("upto", F.col("taken") + F.sum("n").over(down)).where(F.col("upto") >= k)
    kth = total.groupBy("id").agg(F.max_by(F.struct("bin", (F.col("upto") - F.col("n")).alias("above")), "bin").alias("at"))
    found = queries.join(kth, "id", "left")
    low = F.col("low") + F.coalesce(F.col("at.bin"), F.lit(0)) * width
    return found.select("id", "v", low.alias("low"), F.coalesce("at.above", "taken").alias("taken"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the highest inner product for every query, never the query itself.

    Both tables have columns ``id`` and ``v`` (see :func:`integer_vectors`);
    vectors are compared with those of equal length. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. Query
    ids must be distinct; repeated candidate rows each take a rank.
    """
    packed = stored(_blocks(candidates, "c_", ["id"]), "vector-blocks")
    squares = lambda df: df.agg(F.max(F.aggregate("v", F.lit(0).cast("bigint"), lambda a, x: a + x * x))).first()[0] or 0
    most = int((squares(queries) * squares(candidates)) ** 0.5) + 1
    state = stored(queries.select("id", "v", F.lit(-most).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("taken")), "queries")
    span = 2 * most + 1
    pairs = lambda: packed.join(_blocks(state, "q_", ["id", "low"]), F.col("c_size") == F.col("q_size"))
    while span > 1:
        width = -(-span // BINS)
        counts = pairs().mapInArrow(_histograms(k, span, width), "id bigint, bin bigint, n bigint")
        state = stored(_refined(state, counts, k, width), "queries")
        span = width
    best = pairs().mapInArrow(_best(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
