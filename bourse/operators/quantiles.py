"""Exact quantiles with linear interpolation, computed without gathering a group.

Values are first counted per (key, value). The distinct values are then range
partitioned by (key, value); each partition numbers its values locally, and a
small table of per-partition totals turns local numbers into global ranks. The
value at a rank is then picked by a plain aggregate. No task ever holds more
than one range partition of distinct values, however many rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(values: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Per distinct non-NULL (key, value): how often it occurs, as column ``_c``."""
    return values.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))


def value_ranks(counts: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Per distinct (key, value) of ``value_counts``: its count and the 0-based rank
    range [first_rank, last_rank]."""
    # Checkpointed because a second range partitioning could cut elsewhere.
    ranged = counts.repartitionByRange(key, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part", key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_local_end", F.sum("_c").over(local))
    totals = ranged.groupBy("_part", key).agg(F.sum("_c").alias("_part_total"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part_total").over(before), F.lit(0)))
    # One row per (range partition, key): bounded by the shuffle partition count.
    ranked = ranged.join(F.broadcast(offsets.select("_part", key, "_offset")), ["_part", key])
    last = F.col("_offset") + F.col("_local_end") - 1
    return ranked.select(
        key,
        value,
        F.col("_c").alias("count"),
        (last - F.col("_c") + 1).alias("first_rank"),
        last.alias("last_rank"),
    )


def interpolated_quantiles(
    values: DataFrame,
    probabilities: Sequence[float],
    key: str = "key",
    value: str = "value",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Per key: n and one column q{i} per probability, interpolated linearly between
    sorted values at position p * (n - 1) from 0 (the pandas/NumPy default).

    ``counts`` may pass in an already computed ``value_counts`` of ``values``.
    """
    ranks = value_ranks(value_counts(values, key, value) if counts is None else counts, key, value)
    n = ranks.groupBy(key).agg(F.sum("count").alias("n"))
    joined = ranks.join(n, key)
    aggs = []
    for i, p in enumerate(probabilities):
        pos = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("first_rank") <= lo) & (lo <= F.col("last_rank"))
        at_hi = (F.col("first_rank") <= hi) & (hi <= F.col("last_rank"))
        aggs += [
            F.max(F.when(at_lo, F.col(value))).alias(f"_lo{i}"),
            F.max(F.when(at_hi, F.col(value))).alias(f"_hi{i}"),
            F.max(pos - lo).alias(f"_frac{i}"),
        ]
    picked = joined.groupBy(key).agg(F.max("n").alias("n"), *aggs)
    outs = []
    for i, _ in enumerate(probabilities):
        lo, hi, frac = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_frac{i}")
        outs.append((lo + (hi - lo) * frac).alias(f"q{i}"))
    return picked.select(key, "n", *outs)
