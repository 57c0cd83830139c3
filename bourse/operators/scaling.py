"""Enlarging the merged table with synthetic tickers for scaling runs.

Synthetic rows are generated by ``spark.range`` and derived from a hash of
(seed, row id, field), so the same seed gives the same rows however the job is
partitioned. Synthetic ticker j gets 2,000 consecutive calendar days from
1999-05-08 (the last ticker fewer), company ``Company j``, industry
``Industry j``, sector FINANCE and exchange NYSE; its four prices are drawn
independently (so a low may exceed the high) and its volume is a whole number.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.schema import MERGED_COLUMNS

FIRST_DAY = datetime.date(1999, 5, 8)
DAYS_PER_TICKER = 2000
# Synthetic tickers carry a hyphen, which no exchange symbol holds, so they
# never collide with a real ticker.
TICKER_PREFIX = "SYN-"
ADJ_CLOSE = 1.0


def _uniform_int(seed: int, field: str, low: int, high: int) -> Column:
    """A whole number uniform on [low, high], from the row id, seed and field."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))
    return F.lit(low) + F.pmod(h, F.lit(high - low + 1))


def synthetic_rows(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` synthetic merged rows."""
    j = (F.floor(F.col("id") / DAYS_PER_TICKER) + 1).cast("bigint")
    day = F.pmod(F.col("id"), F.lit(DAYS_PER_TICKER)).cast("int")

    def price(field: str) -> Column:
        return (_uniform_int(seed, field, 100, 10_000) / F.lit(100.0)).alias(field)

    rows = spark.range(n).select(
        F.concat(F.lit(TICKER_PREFIX), F.upper(F.conv(j.cast("string"), 10, 36))).alias("ticker"),
        price("open"),
        price("close"),
        F.lit(ADJ_CLOSE).alias("adj_close"),
        price("low"),
        price("high"),
        _uniform_int(seed, "volume", 100_000, 300_000).cast("bigint").alias("volume"),
        F.date_add(F.lit(FIRST_DAY), day).alias("date"),
        F.lit("NYSE").alias("exchange"),
        F.concat(F.lit("Company "), j.cast("string")).alias("name"),
        F.lit("FINANCE").alias("sector"),
        F.concat(F.lit("Industry "), j.cast("string")).alias("industry"),
    )
    return rows.select(*MERGED_COLUMNS)


def synthetic_count(base_rows: int, fraction: float) -> int:
    """floor(L * f), computed exactly for the fractions 1/3, 2/3 and 1."""
    from fractions import Fraction

    return int(Fraction(base_rows) * Fraction(fraction).limit_denominator(1000))


def scale_dataset(merged: DataFrame, fraction: float, seed: int, base_rows: int | None = None) -> DataFrame:
    """The merged rows unchanged, plus floor(L * fraction) synthetic rows."""
    spark = merged.sparkSession
    n = synthetic_count(merged.count() if base_rows is None else base_rows, fraction)
    return merged.select(*MERGED_COLUMNS).unionByName(synthetic_rows(spark, n, seed))
