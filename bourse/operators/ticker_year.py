"""The per-ticker, per-year aggregate that all three reports are built on.

Daily rows are reduced in one aggregation per key and year. The first close is
taken with the ordering (date, close), so on a repeated earliest date the
smallest close wins; the last close with the same ordering, largest last. Each
task combines its rows to one partial row per key and year before the shuffle,
so the shuffle carries a few rows per ticker-year and task instead of the daily
rows, and a ticker with a third of all rows never lands whole in one task. (The
struct orderings make Spark sort each task's rows before combining them, which
costs local CPU but saves the network shuffle of every daily row.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = (
    "first_date",
    "last_date",
    "first_close",
    "last_close",
    "min_low",
    "max_high",
    "total_volume",
    "volume_rows",
    "n_rows",
)


def ticker_year_summary(rows: DataFrame, keys: Sequence[str] = ("ticker",), unique_days: bool = False) -> DataFrame:
    """One row per key and calendar year over rows with a non-NULL close.

    Output: keys, year, first_date, last_date, first_close, last_close, min_low,
    max_high, total_volume (sum of non-NULL volumes, 0 if none), volume_rows
    (rows with a volume) and n_rows (all rows, repeats counted). No rounding.

    ``unique_days`` states that the rows hold at most one row per key and date
    (for example the latest delivery of each bar); the closes are then picked by
    date alone, which keeps the aggregation a fixed-width hash aggregation.
    """
    keys = list(keys)
    valid = rows.filter(F.col("close").isNotNull()).withColumn("year", F.year("date"))
    by_day = F.col("date") if unique_days else F.struct("date", "close")
    return valid.groupBy(*keys, "year").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close", by_day).alias("first_close"),
        F.max_by("close", by_day).alias("last_close"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        F.coalesce(F.sum("volume"), F.lit(0).cast("bigint")).alias("total_volume"),
        F.count("volume").alias("volume_rows"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def ticker_year_table(prices: DataFrame) -> DataFrame:
    """The shared aggregate over the raw feed, in its published column layout."""
    return ticker_year_summary(prices).select(
        "ticker",
        F.col("year").cast("int").alias("year"),
        "first_date",
        "last_date",
        "first_close",
        "last_close",
        "min_low",
        "max_high",
        "total_volume",
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )
