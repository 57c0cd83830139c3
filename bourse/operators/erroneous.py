"""Erroneous price rows, found by the median close of their ticker and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.joins import bounded_broadcast

# A close further than this factor from its year's median is an error.
OUTLIER_FACTOR = 10


def yearly_median_closes(prices: DataFrame) -> DataFrame:
    """Per ticker and year the lower median of the closes above 0, repeats counted.

    Rows are first counted per distinct close, in the tasks that read them. The
    running count over a year's few distinct closes then finds the smallest that at
    least half of all closes do not exceed.
    """
    year = F.year("date").alias("year")
    counts = prices.where("close > 0").groupBy("ticker", year, "close").agg(F.count("*").alias("n"))
    group = Window.partitionBy("ticker", "year")
    up_to = F.sum("n").over(group.orderBy("close").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select("ticker", "year", "close", up_to.alias("up_to"), F.sum("n").over(group).alias("n"))
    return ranked.where("2 * up_to >= n").groupBy("ticker", "year").agg(F.min("close").alias("median_close"))


def judge_prices(prices: DataFrame) -> DataFrame:
    """Every price row with ``median_close`` and the first ``reason`` to set it aside, NULL for good rows.

    A NULL close is missing, not erroneous. The medians are joined back by ticker and
    year, broadcast if they are few.
    """
    medians = yearly_median_closes(prices).checkpoint()
    medians = bounded_broadcast(medians.withColumnRenamed("ticker", "_ticker"), medians.count())
    same_year = (F.col("ticker") == F.col("_ticker")) & (F.year("date") == F.col("year"))
    close, median = F.col("close"), F.col("median_close")
    reason = (
        F.when(close <= 0, "nonpositive_close")
        .when((close > OUTLIER_FACTOR * median) | (OUTLIER_FACTOR * close < median), "outlier_close")
        .when(F.col("low") > F.col("high"), "low_above_high")
    )
    return prices.join(medians, same_year, "left").select(*prices.columns, "median_close", reason.alias("reason"))


def sound_prices(prices: DataFrame) -> DataFrame:
    """The price rows without any error."""
    return judge_prices(prices).where("reason IS NULL").select(*prices.columns)
