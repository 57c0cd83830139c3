"""Report 1: per ticker, company name and calendar year, the close-to-close
percent change, lowest low, highest high and mean daily volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.expressions import percent_change, round2
from bourse.operators.cleaning import listing_dimension
from bourse.operators.joins import bounded_broadcast
from bourse.operators.ticker_year import ticker_year_summary


def yearly_stats_from_summary(summary: DataFrame) -> DataFrame:
    """Report 1 from a ticker-year summary keyed by (ticker, name, year).

    The change runs from the first to the last close of the year: from the smallest
    to the largest one if all closes are of a single day. Prices and mean volume are
    rounded to cents.
    """
    avg_volume = F.when(
        F.col("volume_rows") > 0, round2(F.col("total_volume") / F.col("volume_rows"))
    )
    return summary.select(
        "ticker",
        "name",
        F.col("year").cast("int").alias("year"),
        round2(percent_change("first_close", "last_close")).alias("pct_change"),
        round2("min_low").alias("min_price"),
        round2("max_high").alias("max_price"),
        avg_volume.alias("avg_volume"),
    )


def attach_names(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Join a per-ticker summary with the distinct (ticker, name) pairs of usable listings.

    Listing rows repeated for one name would repeat every merged price row; the
    first and last close, extremes and mean are unchanged by such repeats, so
    joining the distinct pairs after aggregating gives the merged-table result.
    """
    names = listing_dimension(listings).select("ticker", "name").distinct()
    return summary.join(bounded_broadcast(names, listings.count()), "ticker")


def yearly_stock_stats(prices: DataFrame, listings: DataFrame, unique_days: bool = False) -> DataFrame:
    """Report 1 over the merged daily table, ordered by ticker, then year."""
    summary = attach_names(ticker_year_summary(prices, unique_days=unique_days), listings)
    return yearly_stats_from_summary(summary).orderBy("ticker", "year", "name")


def yearly_stats_from_rows(rows: DataFrame) -> DataFrame:
    """Report 1 over rows that carry their own company name (for example parsed CSV
    lines); a NULL name forms its own group."""
    summary = ticker_year_summary(rows, ("ticker", "name"))
    return yearly_stats_from_summary(summary).orderBy("ticker", "year", "name")


def ticker_names(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct (ticker, name) pairs of the merged table."""
    names = listing_dimension(listings).select("ticker", "name").distinct()
    priced = prices.select("ticker").distinct()
    return names.join(priced, "ticker", "left_semi")
