"""Report 2: per sector, industry and year, the industry's percent change, its
top-gaining ticker and its most traded ticker; plus rankings and maxima."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.expressions import percent_change, round2
from bourse.operators.cleaning import listing_dimension
from bourse.operators.joins import bounded_broadcast
from bourse.operators.ticker_year import ticker_year_summary

INDUSTRY_KEYS = ("sector", "industry", "year")


def industry_ticker_years(prices: DataFrame, listings: DataFrame, unique_days: bool = False) -> DataFrame:
    """Per (sector, industry, ticker, year): first, last, chg, total and n.

    Aggregates prices per ticker-year first, then joins the usable listings'
    (ticker, sector, industry) with their multiplicity m: a listing repeated m
    times repeats each merged price row m times, which multiplies the volume
    total and the row count by m and leaves the closes unchanged.
    """
    return industry_ticker_years_from_summary(ticker_year_summary(prices, unique_days=unique_days), listings)


def industry_ticker_years_from_summary(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (sector, industry, ticker, year) rows from a per-ticker-year summary."""
    dims = listing_dimension(listings).groupBy("ticker", "sector", "industry").agg(
        F.count(F.lit(1)).alias("_m")
    )
    summary = summary.join(bounded_broadcast(dims, listings.count()), "ticker")
    return summary.select(
        "sector",
        "industry",
        "ticker",
        F.col("year").cast("int").alias("year"),
        F.col("first_close").alias("first"),
        F.col("last_close").alias("last"),
        percent_change("first_close", "last_close").alias("chg"),
        (F.col("total_volume") * F.col("_m")).alias("total"),
        (F.col("n_rows") * F.col("_m")).alias("n"),
    )


def industry_ticker_years_from_rows(rows: DataFrame) -> DataFrame:
    """The same per ticker-year rows for rows that carry their own sector and industry."""
    summary = ticker_year_summary(rows, ("sector", "industry", "ticker"))
    return summary.select(
        "sector",
        "industry",
        "ticker",
        F.col("year").cast("int").alias("year"),
        F.col("first_close").alias("first"),
        F.col("last_close").alias("last"),
        percent_change("first_close", "last_close").alias("chg"),
        F.col("total_volume").alias("total"),
        F.col("n_rows").alias("n"),
    )


def _gainer_order() -> Column:
    # Largest change first, NULL last, then the smallest ticker.
    return F.struct(F.col("chg").isNull(), -F.col("chg"), F.col("ticker"))


def sector_ticker_years(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (sector, ticker, year) rows: each ticker once per sector, whatever its industries."""
    dims = listing_dimension(listings).groupBy("ticker", "sector").agg(F.count(F.lit(1)).alias("_m"))
    summary = ticker_year_summary(prices).join(bounded_broadcast(dims, listings.count()), "ticker")
    return summary.select(
        "sector",
        "ticker",
        F.col("year").cast("int").alias("year"),
        F.col("first_close").alias("first"),
        F.col("last_close").alias("last"),
        percent_change("first_close", "last_close").alias("chg"),
        (F.col("total_volume") * F.col("_m")).alias("total"),
        (F.col("n_rows") * F.col("_m")).alias("n"),
    )


def sector_yearly_report(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Report 2 rolled up to sectors: per sector and year, the change of the summed
    first and last closes of its tickers, its top gainer and its most traded ticker."""
    report = leaders_report(sector_ticker_years(prices, listings), ("sector", "year"))
    return report.orderBy("sector", F.col("sector_pct_change").desc_nulls_last(), "year")


def leaders_report(ticker_years: DataFrame, keys, day_weighted: bool = False) -> DataFrame:
    """Change of summed closes and both leaders per group of ticker-years."""
    if day_weighted:
        first_sum = F.sum(F.col("first") * F.col("n"))
        last_sum = F.sum(F.col("last") * F.col("n"))
    else:
        first_sum, last_sum = F.sum("first"), F.sum("last")
    agg = ticker_years.groupBy(*keys).agg(
        first_sum.alias("_first"),
        last_sum.alias("_last"),
        F.min_by(F.struct("ticker", "chg"), _gainer_order()).alias("_gainer"),
        F.min_by(F.struct("ticker", "total"), F.struct(-F.col("total"), F.col("ticker"))).alias("_volume"),
    )
    level = "industry" if "industry" in keys else "sector"
    return agg.select(
        *keys,
        round2(percent_change("_first", "_last")).alias(f"{level}_pct_change"),
        F.col("_gainer.ticker").alias("top_gainer"),
        round2("_gainer.chg").alias("top_gainer_pct"),
        F.col("_volume.ticker").alias("top_volume_ticker"),
        F.col("_volume.total").cast("bigint").alias("top_volume"),
    )


def industry_report_from_ticker_years(ticker_years: DataFrame, day_weighted: bool = False) -> DataFrame:
    """One aggregate per industry-year picks the change and both leaders, with no join.

    The industry change is the percent change of the summed first closes to the
    summed last closes (each ticker once); with ``day_weighted`` each ticker's
    closes are weighted by its number of rows in the year.
    """
    report = leaders_report(ticker_years, INDUSTRY_KEYS, day_weighted)
    return report.select(
        "sector", "year", "industry", "industry_pct_change", "top_gainer", "top_gainer_pct",
        "top_volume_ticker", "top_volume",
    )


def order_industry_report(report: DataFrame) -> DataFrame:
    return report.orderBy(
        "sector", F.col("industry_pct_change").desc_nulls_last(), "industry", "year"
    )


def industry_yearly_report(
    prices: DataFrame, listings: DataFrame, day_weighted: bool = False, unique_days: bool = False
) -> DataFrame:
    """Report 2 over the merged daily table, ordered by sector, then change descending."""
    ticker_years = industry_ticker_years(prices, listings, unique_days)
    report = industry_report_from_ticker_years(ticker_years, day_weighted)
    return order_industry_report(report)


def industry_rankings(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Every ticker-year's rank in its industry-year by change and by total volume."""
    ty = industry_ticker_years(prices, listings)
    w = Window.partitionBy(*INDUSTRY_KEYS)
    return ty.select(
        "sector",
        "industry",
        "year",
        "ticker",
        round2("chg").alias("pct_change"),
        F.col("total").cast("bigint").alias("total_volume"),
        F.row_number().over(w.orderBy(F.col("chg").desc_nulls_last(), "ticker")).alias("change_rank"),
        F.row_number().over(w.orderBy(F.col("total").desc(), "ticker")).alias("volume_rank"),
    )


def industry_maxima(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Largest ticker change and largest ticker yearly volume per industry-year."""
    return industry_ticker_years(prices, listings).groupBy(*INDUSTRY_KEYS).agg(
        round2(F.max("chg")).alias("max_pct_change"),
        F.max("total").cast("bigint").alias("max_volume"),
    ).select("sector", "industry", "year", "max_pct_change", "max_volume")


def rank_in_industry(ticker_years: DataFrame, metric: str, name: str) -> DataFrame:
    """Number the tickers of each industry-year by a metric, largest first (NULL last),
    ties by ticker."""
    w = Window.partitionBy(*INDUSTRY_KEYS).orderBy(F.col(metric).desc_nulls_last(), "ticker")
    return ticker_years.withColumn(name, F.row_number().over(w))


def industry_report_by_joins(ticker_years: DataFrame, how: str = "left") -> DataFrame:
    """Report 2 as three branches joined on the industry-year: totals, the rank-1
    gainer and the rank-1 volume leader (``how`` is "inner" or "left").

    Equal to ``industry_report_from_ticker_years``; that one aggregate avoids the
    two joins and the window sorts, and is what the reports use.
    """
    totals = ticker_years.groupBy(*INDUSTRY_KEYS).agg(F.sum("first").alias("_first"), F.sum("last").alias("_last"))
    gainers = rank_in_industry(ticker_years, "chg", "_r").filter("_r = 1").select(
        *INDUSTRY_KEYS, F.col("ticker").alias("top_gainer"), round2("chg").alias("top_gainer_pct")
    )
    volumes = rank_in_industry(ticker_years, "total", "_r").filter("_r = 1").select(
        *INDUSTRY_KEYS, F.col("ticker").alias("top_volume_ticker"), F.col("total").cast("bigint").alias("top_volume")
    )
    joined = totals.join(gainers, list(INDUSTRY_KEYS), how).join(volumes, list(INDUSTRY_KEYS), how)
    return joined.select(
        "sector", "year", "industry",
        round2(percent_change("_first", "_last")).alias("industry_pct_change"),
        "top_gainer", "top_gainer_pct", "top_volume_ticker", "top_volume",
    )
