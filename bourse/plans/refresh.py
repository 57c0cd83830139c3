"""Bringing stored reports up to date with newly delivered price rows.

A batch of new rows touches some ticker-years. Only the report rows those can
change are computed again, from the prices of the affected years, and only rows
that come out different are stored. Files written earlier stay as they are, and
running the same batch again stores nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import industry, trends, yearly
from bourse.operators.cleaning import listing_dimension
from bourse.operators.joins import bounded_broadcast
from bourse.operators.ticker_year import ticker_year_summary
from bourse.plans.versions import VersionedTable


def yearly_stats_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = "ticker string, name string, year int, pct_change double, min_price double, max_price double, avg_volume double"
    return VersionedTable(spark, folder, schema, ["year", "ticker", "name"])


def industry_report_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = (
        "sector string, year int, industry string, industry_pct_change double, top_gainer string, "
        "top_gainer_pct double, top_volume_ticker string, top_volume bigint"
    )
    return VersionedTable(spark, folder, schema, ["year", "sector", "industry"])


def trend_groups_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = "tickers array<string>, years array<int>, pct_changes array<double>, start_year int"
    return VersionedTable(spark, folder, schema, ["start_year", "years", "pct_changes"])


def store_report(report: DataFrame, table: VersionedTable) -> None:
    """Make ``report`` the content of the table."""
    table.replace(table.rows(), report, table.next_update())


def touched_ticker_years(batch: DataFrame) -> DataFrame:
    return batch.select("ticker", F.year("date").cast("int").alias("year")).distinct()


def distinct_years(df: DataFrame) -> list[int]:
    # One value per calendar year: a few dozen at most.
    return sorted(r[0] for r in df.select("year").distinct().collect() if r[0] is not None)


def dated_in(years: list[int]) -> Column:
    """Whether a row's date lies in one of the years, as date ranges that reach the Parquet scan."""
    ranges = (F.col("date").between(F.lit(dt.date(y, 1, 1)), F.lit(dt.date(y, 12, 31))) for y in years)
    return reduce(Column.__or__, ranges, F.lit(False))


def summary_for(prices: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored ticker-year summary of every year that the reports need to take in ``batch``.

    For refreshing several reports: each then reads this summary and not the daily rows.
    ``prices`` holds one row per ticker and date.
    """
    years = distinct_years(touched_ticker_years(batch))
    dated = prices.where(dated_in(sorted({*years, *touched_windows(years)[1]})))
    return ticker_year_summary(dated, unique_days=True).checkpoint()


def _prices_of(prices: DataFrame, ticker_years: DataFrame, years: list[int]) -> DataFrame:
    dated = prices.where(dated_in(years)).withColumn("year", F.year("date").cast("int"))
    return dated.join(ticker_years, ["ticker", "year"], "left_semi").drop("year")


def _summary_of(prices: DataFrame, ticker_years: DataFrame, years: list[int], summary: DataFrame | None) -> DataFrame:
    if summary is None:
        return ticker_year_summary(_prices_of(prices, ticker_years, years))
    return summary.join(ticker_years, ["ticker", "year"], "left_semi")


def refresh_yearly_stats(
    folder: str, prices: DataFrame, batch: DataFrame, listings: DataFrame, update: int | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Update the ticker-years of report 1 that ``batch`` touches.

    ``prices`` is the whole price table, the batch included. The rows are stored as
    ``update``, by default the next one; the same update again replaces itself.
    ``summary`` is that of ``summary_for``, if there is one.
    """
    table = yearly_stats_table(prices.sparkSession, folder)
    update = table.next_update() if update is None else update
    touched = touched_ticker_years(batch)
    years = distinct_years(touched)
    summary = yearly.attach_names(_summary_of(prices, touched, years, summary), listings)
    old = table.rows(before=update).where(F.col("year").isin(years)).join(touched, ["ticker", "year"], "left_semi")
    table.replace(old, yearly.yearly_stats_from_summary(summary), update)
    return table.rows()


def refresh_industry_report(
    folder: str, prices: DataFrame, batch: DataFrame, listings: DataFrame, update: int | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Update the industry-years of report 2 that ``batch`` touches."""
    table = industry_report_table(prices.sparkSession, folder)
    update = table.next_update() if update is None else update
    dims = bounded_broadcast(
        listing_dimension(listings).select("ticker", "sector", "industry").distinct(), listings.count()
    )
    touched = touched_ticker_years(batch).join(dims, "ticker").select("sector", "industry", "year").distinct()
    years = distinct_years(touched)
    members = dims.join(touched, ["sector", "industry"]).select("ticker", "year").distinct()
    summary = _summary_of(prices, members, years, summary)
    ticker_years = industry.industry_ticker_years_from_summary(summary, listings)
    ticker_years = ticker_years.join(touched, ["sector", "industry", "year"], "left_semi")
    old = table.rows(before=update).where(F.col("year").isin(years)).join(touched, ["sector", "industry", "year"], "left_semi")
    table.replace(old, industry.industry_report_from_ticker_years(ticker_years), update)
    return table.rows()


def with_start_year(groups: DataFrame) -> DataFrame:
    return groups.withColumn("start_year", F.col("years")[0])


def touched_windows(years: list[int], start_year: int = trends.START_YEAR) -> tuple[list[int], list[int]]:
    """Start years of the windows that hold one of the years, and all years those windows span."""
    length = trends.WINDOW_YEARS
    starts = sorted({s for y in years for s in range(y - length + 1, y + 1) if s >= start_year})
    return starts, sorted({y for s in starts for y in range(s, s + length)})


def refresh_trend_groups(
    folder: str, prices: DataFrame, batch: DataFrame, listings: DataFrame, update: int | None = None,
    start_year: int = trends.START_YEAR, summary: DataFrame | None = None,
) -> DataFrame:
    """Update the report 3 trends whose years include a touched one; trends left with one ticker disappear."""
    table = trend_groups_table(prices.sparkSession, folder)
    update = table.next_update() if update is None else update
    starts, span = touched_windows(distinct_years(touched_ticker_years(batch)), start_year)
    if summary is None:
        summary = ticker_year_summary(prices.where(dated_in(span)))
    summary = summary.where(F.col("year").isin(span))
    changes = trends.listed_changes_from_summary(summary, listings, start_year)
    groups = trends.trend_groups(trends.trend_windows(changes).where(F.col("start_year").isin(starts)))
    old = table.rows(before=update).where(F.col("start_year").isin(starts))
    table.replace(old, with_start_year(groups), update)
    return table.rows().drop("start_year")
