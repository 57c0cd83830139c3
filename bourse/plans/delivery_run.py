"""The run after each delivery: merge its bars into the price table, then bring the three reports up to date.

The price table and the reports are versioned tables in one folder. A run writes its
changes to all four under its own number and is recorded last. Readers see recorded
runs only, so they find either all four tables as before or all four updated. A run
that stopped half-way is done again under the same number and gives the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import industry, trends, yearly
from bourse.operators.deliveries import delivered_bars
from bourse.operators.joins import bounded_broadcast
from bourse.plans import refresh
from bourse.plans.storage import save_table
from bourse.plans.versions import VersionedTable
from bourse.schema import FEED_COLUMNS
from bourse.sources import delivered

PRICES = (
    "ticker string, open double, close double, adj_close double, low double, high double, volume bigint, "
    "date date, loaded_at timestamp"
)
SUMMARY = "report int, rows_before bigint, rows_after bigint, added bigint, removed bigint, changed bigint"

# Rows of a key table (ticker and date) that may be broadcast.
BROADCAST_KEYS = 1_000_000


def _tables(spark: SparkSession, folder: str) -> dict[str, VersionedTable]:
    return {
        "prices": VersionedTable(spark, f"{folder}/prices", PRICES, ["date", "ticker"]),
        "report1": refresh.yearly_stats_table(spark, f"{folder}/report1"),
        "report2": refresh.industry_report_table(spark, f"{folder}/report2"),
        "report3": refresh.trend_groups_table(spark, f"{folder}/report3"),
    }


def _last_run(spark: SparkSession, folder: str) -> int:
    return spark.read.schema(f"{SUMMARY}, run bigint").parquet(f"{folder}/runs").agg(F.max("run")).first()[0]


def _record(summary: DataFrame, folder: str, run: int) -> None:
    summary.coalesce(1).write.mode("overwrite").parquet(f"{folder}/runs/run={run}")


def create_tables(folder: str, bars: DataFrame, listings: DataFrame) -> None:
    """Store the first price table, one row per ticker and date, and its reports."""
    spark = bars.sparkSession
    tables = _tables(spark, folder)
    tables["prices"].write(bars, 0)
    bars = tables["prices"].rows()
    tables["report1"].write(yearly.yearly_stock_stats(bars, listings, unique_days=True), 0)
    tables["report2"].write(industry.industry_yearly_report(bars, listings, unique_days=True), 0)
    tables["report3"].write(refresh.with_start_year(trends.similar_trend_groups(bars, listings, unique_days=True)), 0)
    nothing = spark.createDataFrame([(None,) * 6], SUMMARY)
    _record(nothing, folder, 0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``prices``, ``report1``, ``report2`` or ``report3`` as the last recorded run left it."""
    return _tables(spark, folder)[name].rows(before=_last_run(spark, folder) + 1)


def _replacing_bars(prices: VersionedTable, bars: DataFrame, run: int) -> DataFrame:
    """Delivered bars that are new or differ from the table's row, unless that was delivered later."""
    years = refresh.distinct_years(bars.select(F.year("date").alias("year")))
    keys = bounded_broadcast(bars.select("date", "ticker"), bars.count(), BROADCAST_KEYS)
    held = prices.rows(before=run).where(refresh.dated_in(years)).join(keys, ["date", "ticker"], "left_semi")
    held = held.select("date", "ticker", F.struct(*FEED_COLUMNS).alias("held"))
    same = F.struct(*FEED_COLUMNS).eqNullSafe(F.col("held"))
    newer = F.col("held").isNull() | ((F.col("held.loaded_at") <= F.col("loaded_at")) & ~same)
    return bars.join(held, ["date", "ticker"], "left").where(newer).select(*FEED_COLUMNS)


def apply_new_deliveries(folder: str, lines: DataFrame, listings: DataFrame, rejected: str = "delivery_rejected") -> DataFrame:
    """Merge the delivered files into the tables of ``folder`` and count each report's changed rows.

    Lines that cannot be read go to the table ``rejected``. Only report rows that a
    changed bar can touch are computed, and only those that differ are written.
    The same files again change nothing.
    """
    spark = lines.sparkSession
    tables, run = _tables(spark, folder), _last_run(spark, folder) + 1
    save_table(delivered.rejected_price_lines(lines), rejected)
    bars = delivered_bars(delivered.parse_price_lines(lines)).withColumnRenamed("received_at", "loaded_at").select(*FEED_COLUMNS)
    changed = _replacing_bars(tables["prices"], bars.checkpoint(), run).checkpoint()
    if not changed.isEmpty():
        tables["prices"].write(changed, run)

    prices = tables["prices"].rows(before=run + 1)
    summary = refresh.summary_for(prices, changed)
    refresh.refresh_yearly_stats(f"{folder}/report1", prices, changed, listings, run, summary)
    refresh.refresh_industry_report(f"{folder}/report2", prices, changed, listings, run, summary)
    refresh.refresh_trend_groups(f"{folder}/report3", prices, changed, listings, run, trends.START_YEAR, summary)

    counts = (tables[f"report{r}"].count_changes(run).select(F.lit(r).alias("report"), "*") for r in (1, 2, 3))
    _record(reduce(DataFrame.unionByName, counts), folder, run)
    return spark.read.schema(SUMMARY).parquet(f"{folder}/runs/run={run}")
