"""Keeping reports and tables current as price rows stream in.

Every stream aggregates in Spark's checkpointed state store, in update mode and
without a watermark: a row delivered years after its trading day still updates
its own key, and state and progress survive a restart through the checkpoint.
Each micro-batch adds the new versions of the rows it changes to a versioned
table; replaying a batch after a failure replaces its own versions, so nothing is
counted twice. A stream keeps its tables and its checkpoint in one work folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.operators import industry, trends, yearly
from bourse.operators.deliveries import latest_delivery
from bourse.operators.cleaning import listing_dimension
from bourse.plans.loading import accepted_rows, write_load
from bourse.plans.refresh import (
    distinct_years,
    industry_report_table,
    touched_windows,
    trend_groups_table,
    with_start_year,
    yearly_stats_table,
)
from bourse.plans.versions import VersionedTable
from bourse.schema import BAR_VALUE_COLUMNS, FEED, LINES


def price_stream(spark: SparkSession, folder: str, bytes_per_batch: int = 4 << 30) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` as price feed rows.

    Batches are bounded by size, so that a feed may land in many files without as many passes over the state.
    """
    return spark.readStream.schema(FEED).option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def run_until_caught_up(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "update") -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint`` next time."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# Latest version of every bar.

LATEST_SCHEMA = (
    "ticker string, open double, close double, adj_close double, low double, high double, volume bigint, "
    "date date, loaded_at timestamp, first_loaded_at timestamp, deliveries bigint"
)


def latest_bars_stream(prices: DataFrame) -> DataFrame:
    agg = prices.groupBy("ticker", "date").agg(
        latest_delivery().alias("_w"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return agg.select(
        "ticker", *[F.col(f"_w.{c}").alias(c) for c in BAR_VALUE_COLUMNS], "date",
        F.col("_w.loaded_at").alias("loaded_at"), "first_loaded_at", "deliveries",
    )


def streaming_latest_bars(spark: SparkSession, source: str, work: str) -> DataFrame:
    table = VersionedTable(spark, f"{work}/bars", LATEST_SCHEMA, ["date", "ticker"])
    run_until_caught_up(latest_bars_stream(price_stream(spark, source)), f"{work}/checkpoint", table.write)
    return table.rows()


# Late deliveries per ticker and year.

LATE_SCHEMA = "ticker string, year int, rows bigint, late_rows bigint, max_delay_days int"


def late_bar_counts_stream(prices: DataFrame, allowed_delay_days: int = 3) -> DataFrame:
    deadline = (F.unix_date("date") + allowed_delay_days).cast("bigint") * 86_400
    loaded_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    late = F.unix_micros("loaded_at") > deadline * 1_000_000
    return prices.groupBy("ticker", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.datediff(loaded_day, F.col("date"))).cast("int").alias("max_delay_days"),
    )


def streaming_late_bar_counts(spark: SparkSession, source: str, work: str, allowed_delay_days: int = 3) -> DataFrame:
    table = VersionedTable(spark, f"{work}/counts", LATE_SCHEMA, ["year", "ticker"])
    counts = late_bar_counts_stream(price_stream(spark, source), allowed_delay_days)
    run_until_caught_up(counts, f"{work}/checkpoint", table.write)
    return table.rows()


# The reports.

TICKER_YEAR_SCHEMA = (
    "ticker string, year int, first_date date, last_date date, first_close double, last_close double, "
    "min_low double, max_high double, total_volume bigint, volume_rows bigint, n_rows bigint"
)


def ticker_year_stream(prices: DataFrame) -> DataFrame:
    """The per-ticker-year aggregate kept in streaming state.

    A streaming aggregation is a single level, so the first and last closes are
    kept with (date, close) orderings, which settle ties on a repeated date.
    """
    rows = prices.filter(F.col("close").isNotNull()).withColumn("year", F.year("date").cast("int"))
    return rows.groupBy("ticker", "year").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close", F.struct("date", "close")).alias("first_close"),
        F.max_by("close", F.struct("date", "close")).alias("last_close"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        F.coalesce(F.sum("volume"), F.lit(0).cast("bigint")).alias("total_volume"),
        F.count("volume").alias("volume_rows"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _maintain_ticker_years(
    spark: SparkSession, source: str, work: str, on_change: Callable[[DataFrame, DataFrame, int], None]
) -> None:
    """Keep the ticker-year table; ``on_change`` gets it with each batch's changed rows and the batch number."""
    table = VersionedTable(spark, f"{work}/ticker_years", TICKER_YEAR_SCHEMA, ["year", "ticker"])

    def sink(batch: DataFrame, epoch: int) -> None:
        changed = batch.checkpoint()
        table.write(changed, epoch)
        on_change(table.rows(), changed, epoch)

    run_until_caught_up(ticker_year_stream(price_stream(spark, source)), f"{work}/checkpoint", sink)


def streaming_yearly_stats(spark: SparkSession, source: str, listings: DataFrame, work: str) -> DataFrame:
    """Report 1 kept current: changed ticker-years give their own report rows."""
    report = yearly_stats_table(spark, f"{work}/report")

    def on_change(_ticker_years: DataFrame, changed: DataFrame, epoch: int) -> None:
        report.write(yearly.yearly_stats_from_summary(yearly.attach_names(changed, listings)), epoch)

    _maintain_ticker_years(spark, source, work, on_change)
    return report.rows()


def streaming_industry_report(spark: SparkSession, source: str, listings: DataFrame, work: str) -> DataFrame:
    """Report 2 kept current: the industry-years of changed ticker-years are computed again."""
    report = industry_report_table(spark, f"{work}/report")
    dims = listing_dimension(listings).select("ticker", "sector", "industry").distinct()

    def on_change(ticker_years: DataFrame, changed: DataFrame, epoch: int) -> None:
        touched = changed.select("ticker", "year").join(dims, "ticker").select("sector", "industry", "year").distinct()
        members = dims.join(touched, ["sector", "industry"]).select("ticker", "year")
        current = ticker_years.where(F.col("year").isin(distinct_years(changed)))
        summary = current.join(members, ["ticker", "year"], "left_semi")
        rows = industry.industry_ticker_years_from_summary(summary, listings)
        rows = rows.join(touched, ["sector", "industry", "year"], "left_semi")
        report.write(industry.industry_report_from_ticker_years(rows), epoch)

    _maintain_ticker_years(spark, source, work, on_change)
    return report.rows()


def streaming_trend_groups(spark: SparkSession, source: str, listings: DataFrame, work: str) -> DataFrame:
    """Report 3 kept current: a changed year computes the trends whose windows include it again."""
    report = trend_groups_table(spark, f"{work}/report")

    def on_change(ticker_years: DataFrame, changed: DataFrame, epoch: int) -> None:
        starts, span = touched_windows(distinct_years(changed))
        changes = trends.listed_changes_from_summary(ticker_years.where(F.col("year").isin(span)), listings)
        windows = trends.trend_windows(changes).where(F.col("start_year").isin(starts))
        # A replayed batch must find the rows that it found the first time.
        old = report.rows(before=epoch).where(F.col("start_year").isin(starts))
        report.replace(old, with_start_year(trends.trend_groups(windows)), epoch)

    _maintain_ticker_years(spark, source, work, on_change)
    return report.rows().drop("start_year")


# Delivered lines.


def streaming_line_ingest(spark: SparkSession, source: str, work: str, files_per_batch: int = 100) -> DataFrame:
    """Parse delivered lines as they land in ``source``, as Parquet files with the columns of ``LINES``.

    Accepted rows are returned; ``loading.rejected_lines`` reads the quarantine.
    """
    lines = spark.readStream.schema(LINES).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    run_until_caught_up(lines, f"{work}/checkpoint", lambda batch, epoch: write_load(batch, work, epoch), mode="append")
    return accepted_rows(spark, work)
