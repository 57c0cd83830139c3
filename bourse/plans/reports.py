"""End-to-end report runs: data in, report files out.

``run_all_reports`` prepares the data once: prices are aggregated to one row
per ticker and year, stored as a stage table, and all three reports are
computed from that table, so the daily rows are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.expressions import csv_quote, leader_label, shortest_decimal
from bourse.operators import industry, trends, yearly
from bourse.operators.columns import filter_min_year
from bourse.operators.ticker_year import ticker_year_summary
from bourse.plans.storage import drop_table, save_table
from bourse.sources import delivered
from bourse.sources.sinks import write_lines

YEARLY_HEADER = "Ticker,Name,Year,Percent Change,Min Price,Max Price,Avg Volume"
INDUSTRY_HEADER = (
    "Sector,Year,Industry,Industry price change %,Max increase ticker (increase %),Max volume ticker (volume)"
)
TREND_HEADER = "Tickers,Years,Percent Changes"


def _cell(c) -> F.Column:
    return F.coalesce(csv_quote(c), F.lit(""))


def _num(c) -> F.Column:
    return F.coalesce(shortest_decimal(c), F.lit(""))


def yearly_csv_lines(report: DataFrame) -> DataFrame:
    line = F.concat_ws(
        ",", _cell(F.col("ticker")), _cell(F.col("name")), F.col("year").cast("string"),
        _num("pct_change"), _num("min_price"), _num("max_price"), _num("avg_volume"),
    )
    return report.select(line.alias("line"), "ticker", "year", "name")


def industry_csv_lines(report: DataFrame) -> DataFrame:
    gainer = leader_label(F.col("top_gainer"), _num("top_gainer_pct"))
    volume = leader_label(F.col("top_volume_ticker"), F.col("top_volume").cast("string"))
    line = F.concat_ws(
        ",", _cell(F.col("sector")), F.col("year").cast("string"), _cell(F.col("industry")),
        _num("industry_pct_change"), _cell(gainer), _cell(volume),
    )
    return report.select(
        line.alias("line"), "sector", (-F.col("industry_pct_change")).alias("_neg_change"), "industry", "year"
    )


def trend_csv_lines(report: DataFrame) -> DataFrame:
    line = F.concat_ws(
        ",",
        _cell(F.array_join("tickers", ",")),
        _cell(F.array_join(F.transform("years", lambda y: y.cast("string")), ", ")),
        _cell(F.array_join(F.transform("pct_changes", shortest_decimal), ", ")),
    )
    return report.select(line.alias("line"), "tickers", "years")


def write_yearly_report(report: DataFrame, path: str) -> None:
    write_lines(yearly_csv_lines(report), path, YEARLY_HEADER, ["ticker", "year", "name"])


def write_industry_report(report: DataFrame, path: str) -> None:
    lines = industry_csv_lines(report)
    # Change descending with NULL last: a NULL negated change sorts last ascending.
    lines = lines.withColumn("_null_change", F.col("_neg_change").isNull())
    write_lines(lines, path, INDUSTRY_HEADER, ["sector", "_null_change", "_neg_change", "industry", "year"])


def write_trend_report(report: DataFrame, path: str) -> None:
    write_lines(trend_csv_lines(report), path, TREND_HEADER, ["tickers", "years"])


def run_all_reports(prices: DataFrame, listings: DataFrame, output_dir: str, stage_table: str = "report_ticker_years") -> DataFrame:
    """Prepare once, write the three reports as headed CSV files, return (report, rows)."""
    spark = prices.sparkSession
    summary = save_table(ticker_year_summary(prices), stage_table)
    try:
        r1 = yearly.yearly_stats_from_summary(yearly.attach_names(summary, listings))
        r2 = industry.industry_report_from_ticker_years(industry.industry_ticker_years_from_summary(summary, listings))
        r3 = trends.trend_groups(trends.trend_windows(trends.listed_changes_from_summary(summary, listings)))
        out = output_dir.rstrip("/")
        counts = []
        for number, report, writer, name in (
            (1, r1, write_yearly_report, "yearly_stock_stats"),
            (2, r2, write_industry_report, "industry_yearly_report"),
            (3, r3, write_trend_report, "similar_trend_groups"),
        ):
            stored = save_table(report, f"{stage_table}_report{number}")
            writer(stored, f"{out}/{name}")
            counts.append((number, stored.count()))
            drop_table(spark, f"{stage_table}_report{number}")
    finally:
        drop_table(spark, stage_table)
    return spark.createDataFrame(counts, "report int, rows bigint")


def quarantine_rejected(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Set rejected lines aside, with file, line number, text and reason, as Parquet."""
    delivered.rejected_price_lines(lines).write.mode("overwrite").parquet(path)


def yearly_stats_csv_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Report 1 from delivered CSV files, listing columns taken from each line."""
    lines = delivered.read_delivered_files(spark, input_dir)
    quarantine_rejected(spark, lines, f"{output_dir.rstrip('/')}/rejected")
    report = yearly.yearly_stats_from_rows(delivered.parse_price_lines(lines))
    stored = save_table(report, "yearly_stats_csv_report")
    write_yearly_report(stored, f"{output_dir.rstrip('/')}/report")
    return stored


def industry_csv_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Report 2 from delivered CSV files; rows without sector or industry are skipped."""
    lines = delivered.read_delivered_files(spark, input_dir)
    quarantine_rejected(spark, lines, f"{output_dir.rstrip('/')}/rejected")
    rows = delivered.parse_price_lines(lines).filter(
        F.col("sector").isNotNull() & F.col("industry").isNotNull()
    )
    report = industry.industry_report_from_ticker_years(industry.industry_ticker_years_from_rows(rows))
    stored = save_table(report, "industry_csv_report")
    write_industry_report(stored, f"{output_dir.rstrip('/')}/report")
    return stored


def trend_groups_csv_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Report 3 from delivered CSV files."""
    lines = delivered.read_delivered_files(spark, input_dir)
    quarantine_rejected(spark, lines, f"{output_dir.rstrip('/')}/rejected")
    rows = filter_min_year(delivered.parse_price_lines(lines), trends.START_YEAR)
    changes = trends.yearly_changes_from_summary(ticker_year_summary(rows))
    report = trends.trend_groups(trends.trend_windows(changes))
    stored = save_table(report, "trend_groups_csv_report")
    write_trend_report(stored, f"{output_dir.rstrip('/')}/report")
    return stored
