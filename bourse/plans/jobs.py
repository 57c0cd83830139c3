"""One job per query: each takes a Spark session and a data folder and returns
the query's result as a DataFrame. Jobs that write tables or files put them in
the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import (
    cleaning,
    comovement,
    deliveries,
    erroneous,
    industry,
    layouts,
    listing_records,
    profiling,
    scaling,
    ticker_year,
    trends,
    yearly,
)
from bourse.plans import loading, prepare, reports, storage
from bourse.schema import FEED_COLUMNS, MERGED_COLUMNS, PRICE_COLUMNS
from bourse.session import shared_folder
from bourse.sources import delivered, sinks, tables


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing master after NULL spellings, backfill by company name and removal of incomplete rows; stored as a table."""
    return prepare.store_clean_listings(tables.listings(spark, data_dir))


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows minus those of tickers with an incomplete listing row; stored as a table."""
    return prepare.store_clean_prices(tables.stock_prices(spark, data_dir), tables.listings(spark, data_dir))


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged daily table all reports read: prices of usable tickers joined with their listings; stages stored as tables."""
    return prepare.prepare_dataset(tables.stock_prices(spark, data_dir), tables.listings(spark, data_dir))


def incomplete_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows holding a missing value, and whether backfill by company name completes them."""
    return cleaning.incomplete_listing_rows(tables.listings(spark, data_dir))


def yearly_stock_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: per ticker, name and year, percent change, lowest low, highest high and mean volume."""
    return yearly.yearly_stock_stats(tables.stock_prices(spark, data_dir), tables.listings(spark, data_dir))


def ticker_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (ticker, name) pairs of the merged table, as attached to yearly statistics."""
    return yearly.ticker_names(tables.stock_prices(spark, data_dir), tables.listings(spark, data_dir))


def industry_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2: per sector, industry and year, the industry change, top gainer and most traded ticker."""
    return industry.industry_yearly_report(tables.stock_prices(spark, data_dir), tables.listings(spark, data_dir))


def industry_yearly_report_day_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2 with each ticker's closes weighted by its trading rows in the year."""
    return industry.industry_yearly_report(
        tables.stock_prices(spark, data_dir), tables.listings(spark, data_dir), day_weighted=True
    )


def industry_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's rank in its industry-year by percent change and by total volume."""
    return industry.industry_rankings(tables.stock_prices(spark, data_dir), tables.listings(spark, data_dir))


def industry_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest ticker change and largest ticker yearly volume per industry-year, without the tickers."""
    return industry.industry_maxima(tables.stock_prices(spark, data_dir), tables.listings(spark, data_dir))


def _changes(spark: SparkSession, data_dir: str, start_year: int = trends.START_YEAR) -> DataFrame:
    return trends.yearly_changes(tables.stock_prices(spark, data_dir), tables.listings(spark, data_dir), start_year)


def similar_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: tickers with equal rounded changes over the same three consecutive calendar years from 2000."""
    return trends.similar_trend_groups(tables.stock_prices(spark, data_dir), tables.listings(spark, data_dir))


def sector_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3 within each sector: same-sector tickers with equal changes over the same three years."""
    return trends.sector_trend_groups(_changes(spark, data_dir), tables.listings(spark, data_dir))


def industry_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3 within each sector and industry, the grouping of report 2."""
    return trends.sector_trend_groups(
        _changes(spark, data_dir), tables.listings(spark, data_dir), levels=("sector", "industry")
    )


def similar_trend_groups_present_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3 with windows over each ticker's next present years, jumping missing years."""
    windows = trends.trend_windows(_changes(spark, data_dir), calendar=False)
    return trends.order_trend_groups(trends.trend_groups(windows))


def similar_trend_groups_any_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3 matching tickers on their three successive changes alone, whatever the years."""
    windows = trends.trend_windows(_changes(spark, data_dir), calendar=False)
    return trends.order_trend_groups(trends.trend_groups_any_years(windows))


def parameterized_trend_groups(
    spark: SparkSession, data_dir: str, start_year: int = 2000, length: int = 3, min_tickers: int = 2
) -> DataFrame:
    """Report 3 with start year, window length and minimum group size as parameters."""
    return trends.similar_trend_groups(
        tables.stock_prices(spark, data_dir),
        tables.listings(spark, data_dir),
        start_year=start_year,
        length=length,
        min_tickers=min_tickers,
    )


def trend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's three-consecutive-year windows of rounded changes, the rows report 3 matches on."""
    return trends.trend_windows(_changes(spark, data_dir))


def maximal_trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker sets agreeing year by year over at least three consecutive years, each run at full length."""
    return trends.maximal_trend_runs(_changes(spark, data_dir)).orderBy("tickers", "first_year")


def ticker_trend_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticker, the tickers it shares report 3 trends with, how many and over which years."""
    return trends.ticker_trend_partners(similar_trend_groups(spark, data_dir))


def ticker_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-ticker, per-year aggregate the reports share, over the raw price feed."""
    return ticker_year.ticker_year_table(tables.stock_prices(spark, data_dir))


def parse_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV lines parsed and validated into typed merged rows with file and line number."""
    return delivered.parse_price_lines(tables.price_lines(spark, data_dir))


def rejected_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: delivered lines that cannot become price rows, with the reason."""
    return delivered.rejected_price_lines(tables.price_lines(spark, data_dir))


def delivery_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, how many lines were headers, blank, accepted and rejected."""
    return delivered.delivery_file_summary(tables.price_lines(spark, data_dir))


def _inputs(spark: SparkSession, data_dir: str):
    return tables.stock_prices(spark, data_dir), tables.listings(spark, data_dir)


def _latest_inputs(spark: SparkSession, data_dir: str):
    prices, listings = _inputs(spark, data_dir)
    return deliveries.latest_feed(prices), listings


# Re-deliveries and the latest version of each bar.


def latest_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed reduced to the latest delivered version of each bar, with delivery and version counts; stored as a table."""
    bars = deliveries.latest_price_bars(tables.stock_prices(spark, data_dir))
    return storage.save_table(bars, "latest_price_bars")


def duplicate_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows delivered more than once with every value equal, and how often."""
    return deliveries.duplicate_price_rows(tables.stock_prices(spark, data_dir))


def revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars delivered in differing versions, with their first and latest close."""
    return deliveries.revised_bars(tables.stock_prices(spark, data_dir))


def yearly_stock_stats_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1 on the latest delivery of each bar, so re-deliveries are not counted twice."""
    return yearly.yearly_stock_stats(*_latest_inputs(spark, data_dir), unique_days=True)


def industry_yearly_report_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2 on the latest delivery of each bar."""
    return industry.industry_yearly_report(*_latest_inputs(spark, data_dir), unique_days=True)


def similar_trend_groups_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3 on the latest delivery of each bar, so revised closes decide the changes."""
    return trends.similar_trend_groups(*_latest_inputs(spark, data_dir), unique_days=True)


# Profiles of the inputs.


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the listing master and the price feed."""
    prices, listings = _inputs(spark, data_dir)
    return profiling.null_counts(listings, prices)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum, interpolated quartiles and maximum of each numeric price column."""
    return profiling.describe_numeric(tables.stock_prices(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency of each listing column."""
    return profiling.describe_categorical(tables.listings(spark, data_dir))


def orphan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with price rows but no listing row, with their row count and date range."""
    return profiling.orphan_prices(*_inputs(spark, data_dir))


def unpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tickers without any price row."""
    return profiling.unpriced_listings(*_inputs(spark, data_dir))


def company_share_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names carrying several tickers, which the backfill relies on."""
    return profiling.company_share_classes(tables.listings(spark, data_dir))


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows breaking basic sanity rules, per rule and ticker."""
    return profiling.price_quality_audit(*_inputs(spark, data_dir))


def ticker_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years inside a ticker's history without any price row."""
    return profiling.ticker_history_gaps(tables.stock_prices(spark, data_dir))


def ticker_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ticker and their share of all rows, to expose skew."""
    return profiling.ticker_row_counts(tables.stock_prices(spark, data_dir))


def yearly_close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker-year's closes as one list in date order."""
    return profiling.yearly_close_series(tables.stock_prices(spark, data_dir))


def daily_year_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row with its ticker-year's first close, last close and total volume."""
    return profiling.daily_year_context(tables.stock_prices(spark, data_dir))


def running_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row with the close of its ticker's latest day so far."""
    return profiling.running_last_close(tables.stock_prices(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five price rows in a fixed total order."""
    return profiling.preview_rows(tables.stock_prices(spark, data_dir))


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers per calendar year (market breadth)."""
    return profiling.approx_distinct_tickers(tables.stock_prices(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated close quartiles and median per calendar year."""
    return profiling.approx_price_quantiles(tables.stock_prices(spark, data_dir))


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers holding at least 1% of the price rows, found in one aggregation pass."""
    return profiling.heavy_tickers(tables.stock_prices(spark, data_dir))


def _stages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    prices, listings = _inputs(spark, data_dir)
    return {
        "listings": listings,
        "stock_prices": prices,
        "price_lines": delivered.parse_price_lines(tables.price_lines(spark, data_dir)),
        "clean_listings": cleaning.clean_listings(listings),
        "clean_prices": cleaning.clean_prices(prices, listings),
        "merged": cleaning.prepare_dataset(prices, listings),
    }


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw tables and of each prepared stage."""
    return profiling.dataset_sizes(_stages(spark, data_dir))


def distinct_ticker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers of each raw table and prepared stage, plus the bad tickers."""
    stages = _stages(spark, data_dir)
    stages["bad_tickers"] = cleaning.bad_tickers(stages["listings"])
    return profiling.dataset_ticker_counts(stages)


# Stored stages, loads and written reports.


def _output(spark: SparkSession, name: str) -> str:
    return shared_folder(spark, "output", name)


def stage_table_name(data_dir: str) -> str:
    """The shared ticker-year stage table of one input folder."""
    import zlib

    return f"ticker_year_stage_{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def table_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared ticker-year aggregate stored as a stage table, created only when absent."""
    stage = ticker_year.ticker_year_table(tables.stock_prices(spark, data_dir))
    return storage.create_table_if_absent(stage, stage_table_name(data_dir))


def load_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a named price table with the accepted rows of all delivered lines; quarantine the rest."""
    return loading.load_price_table(tables.price_lines(spark, data_dir), "price_table")


def upsert_price_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered lines into the price table so each ticker and day keeps its latest delivery."""
    return loading.upsert_price_deliveries(
        tables.stock_prices(spark, data_dir), tables.price_lines(spark, data_dir), "price_table_latest"
    )


def merged_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged daily table as headed CSV and return the written lines."""
    prices, listings = _inputs(spark, data_dir)
    return loading.merged_csv_export(prices, listings, _output(spark, "merged_csv_export"))


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare once, write the three reports as headed CSV files, return a row count per report."""
    prices, listings = _inputs(spark, data_dir)
    return reports.run_all_reports(prices, listings, _output(spark, "run_all_reports"))


def _report_inputs(spark: SparkSession, data_dir: str):
    prices, listings = _inputs(spark, data_dir)
    return (
        yearly.yearly_stock_stats(prices, listings),
        industry.industry_yearly_report(prices, listings),
        trends.similar_trend_groups(prices, listings),
    )


def quoted_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports as fully quoted CSV lines, each written to its own folder."""
    lines = layouts.quoted_csv_lines(*_report_inputs(spark, data_dir))
    stored = storage.save_table(lines, "quoted_csv_reports")
    for r in (1, 2, 3):
        sinks.write_lines(stored.filter(F.col("report") == r), _output(spark, f"quoted_csv_reports/report{r}"), order=["line_no"])
    return stored


def text_line_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports as record-by-record text lines, each written as one file."""
    lines = layouts.text_lines(*_report_inputs(spark, data_dir))
    stored = storage.save_table(lines, "text_line_reports")
    for r in (1, 2, 3):
        sinks.write_lines(stored.filter(F.col("report") == r), _output(spark, f"text_line_reports/report{r}"), order=["line_no"])
    return stored


def fixed_width_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports as padded, tab-separated fixed-width lines."""
    return layouts.fixed_width_lines(*_report_inputs(spark, data_dir))


# Enlarged datasets for scaling runs.

ENLARGE_FRACTIONS = (1 / 3, 2 / 3, 1.0)


def scale_dataset(spark: SparkSession, data_dir: str, fraction: float = 1 / 3, seed: int = 7) -> DataFrame:
    """The merged table enlarged with synthetic tickers, appended to a dataset folder."""
    prices, listings = _inputs(spark, data_dir)
    folder = _output(spark, "scale_dataset")
    merged = cleaning.prepare_dataset(prices, listings)
    merged.write.mode("overwrite").parquet(folder)
    base = spark.read.parquet(folder)
    n = scaling.synthetic_count(base.count(), fraction)
    scaling.synthetic_rows(spark, n, seed).write.mode("append").parquet(folder)
    return spark.read.parquet(folder).select(*MERGED_COLUMNS)


def enlarged_dataset_series(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """The three enlarged inputs (one third, two thirds, double the rows) and their sizes."""
    prices, listings = _inputs(spark, data_dir)
    merged = storage.save_table(cleaning.prepare_dataset(prices, listings), "enlarge_base")
    base_rows = merged.count()
    summaries = []
    for variant, fraction in enumerate(ENLARGE_FRACTIONS, start=1):
        n = scaling.synthetic_count(base_rows, fraction)
        extra = scaling.synthetic_rows(spark, n, seed)
        folder = _output(spark, f"enlarged_dataset_series/variant{variant}")
        merged.write.mode("overwrite").parquet(folder)
        extra.write.mode("append").parquet(folder)
        summaries.append(
            extra.agg(
                F.lit(variant).alias("variant"),
                F.lit(float(fraction)).alias("fraction"),
                (F.lit(base_rows) + F.count(F.lit(1))).alias("rows"),
                F.count(F.lit(1)).alias("synthetic_rows"),
                F.count_distinct("ticker").cast("int").alias("synthetic_tickers"),
                F.min("date").alias("first_synthetic_date"),
                F.max("date").alias("last_synthetic_date"),
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out.select(
        F.col("variant").cast("int"), "fraction", F.col("rows").cast("bigint"), "synthetic_rows",
        "synthetic_tickers", F.coalesce("first_synthetic_date", F.lit(scaling.FIRST_DAY)).alias("first_synthetic_date"),
        "last_synthetic_date",
    )


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines as text columns named from the header."""
    return delivered.csv_scan_strings(tables.price_lines(spark, data_dir))



def sector_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2 rolled up to sectors: sector change, top gainer and most traded ticker per year."""
    return industry.sector_yearly_report(*_inputs(spark, data_dir))


def price_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker-year, report 1's change on first versus latest deliveries, and the revised bars."""
    return deliveries.price_revision_impact(tables.stock_prices(spark, data_dir))


def trend_group_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window start year, how many report 3 groups persist into the window a year later."""
    return trends.trend_group_stability(similar_trend_groups(spark, data_dir))


# Dated listing records and erroneous prices.


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's dated history from delivered listing records, one period per state; stored as a table."""
    return storage.save_table(listing_records.listing_history(tables.listing_changes(spark, data_dir)), "listing_history")


def merge_prices_as_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows with the company record in force on their day; rows without one go to a table of their own."""
    merged = listing_records.prices_as_listed(tables.stock_prices(spark, data_dir), tables.listing_changes(spark, data_dir))
    listed = F.col("effective_from").isNotNull()
    return storage.save_split(merged, listed, "prices_as_listed", "prices_before_listing", PRICE_COLUMNS)


def quarantine_erroneous_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erroneous price rows with their reason; all others go to the cleaned price table ``sound_prices``."""
    judged = erroneous.judge_prices(tables.stock_prices(spark, data_dir))
    return storage.save_split(judged, F.col("reason").isNotNull(), "erroneous_prices", "sound_prices", FEED_COLUMNS)


def sector_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each ticker's monthly returns follow the rest of its sector, without erroneous prices."""
    prices, listings = _inputs(spark, data_dir)
    return comovement.sector_comovement(erroneous.sound_prices(prices), listings)


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar of the delivered files against the price feed; rejected lines go to a quarantine table."""
    lines = tables.price_lines(spark, data_dir)
    storage.save_table(delivered.rejected_price_lines(lines), "reconciled_lines_rejected")
    return deliveries.reconcile_deliveries(tables.stock_prices(spark, data_dir), delivered.parse_price_lines(lines))
