"""The preparation run: clean both inputs, store each stage as a table, report nulls.

Stages are written as tables in the shared location: cleaned listings, cleaned
prices and the merged daily table, plus a small table of NULLs per listing
column before and after the backfill by company name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import cleaning
from bourse.plans.storage import save_table
from bourse.schema import LISTING_COLUMNS, LISTINGS, NULL_SPELLINGS, PRICES
from bourse.sources.csv_files import csv_scan_null_tokens, csv_scan_typed, csv_sink

STAGE_TABLES = {
    "clean_listings": "clean_listings",
    "clean_prices": "clean_prices",
    "merged": "merged_prices",
    "null_report": "listing_null_report",
}


def listing_null_report(listings: DataFrame) -> DataFrame:
    """NULLs per listing column after reading NULL spellings, before and after backfill."""
    spelled = cleaning.read_null_spellings(listings.select(*LISTING_COLUMNS))
    filled = cleaning.backfill_by_company(spelled)

    def counts(df: DataFrame, stage: str) -> DataFrame:
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in LISTING_COLUMNS])
        return row.unpivot([], list(LISTING_COLUMNS), "column_name", "nulls").select(
            F.lit(stage).alias("stage"), "column_name", "nulls"
        )

    return counts(spelled, "before_backfill").unionByName(counts(filled, "after_backfill"))


def store_clean_listings(listings: DataFrame) -> DataFrame:
    return save_table(cleaning.clean_listings(listings), STAGE_TABLES["clean_listings"])


def store_clean_prices(prices: DataFrame, listings: DataFrame) -> DataFrame:
    return save_table(cleaning.clean_prices(prices, listings), STAGE_TABLES["clean_prices"])


def prepare_dataset(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Run the whole preparation and return the stored merged table."""
    save_table(listing_null_report(listings), STAGE_TABLES["null_report"])
    store_clean_listings(listings)
    store_clean_prices(prices, listings)
    return save_table(cleaning.prepare_dataset(prices, listings), STAGE_TABLES["merged"])


def prepare_raw_csv(
    spark: SparkSession, listing_file: str, price_file: str, output_dir: str, spellings: Iterable[str] = NULL_SPELLINGS
) -> DataFrame:
    """The preparation from and to headed CSV: two raw files in, ``listings``, ``prices`` and ``merged`` out.

    A field of either file that equals one of ``spellings``, as written, is missing.
    Outputs of an earlier run are replaced. Returns the merged rows as written.
    """
    spellings, output_dir = list(spellings), output_dir.rstrip("/")
    listings = csv_scan_null_tokens(spark, listing_file, LISTINGS, spellings)
    prices = csv_scan_null_tokens(spark, price_file, PRICES, spellings)
    csv_sink(cleaning.clean_listings(listings, spellings), f"{output_dir}/listings", single_file=False)
    csv_sink(cleaning.clean_prices(prices, listings, spellings), f"{output_dir}/prices", single_file=False)
    csv_sink(cleaning.prepare_dataset(prices, listings, spellings), f"{output_dir}/merged", single_file=False)
    return csv_scan_typed(spark, f"{output_dir}/merged")
