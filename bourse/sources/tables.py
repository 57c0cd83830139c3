"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table: ``listings`` (the listing
master, all text), ``stock_prices`` (the daily price feed with its delivery
time ``loaded_at``), ``price_lines`` (delivered CSV files, one row per line) and
``listing_changes`` (dated listing records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.schema import FEED_COLUMNS, LISTING_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings").select(*LISTING_COLUMNS)


def stock_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_prices").select(*FEED_COLUMNS)


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_lines").select(
        "file_name", "received_at", "line_no", "line"
    )


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_changes").select(
        "ticker", "effective_from", *LISTING_COLUMNS[1:], "loaded_at"
    )
