"""Preparation from raw CSV files, and stored tables that a later session finds."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from bourse.operators import cleaning
from bourse.plans import prepare
from bourse.schema import PRICES
from bourse.sources import tables
from bourse.sources.csv_files import csv_scan_text, csv_sink
from tests.helpers import diff, spark_rows

RAW_LISTINGS = """ticker,exchange,name,sector,industry
AAA,NYSE,"Comma, ""Quoted"" é ",TECH ,TOOLS
BBB,NASDAQ,B Co,n/a,TOOLS
CCC,NYSE,C Co,missing,TOOLS
"""
RAW_PRICES = """ticker,open,close,adj_close,low,high,volume,date
AAA,NaN,2.5,missing,1,3,10,2001-01-02
BBB,1,1,1,1,1,,2001-01-02
CCC,1,1,1,1,1,5,2001-01-02
"""


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_raw_csv_equals_tables(spark, data_root, folder_name, scratch):
    folder = f"{data_root}/{folder_name}"
    prices, listings = tables.stock_prices(spark, folder), tables.listings(spark, folder)
    csv_sink(listings, f"{scratch}/listings")
    csv_sink(prices.drop("loaded_at"), f"{scratch}/prices", single_file=False)
    for _ in range(2):
        found = prepare.prepare_raw_csv(spark, f"{scratch}/listings", f"{scratch}/prices", f"{scratch}/out")
    a, b = spark_rows(found), spark_rows(cleaning.prepare_dataset(prices, listings))
    assert a == b, diff(a, b)


def test_null_spellings_are_a_parameter(spark, tmp_path):
    (tmp_path / "listings.csv").write_text(RAW_LISTINGS)
    (tmp_path / "prices.csv").write_text(RAW_PRICES.replace("NaN", "1"))
    run = lambda spellings: prepare.prepare_raw_csv(spark, f"{tmp_path}/listings.csv", f"{tmp_path}/prices.csv", f"{tmp_path}/out", spellings)
    rows = {r.ticker: r for r in run(["missing"]).collect()}
    assert rows.keys() == {"AAA", "BBB"}
    assert (rows["AAA"].name, rows["AAA"].sector, rows["AAA"].adj_close) == ('Comma, "Quoted" é ', "TECH ", None)
    assert (rows["BBB"].sector, rows["BBB"].volume) == ("n/a", None)
    assert [r.ticker for r in csv_scan_text(spark, f"{tmp_path}/out/listings").orderBy("ticker").collect()] == ["AAA", "BBB"]
    assert csv_scan_text(spark, f"{tmp_path}/out/prices").columns == PRICES.names


SESSION = """
import sys
from pyspark.sql import SparkSession
from bourse.plans import storage
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
rows = storage.create_table_if_absent(spark.range(int(sys.argv[2])), "kept").count()
if sys.argv[3:]:
    storage.drop_table(spark, "kept")
print("rows", rows)
"""


def test_later_sessions_find_stored_tables(tmp_path):
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

    def session(*arguments: str) -> str:
        run = subprocess.run([sys.executable, "-c", SESSION, str(tmp_path), *arguments], cwd=folder, capture_output=True, text=True, timeout=120)
        return run.stdout.strip() or run.stderr[-2000:]

    assert session("3") == "rows 3"
    assert session("5", "drop") == "rows 3"
    assert session("7") == "rows 7"
