"""Cases that only long fields, many rows or empty columns bring out."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from bourse.__main__ import main
from bourse.functions.csv_fields import raw_fields, unquote
from bourse.functions.expressions import fixed2
from bourse.operators import profiling
from bourse.schema import MERGED_COLUMNS
from bourse.sources import sinks


def test_every_row_is_numbered_once_with_wide_rows(spark):
    rows = spark.range(0, 120_000, 1, 24).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("text"))
    numbered = sinks.number_rows(rows, [F.col("id").desc()]).select("line_no", "id")
    assert numbered.count() == 120_000
    assert numbered.where("line_no + id != 120000").count() == 0


def test_long_quoted_fields_are_split(spark):
    long, doubled = "x," * 50_000, 'a""' * 30_000
    line = spark.createDataFrame([(f'1,"{long}","{doubled}",2',)], "line string")
    fields = line.select(F.transform(raw_fields(F.col("line")), unquote)).first()[0]
    assert fields == ["1", long, 'a"' * 30_000, "2"]


def test_columns_without_values_are_described(spark):
    prices = spark.createDataFrame([(1.0, None), (2.0, None)], "open double, volume bigint")
    found = {r.column_name: r for r in profiling.describe_numeric(prices, ["open", "volume"]).collect()}
    assert (found["open"].n, found["volume"].n, found["volume"].p50) == (2, 0, None)
    listings = spark.createDataFrame([("A", "NYSE", "n/a", None, "")], "ticker string, exchange string, name string, sector string, industry string")
    found = {r.column_name: r for r in profiling.describe_categorical(listings).collect()}
    assert {c: found[c].n for c in found} == {"ticker": 1, "exchange": 1, "name": 0, "sector": 0, "industry": 0}


def test_missing_numbers_have_no_text(spark):
    assert spark.range(1).select(fixed2(F.lit(None).cast("double"))).first()[0] is None


def test_header_starts_the_first_part_file(spark, scratch):
    lines = spark.range(0, 1000, 1, 5).select(F.col("id").cast("string").alias("line"))
    sinks.write_lines(lines, f"{scratch}/out", "head", single_file=False)
    parts = sorted(p for p in os.listdir(f"{scratch}/out") if p.startswith("part-"))
    text = "".join(open(f"{scratch}/out/{p}").read() for p in parts).splitlines()
    assert text == ["head", *map(str, range(1000))]


def test_report_from_csv_files_on_the_command_line(spark, scratch):
    os.mkdir(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as file:
        file.write(",".join(MERGED_COLUMNS) + "\n")
        file.write("AAA,1,10,10,1,20,100,2010-01-04,NYSE,ALPHA,TECH,CHIPS\nAAA,1,15,15,2,30,200,2010-12-30,NYSE,ALPHA,TECH,CHIPS\n")
    assert main(["yearly_stats_csv_report", f"{scratch}/in", f"{scratch}/report"]) == 0
    written = [path.read_text() for path in Path(scratch, "report").rglob("part-*.txt")]
    assert any(text.startswith("ticker") or "AAA" in text for text in written)
