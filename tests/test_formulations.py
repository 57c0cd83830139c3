"""Alternative formulations return the same rows as the ones the jobs use."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bourse.functions.expressions import first_token, strip_spaces
from bourse.operators import columns, industry, trends
from bourse.plans import jobs
from bourse.schema import MERGED
from bourse.sources import csv_files, tables
from tests.helpers import spark_rows


def test_industry_report_by_joins(spark, sf001):
    ty = industry.industry_ticker_years(tables.stock_prices(spark, sf001), tables.listings(spark, sf001))
    one = industry.industry_report_from_ticker_years(ty)
    for how in ("inner", "left"):
        assert spark_rows(industry.industry_report_by_joins(ty, how).select(*one.columns)) == spark_rows(one)


def test_self_join_windows_equal_row_frames(spark, sf001):
    changes = jobs._changes(spark, sf001)
    by_join = trends.consecutive_year_windows_by_join(changes)
    assert spark_rows(by_join) == spark_rows(trends.trend_windows(changes).select(*by_join.columns))


def test_shared_trends_semi_join(spark, sf001):
    windows = trends.trend_windows(jobs._changes(spark, sf001))
    kept = trends.keep_shared_trends(windows)
    groups = kept.groupBy("years", "pct_changes").agg(F.sort_array(F.collect_set("ticker")).alias("tickers"))
    assert spark_rows(groups.select("tickers", "years", "pct_changes")) == spark_rows(trends.trend_groups(windows))


def test_csv_round_trips(spark, sf001, scratch):
    merged = jobs.prepare_dataset(spark, sf001)
    path = os.path.join(scratch, "merged")
    csv_files.csv_sink(merged, path, single_file=False)
    assert spark_rows(csv_files.csv_scan_typed(spark, path)) == spark_rows(merged)
    extra = merged.filter(F.col("ticker") == merged.first().ticker)
    csv_files.csv_append(extra, path)
    assert spark_rows(csv_files.csv_scan_typed(spark, path)) == spark_rows(merged.unionAll(extra))
    text = csv_files.csv_scan_text(spark, path)
    assert dict(text.dtypes)["close"] == "string" and text.count() == merged.count() + extra.count()
    quoted = os.path.join(scratch, "quoted")
    csv_files.csv_sink_quoted(merged.select("ticker", "name"), quoted)
    line = spark.read.text(quoted).first().value
    assert line.startswith('"') and line.endswith('"')


def test_column_helpers(spark):
    # Made-up text rows: a repeated header and a malformed number.
    df = spark.createDataFrame(
        [("ticker", "open"), ("AAA", "1.5"), ("BBB", "x")], "ticker string, open string"
    )
    body = csv_files.drop_header_rows(df)
    assert body.count() == 2
    typed = columns.cast_columns(body, MERGED.__class__([MERGED["ticker"], MERGED["open"]]), strict=False)
    assert sorted(spark_rows(typed), key=str) == sorted([("AAA", 1.5), ("BBB", None)], key=str)
    assert columns.rows_with_nulls(typed).count() == 1 and columns.drop_incomplete(typed).count() == 1
    renamed = columns.project_rename(typed, {"open": "Open", "ticker": "Ticker"})
    assert renamed.columns == ["Open", "Ticker"]
    t = spark.createDataFrame([("A, B, C",)], "s string")
    assert t.select(first_token("s", ","), strip_spaces("s")).first()[:] == ("A", "A,B,C")
