"""Refreshes and streams end with the batch result, and reruns change nothing."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from bourse.operators import deliveries, industry, trends, yearly
from bourse.plans import delivery_run, loading, refresh, versions
from bourse.plans.versions import VersionedTable
from bourse.schema import FEED, LINES
from bourse.sources import delivered, tables
from bourse.streaming import feeds
from tests.helpers import _norm, spark_rows

CUT = dt.datetime(2012, 1, 1)


def _split(spark, folder):
    prices = tables.stock_prices(spark, folder)
    return prices, prices.filter(F.col("loaded_at") < F.lit(CUT)), prices.filter(F.col("loaded_at") >= F.lit(CUT))


def _files(folder):
    """Every stored data file with its time of writing."""
    found = glob.glob(f"{folder}/**/*.parquet", recursive=True)
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_refresh_twice_equals_full(spark, odd, scratch):
    prices, early, late = _split(spark, odd)
    listings = tables.listings(spark, odd)
    trend_rows = lambda rows: refresh.with_start_year(trends.similar_trend_groups(rows, listings))
    for name, table, update, report in (
        ("yearly", refresh.yearly_stats_table, refresh.refresh_yearly_stats, lambda rows: yearly.yearly_stock_stats(rows, listings)),
        ("industry", refresh.industry_report_table, refresh.refresh_industry_report, lambda rows: industry.industry_yearly_report(rows, listings)),
        ("trends", refresh.trend_groups_table, refresh.refresh_trend_groups, trend_rows),
    ):
        folder = os.path.join(scratch, name)
        refresh.store_report(report(early), table(spark, folder))
        before = _files(folder)
        got = update(folder, prices, late, listings)
        assert spark_rows(got) == spark_rows(report(prices).select(*got.columns))
        after = _files(folder)
        assert before.items() <= after.items()
        assert spark_rows(update(folder, prices, late, listings)) == spark_rows(got)
        assert spark_rows(update(folder, prices, prices.limit(0), listings)) == spark_rows(got)
        assert _files(folder) == after


def test_dissolved_trend_disappears(spark, scratch):
    # Made-up closes: both tickers rise alike until BBB's last close of 2002 is delivered again.
    bar = lambda ticker, year, month, close, loaded: (ticker, *[close] * 5, 1, dt.date(year, month, 5), dt.datetime(loaded, 1, 1))
    rows = [bar(t, y, m, c, 2004) for t in ("AAA", "BBB") for y in (2000, 2001, 2002) for m, c in ((1, 10.0), (12, 11.0))]
    late = spark.createDataFrame([bar("BBB", 2002, 12, 20.0, 2005)], FEED)
    early = spark.createDataFrame(rows, FEED)
    listings = spark.createDataFrame([(t, "X", t, "S", "I") for t in ("AAA", "BBB")], "ticker string, exchange string, name string, sector string, industry string")
    stored = refresh.with_start_year(trends.similar_trend_groups(early, listings))
    refresh.store_report(stored, refresh.trend_groups_table(spark, scratch))
    assert refresh.trend_groups_table(spark, scratch).rows().count() == 1
    assert refresh.refresh_trend_groups(scratch, early.union(late), late, listings).count() == 0


def test_replayed_update_replaces_itself(spark, scratch):
    table = VersionedTable(spark, scratch, "k string, v int", ["k"])
    rows = lambda *values: spark.createDataFrame(list(values), "k string, v int")
    table.write(rows(("a", 1), (None, 2), ("b", 3)), 0)
    for _ in range(2):
        table.replace(table.rows(before=1), rows(("a", 1), (None, 5)), 1)
        assert {tuple(r) for r in table.rows().collect()} == {("a", 1), (None, 5)}


def test_load_resumes_after_any_stop(spark, scratch):
    # Made-up lines: two files, the second without one acceptable line.
    good = "AAA,1.0,1.0,1.0,1.0,1.0,5,2001-01-02,NYSE,A Corp,S,I"
    at = dt.datetime(2001, 1, 3, 1, 2, 3, 456789)
    lines = spark.createDataFrame([("a.csv", at, 1, good), ("b.csv", at, 1, "x"), ("b.csv", at, 2, "y")], LINES)
    rejected_only = os.path.join(scratch, "rejected")
    assert loading.restartable_line_load(spark, lines.where("file_name = 'b.csv'"), rejected_only).count() == 0
    work = os.path.join(scratch, "load")
    loading.write_load(lines, work, 0)  # a run that stopped before it recorded its files
    for _ in range(2):
        rows = loading.restartable_line_load(spark, lines, work, max_files=1)
        assert [(r.file_name, r.received_at) for r in rows.collect()] == [("a.csv", at)]
    assert loading.rejected_lines(spark, work).count() == 2


def test_stream_restart_counts_each_row_once(spark, scratch):
    # Made-up bars: the second file holds a late re-delivery of 2001's last day.
    rows1 = [
        ("AAA", 10.0, 10.0, 10.0, 9.0, 11.0, 100, dt.date(2001, 1, 2), dt.datetime(2001, 1, 3)),
        ("AAA", 12.0, 12.0, 12.0, 11.0, 13.0, 200, dt.date(2001, 12, 28), dt.datetime(2001, 12, 29)),
    ]
    rows2 = [
        ("AAA", 15.0, 15.0, 15.0, 14.0, 16.0, 300, dt.date(2001, 12, 28), dt.datetime(2005, 6, 1)),
        ("AAA", 20.0, 20.0, 20.0, 19.0, 21.0, 50, dt.date(2002, 3, 1), dt.datetime(2002, 3, 2)),
    ]
    source = os.path.join(scratch, "source")
    spark.createDataFrame(rows1, FEED).write.parquet(source)
    work = os.path.join(scratch, "work")
    feeds.streaming_latest_bars(spark, source, work)
    spark.createDataFrame(rows2, FEED).write.mode("append").parquet(source)
    first = spark_rows(feeds.streaming_latest_bars(spark, source, work))
    again = spark_rows(feeds.streaming_latest_bars(spark, source, work))
    assert first == again
    got = {(r[0], r[7]): r for r in first}
    assert got[("AAA", dt.datetime(2001, 12, 28))][2] == 15.0
    assert got[("AAA", dt.datetime(2001, 12, 28))][-1] == 2
    assert len(got) == 3


def test_late_bar_counts_boundaries(spark, scratch):
    # Made-up deliveries around the three-day boundary of 2001-01-02 (midnight UTC).
    day = dt.date(2001, 1, 2)
    loaded = [
        dt.datetime(2001, 1, 3, 22, 0),        # next evening: on time, 1 day
        dt.datetime(2001, 1, 5, 0, 0),         # exactly three days: on time
        dt.datetime(2001, 1, 5, 0, 0, 1),      # one second later: late, 3 days
        dt.datetime(2003, 6, 1, 12, 0),        # years later: late
    ]
    rows = [("AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 1, day, t) for t in loaded]
    source = os.path.join(scratch, "late")
    spark.createDataFrame(rows, FEED).write.parquet(source)
    got = feeds.streaming_late_bar_counts(spark, source, os.path.join(scratch, "work")).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.ticker, r.year, r.rows, r.late_rows) == ("AAA", 2001, 4, 2)
    assert r.max_delay_days == (dt.date(2003, 6, 1) - day).days


def test_delivery_run_resumes_after_any_stop(spark, odd, tmp_path, monkeypatch):
    listings, lines = tables.listings(spark, odd), tables.price_lines(spark, odd)
    feed = deliveries.latest_feed(tables.stock_prices(spark, odd))
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    for folder in (whole, stopped):
        delivery_run.create_tables(folder, feed, listings)
    summary = spark_rows(delivery_run.apply_new_deliveries(whole, lines, listings))
    assert sum(r[-1] for r in summary) > 0

    # Runs that stop before the second, the third and the last report is written.
    before = spark_rows(delivery_run.read_table(spark, stopped, "prices"))
    for step in ("refresh_yearly_stats", "refresh_industry_report", "refresh_trend_groups"):
        with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
            broken.setattr(refresh, step, lambda *_: 1 / 0)
            delivery_run.apply_new_deliveries(stopped, lines, listings)
        assert spark_rows(delivery_run.read_table(spark, stopped, "prices")) == before
    assert spark_rows(delivery_run.apply_new_deliveries(stopped, lines, listings)) == summary

    prices = delivery_run.read_table(spark, stopped, "prices")
    merged = {(r.ticker, r.date): r for r in feed.collect()}
    accepted = delivered.parse_price_lines(lines).collect()
    for r in sorted(accepted, key=lambda r: (r.received_at, r.file_name, r.line_no)):
        if (r.ticker, r.date) not in merged or merged[r.ticker, r.date][8] <= r.received_at:
            merged[r.ticker, r.date] = (*r[3:11], r.received_at)
    assert spark_rows(prices) == sorted((tuple(map(_norm, r)) for r in merged.values()), key=repr)
    reports = [yearly.yearly_stock_stats(prices, listings), industry.industry_yearly_report(prices, listings), trends.similar_trend_groups(prices, listings)]
    for n, report in enumerate(reports, start=1):
        assert spark_rows(delivery_run.read_table(spark, stopped, f"report{n}").select(report.columns)) == spark_rows(report)
        assert summary[n - 1][2] == report.count()
    again = delivery_run.apply_new_deliveries(stopped, lines, listings).collect()
    assert [(r.rows_before, r.rows_after, r.added + r.removed + r.changed) for r in sorted(again)] == [(r[2], r[2], 0) for r in summary]


def test_snapshots_keep_all_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "SNAPSHOT_EVERY", 2)
    table = VersionedTable(spark, f"{scratch}/t", "k string, v int", ["k"])
    for update in range(6):
        changed = spark.createDataFrame([("all", update, False), (f"k{update}", 0, False), (f"k{update - 2}", None, True)], "k string, v int, removed boolean")
        early = table.rows()
        table.write(changed, update)
        # A reader that began before the update, or before a snapshot, is not disturbed.
        assert ("all", update) not in {tuple(r) for r in early.collect()}
        want = {("all", update), *((f"k{u}", 0) for u in (update - 1, update) if u >= 0)}
        assert {tuple(r) for r in table.rows().collect()} == want
    assert {tuple(r) for r in table.rows(before=2).collect()} == {("all", 1), ("k0", 0), ("k1", 0)}
    assert "snapshots/4" in " ".join(table.rows().inputFiles())


def test_many_small_files_stream_in_one_batch(spark, odd, scratch):
    source, work = f"{scratch}/source", f"{scratch}/work"
    tables.stock_prices(spark, odd).repartition(9).write.parquet(source)
    feeds.streaming_late_bar_counts(spark, source, work)
    assert {os.path.basename(f) for f in glob.glob(f"{work}/counts/update=*")} == {"update=-1", "update=0"}


def test_stored_bars_are_read_without_sorting(spark, scratch):
    # Made-up bars: the second update revises one of them.
    table = VersionedTable(spark, scratch, feeds.LATEST_SCHEMA, ["date", "ticker"])
    day, at = dt.date(2001, 1, 2), dt.datetime(2001, 1, 3)
    bars = [("AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 1, day, at, at, 1), ("BBB", 2.0, None, 2.0, 2.0, 2.0, 2, day, at, at, 1)]
    revised = ("BBB", None, 3.0, None, 3.0, 3.0, None, day, at, at, 2)
    table.write(spark.createDataFrame(bars, feeds.LATEST_SCHEMA), 0)
    assert "Exchange" not in table.rows()._jdf.queryExecution().toString()
    table.write(spark.createDataFrame([revised], feeds.LATEST_SCHEMA), 1)
    assert "Sort" not in table.rows()._jdf.queryExecution().toString()
    assert {tuple(r) for r in table.rows().collect()} == {bars[0], revised}


def test_delivery_run_summarises_the_bars_once(spark, odd, scratch, monkeypatch):
    listings, summaries = tables.listings(spark, odd), []
    summarise = refresh.ticker_year_summary
    monkeypatch.setattr(refresh, "ticker_year_summary", lambda *a, **k: summaries.append(1) or summarise(*a, **k))
    delivery_run.create_tables(scratch, deliveries.latest_feed(tables.stock_prices(spark, odd)), listings)
    delivery_run.apply_new_deliveries(scratch, tables.price_lines(spark, odd), listings)
    assert len(summaries) == 1
