"""Reports and cleaning on small made-up tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from bourse.operators import cleaning, industry, trends, yearly
from bourse.schema import FEED, LISTINGS

LOADED = dt.datetime(2019, 1, 1)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def prices(spark, rows):
    """rows: (ticker, date, close, low, high, volume); other columns filled in."""
    data = [(t, float(c), float(c), float(c), float(lo), float(hi), v, d(day), LOADED) for t, day, c, lo, hi, v in rows]
    return spark.createDataFrame(data, FEED)


def listings(spark, rows):
    return spark.createDataFrame(rows, LISTINGS)


def listed(spark, tickers, sector="TECH", industry_of=None):
    industry_of = industry_of or {}
    return listings(spark, [(t, "NYSE", f"{t} CO", sector, industry_of.get(t, "TOOLS")) for t in tickers])


def test_yearly_stats_rules(spark):
    # Rows out of date order; a zero first close; min and max from low and high.
    p = prices(spark, [
        ("AAA", "2001-12-28", 12.0, 11.5, 100.5, 300),
        ("AAA", "2001-01-02", 10.0, 9.5, 10.5, 100),
        ("AAA", "2001-06-15", 11.0, 10.25, 99.0, 201),
        ("AAA", "2002-03-01", 20.0, 19.0, 21.0, 50),
        ("ZZZ", "2001-01-02", 0.0, 0.0, 1.0, 0),
        ("ZZZ", "2001-12-28", 5.0, 4.0, 6.0, 0),
    ])
    got = {(r.ticker, r.year): r for r in yearly.yearly_stock_stats(p, listed(spark, ["AAA", "ZZZ"])).collect()}
    a1 = got[("AAA", 2001)]
    assert (a1.pct_change, a1.min_price, a1.max_price, a1.avg_volume) == (20.0, 9.5, 100.5, 200.33)
    a2 = got[("AAA", 2002)]
    assert (a2.pct_change, a2.min_price, a2.max_price, a2.avg_volume) == (0.0, 19.0, 21.0, 50.0)
    z = got[("ZZZ", 2001)]
    assert z.pct_change is None and (z.min_price, z.max_price, z.avg_volume) == (0.0, 6.0, 0.0)


def test_repeated_date_takes_smallest_first_and_largest_last(spark):
    p = prices(spark, [
        ("AAA", "2001-01-02", 10.0, 1, 50, 1),
        ("AAA", "2001-01-02", 8.0, 1, 50, 1),
        ("AAA", "2001-12-28", 12.0, 1, 50, 1),
        ("AAA", "2001-12-28", 16.0, 1, 50, 1),
    ])
    r = yearly.yearly_stock_stats(p, listed(spark, ["AAA"])).first()
    assert r.pct_change == 100.0


def test_industry_report_rules(spark):
    p = prices(spark, [
        ("AAA", "2001-01-02", 10.0, 1, 1, 100),
        ("AAA", "2001-06-15", 11.0, 1, 1, 201),
        ("AAA", "2001-12-28", 12.0, 1, 1, 300),
        ("BBB", "2001-01-02", 100.0, 1, 1, 600),
        ("BBB", "2001-12-28", 90.0, 1, 1, 1),
        ("CCC", "2001-01-02", 0.0, 1, 1, 0),
        ("CCC", "2001-12-28", 1.0, 1, 1, 0),
        ("DDD", "2001-01-02", 10.0, 1, 1, 0),
        ("DDD", "2001-12-28", 8.0, 1, 1, 0),
    ])
    lst = listed(spark, ["AAA", "BBB", "CCC", "DDD"], industry_of={"CCC": "IDLE", "DDD": "IDLE"})
    plain = {r.industry: r for r in industry.industry_yearly_report(p, lst).collect()}
    weighted = {r.industry: r for r in industry.industry_yearly_report(p, lst, day_weighted=True).collect()}
    tools, idle = plain["TOOLS"], plain["IDLE"]
    assert tools.industry_pct_change == -7.27 and weighted["TOOLS"].industry_pct_change == -6.09
    assert (tools.top_gainer, tools.top_gainer_pct) == ("AAA", 20.0)
    assert (tools.top_volume_ticker, tools.top_volume) == ("AAA", 601)
    assert idle.industry_pct_change == -10.0 and weighted["IDLE"].industry_pct_change == -10.0
    assert (idle.top_gainer, idle.top_gainer_pct) == ("DDD", -20.0)
    assert (idle.top_volume_ticker, idle.top_volume) == ("CCC", 0)


def _trend_prices(spark):
    rows = []
    spec = [
        ("A", 2000, 110), ("A", 2001, 120), ("A", 2002, 130), ("A", 2003, 140),
        ("B", 2000, 110), ("B", 2001, 120), ("B", 2002, 130.004), ("B", 2003, 141),
        ("C", 2005, 110), ("C", 2006, 120), ("C", 2007, 130),
        ("G", 2000, 101), ("G", 2001, 102), ("G", 2003, 103),
        ("H", 2000, 101), ("H", 2001, 102), ("H", 2003, 103),
        ("O", 1999, 105), ("O", 2000, 106), ("O", 2001, 107),
        ("P", 1999, 105), ("P", 2000, 106), ("P", 2001, 107),
    ]
    for t, y, last in spec:
        rows.append((t, f"{y}-01-02", 100.0, 1, 1, 1))
        rows.append((t, f"{y}-12-28", float(last), 1, 1, 1))
    return prices(spark, rows), listed(spark, ["A", "B", "C", "G", "H", "O", "P"])


def _groups(df):
    return sorted((tuple(r.tickers), tuple(r.years), tuple(r.pct_changes)) for r in df.collect())


def test_trend_variants(spark):
    p, lst = _trend_prices(spark)
    assert _groups(trends.similar_trend_groups(p, lst)) == [
        (("A", "B"), (2000, 2001, 2002), (10.0, 20.0, 30.0))
    ]
    changes = trends.yearly_changes(p, lst)
    present = trends.trend_groups(trends.trend_windows(changes, calendar=False))
    assert _groups(present) == [
        (("A", "B"), (2000, 2001, 2002), (10.0, 20.0, 30.0)),
        (("G", "H"), (2000, 2001, 2003), (1.0, 2.0, 3.0)),
    ]
    any_years = trends.trend_groups_any_years(trends.trend_windows(changes, calendar=False))
    assert _groups(any_years) == [
        (("A", "B", "C"), (2000, 2001, 2002), (10.0, 20.0, 30.0)),
        (("G", "H"), (2000, 2001, 2003), (1.0, 2.0, 3.0)),
    ]


def test_cleaning_backfill(spark):
    # Made-up listing rows: a share class missing its sector, a row with no donor, a NULL name.
    lst = listings(spark, [
        ("AAA", "NYSE", 'ACME "ONE", INC.', "TECH", "TOOLS"),
        ("AAB", "NYSE", 'ACME "ONE", INC.', "N/A", "--"),
        ("AAC", "NYSE", 'ACME "ONE", INC.', "ENERGY", "OIL"),
        ("BAD", "NASDAQ", "LONE CO", "n/a", "na"),
        ("NON", "NYSE", None, "TECH", "TOOLS"),
    ])
    kept = {r.ticker: (r.sector, r.industry) for r in cleaning.clean_listings(lst).collect()}
    assert kept == {"AAA": ("TECH", "TOOLS"), "AAB": ("TECH", "TOOLS"), "AAC": ("ENERGY", "OIL")}
    p = prices(spark, [(t, "2001-01-02", 1.0, 1, 1, 1) for t in ("AAA", "AAB", "AAC", "BAD", "NON", "ORP")])
    assert {r.ticker for r in cleaning.clean_prices(p, lst).collect()} == {"AAA", "AAB", "AAC", "ORP"}
    assert {r.ticker for r in cleaning.prepare_dataset(p, lst).collect()} == {"AAA", "AAB", "AAC"}


def test_listing_repeated_doubles_volume_not_closes(spark):
    lst = listings(spark, [("AAA", "NYSE", "A CO", "TECH", "TOOLS")] * 2)
    p = prices(spark, [("AAA", "2001-01-02", 10.0, 1, 1, 5), ("AAA", "2001-12-28", 11.0, 1, 1, 7)])
    r = industry.industry_yearly_report(p, lst).first()
    assert (r.top_volume, r.industry_pct_change) == (24, 10.0)
    assert cleaning.prepare_dataset(p, lst).count() == 4


@pytest.mark.parametrize("shuffle_partitions", ["1", "7"])
def test_reports_independent_of_partitioning(spark, sf001, shuffle_partitions):
    from bourse.plans import jobs
    from tests.helpers import spark_rows

    before = spark_rows(jobs.similar_trend_groups(spark, sf001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    try:
        assert spark_rows(jobs.similar_trend_groups(spark, sf001)) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_null_report_before_and_after_backfill(spark):
    from bourse.plans.prepare import listing_null_report

    # Made-up listings: AAB is filled from AAA, BAD has no donor.
    lst = listings(spark, [
        ("AAA", "NYSE", "ACME", "TECH", "TOOLS"),
        ("AAB", "NYSE", "ACME", "N/A", "--"),
        ("BAD", "NYSE", "LONE", "n/a", "na"),
    ])
    got = {(r.stage, r.column_name): r.nulls for r in listing_null_report(lst).collect()}
    assert got[("before_backfill", "sector")] == 2 and got[("after_backfill", "sector")] == 1
    assert got[("before_backfill", "ticker")] == 0


def test_running_last_close_takes_the_days_largest_close(spark):
    from bourse.operators import profiling

    p = prices(spark, [
        ("AAA", "2001-01-02", 10.0, 1, 50, 1),
        ("AAA", "2001-01-02", 8.0, 1, 50, 1),
        ("AAA", "2001-03-05", 9.0, 1, 50, 1),
        ("AAA", "2001-12-28", 12.0, 1, 50, 1),
        ("AAA", "2001-12-28", 16.0, 1, 50, 1),
        ("BBB", "2001-12-28", 3.0, 1, 50, 1),
    ]).unionByName(
        # A row without a close is left out, as in every per-day profile.
        spark.createDataFrame([("AAA", None, None, None, 1.0, 2.0, 5, d("2001-06-01"), LOADED)], FEED)
    )
    got = sorted((r.ticker, str(r.date), r.close, r.running_last_close) for r in profiling.running_last_close(p).collect())
    assert got == [
        ("AAA", "2001-01-02", 8.0, 10.0),
        ("AAA", "2001-01-02", 10.0, 10.0),
        ("AAA", "2001-03-05", 9.0, 9.0),
        ("AAA", "2001-12-28", 12.0, 16.0),
        ("AAA", "2001-12-28", 16.0, 16.0),
        ("BBB", "2001-12-28", 3.0, 3.0),
    ]


def test_running_last_close_ends_the_year_on_its_last_close(spark, odd):
    from pyspark.sql import functions as F

    from bourse.operators import profiling
    from bourse.sources import tables

    feed = tables.stock_prices(spark, odd)
    running = profiling.running_last_close(feed)
    context = profiling.daily_year_context(feed)
    assert running.count() == context.count()
    last_days = context.groupBy("ticker", F.year("date").alias("year")).agg(
        F.max("date").alias("date"), F.first("year_last_close").alias("year_last_close")
    )
    mismatched = (
        running.join(last_days, ["ticker", "date"])
        .filter(F.col("running_last_close") != F.col("year_last_close"))
    )
    assert mismatched.count() == 0


def test_sector_trend_groups_stay_inside_sectors(spark):
    # AAA and BBB share a sector and a trend; CCC has the same trend in another
    # sector, DDD is listed under both sectors.
    rows = []
    for t in ("AAA", "BBB", "CCC", "DDD"):
        for y in (2001, 2002, 2003):
            rows += [(t, f"{y}-01-02", 10.0, 1, 50, 1), (t, f"{y}-12-28", 11.0, 1, 50, 1)]
    p = prices(spark, rows)
    lst = listings(spark, [
        ("AAA", "NYSE", "A CO", "TECH", "TOOLS"),
        ("BBB", "NYSE", "B CO", "TECH", "TOOLS"),
        ("CCC", "NYSE", "C CO", "ENERGY", "OIL"),
        ("DDD", "NYSE", "D CO", "TECH", "TOOLS"),
        ("DDD", "NASDAQ", "D CO", "ENERGY", "OIL"),
    ])
    changes = trends.yearly_changes(p, lst)
    got = [(r.sector, r.tickers, r.years) for r in trends.sector_trend_groups(changes, lst).collect()]
    assert got == [
        ("ENERGY", ["CCC", "DDD"], [2001, 2002, 2003]),
        ("TECH", ["AAA", "BBB", "DDD"], [2001, 2002, 2003]),
    ]


def test_industry_trend_groups_split_sectors_by_industry(spark):
    # Four tickers with one trend: two industries of one sector, one other sector.
    rows = []
    for t in ("AAA", "BBB", "CCC", "DDD"):
        for y in (2001, 2002, 2003):
            rows += [(t, f"{y}-01-02", 10.0, 1, 50, 1), (t, f"{y}-12-28", 12.0, 1, 50, 1)]
    lst = listings(spark, [
        ("AAA", "NYSE", "A CO", "TECH", "TOOLS"),
        ("BBB", "NYSE", "B CO", "TECH", "TOOLS"),
        ("CCC", "NYSE", "C CO", "TECH", "CHIPS"),
        ("DDD", "NYSE", "D CO", "ENERGY", "TOOLS"),
    ])
    changes = trends.yearly_changes(prices(spark, rows), lst)
    got = [
        (r.sector, r.industry, r.tickers)
        for r in trends.sector_trend_groups(changes, lst, levels=("sector", "industry")).collect()
    ]
    assert got == [("TECH", "TOOLS", ["AAA", "BBB"])]
