"""Comovement, reconciled deliveries and dated listings against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from bourse.operators import cleaning, comovement, deliveries, erroneous, listing_records
from bourse.plans import jobs
from bourse.schema import BAR_VALUE_COLUMNS, FEED
from bourse.sources import delivered, tables
from tests.helpers import spark_rows

LOADED = dt.datetime(2019, 1, 1)
STATES = "ticker string, effective_from date, exchange string, name string, sector string, industry string, loaded_at timestamp"


def bar(ticker, day, close, low=1.0, high=2.0):
    return (ticker, close, close, close, low, high, 1, dt.date.fromisoformat(day), LOADED)


def plain_comovement(rows):
    """rows: merged (sector, ticker, date, close), erroneous ones removed."""
    closes = {}
    for sector, ticker, day, close in rows:
        key = (sector, ticker, day.year * 12 + day.month)
        closes[key] = max(closes.get(key, (dt.date.min, 0.0)), (day, close))
    returns = defaultdict(dict)
    for (sector, ticker, month), (_, close) in closes.items():
        if (sector, ticker, month - 1) in closes:
            returns[sector, month][ticker] = close / closes[sector, ticker, month - 1][1] - 1
    pairs = defaultdict(list)
    for (sector, _), of in returns.items():
        for ticker, own in of.items():
            if len(of) > 1:
                pairs[sector, ticker].append((math.fsum(r for t, r in of.items() if t != ticker) / (len(of) - 1), own))
    out = {}
    for key, points in pairs.items():
        if len(points) >= 12:
            x, y = np.array(points).T
            moves, own = np.ptp(x) > 1e-15, np.ptp(y) > 0
            out[key] = (len(x), np.polyfit(x, y, 1)[0] if moves else None, np.corrcoef(x, y)[0, 1] if moves and own else None)
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_comovement_equals_plain_regression(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    prices, listings = tables.stock_prices(spark, folder), tables.listings(spark, folder)
    merged = cleaning.prepare_dataset(erroneous.sound_prices(prices), listings).where("close IS NOT NULL")
    want = plain_comovement(merged.select("sector", "ticker", "date", "close").toPandas().itertuples(index=False))
    found = {(r.sector, r.ticker): (r.months, r.beta, r.correlation) for r in jobs.sector_comovement(spark, folder).collect()}
    assert found.keys() == want.keys() and len(want) > 5
    for key, values in want.items():
        assert found[key] == pytest.approx(values, rel=1e-7, abs=1e-9), key


def test_constant_returns_have_no_slope(spark):
    day = lambda m: f"{2001 + m // 12}-{m % 12 + 1:02}-05"
    rows = [bar("AAA", day(m), 5.0) for m in range(14)] + [bar("BBB", day(m), 5.0 + m % 3) for m in range(14)]
    listings = spark.createDataFrame([(t, "X", t, "S", "I") for t in ("AAA", "BBB")], "ticker string, exchange string, name string, sector string, industry string")
    found = {r.ticker: r for r in comovement.sector_comovement(spark.createDataFrame(rows, FEED), listings).collect()}
    assert (found["AAA"].months, found["AAA"].beta, found["AAA"].correlation) == (13, 0.0, None)
    assert (found["BBB"].beta, found["BBB"].correlation) == (None, None)


def test_first_reason_applies_and_median_counts_repeats(spark):
    rows = [bar("AAA", "2001-01-02", c) for c in (1.0, 1.0, 1.0, 30.0, 30.0, 0.0)] + [bar("AAA", "2001-02-02", 2.0, 3.0, 2.0)]
    rows += [bar("AAA", "2002-01-02", None, 3.0, 2.0), bar("AAA", "2002-01-03", -1.0)]
    found = [(r.close, r.median_close, r.reason) for r in erroneous.judge_prices(spark.createDataFrame(rows, FEED)).collect()]
    want = [(1.0, 1.0, None)] * 3 + [(30.0, 1.0, "outlier_close")] * 2 + [(0.0, 1.0, "nonpositive_close"), (2.0, 1.0, "low_above_high")]
    want += [(None, None, "low_above_high"), (-1.0, None, "nonpositive_close")]
    assert sorted(found, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_reconciled_bars_equal_plain_comparison(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    lines = delivered.parse_price_lines(tables.price_lines(spark, folder))
    bars = {}
    for r in sorted(lines.collect(), key=lambda r: (r.received_at, r.file_name, r.line_no)):
        bars[r.ticker, r.date] = r
    feed = {(r.ticker, r.date): r for r in deliveries.latest_price_bars(tables.stock_prices(spark, folder)).collect()}
    want = set()
    for key, r in bars.items():
        other = feed.get(key)
        differing = tuple(c for c in BAR_VALUE_COLUMNS if other and r[c] != other[c])
        status = "missing" if other is None else "different" if differing else "equal"
        want.add((*key, status, differing, r.close, other and other.close, r.file_name, r.line_no))
    found = jobs.reconcile_deliveries(spark, folder).collect()
    assert {(*r[:3], tuple(r.differing), *r[4:]) for r in found} == want and len(found) == len(want)


def test_corrections_repeats_and_returning_states(spark):
    day = dt.date.fromisoformat
    state = lambda first, name, hour=0: ("AAA", day(first), "NYSE", name, "n/a", None, LOADED + dt.timedelta(hours=hour))
    rows = [state("2001-01-01", "OLD"), state("2001-01-01", "FIRST", 1), state("2002-01-01", "FIRST"), state("2003-01-01", ""), state("2004-01-01", "FIRST")]
    changes = spark.createDataFrame(rows[::-1] + rows[:2], STATES)
    history = listing_records.listing_history(changes).orderBy("valid_from").collect()
    assert [(str(r.valid_from), str(r.valid_to), r.name, r.sector) for r in history] == [
        ("2001-01-01", "2002-12-31", "FIRST", None), ("2003-01-01", "2003-12-31", None, None), ("2004-01-01", "None", "FIRST", None),
    ]
    prices = spark.createDataFrame([bar("AAA", d, 1.0) for d in ("2000-12-31", "2001-01-01", "2003-06-01", "2009-01-01")] + [bar("BBB", "2001-01-01", 1.0)], FEED)
    found = listing_records.prices_as_listed(prices, changes).select("ticker", "date", "effective_from", "name")
    assert [(r.ticker, str(r.date), str(r.effective_from), r.name) for r in found.orderBy("ticker", "date").collect()] == [
        ("AAA", "2000-12-31", "None", None), ("AAA", "2001-01-01", "2001-01-01", "FIRST"), ("AAA", "2003-06-01", "2003-01-01", None),
        ("AAA", "2009-01-01", "2004-01-01", "FIRST"), ("BBB", "2001-01-01", "None", None),
    ]


@pytest.mark.parametrize("query, rest", [("merge_prices_as_listed", "prices_before_listing"), ("quarantine_erroneous_prices", "sound_prices")])
def test_both_tables_hold_all_prices(spark, odd, query, rest):
    columns = ["ticker", "date", "open", "close", "volume"]
    parts = getattr(jobs, query)(spark, odd).select(columns).unionByName(spark.table(rest).select(columns))
    assert spark_rows(parts) == spark_rows(tables.stock_prices(spark, odd).select(columns))
