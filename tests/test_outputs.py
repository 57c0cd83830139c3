"""Operators without reference SQL, checked against plain Python or round trips."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.functions.expressions import shortest_decimal
from bourse.operators import layouts, scaling, trends
from bourse.operators.quantiles import interpolated_quantiles
from bourse.plans import jobs
from bourse.sources import sinks, tables
from tests.helpers import spark_rows


def brute_force_runs(changes: dict[tuple[str, int], float]):
    """All maximal (tickers, first_year, last_year, changes) runs, by enumeration."""
    tickers = sorted({t for t, _ in changes})
    years = sorted({y for _, y in changes})
    if not years:
        return set()
    lo, hi = years[0], years[-1]

    def agree(members, y):
        vals = [changes.get((t, y)) for t in members]
        return all(v is not None for v in vals) and len(set(vals)) == 1

    out = set()
    for a in range(lo, hi + 1):
        for b in range(a + 2, hi + 1):
            classes = defaultdict(list)
            for t in tickers:
                seq = tuple(changes.get((t, y)) for y in range(a, b + 1))
                if all(v is not None for v in seq):
                    classes[seq].append(t)
            for seq, members in classes.items():
                if len(members) >= 2 and not agree(members, a - 1) and not agree(members, b + 1):
                    out.add((tuple(members), a, b, seq))
    return out


def test_maximal_trend_runs_brute_force(spark, sf001):
    changes = jobs._changes(spark, sf001)
    table = {(r.ticker, r.year): r.change for r in changes.collect() if r.change is not None}
    got = {(tuple(r.tickers), r.first_year, r.last_year, tuple(r.pct_changes)) for r in trends.maximal_trend_runs(changes).collect()}
    assert got == brute_force_runs(table)


def test_maximal_trend_runs_small(spark):
    # Made-up changes: A and B agree 2000-2004, C joins them 2001-2003 only.
    rows = [("A", y, float(y % 7)) for y in range(2000, 2005)]
    rows += [("B", y, float(y % 7)) for y in range(2000, 2005)]
    rows += [("C", y, float(y % 7)) for y in range(2001, 2004)] + [("C", 2004, 99.0)]
    changes = spark.createDataFrame(rows, "ticker string, year int, change double")
    got = {(tuple(r.tickers), r.first_year, r.last_year) for r in trends.maximal_trend_runs(changes).collect()}
    table = {(t, y): c for t, y, c in rows}
    assert got == {(m, a, b) for m, a, b, _ in brute_force_runs(table)}
    assert got == {(("A", "B"), 2000, 2004), (("A", "B", "C"), 2001, 2003)}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 50, 3000).astype(float), [7.0] * 500])
    keys = rng.integers(0, 3, len(values))
    df = spark.createDataFrame([(int(k), float(v)) for k, v in zip(keys, values)], "key int, value double").repartition(11)
    got = {r.key: r for r in interpolated_quantiles(df, (0.25, 0.5, 0.75)).collect()}
    for k in range(3):
        vals = values[keys == k]
        expected = np.percentile(vals, [25, 50, 75])
        assert got[k].n == len(vals)
        assert [got[k].q0, got[k].q1, got[k].q2] == pytest.approx(list(expected))


def test_number_rows_is_a_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x")).repartition(13)
    rows = sinks.number_rows(df, [F.col("x").desc()]).collect()
    assert sorted((r.line_no, r.x) for r in rows) == [(i + 1, 4999 - i) for i in range(5000)]


@pytest.mark.parametrize(
    "value, text",
    [(20.0, "20.0"), (-36.15, "-36.15"), (12345678.9, "12345678.9"), (1e7, "10000000.0"),
     (0.0001, "0.0001"), (-2.5e-05, "-0.000025"), (123456789012.5, "123456789012.5"), (0.5, "0.5"),
     (1e-20, "0." + "0" * 19 + "1"), (0.0, "0.0"), (1.2345678901234567e300, "12345678901234567" + "0" * 284 + ".0"),
     (-1.234567890123e-300, "-0." + "0" * 299 + "1234567890123"), (0.00012345678901234567, "0.00012345678901234567")],
)
def test_shortest_decimal(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(shortest_decimal("x").alias("s")).first().s == text


def test_layouts(spark, sf001):
    y = jobs.yearly_stock_stats(spark, sf001)
    i = jobs.industry_yearly_report(spark, sf001)
    t = jobs.similar_trend_groups(spark, sf001)
    fixed = layouts.fixed_width_lines(y, i, t)
    lines = {(r.report, r.line_no): r.line for r in fixed.collect()}
    assert lines[(1, 1)].split("\t")[0] == "Ticker    "
    first = y.orderBy("ticker", "year", "name").first()
    fields = lines[(1, 2)].split("\t")
    assert fields[0].rstrip() == first.ticker and fields[3].strip() == f"{first.pct_change:.2f}"
    assert all(len(f) >= w for f, w in zip(fields, layouts.YEARLY_WIDTHS))
    counts = {r: sum(1 for k in lines if k[0] == r) for r in (1, 2, 3)}
    assert counts == {1: y.count() + 1, 2: i.count() + 1, 3: t.count() + 1}
    quoted = {(r.report, r.line_no): r.line for r in layouts.quoted_csv_lines(y, i, t).collect()}
    assert quoted[(1, 1)].startswith(f'"{first.ticker}","')
    text = {(r.report, r.line_no): r.line for r in layouts.text_lines(y, i, t).collect()}
    assert text[(1, 1)] == ",".join(layouts.YEARLY_TITLES)
    assert text[(3, 1)].startswith("('") and text[(3, 1)].endswith("')")


def test_merged_csv_export_round_trip(spark, sf001, scratch):
    prices, listings = tables.stock_prices(spark, sf001), tables.listings(spark, sf001)
    from bourse.operators.cleaning import prepare_dataset
    from bourse.plans.loading import MERGED_HEADER, merged_csv_export
    from bourse.schema import MERGED

    out = os.path.join(scratch, "merged")
    lines = merged_csv_export(prices, listings, out)
    first_part = sorted(f for f in os.listdir(out) if f.startswith("part-"))[0]
    with open(os.path.join(out, first_part), encoding="utf-8") as f:
        assert f.readline().rstrip("\n") == MERGED_HEADER
    back = spark.read.schema(MERGED).option("header", "false").option("escape", '"').csv(out)
    back = back.filter(F.col("ticker") != "ticker")
    assert spark_rows(back) == spark_rows(prepare_dataset(prices, listings))
    assert lines.count() == back.count() + 1


def test_scale_dataset(spark):
    base = spark.createDataFrame([], "ticker string").count()
    assert base == 0
    rows = scaling.synthetic_rows(spark, 4500, seed=11)
    again = scaling.synthetic_rows(spark, 4500, seed=11).repartition(5)
    assert spark_rows(rows) == spark_rows(again)
    stats = rows.agg(
        F.count_distinct("ticker").alias("tickers"), F.min("date").alias("first"), F.max("date").alias("last"),
        F.min("low").alias("lo"), F.max("high").alias("hi"), F.min("volume").alias("vmin"), F.max("volume").alias("vmax"),
    ).first()
    assert stats.tickers == 3 and stats.first == dt.date(1999, 5, 8)
    assert stats.last == dt.date(1999, 5, 8) + dt.timedelta(days=1999)
    assert 1.0 <= stats.lo and stats.hi <= 100.0 and 100_000 <= stats.vmin and stats.vmax <= 300_000
    per = {r.ticker: r["count"] for r in rows.groupBy("ticker").count().collect()}
    assert sorted(per.values()) == [500, 2000, 2000]
    assert scaling.synthetic_count(10, 1 / 3) == 3 and scaling.synthetic_count(10, 2 / 3) == 6


def test_enlarged_series(spark, sf001):
    series = {r.variant: r for r in jobs.enlarged_dataset_series(spark, sf001).collect()}
    base = jobs.prepare_dataset(spark, sf001).count()
    for variant, f in ((1, 1 / 3), (2, 2 / 3), (3, 1.0)):
        n = scaling.synthetic_count(base, f)
        r = series[variant]
        assert (r.rows, r.synthetic_rows, r.synthetic_tickers) == (base + n, n, -(-n // 2000))


def test_run_all_reports_counts(spark, sf001):
    counts = {r.report: r.rows for r in jobs.run_all_reports(spark, sf001).collect()}
    assert counts == {
        1: jobs.yearly_stock_stats(spark, sf001).count(),
        2: jobs.industry_yearly_report(spark, sf001).count(),
        3: jobs.similar_trend_groups(spark, sf001).count(),
    }


def test_table_materialize_keeps_existing(spark, sf001):
    from bourse.plans.storage import drop_table, save_table

    # An existing stage table is returned untouched, whatever it holds.
    name = jobs.stage_table_name(sf001)
    save_table(spark.range(3).toDF("marker"), name)
    assert sorted(r.marker for r in jobs.table_materialize(spark, sf001).collect()) == [0, 1, 2]
    drop_table(spark, name)
    assert jobs.table_materialize(spark, sf001).count() == jobs.ticker_year_summary(spark, sf001).count()


def test_upsert_keeps_latest_delivery(spark, odd):
    got = jobs.upsert_price_deliveries(spark, odd)
    assert got.groupBy("ticker", "date").count().filter("count > 1").count() == 0
    prices = tables.stock_prices(spark, odd)
    lines = jobs.parse_price_lines(spark, odd)
    keys = prices.select("ticker", "date").union(lines.select("ticker", "date")).distinct().count()
    assert got.count() == keys
    total = got.agg(F.sum("deliveries")).first()[0]
    assert total == prices.count() + lines.count()


def test_approximations_within_bounds(spark, sf001):
    prices = tables.stock_prices(spark, sf001)
    exact = {r.year: r.n for r in prices.groupBy(F.year("date").alias("year")).agg(F.count_distinct("ticker").alias("n")).collect()}
    for r in jobs.approx_distinct_tickers(spark, sf001).collect():
        assert abs(r.tickers - exact[r.year]) <= 0.05 * exact[r.year]
    shares = {r.ticker: r.share for r in jobs.ticker_row_counts(spark, sf001).collect()}
    heavy = {r.ticker for r in jobs.approx_heavy_tickers(spark, sf001).collect()}
    assert {t for t, s in shares.items() if s >= 0.01} <= heavy
    assert all(shares[t] >= 0.005 for t in heavy)
    closes = prices.filter("close is not null").select(F.year("date").alias("year"), "close").toPandas()
    for r in jobs.approx_price_quantiles(spark, sf001).collect():
        vals = np.sort(closes[closes.year == r.year].close.to_numpy())
        assert r.n == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * len(vals) - 1 <= q * len(vals) <= hi + 0.01 * len(vals) + 1


def test_latest_feed_matches_latest_bars(spark, odd):
    from bourse.operators import deliveries
    from bourse.schema import FEED_COLUMNS

    prices = tables.stock_prices(spark, odd)
    assert spark_rows(deliveries.latest_feed(prices)) == spark_rows(
        deliveries.latest_price_bars(prices).select(*FEED_COLUMNS)
    )


def test_csv_scan_strings_matches_csv_module(spark, odd):
    import csv

    import pandas as pd

    from bourse.schema import MERGED_COLUMNS

    lines = pd.read_parquet(os.path.join(odd, "price_lines.parquet"))
    expected = []
    for rec in lines.itertuples(index=False):
        text = rec.line[:-1] if rec.line.endswith("\r") else rec.line
        if rec.line_no == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        # An empty field is NULL; the delivered files never quote an empty field.
        cells = [(fields[i] or None) if i < len(fields) else None for i in range(len(MERGED_COLUMNS))]
        expected.append((rec.file_name, rec.line_no, *cells))
    got = jobs.csv_scan_strings(spark, odd)
    assert spark_rows(got) == sorted(expected, key=repr)


def test_unique_days_path_equals_general_path(spark, odd):
    from bourse.operators import deliveries, industry, yearly

    feed = deliveries.latest_feed(tables.stock_prices(spark, odd))
    listings = tables.listings(spark, odd)
    assert spark_rows(yearly.yearly_stock_stats(feed, listings, unique_days=True)) == spark_rows(
        yearly.yearly_stock_stats(feed, listings)
    )
    assert spark_rows(industry.industry_yearly_report(feed, listings, unique_days=True)) == spark_rows(
        industry.industry_yearly_report(feed, listings)
    )
    assert spark_rows(trends.similar_trend_groups(feed, listings, unique_days=True)) == spark_rows(
        trends.similar_trend_groups(feed, listings)
    )


def test_ticker_trend_partners_brute_force(spark):
    import random

    # Made-up trends: random member lists over a small ticker pool, many repeated lists.
    rng = random.Random(5)
    pool = [f"T{i}" for i in range(12)]
    rows = []
    for start in range(2000, 2016):
        for _ in range(6):
            members = sorted(rng.sample(pool, rng.choice([2, 2, 3, 5])))
            changes = [float(rng.randint(-3, 3)) for _ in range(3)]
            rows.append((members, [start, start + 1, start + 2], changes))
    groups = spark.createDataFrame(rows, "tickers array<string>, years array<int>, pct_changes array<double>")
    groups = groups.dropDuplicates(["years", "pct_changes"])
    expected = defaultdict(lambda: [0, 9999, 0])
    for r in groups.collect():
        for a in r.tickers:
            for b in r.tickers:
                if a != b:
                    e = expected[(a, b)]
                    e[0] += 1
                    e[1] = min(e[1], r.years[0])
                    e[2] = max(e[2], r.years[-1])
    got = {(r.ticker, r.partner): [r.shared_trends, r.first_year, r.last_year] for r in trends.ticker_trend_partners(groups).collect()}
    assert got == dict(expected)
