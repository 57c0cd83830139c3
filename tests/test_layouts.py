"""Every line of the three report layouts, rebuilt in plain Python from the report rows."""

from __future__ import annotations

import csv
import io

import numpy as np
import pytest

from bourse.operators import layouts
from bourse.plans import jobs


def num(x) -> str:
    return "" if x is None else np.format_float_positional(x, unique=True, trim="0")


def txt(x) -> str:
    return "" if x is None else str(x)


def quoted(fields) -> str:
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="").writerow(fields)
    return out.getvalue()


def fixed(fields, widths) -> str:
    return "\t".join(f.ljust(w) for f, w in zip(fields, widths))


def two(x) -> str:
    return "" if x is None else f"{x:.2f}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def reports(request, spark, data_root):
    import os

    folder = os.path.join(data_root, request.param)
    y = jobs.yearly_stock_stats(spark, folder)
    i = jobs.industry_yearly_report(spark, folder)
    t = jobs.similar_trend_groups(spark, folder)
    ys = sorted(y.collect(), key=lambda r: (r.ticker, r.year, r.name))
    is_ = sorted(
        i.collect(),
        key=lambda r: (r.sector, r.industry_pct_change is None, -(r.industry_pct_change or 0), r.industry, r.year),
    )
    ts = sorted(t.collect(), key=lambda r: (list(r.tickers), list(r.years)))
    return (y, i, t), (ys, is_, ts)


def _lines(df):
    return {(r.report, r.line_no): r.line for r in df.collect()}


def test_quoted_lines(reports):
    frames, (ys, is_, ts) = reports
    expected = {}
    for n, r in enumerate(ys, 1):
        expected[(1, n)] = quoted([r.ticker, txt(r.name), str(r.year), num(r.pct_change), num(r.min_price), num(r.max_price), num(r.avg_volume)])
    for n, r in enumerate(is_, 1):
        expected[(2, n)] = quoted([r.sector, str(r.year), r.industry, num(r.industry_pct_change), r.top_gainer,
                                   num(r.top_gainer_pct), r.top_volume_ticker, str(r.top_volume)])
    for n, r in enumerate(ts, 1):
        expected[(3, n)] = quoted([",".join(r.tickers), ",".join(map(str, r.years)), ",".join(num(c) for c in r.pct_changes)])
    assert _lines(layouts.quoted_csv_lines(*frames)) == expected


def test_text_lines(reports):
    frames, (ys, is_, ts) = reports
    expected = {(1, 1): ",".join(layouts.YEARLY_TITLES), (2, 1): ", ".join(layouts.INDUSTRY_TITLES)}
    for n, r in enumerate(ys, 2):
        expected[(1, n)] = ", ".join([r.ticker, f'"{txt(r.name)}"', str(r.year), num(r.pct_change), num(r.min_price),
                                      num(r.max_price), num(r.avg_volume)])
    for n, r in enumerate(is_, 2):
        expected[(2, n)] = ",".join([f'"{r.sector}"', str(r.year), f'"{r.industry}"', num(r.industry_pct_change),
                                     f"{r.top_gainer} ({num(r.top_gainer_pct)})", f"{r.top_volume_ticker} ({r.top_volume})"])
    for n, r in enumerate(ts, 1):
        expected[(3, n)] = "('{}', '{}', '{}')".format(
            ", ".join(r.tickers), " ".join(map(str, r.years)), " ".join(num(c) for c in r.pct_changes)
        )
    assert _lines(layouts.text_lines(*frames)) == expected


def test_fixed_width_lines(reports):
    frames, (ys, is_, ts) = reports
    expected = {
        (1, 1): fixed(layouts.YEARLY_TITLES, layouts.YEARLY_WIDTHS),
        (2, 1): fixed(layouts.INDUSTRY_TITLES, layouts.INDUSTRY_WIDTHS),
        (3, 1): fixed(layouts.TREND_TITLES, layouts.TREND_WIDTHS),
    }
    for n, r in enumerate(ys, 2):
        expected[(1, n)] = fixed([r.ticker, txt(r.name), str(r.year), two(r.pct_change), two(r.min_price),
                                  two(r.max_price), two(r.avg_volume)], layouts.YEARLY_WIDTHS)
    for n, r in enumerate(is_, 2):
        expected[(2, n)] = fixed([r.sector, str(r.year), r.industry, two(r.industry_pct_change),
                                  f"{r.top_gainer} ({two(r.top_gainer_pct)})", f"{r.top_volume_ticker} ({r.top_volume})"],
                                 layouts.INDUSTRY_WIDTHS)
    for n, r in enumerate(ts, 2):
        expected[(3, n)] = fixed([",".join(r.tickers), ", ".join(map(str, r.years)),
                                  ", ".join(num(c) + "%" for c in r.pct_changes)], layouts.TREND_WIDTHS)
    assert _lines(layouts.fixed_width_lines(*frames)) == expected
