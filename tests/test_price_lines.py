"""Delivered-line parsing against a plain-Python parser on whole tables."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pandas as pd
import pytest

from bourse.plans import jobs
from bourse.sources import delivered
from tests.brute_force import classify
from tests.helpers import diff, spark_rows


def _expected(folder: str):
    lines = pd.read_parquet(os.path.join(folder, "price_lines.parquet"))
    accepted, rejected, summary = [], [], {}
    for rec in lines.itertuples(index=False):
        kind, reason, row = classify(rec.line)
        counts = summary.setdefault(rec.file_name, Counter())
        counts[kind] += 1
        if kind == "accepted":
            accepted.append((rec.file_name, rec.line_no) + tuple(row.values()))
        elif kind == "rejected":
            rejected.append((rec.file_name, rec.line_no, rec.line, reason))
    return accepted, rejected, summary


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_parse_matches_plain_python(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    accepted, rejected, summary = _expected(folder)
    got = jobs.parse_price_lines(spark, folder).drop("received_at")
    exp = sorted(
        (tuple(datetime.datetime(v.year, v.month, v.day) if isinstance(v, datetime.date) else (round(v, 6) + 0.0 if isinstance(v, float) else v) for v in r) for r in accepted),
        key=repr,
    )
    assert spark_rows(got) == exp, diff(spark_rows(got), exp)
    rej = sorted(rejected, key=repr)
    assert spark_rows(jobs.rejected_price_lines(spark, folder)) == rej
    per_file = {r["file_name"]: r for r in jobs.delivery_file_summary(spark, folder).collect()}
    for name, counts in summary.items():
        r = per_file[name]
        assert (r.header_lines, r.blank_lines, r.accepted, r.rejected) == (
            counts["header"], counts["blank"], counts["accepted"], counts["rejected"]
        )
        assert r.lines == sum(counts.values())


def test_odd_lines(spark):
    # Made-up lines covering quoting, null spellings, CRLF ends and bad values.
    raw = [
        'ticker,open,close,adj_close,low,high,volume,date,exchange,name,sector,industry',
        'AAA,1.5,2,2.0,1,3,100.0,2004-3-7,NYSE,"ACME ""ONE"", INC.",TECH,TOOLS\r',
        'AAA,1.5,2,2.0,1,3,100,2004-02-30,NYSE,X,TECH,TOOLS',
        'AAA,1.5,2,2.0,1,3,12..5,2004-02-03,NYSE,X,TECH,TOOLS',
        'NA,1.5,2,2.0,1,3,1,2004-02-03,NYSE,X,TECH,TOOLS',
        'BBB,n/a,--,,1,3,,2004-02-03,NYSE,X,,',
        'CCC,1,2,3',
        '',
        '\r',
        'DDD,1e3,-2.5E-1,.5,1.,3,+7,2004-02-03,NYSE,"unclosed, name',
    ]
    lines = spark.createDataFrame(
        [("f.csv", datetime.datetime(2017, 1, 1), i + 1, t) for i, t in enumerate(raw)],
        "file_name string, received_at timestamp, line_no bigint, line string",
    )
    got = {r.line_no: (r.kind, r.reason) for r in delivered.classify_lines(lines).collect()}
    expected = {i + 1: classify(t)[:2] for i, t in enumerate(raw)}
    assert got == expected
    row = delivered.parse_price_lines(lines).filter("line_no = 2").first()
    assert row.name == 'ACME "ONE", INC.' and row.volume == 100 and row.date == datetime.date(2004, 3, 7)
