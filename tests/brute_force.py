"""Plain-Python versions of some queries, written from their rules, used as oracles."""

from __future__ import annotations

import csv
import datetime
import re

from bourse.schema import MERGED_COLUMNS, NULL_SPELLINGS

_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_WHOLE = re.compile(r"[+-]?[0-9]+(\.0+)?")
_DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def classify(line: str):
    """(kind, reason, values) for one delivered line."""
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank", None, None
    fields = next(csv.reader([text]))
    if fields[0] == "ticker":
        return "header", None, None
    if len(fields) != 12:
        return "rejected", "field_count", None
    vals = [None if f in NULL_SPELLINGS else f for f in fields]
    row = dict(zip(MERGED_COLUMNS, vals))
    if row["ticker"] is None:
        return "rejected", "missing_ticker", None
    date = None
    if row["date"] is not None:
        m = _DATE.fullmatch(row["date"])
        try:
            date = datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3))) if m else None
        except ValueError:
            date = None
        if date is None:
            return "rejected", "bad_date", None
    else:
        return "rejected", "missing_date", None
    for c in ("open", "close", "adj_close", "low", "high"):
        if row[c] is not None and not _DEC.fullmatch(row[c]):
            return "rejected", "bad_number", None
    if row["volume"] is not None and not _WHOLE.fullmatch(row["volume"]):
        return "rejected", "bad_number", None
    out = dict(row)
    for c in ("open", "close", "adj_close", "low", "high"):
        out[c] = None if row[c] is None else float(row[c])
    out["volume"] = None if row["volume"] is None else int(row["volume"].split(".")[0])
    out["date"] = date
    return "accepted", None, out
