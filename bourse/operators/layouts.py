"""Text layouts of the three reports: quoted CSV, record text lines, fixed width.

Each layout returns (report, line_no, line), numbered in report order:
report 1 by ticker, then year; report 2 by sector, then change descending
(NULL last), industry and year; report 3 by tickers, then years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.expressions import csv_quote, fixed2, leader_label, pad_right, shortest_decimal
from bourse.sources.sinks import number_rows

YEARLY_TITLES = ("Ticker", "Name", "Year", "Percent Change", "Min Price", "Max Price", "Avg Volume")
INDUSTRY_TITLES = (
    "Sector",
    "Year",
    "Industry",
    "Industry price change %",
    "Max increase ticker (increase %)",
    "Max volume ticker (volume)",
)
TREND_TITLES = ("Tickers", "Years", "Percent Changes")
YEARLY_WIDTHS = (10, 40, 4, 16, 16, 16, 16)
INDUSTRY_WIDTHS = (30, 4, 60, 35, 35, 30)
TREND_WIDTHS = (30, 30, 30)


def yearly_order() -> list[Column]:
    return [F.col("ticker"), F.col("year"), F.col("name")]


def industry_order() -> list[Column]:
    return [F.col("sector"), F.col("industry_pct_change").desc_nulls_last(), F.col("industry"), F.col("year")]


def trend_order() -> list[Column]:
    return [F.col("tickers"), F.col("years")]


def _text(c) -> Column:
    """NULL as empty text."""
    return F.coalesce(c if isinstance(c, Column) else F.col(c), F.lit(""))


def _num(c) -> Column:
    return _text(shortest_decimal(c))


def _joined(array_col: str, sep: str, fmt=None, suffix: str = "") -> Column:
    items = F.col(array_col)
    if fmt is not None:
        items = F.transform(items, fmt)
    if suffix:
        items = F.transform(items, lambda x: F.concat(x, F.lit(suffix)))
    return F.array_join(items, sep, "")


def _numbered(report: int, df: DataFrame, line: Column, order: list[Column], header: str | None) -> DataFrame:
    body = number_rows(df.withColumn("line", line), order)
    body = body.select(F.lit(report).alias("report"), F.col("line_no").cast("int"), "line")
    if header is None:
        return body
    first = body.sparkSession.createDataFrame([(report, 0, header)], "report int, line_no int, line string")
    return first.unionByName(body).select("report", (F.col("line_no") + 1).cast("int").alias("line_no"), "line")


def quoted_csv_lines(yearly: DataFrame, industry: DataFrame, trends: DataFrame) -> DataFrame:
    """Every field double-quoted, inner quotes doubled, no header."""
    def q(c: Column) -> Column:
        return csv_quote(_text(c), always=True)

    def row(*fields: Column) -> Column:
        return F.concat_ws(",", *[q(f) for f in fields])

    r1 = row(F.col("ticker"), F.col("name"), F.col("year").cast("string"), _num("pct_change"),
             _num("min_price"), _num("max_price"), _num("avg_volume"))
    r2 = row(F.col("sector"), F.col("year").cast("string"), F.col("industry"), _num("industry_pct_change"),
             F.col("top_gainer"), _num("top_gainer_pct"), F.col("top_volume_ticker"), F.col("top_volume").cast("string"))
    r3 = row(_joined("tickers", ","), _joined("years", ",", lambda y: y.cast("string")),
             _joined("pct_changes", ",", shortest_decimal))
    return (
        _numbered(1, yearly, r1, yearly_order(), None)
        .unionByName(_numbered(2, industry, r2, industry_order(), None))
        .unionByName(_numbered(3, trends, r3, trend_order(), None))
    )


def text_lines(yearly: DataFrame, industry: DataFrame, trends: DataFrame) -> DataFrame:
    """Record-by-record text: comma-space lists with quoted names, tuple text for trends."""
    def quoted(c: str) -> Column:
        return F.concat(F.lit('"'), _text(c), F.lit('"'))

    r1 = F.concat_ws(", ", _text("ticker"), quoted("name"), F.col("year").cast("string"),
                     _num("pct_change"), _num("min_price"), _num("max_price"), _num("avg_volume"))
    r2 = F.concat_ws(
        ",",
        quoted("sector"),
        F.col("year").cast("string"),
        quoted("industry"),
        _num("industry_pct_change"),
        leader_label(_text("top_gainer"), _num("top_gainer_pct")),
        leader_label(_text("top_volume_ticker"), _text(F.col("top_volume").cast("string"))),
    )
    r3 = F.concat(
        F.lit("('"), _joined("tickers", ", "),
        F.lit("', '"), _joined("years", " ", lambda y: y.cast("string")),
        F.lit("', '"), _joined("pct_changes", " ", shortest_decimal),
        F.lit("')"),
    )
    return (
        _numbered(1, yearly, r1, yearly_order(), ",".join(YEARLY_TITLES))
        .unionByName(_numbered(2, industry, r2, industry_order(), ", ".join(INDUSTRY_TITLES)))
        .unionByName(_numbered(3, trends, r3, trend_order(), None))
    )


def _fixed(fields, widths) -> Column:
    return F.concat_ws("\t", *[pad_right(f, w) for f, w in zip(fields, widths)])


def _fixed_titles(titles, widths) -> str:
    return "\t".join(t.ljust(w) for t, w in zip(titles, widths))


def fixed_width_lines(yearly: DataFrame, industry: DataFrame, trends: DataFrame) -> DataFrame:
    """Tab-separated fields, left-aligned and padded to fixed widths (never cut), titles first."""
    r1 = _fixed(
        [F.col("ticker"), F.col("name"), F.col("year").cast("string"), fixed2("pct_change"),
         fixed2("min_price"), fixed2("max_price"), fixed2("avg_volume")],
        YEARLY_WIDTHS,
    )
    r2 = _fixed(
        [F.col("sector"), F.col("year").cast("string"), F.col("industry"), fixed2("industry_pct_change"),
         leader_label(_text("top_gainer"), _text(fixed2("top_gainer_pct"))),
         leader_label(_text("top_volume_ticker"), _text(F.col("top_volume").cast("string")))],
        INDUSTRY_WIDTHS,
    )
    r3 = _fixed(
        [_joined("tickers", ","), _joined("years", ", ", lambda y: y.cast("string")),
         _joined("pct_changes", ", ", shortest_decimal, suffix="%")],
        TREND_WIDTHS,
    )
    return (
        _numbered(1, yearly, r1, yearly_order(), _fixed_titles(YEARLY_TITLES, YEARLY_WIDTHS))
        .unionByName(_numbered(2, industry, r2, industry_order(), _fixed_titles(INDUSTRY_TITLES, INDUSTRY_WIDTHS)))
        .unionByName(_numbered(3, trends, r3, trend_order(), _fixed_titles(TREND_TITLES, TREND_WIDTHS)))
    )


def merged_csv_line(merged: DataFrame) -> DataFrame:
    """One CSV line per merged row: text quoted only when needed, shortest doubles,
    integer volume, ISO date, NULL as empty."""
    fields = []
    for c, t in merged.dtypes:
        if t == "double":
            fields.append(_num(c))
        elif t == "date":
            fields.append(_text(F.date_format(c, "yyyy-MM-dd")))
        elif t == "string":
            fields.append(_text(csv_quote(F.col(c))))
        else:
            fields.append(_text(F.col(c).cast("string")))
    return merged.select(F.concat_ws(",", *fields).alias("line"))
