"""Scalar column expressions: null spellings, percent change, rounding, text layout.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bourse.schema import NULL_SPELLINGS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_spelled(c: str | Column, spellings: Iterable[str] = NULL_SPELLINGS) -> Column:
    """NULL when the text equals one of the missing-value spellings, else the text."""
    c = col(c)
    return F.when(~c.isin(list(spellings)), c)


def percent_change(first: str | Column, last: str | Column) -> Column:
    """((last - first) / first) * 100 in doubles, NULL when first is 0 or NULL."""
    a, b = col(first), col(last)
    return F.when(a != 0, ((b - a) / a) * F.lit(100.0))


def round2(x: str | Column) -> Column:
    """ROUND(x * 100) / 100 with halves away from zero; -0.0 comes out as 0.0."""
    return F.round(col(x) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def shortest_decimal(x: str | Column) -> Column:
    """A double as its shortest round-trip decimal, with a fractional digit and no exponent.

    Spark prints doubles in scientific notation at and above 1e7 and below 1e-3
    (for example ``1.23456789E7``). There the decimal point is moved within the
    text, so no digit changes at any magnitude.
    """
    s = col(x).cast("string")
    part = lambda group: F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]*?)0*E(-?[0-9]+)$", group)
    digits, whole = F.concat(part(2), part(3)), part(4).try_cast("int") + 1
    zeros = lambda n: F.repeat(F.lit("0"), n)
    plain = (
        F.when(whole <= 0, F.concat(F.lit("0."), zeros(-whole), digits))
        .when(whole >= F.length(digits), F.concat(digits, zeros(whole - F.length(digits)), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), whole), F.lit("."), F.substring(digits, whole + 1, F.length(digits))))
    )
    return F.when(s.contains("E"), F.concat(part(1), plain)).otherwise(s)


def fixed2(x: str | Column) -> Column:
    """Two decimals, as in the console layout; NULL stays NULL."""
    return F.when(col(x).isNotNull(), F.format_string("%.2f", col(x)))


def pad_right(text: str | Column, width: int) -> Column:
    """Left-align text in a field of the given width, padding with spaces, never cutting."""
    return F.format_string(f"%-{width}s", F.coalesce(col(text), F.lit("")))


def leader_label(ticker: str | Column, value: Column) -> Column:
    """``TICKER (value)``, the way leaders are printed in the industry report."""
    return F.concat(col(ticker), F.lit(" ("), value, F.lit(")"))


def csv_quote(text: str | Column, always: bool = False) -> Column:
    """Quote a text field for CSV: enclose in double quotes and double inner quotes.

    With ``always=False`` only text holding a comma, quote or line break is quoted.
    """
    c = col(text)
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    if always:
        return quoted
    return F.when(c.rlike('[,"\r\n]'), quoted).otherwise(c)


def first_token(text: str | Column, sep: str) -> Column:
    """The text before the first separator (the whole text when there is none)."""
    return F.get(F.split(col(text), sep, -1), 0)


def strip_spaces(text: str | Column) -> Column:
    """Remove every space, as in padded ticker lists."""
    return F.replace(col(text), F.lit(" "), F.lit(""))
