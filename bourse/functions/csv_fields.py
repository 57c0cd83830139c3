"""Splitting one CSV line into fields with double-quote quoting, as JVM expressions.

A field that starts with a double quote is quoted: it runs to the closing quote
(commas included), a doubled quote inside stands for one quote, and text after
the closing quote up to the next comma is kept as is. A quote that is never
closed runs to the end of the line. A field that does not start with a quote
ends at the next comma and keeps any quotes literally. This is the behaviour of
common RFC 4180 readers on well-formed and on slightly broken lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field preceded by its separating comma (a comma is prepended to the line).
# Runs are matched possessively: the regex engine then needs no stack for long fields.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+)?|[^",][^,]*+|)'
# A quoted field: the quoted content, then whatever follows the closing quote.
_QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?$'


def strip_one_cr(line: Column) -> Column:
    """Drop one trailing carriage return, left by files with CRLF line ends."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """array<string> of the raw (still quoted) fields of a line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(raw: Column) -> Column:
    """The text a raw field stands for; an empty unquoted field stays ''."""
    content = F.replace(F.regexp_extract(raw, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(
        raw.startswith('"'), F.concat(content, F.regexp_extract(raw, _QUOTED, 2))
    ).otherwise(raw)
