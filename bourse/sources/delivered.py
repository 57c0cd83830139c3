"""Delivered CSV files: reading a folder into numbered lines, and parsing lines.

Delivered files use the merged layout (twelve fields: the eight price columns,
then exchange, name, sector and industry), comma separated with double-quote
quoting. Lines are validated one by one: each line is a header, blank, accepted
as a typed price row, or rejected with the first reason that applies.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.functions.csv_fields import raw_fields, strip_one_cr, unquote
from bourse.functions.expressions import null_if_spelled
from bourse.schema import MERGED_COLUMNS

# A price: a signed decimal with an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A volume: a whole number, optionally written with a zero fraction (15240.0).
_WHOLE = r"^[+-]?[0-9]+(\.0+)?$"
# A date: year-month-day with a 4-digit year and 1- or 2-digit month and day.
_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

REJECT_REASONS = ("field_count", "missing_ticker", "bad_date", "missing_date", "bad_number")
PRICE_FIELDS = ("open", "close", "adj_close", "low", "high")


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under a folder as (file_name, received_at, line_no, line).

    file_name is the path relative to the folder and received_at the file's
    modification time. Files are read with Spark's splittable text source, so a
    large file is spread over many tasks; a line's number is its split's line
    offset within the file plus its position in the split. Lines are split on
    line feeds only, so a carriage return before it stays on the line.
    """
    base = folder.rstrip("/")
    scan = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(base)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            # Consecutive within a task, and a split is read whole by one task.
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    splits = scan.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    relative = r"^.*?\Q" + re.sub(r"^file:", "", base) + r"\E/"
    # One row per file split: small beside the lines, which then need no shuffle.
    return scan.join(F.broadcast(splits), ["_path", "_block"]).select(
        F.regexp_replace("_path", relative, "").alias("file_name"),
        "received_at",
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "line",
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Add _text (line without one trailing CR), _fields (unquoted texts) and
    _values (the texts with missing-value spellings as NULL)."""
    staged = lines.withColumn("_text", strip_one_cr(F.col("line")))
    staged = staged.withColumn("_fields", F.transform(raw_fields(F.col("_text")), unquote))
    return staged.withColumn("_values", F.transform("_fields", lambda t: null_if_spelled(t)))


def _is_number(c: Column, pattern: str) -> Column:
    return c.isNull() | c.rlike(pattern)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line; add kind (header/blank/accepted/rejected), reason and typed fields.

    Input columns: file_name, received_at, line_no, line. A trailing carriage
    return is dropped first. A field equal to a missing-value spelling is NULL.
    Rejection reasons, first that applies: field_count (not 12 fields),
    missing_ticker, bad_date, missing_date, bad_number.
    """
    staged = split_lines(lines)
    texts = [F.get(F.col("_values"), i).alias(f"_{c}") for i, c in enumerate(MERGED_COLUMNS)]
    staged = staged.select(
        "file_name",
        "received_at",
        "line_no",
        "line",
        "_text",
        F.size("_fields").alias("_n_fields"),
        F.get(F.col("_fields"), 0).alias("_first"),
        *texts,
    )
    prices_ok = F.lit(True)
    for c in PRICE_FIELDS:
        prices_ok = prices_ok & _is_number(F.col(f"_{c}"), _DECIMAL)
    volume_text = F.regexp_replace(F.col("_volume"), r"\.0+$", "")
    volume = volume_text.try_cast("bigint")
    numbers_ok = prices_ok & (F.col("_volume").isNull() | (F.col("_volume").rlike(_WHOLE) & volume.isNotNull()))
    date = F.when(F.col("_date").rlike(_DATE), F.try_to_date(F.col("_date"), "yyyy-M-d"))
    reason = (
        F.when(F.col("_n_fields") != 12, "field_count")
        .when(F.col("_ticker").isNull(), "missing_ticker")
        .when(F.col("_date").isNotNull() & date.isNull(), "bad_date")
        .when(F.col("_date").isNull(), "missing_date")
        .when(~numbers_ok, "bad_number")
    )
    kind = (
        F.when(F.col("_text") == "", "blank")
        .when(F.col("_first") == "ticker", "header")
        .when(reason.isNull(), "accepted")
        .otherwise("rejected")
    )
    typed = [F.col("_ticker").alias("ticker")]
    typed += [F.col(f"_{c}").try_cast("double").alias(c) for c in PRICE_FIELDS]
    typed += [volume.alias("volume"), date.alias("date")]
    typed += [F.col(f"_{c}").alias(c) for c in ("exchange", "name", "sector", "industry")]
    reason = F.when(kind == "rejected", reason)
    # The parsed row comes out of a one-row generator: filters on its fields
    # stay above it, so each line is parsed once however the result is filtered.
    parsed = F.inline(F.array(F.struct(kind.alias("kind"), reason.alias("reason"), *typed)))
    return staged.select("file_name", "received_at", "line_no", "line", parsed)


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed merged rows, with their file, line number and arrival time."""
    return classify_lines(lines).filter(F.col("kind") == "accepted").select(
        "file_name", "line_no", "received_at", *MERGED_COLUMNS
    )


def rejected_price_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: lines that cannot become price rows, with the stored text and reason."""
    return classify_lines(lines).filter(F.col("kind") == "rejected").select(
        "file_name", "line_no", "line", "reason"
    )


def delivery_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: arrival time and counts of all, header, blank, accepted and rejected lines."""
    k = F.col("kind")
    return classify_lines(lines).groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(k == "header").alias("header_lines"),
        F.count_if(k == "blank").alias("blank_lines"),
        F.count_if(k == "accepted").alias("accepted"),
        F.count_if(k == "rejected").alias("rejected"),
    )


def csv_scan_strings(lines: DataFrame) -> DataFrame:
    """Delivered lines as text columns named by each file's first line.

    Every line but the first and empty ones gives a row; a header repeated
    later is an ordinary row. An empty unquoted field is NULL, any other text is
    kept as is; missing trailing fields are NULL and extra fields are dropped.
    The column names come from the header of the first file by name; all files
    share one layout. Without any header the merged layout's names are used.
    """
    header = lines.filter("line_no = 1").agg(F.min_by("line", "file_name")).first()[0]
    names = next(csv.reader([header.rstrip("\r")])) if header else MERGED_COLUMNS
    staged = lines.withColumn("_text", strip_one_cr(F.col("line"))).filter(
        (F.col("_text") != "") & (F.col("line_no") != 1)
    )
    staged = staged.withColumn(
        "_cells", F.transform(raw_fields(F.col("_text")), lambda r: F.when(r != "", unquote(r)))
    )
    cols = [F.get(F.col("_cells"), i).alias(c) for i, c in enumerate(names)]
    return staged.select("file_name", "line_no", *cols)


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of delivered CSV files, naming columns from the header and
    inferring each column's type from the data (an extra pass over the files)."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("escape", '"')
        .option("recursiveFileLookup", "true")
        .csv(folder)
    )
