"""CSV files with Spark's own reader and writer: typed, text-only and inferred
scans, headed and fully quoted sinks, and appends to a dataset folder.

Quotes inside quoted fields are doubled (``escape='"'``), the convention of the
delivered files; Spark's default backslash escape would misread them. Spaces at a
field's ends are kept, which Spark's writer would remove.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bourse.functions.expressions import null_if_spelled
from bourse.schema import MERGED, NULL_SPELLINGS

WRITTEN = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType = MERGED, strict: bool = True) -> DataFrame:
    """Read quoted CSV with a declared schema, skipping each file's header line.

    ``strict`` fails on a malformed value; otherwise the value becomes NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def csv_scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Column names from the header, every column as text."""
    return spark.read.option("header", "true").option("escape", '"').option("recursiveFileLookup", "true").csv(path)


def csv_scan_null_tokens(
    spark: SparkSession, path: str, schema: StructType, spellings: Iterable[str] = NULL_SPELLINGS
) -> DataFrame:
    """Read headed CSV with fields that equal one of ``spellings`` as NULL, in columns of any type.

    Columns are found by their name in the header. Any other value must fit its column's type.
    """
    text = csv_scan_text(spark, path)
    return text.select(*[null_if_spelled(f"`{f.name}`", spellings).cast(f.dataType).alias(f.name) for f in schema])


def csv_sink(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with headed CSV; one file for bounded outputs such as reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(header="true", **WRITTEN).csv(path)


def csv_sink_quoted(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV that quotes every field, without a header."""
    df.write.mode("overwrite").options(header="false", quoteAll="true", **WRITTEN).csv(path)


def csv_append(df: DataFrame, path: str) -> None:
    """Add rows to a headed CSV dataset folder: new headed part files, existing files stay."""
    df.write.mode("append").options(header="true", **WRITTEN).csv(path)


def drop_header_rows(df: DataFrame, first_column: str = "ticker") -> DataFrame:
    """Drop rows that repeat the header, wherever they occur (text columns)."""
    return df.filter(~F.col(first_column).eqNullSafe(F.lit(first_column)))
