"""Column-level helpers: renaming projections, casts, NULL checks and year filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns: ``{"source": "target", ...}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def cast_columns(df: DataFrame, schema: StructType, strict: bool = True) -> DataFrame:
    """Cast text columns to the schema's types; ``strict`` fails on malformed values,
    otherwise they become NULL."""
    def cast(c: str, t) -> Column:
        return F.col(c).cast(t) if strict else F.col(c).try_cast(t)

    return df.select(*[cast(f.name, f.dataType).alias(f.name) for f in schema.fields])


def any_null(columns) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows holding a NULL in any column."""
    return df.filter(any_null(df.columns))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows without any NULL."""
    return df.dropna(how="any")


def filter_min_year(df: DataFrame, year: int, date_column: str = "date") -> DataFrame:
    """Rows dated in ``year`` or later, as a date comparison that reaches the Parquet scan."""
    return df.filter(F.col(date_column) >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
