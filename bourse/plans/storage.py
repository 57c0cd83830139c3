"""Named tables and folders in the shared work location.

Tables are Parquet folders under ``spark.checkpoint.dir`` registered in the
session catalog, so any executor can read them and they outlive a lost task. With
``spark.checkpoint.dir`` set, later sessions find them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bourse.session import shared_folder

# The only column of what is left of a dropped table.
DROPPED = "dropped_table"


def table_location(spark: SparkSession, name: str) -> str:
    return shared_folder(spark, "tables", name)


def save_table(
    df: DataFrame, name: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the named table (replacing its contents) and return the table."""
    spark = df.sparkSession
    writer = df.write.mode(mode).format("parquet").option("path", table_location(spark, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(name)


def find_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The named table, also if an earlier session stored it; None if there is none or it was dropped."""
    if not spark.catalog.tableExists(name):
        location = table_location(spark, name)
        try:
            stored = spark.read.parquet(location).columns
        except AnalysisException:
            # Nothing was ever stored there, or its first write did not finish.
            return None
        if stored == [DROPPED]:
            return None
        spark.catalog.createTable(name, location, "parquet")
    return spark.table(name)


def create_table_if_absent(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the named table only when no session has stored one; return the table."""
    found = find_table(df.sparkSession, name)
    return save_table(df, name) if found is None else found


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table for this and later sessions. A mark without rows takes the place of its contents."""
    if find_table(spark, name) is not None:
        spark.sql(f"DROP TABLE `{name}`")
        spark.createDataFrame([], f"{DROPPED} int").write.mode("overwrite").parquet(table_location(spark, name))


def save_split(df: DataFrame, condition: Column, where_true: str, where_false: str, false_columns: Sequence[str]) -> DataFrame:
    """Write ``df`` once as two named tables, replacing both, and return the first.

    Rows that fulfil ``condition`` go to ``where_true``, all others (also those for
    which it is NULL) to ``where_false``, a table with ``false_columns`` only.
    """
    spark, folder = df.sparkSession, table_location(df.sparkSession, f"{where_true}.split")
    kind = F.when(condition, where_true).otherwise(where_false)
    df.withColumn("table", kind).write.mode("overwrite").partitionBy("table").parquet(folder)
    for name, columns in ((where_true, df.columns), (where_false, false_columns)):
        schema = StructType([df.schema[c] for c in columns])
        path = f"{folder}/table={name}"
        # An empty file, so that a table without rows exists as well.
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path, "parquet", schema)
    return spark.table(where_true)
