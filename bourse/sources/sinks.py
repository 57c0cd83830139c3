"""Writing DataFrames as CSV and text, and numbering rows in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], name: str = "line_no") -> DataFrame:
    """Add a 1-based row number in the given total order without a single-task window.

    The sort range-partitions the rows; each partition numbers its rows from a
    monotonically increasing id, and a table of per-partition counts (one row
    per partition) gives each partition's offset. The sorted rows are
    checkpointed, as a second sort could cut them into other partitions.
    ``order`` must be a total order so that the numbering is deterministic.
    """
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    ).checkpoint()
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ordered.join(F.broadcast(parts.select("_part", "_first", "_offset")), "_part")
    number = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias(name)
    return numbered.select(*[c for c in df.columns], number)


def write_lines(
    lines: DataFrame,
    path: str,
    header: str | None = None,
    order: list[str] | None = None,
    single_file: bool = True,
) -> None:
    """Write the text column ``line`` of a DataFrame under ``path`` (overwritten).

    With ``single_file`` the lines go to one file, sorted by the ``order``
    columns when given, after the optional header. Otherwise the lines are
    written in parallel; the header then starts the first part file, so the
    parts read in name order form one headed file.
    """
    order = list(order or [])
    body = lines.select(F.col("line").alias("value"), F.lit(1).alias("_k"), *order)
    if header is not None:
        head = lines.sparkSession.createDataFrame([(header, 0)], "value string, _k int")
        for c in order:
            head = head.withColumn(c, F.lit(None).cast(body.schema[c].dataType))
        # The header is the union's first partition, so it starts the first part file.
        body = head.coalesce(1).unionByName(body)
    out = body.repartition(1).sortWithinPartitions("_k", *order) if single_file else body
    out.select("value").write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back every written line as (line)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
