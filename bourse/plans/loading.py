"""Loading delivered CSV lines into typed tables.

``restartable_line_load`` parses all pending files in one job and records them
afterwards. Each load has its own folder, named by the number after the last
recorded load. A run stopped before its files were recorded is not read, and the
next run replaces its folder, so no file is loaded twice or in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import cleaning, deliveries
from bourse.operators.layouts import merged_csv_line
from bourse.plans.storage import save_table, table_location
from bourse.plans.versions import VersionedTable
from bourse.schema import MERGED_COLUMNS
from bourse.sources import delivered
from bourse.sources.sinks import read_lines, write_lines

MERGED_HEADER = ",".join(MERGED_COLUMNS)
LOADED_COLUMNS = ("file_name", "line_no", "received_at") + MERGED_COLUMNS
LOADED = (
    "file_name string, line_no bigint, received_at timestamp, ticker string, open double, "
    "close double, adj_close double, low double, high double, volume bigint, date date, "
    "exchange string, name string, sector string, industry string"
)
UPSERTED = (
    "ticker string, open double, close double, adj_close double, low double, high double, volume bigint, "
    "date date, updated_at timestamp, source string, deliveries bigint"
)


def load_price_table(lines: DataFrame, table: str) -> DataFrame:
    """Replace the named table with the accepted rows of all lines; quarantine the rest."""
    save_table(delivered.rejected_price_lines(lines), f"{table}_rejected")
    return save_table(delivered.parse_price_lines(lines).select(*MERGED_COLUMNS), table)


def upsert_price_deliveries(prices: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """Merge accepted delivered lines into the price table keyed by (ticker, date).

    Only bars that change are written; the same files again write nothing.
    """
    save_table(delivered.rejected_price_lines(lines), f"{table}_rejected")
    merged = deliveries.upsert_price_deliveries(prices, delivered.parse_price_lines(lines))
    stored = VersionedTable(prices.sparkSession, table_location(prices.sparkSession, table), UPSERTED, ["date", "ticker"])
    stored.replace(stored.rows(), merged, stored.next_update())
    return stored.rows()


def write_load(lines: DataFrame, target_dir: str, load: int) -> None:
    """Parse lines and store accepted and rejected ones as one load; writing it again replaces it."""
    classified = delivered.classify_lines(lines).where(F.col("kind").isin("accepted", "rejected"))
    text = F.when(F.col("kind") == "rejected", F.col("line")).alias("line")
    rows = classified.select(*LOADED_COLUMNS, text, "reason", "kind")
    rows.write.mode("overwrite").partitionBy("kind").parquet(f"{target_dir}/lines/load={load}")


def _stored_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.schema(f"{LOADED}, line string, reason string, load bigint, kind string").parquet(f"{target_dir}/lines")


def accepted_rows(spark: SparkSession, target_dir: str) -> DataFrame:
    return _stored_lines(spark, target_dir).where("kind = 'accepted'").select(*LOADED_COLUMNS)


def rejected_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    return _stored_lines(spark, target_dir).where("kind = 'rejected'").select("file_name", "line_no", "line", "reason")


def restartable_line_load(spark: SparkSession, lines: DataFrame, target_dir: str, max_files: int | None = None) -> DataFrame:
    """Load the files of ``lines`` that ``target_dir`` does not have yet and return all loaded rows.

    ``max_files`` loads only the first files by (received_at, file_name) and leaves the rest to the next run.
    """
    base = target_dir.rstrip("/")
    progress = f"{base}/progress"
    spark.createDataFrame([], "file_name string").write.mode("ignore").parquet(f"{progress}/load=-1")
    done = spark.read.schema("file_name string, load bigint").parquet(progress)
    last = done.agg(F.max("load")).first()[0]
    load = 0 if last is None else last + 1
    same_file = lines["file_name"].eqNullSafe(done["file_name"])
    pending = lines.join(done, same_file, "left_anti")
    files = pending.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    if max_files is not None:
        files = files.orderBy("received_at", "file_name").limit(max_files).checkpoint()
        pending = pending.join(files.select(F.col("file_name").alias("chosen")), F.col("file_name").eqNullSafe(F.col("chosen")), "left_semi")
    write_load(pending, base, load)
    files.select("file_name").write.mode("overwrite").parquet(f"{progress}/load={load}")
    return accepted_rows(spark, base)


def merged_csv_export(prices: DataFrame, listings: DataFrame, output_dir: str, single_file: bool = False) -> DataFrame:
    """Write the merged daily table as headed CSV and return the written lines.

    ``single_file`` writes one file through one task; ``single_file=False``
    writes part files in parallel, the header starting the first part.
    """
    merged = cleaning.prepare_dataset(prices, listings)
    write_lines(merged_csv_line(merged), output_dir, MERGED_HEADER, single_file=single_file)
    return read_lines(prices.sparkSession, output_dir)
