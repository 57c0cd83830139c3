"""Tables kept as versions of their rows, so that an update never rewrites stored files.

Each update writes one folder with the new version of every row it changes and a
mark for every row it removes. Writing the same update again replaces that folder
alone. Readers take the latest version of each key; a table of a single update is read
as it is, without a shuffle. Every sixteen updates the current
rows are also written as one snapshot; readers then begin with the last finished
snapshot and take only the updates after it, however many there were before.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Updates after a snapshot before the next one is written.
SNAPSHOT_EVERY = 16


class VersionedTable:
    """Rows of ``schema`` in ``folder``, one per combination of ``keys`` (NULL equal to NULL)."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]):
        self._spark, self._folder, self._keys = spark, folder.rstrip("/"), list(keys)
        empty = spark.createDataFrame([], f"{schema}, removed boolean")
        empty.write.mode("ignore").parquet(f"{self._folder}/update=-1")
        self._schema = f"{schema}, removed boolean, update bigint"
        self._columns = empty.drop("removed").columns
        # Beside the table, as its own folder holds nothing but updates.
        self._snapshots, self._finished = f"{self._folder}.snapshots", f"{self._folder}.finished-snapshots"
        spark.createDataFrame([], "up_to bigint").write.mode("ignore").parquet(self._finished)

    def _versions(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder)

    def _last_snapshot(self, before: int | None) -> int | None:
        """The last update in the newest finished snapshot, all of whose updates come before ``before``."""
        finished = self._spark.read.schema("up_to bigint").parquet(self._finished)
        return finished.where(F.lit(True) if before is None else F.col("up_to") < before).agg(F.max("up_to")).first()[0]

    def next_update(self) -> int:
        """The number after the last update that stored anything."""
        last = self._versions().agg(F.max("update")).first()[0]
        return 0 if last is None else last + 1

    def rows(self, before: int | None = None) -> DataFrame:
        """The current rows, or those before update ``before``. Filters on key columns reach the files."""
        versions, snapshot = self._versions(), self._last_snapshot(before)
        if before is not None:
            versions = versions.where(F.col("update") < before)
        if snapshot is not None:
            base = self._spark.read.schema(self._schema).parquet(f"{self._snapshots}/{snapshot}")
            versions = versions.where(F.col("update") > snapshot).unionByName(base)
        first, last = versions.agg(F.min("update"), F.max("update")).first()
        if first != last:
            # Column by column, as Spark would sort all rows to aggregate structs.
            values = [c for c in (*self._columns, "removed") if c not in self._keys]
            versions = versions.groupBy(*self._keys).agg(*(F.max_by(c, "update").alias(c) for c in values))
        return versions.where("not removed").select(*self._columns)

    def changes(self, update: int) -> DataFrame:
        """The new versions that one update stored, with ``removed`` for rows that left the table."""
        return self._versions().where(F.col("update") == update).select(*self._columns, "removed")

    def count_changes(self, update: int) -> DataFrame:
        """One row: rows_before the update and after it, and the keys it added, removed and changed."""
        before = self.rows(before=update)
        old = before.select(*[F.col(k).alias(f"_{k}") for k in self._keys], F.lit(True).alias("_old"))
        same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self._keys))
        kept, known = ~F.col("removed"), F.col("_old").isNotNull()
        counts = self.changes(update).join(old, same, "left").agg(
            F.count_if(kept & ~known).alias("added"), F.count_if(~kept & known).alias("removed"), F.count_if(kept & known).alias("changed")
        )
        n = F.lit(before.count())
        return counts.select(n.alias("rows_before"), (n + F.col("added") - F.col("removed")).alias("rows_after"), "added", "removed", "changed")

    def snapshot(self, before: int) -> None:
        """Write the rows before update ``before`` in one piece. Readers use it once it is finished."""
        rows = self.rows(before).withColumns({"removed": F.lit(False), "update": F.lit(before - 1).cast("bigint")})
        rows.write.mode("overwrite").parquet(f"{self._snapshots}/{before - 1}")
        self._spark.createDataFrame([(before - 1,)], "up_to bigint").write.mode("append").parquet(self._finished)

    def write(self, changed: DataFrame, update: int) -> None:
        """Store the rows of ``changed``, of which those marked ``removed`` leave the table, as one update.

        ``changed`` holds at most one row per key.
        """
        if "removed" not in changed.columns:
            changed = changed.withColumn("removed", F.lit(False))
        rows = changed.select(*self._columns, "removed").sortWithinPartitions(*self._keys)
        rows.write.mode("overwrite").parquet(f"{self._folder}/update={update}")
        # This update may be written again, earlier ones are settled.
        if update - (self._last_snapshot(update) or 0) > SNAPSHOT_EVERY:
            self.snapshot(update)

    def replace(self, old: DataFrame, new: DataFrame, update: int) -> None:
        """Turn the stored rows ``old`` into ``new``, storing only what differs."""
        old, new = old.select(*self._columns), new.select(*self._columns)
        gone = old.select(*self._keys).subtract(new.select(*self._keys)).withColumn("removed", F.lit(True))
        changed = new.subtract(old).withColumn("removed", F.lit(False))
        changed = changed.unionByName(gone, allowMissingColumns=True).checkpoint()
        if not changed.isEmpty():
            self.write(changed, update)
