"""Session helpers: the shared work folder and a local session for command-line runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location (``spark.checkpoint.dir``).

    Jobs write stage tables, reports and checkpoints there, so every executor
    can read what another wrote and a lost executor loses nothing. The setting comes
    first: a later session finds the same folder by it, whereas Spark's own checkpoint
    folder below it is new for each session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return "/".join([base.rstrip("/"), "bourse", *parts])


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside delete their shuffle files when they end, not when the garbage collector finds them.

    For results that are written or collected once; several such steps then need the disk of the largest alone.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def local_session(app_name: str = "bourse", cores: str = "*") -> SparkSession:
    """A local session with adaptive execution and UTC time, for command-line runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
