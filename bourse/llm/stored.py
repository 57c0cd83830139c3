"""Intermediate tables in the shared folder, so that a lost executor costs no earlier stage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bourse.session import brief_shuffles, shared_folder


def _written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    path = shared_folder(df.sparkSession, "llm", f"{name}-{uuid4().hex}")
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet below ``spark.checkpoint.dir`` and returns the table read back."""
    return _written(df, name)[0]


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like :func:`stored` whose tables are deleted when the block ends."""
    made = []

    def store(df: DataFrame, name: str) -> DataFrame:
        table, path = _written(df, name)
        made.append(path)
        return table

    try:
        yield store
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
