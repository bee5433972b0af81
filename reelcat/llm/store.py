"""Intermediate tables and files in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.sources.storage import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, below the session's shared checkpoint folder."""
    return shared_folder(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back: a lost executor then costs no earlier work, and its size is known to later joins."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Have a written table of a few short columns broadcast in joins if it is small; else Spark shuffles both sides."""
    return F.broadcast(table) if table.count() <= rows else table


def file_system(path: str):
    """The Arrow file system of a path or URI, and the name that it has there. Works in any task."""
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Have tasks hand rows of long texts to Python some megabytes at a time, in what is run within this block."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)
