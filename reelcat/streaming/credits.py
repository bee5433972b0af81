"""Ingest credit CSV files as they arrive in a watched folder.

Each arriving file is read whole as text (one row per file, as Spark's own
multi-line CSV reader reads a file in one task), split into its physical lines
and judged with the same validation as the batch loader, so a file is either
loaded completely or not at all. Valid files' records are appended to the
credits table; invalid files are listed in a quarantine table with the line
where their first bad record starts, and the reason.

Micro-batch ``n`` writes its rows to folders of its own and then a commit
marker. A restart re-runs an unfinished batch over the same files, rewriting
the same folders, so no file is lost or loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.sources import delivery
from reelcat.sources.storage import COMMITS, list_names, touch

CREDIT_COLUMNS = ["source_file", "source_line", "actor_id", "movie_id", "role"]


def file_lines(files: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` from ``(file_name, value)`` whole-file rows."""
    text = F.regexp_replace("value", r"\n\z", "")
    return files.select("file_name", F.posexplode(F.split(text, "\n", -1)).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def arriving_files(spark: SparkSession, watched: str, files_per_batch: int | None = None) -> DataFrame:
    """Files matching ``roles_*.csv`` under ``watched`` as a stream of ``(file_name, value)``."""
    reader = spark.readStream.option("pathGlobFilter", "roles_*.csv")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # ``text`` sets wholetext itself (default False), so it is passed here, not as an option.
    return reader.text(watched, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), "value")


def ingest_batch(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Credit rows of the valid files and the quarantine list of the invalid ones."""
    lines = file_lines(files)
    classified = delivery.classify_lines(lines)
    validation = delivery.validate_files(lines, classified)
    credits = delivery.load_roles(lines, validation, classified)
    quarantine = delivery.refused_files(lines, validation, classified)
    return credits.select(*CREDIT_COLUMNS), quarantine


def ingest_credit_stream(
    spark: SparkSession,
    watched: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start ingesting credit files from ``watched``; tables are kept under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:012d}"
        files = batch.checkpoint(eager=True)
        credits, quarantine = ingest_batch(files)
        credits.write.mode("overwrite").parquet(f"{root}/credits/{name}")
        quarantine.write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
        touch(spark, f"{root}/{COMMITS}/{name}")

    writer = (
        arriving_files(spark, watched, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _committed_paths(spark: SparkSession, root: str, table: str) -> list[str]:
    return [f"{root}/{table}/{n}" for n in list_names(spark, f"{root}/{COMMITS}")]


def read_credits(spark: SparkSession, root: str) -> DataFrame:
    """Every credit row ingested by committed batches; none before the first file arrives."""
    paths = _committed_paths(spark, root, "credits")
    if not paths:
        return spark.createDataFrame([], "source_file string, source_line long, actor_id long, movie_id long, role string")
    return spark.read.parquet(*paths).select(*CREDIT_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Files refused by committed batches, each once, with the first bad line and the reason."""
    paths = _committed_paths(spark, root, "quarantine")
    if not paths:
        return spark.createDataFrame([], "file_name string, first_bad_line long, bad_line string, reason string")
    return spark.read.parquet(*paths)
