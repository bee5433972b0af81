"""Streaming jobs over the collection's edit feed.

The feed arrives as Parquet files in a folder, in arrival order. Copies of a
re-delivered edit are identical rows, including ``received_at``, so
``dropDuplicatesWithinWatermark`` on ``edit_id`` with an arrival watermark
removes them while keeping the dedup state bounded.

**Applying the feed.** Each micro-batch keeps, per entry, the last applying
edit by ``(edited_at, edit_id)``, and merges it with the entry states left by
the previous batch by the same maximum. The merge is commutative and
idempotent, so arrival order, late edits and a batch run twice after a restart
all give the same states. Deleted entries stay as tombstones, so that an
older late edit cannot bring them back. Batch ``n`` writes its states to its
own folder and then a commit marker; a restarted batch ``n`` rewrites the
same folder from the same input.

**Hourly counts.** Edits count when they arrived at most a day after they were
made. An hour of editing is closed once an edit has arrived a day after its
end: edits come in order of arrival, so none that counts can follow. What an edit says
of its own time closes nothing, so a wrong clock loses no other edit. Each batch adds its
counts to those of the hours still open, writes the hours that it closes once, and
passes on the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.functions.columns import norm_op
from reelcat.operators.collection import APPLYING_OPS, COLLECTION_COLUMNS, DAY_US, HOUR_US, hour_of
from reelcat.sources.storage import COMMITS, list_names, touch
from reelcat.sources.tables import SCHEMAS

STATE_COLUMNS = ["my_id", "edited_at", "edit_id", "deleted", "movie_id", "location", "personal_rating", "notes"]
#: How far apart copies of an edit can arrive and still be recognised.
DELAY = "25 hours"


def edit_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, event_time: str | None = None
) -> DataFrame:
    """The edit feed files under ``source`` as a stream.

    Without ``event_time`` every row comes through, however late and however often. With it,
    the stream has a watermark on that column, and re-deliveries are dropped.
    """
    reader = spark.readStream.schema(SCHEMAS["collection_edits"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    edits = reader.parquet(source)
    return edits.withWatermark(event_time, DELAY).dropDuplicatesWithinWatermark(["edit_id"]) if event_time else edits


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def _committed(spark: SparkSession, root: str) -> list[str]:
    return list_names(spark, f"{root}/{COMMITS}")


def entry_states(edits: DataFrame) -> DataFrame:
    """Per entry, the state set by its last applying edit (``deleted`` for a delete)."""
    e = edits.withColumn("op", norm_op("op")).where(F.col("op").isin(*APPLYING_OPS))
    best = e.groupBy("my_id").agg(
        F.max(
            F.struct(
                "edited_at",
                "edit_id",
                (F.col("op") == "delete").alias("deleted"),
                "movie_id",
                "location",
                "personal_rating",
                "notes",
            )
        ).alias("b")
    )
    return best.select("my_id", "b.*")


def base_states(my_movies: DataFrame) -> DataFrame:
    """Stored entries as states older than any edit (null version sorts first)."""
    return my_movies.select(
        "my_id",
        F.lit(None).cast("timestamp").alias("edited_at"),
        F.lit(None).cast("bigint").alias("edit_id"),
        F.lit(False).alias("deleted"),
        "movie_id",
        "location",
        "personal_rating",
        "notes",
    )


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per entry, the newer of two states by ``(edited_at, edit_id)``."""
    both = old.select(*STATE_COLUMNS).unionByName(new.select(*STATE_COLUMNS))
    best = both.groupBy("my_id").agg(F.max(F.struct(*STATE_COLUMNS[1:])).alias("b"))
    return best.select("my_id", "b.*")


def read_states(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Entry states of the newest committed batch (below ``before`` if given)."""
    names = [n for n in _committed(spark, root) if before is None or n < _batch_name(before)]
    if not names:
        return None
    return spark.read.parquet(f"{root}/{names[-1]}/states.parquet")


def read_collection(spark: SparkSession, root: str) -> DataFrame:
    """The current collection kept by :func:`apply_edit_stream` under ``root``."""
    states = read_states(spark, root)
    if states is None:
        raise FileNotFoundError(f"no committed batch under {root}")
    return states.where(~F.col("deleted")).select(*COLLECTION_COLUMNS)


def apply_edit_stream(
    my_movies: DataFrame,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start applying the edit files under ``source`` to the collection kept under ``root``.

    ``my_movies`` is the collection before the first edit. Returns the
    streaming query; with ``available_now`` it stops once every file present
    has been processed.
    """
    spark = my_movies.sparkSession
    base = base_states(my_movies)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        prev = read_states(spark, root, before=batch_id)
        merged = merge_states(prev if prev is not None else base, entry_states(batch))
        name = _batch_name(batch_id)
        merged.write.mode("overwrite").parquet(f"{root}/{name}/states.parquet")
        touch(spark, f"{root}/{COMMITS}/{name}")

    writer = (
        edit_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


HOURLY_EDIT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) *, lower(regexp_replace(op, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS o FROM collection_edits)
SELECT date_trunc('hour', edited_at) AS window_start, o AS op, count(*) AS edits
FROM e WHERE epoch_us(received_at) - epoch_us(edited_at) <= 86400000000 GROUP BY 1, 2
"""


def hourly_edit_counts(edits: DataFrame) -> DataFrame:
    """Per UTC hour of editing and normalised op, the edits at most a day late, and when the last edit of all arrived."""
    on_time = F.unix_micros("received_at") - F.unix_micros("edited_at") <= F.lit(DAY_US)
    return edits.groupBy(hour_of("edited_at").alias("window_start"), norm_op("op").alias("op")).agg(
        F.count_if(on_time).alias("edits"), F.max("received_at").alias("latest")
    )


def count_edit_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the hourly edit counts over the files under ``source``; closed hours go under ``root``."""
    columns = ["window_start", "op", "edits"]

    def emit(batch: DataFrame, batch_id: int) -> None:
        name = _batch_name(batch_id)
        # The batch is read once: its counts are few, and say all that is needed of it.
        counts = hourly_edit_counts(batch).checkpoint()
        latest = F.lit(counts.agg(F.max(F.unix_micros("latest"))).first()[0]).cast("bigint")
        counts = counts.select(*columns)
        earlier = [n for n in _committed(spark, root) if n < name]
        if earlier:
            counts = counts.unionByName(spark.read.schema(counts.schema).parquet(f"{root}/open/{earlier[-1]}"))
        counts = counts.groupBy("window_start", "op").agg(F.sum("edits").alias("edits")).where("edits > 0")
        closed = F.coalesce(F.unix_micros("window_start") + HOUR_US + DAY_US <= latest, F.lit(False))
        counts.where(closed).write.mode("overwrite").parquet(f"{root}/windows/{name}")
        counts.where(~closed).write.mode("overwrite").parquet(f"{root}/open/{name}")
        touch(spark, f"{root}/{COMMITS}/{name}")

    writer = (
        edit_stream(spark, source, files_per_batch, event_time="received_at")
        .writeStream.outputMode("append")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_edit_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts of all windows that can no longer change."""
    names = _committed(spark, root)
    if not names:
        raise FileNotFoundError(f"no committed batch under {root}")
    return spark.read.parquet(*[f"{root}/windows/{n}" for n in names]).select("window_start", "op", "edits")
