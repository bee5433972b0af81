"""The collection under its own ids, kept current from an edit feed that has other ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators.collection import APPLYING_OPS, COLLECTION_COLUMNS, DAY_US, unique_edits
from reelcat.operators.common import ordered_index

ENTRY_COLUMNS = ["my_id", "feed_id", *COLLECTION_COLUMNS[1:]]


def day(instant: str = "edited_at") -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / DAY_US).cast("int"))


def take_in(entries: DataFrame, edits: DataFrame, last_id: int) -> tuple[DataFrame, int]:
    """``entries`` (ENTRY_COLUMNS) after ``edits``, and the highest id given so far.

    The feed's ``my_id`` is an entry's ``feed_id``. Setting one that is absent at that point, also after a delete,
    creates an entry, and these get ``last_id`` + 1, + 2, ... in order of ``edited_at, edit_id``.
    An edit's predecessor is looked for within its day, then among the days, so that an entry with very many edits is
    spread over tasks.
    """
    fields, at = ENTRY_COLUMNS[2:], ["edited_at", "edit_id"]
    feed = unique_edits(edits).where(F.col("op").isin(*APPLYING_OPS) & F.col("my_id").isNotNull())
    feed = feed.select(F.col("my_id").alias("feed_id"), *at, day().alias("day"), "op", *fields).checkpoint()
    days = feed.groupBy("feed_id", "day").agg(F.max(F.struct(*at, "op")).alias("last"))
    earlier = days.select("feed_id", "day", F.lag("last.op").over(Window.partitionBy("feed_id").orderBy("day")).alias("earlier"))
    same_day = F.lag("op").over(Window.partitionBy("feed_id", "day").orderBy(*at))
    stored = entries.select("feed_id", F.lit("stored").alias("stored"))
    steps = feed.select("feed_id", "day", *at, "op", same_day.alias("before")).join(earlier, ["feed_id", "day"]).join(stored, "feed_id", "left")
    created = steps.where((F.col("op") != "delete") & (F.coalesce("before", "earlier", "stored", F.lit("delete")) == "delete"))
    created = ordered_index(created.select("feed_id", *at), at, "k").checkpoint()

    newest = created.groupBy("feed_id").agg((F.max("k") + last_id).alias("new_id"))
    last = feed.groupBy("feed_id").agg(F.max(F.struct(*at, "op", *fields)).alias("e")).select("feed_id", "e.op", *(f"e.{c}" for c in fields))
    present = last.where("op != 'delete'").join(newest, "feed_id", "left").join(entries.select("feed_id", "my_id"), "feed_id", "left")
    present = present.withColumn("my_id", F.coalesce("new_id", "my_id")).select(*ENTRY_COLUMNS)
    return entries.join(last, "feed_id", "left_anti").select(*ENTRY_COLUMNS).unionByName(present), last_id + created.count()
