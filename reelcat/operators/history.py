"""What changed over time: between catalog snapshots, and in every entry of the collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators.collection import APPLYING_OPS, COLLECTION_COLUMNS, DAY_US, SETTING_OPS, unique_edits
from reelcat.sources.tables import CATALOG_TABLES


def _day(instant: str) -> Column:
    """Days since the epoch, in UTC."""
    return F.floor(F.unix_micros(instant) / DAY_US)


def refresh_history(snapshots: DataFrame) -> DataFrame:
    """Per committed snapshot and catalog table: its rows, and those added and removed since the one before.

    ``snapshots`` holds the stored rows of all snapshots with ``table_name`` and
    ``committed_at``; rows that were never committed are left out. Rows are compared as a
    multiset: each counts for its own snapshot and against the next one, and equal rows of both
    cancel out in one aggregation, so no two snapshots are joined. ``keys_changed`` is the number of
    movies or actors that are in both snapshots and had any row added or removed.
    """
    content = [c for c in snapshots.columns if c not in ("table_name", "committed_at")]
    rows = snapshots.where("committed_at is not null")
    # One row per snapshot, so this window is short however large they are.
    commits = rows.select("committed_at").distinct().withColumn("next", F.lead("committed_at").over(Window.orderBy("committed_at")))
    signed = rows.join(commits, "committed_at").select(
        "table_name", *content,
        F.inline(F.array(
            F.struct(F.col("committed_at").alias("at"), F.lit(1).alias("now"), F.lit(0).alias("before")),
            F.struct(F.col("next").alias("at"), F.lit(0).alias("now"), F.lit(1).alias("before")),
        )),
    )
    equal = signed.where("at is not null").groupBy("at", "table_name", *content).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    key = F.when(F.col("table_name") == "movies", F.col("movie_id")).when(F.col("table_name") == "actors", F.col("actor_id"))
    more = F.col("now") - F.col("before")
    by_key = equal.groupBy("at", "table_name", key.alias("key")).agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"),
        F.sum(F.greatest(more, F.lit(0))).alias("added"), F.sum(F.greatest(-more, F.lit(0))).alias("removed"),
    )
    changed = F.col("key").isNotNull() & (F.col("now") > 0) & (F.col("before") > 0) & (F.col("added") + F.col("removed") > 0)
    sums = by_key.groupBy("at", "table_name").agg(
        F.sum("now").alias("now"), F.sum("added").alias("added"), F.sum("removed").alias("removed"), F.count_if(changed).alias("changed")
    )
    every = commits.select(F.col("committed_at").alias("at"), F.explode(F.array(*map(F.lit, CATALOG_TABLES))).alias("table_name"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return every.join(sums, ["at", "table_name"], "left").select(
        F.col("at").alias("committed_at"), "table_name", number("now").alias("row_count"),
        number("added").alias("rows_added"), number("removed").alias("rows_removed"),
        F.when(F.col("table_name").isin("movies", "actors"), number("changed")).alias("keys_changed"),
    )


def versions(my_movies: DataFrame, edits: DataFrame) -> DataFrame:
    """Every state that every entry was in, from ``valid_from`` until just before ``valid_to``.

    A stored entry is the state before all edits, with no ``valid_from``; the state that
    holds now has no ``valid_to``. Of an entry's edits at one instant the last counts. A delete ends a
    state and begins none. Edits without an entry id are left out.

    The next edit is looked for within a day first, and only days are put in order over an entry's
    whole life, so an entry with very many edits is spread over as many tasks as it has days.
    """
    fields = COLLECTION_COLUMNS[1:]
    counting = unique_edits(edits).where(F.col("op").isin(*APPLYING_OPS) & F.col("my_id").isNotNull())
    last = counting.groupBy("my_id", "edited_at").agg(F.max(F.struct("edit_id", "op", *fields)).alias("e"))
    last = last.select("my_id", "edited_at", _day("edited_at").alias("day"), "e.op", *(f"e.{c}" for c in fields))
    days = last.groupBy("my_id", "day").agg(F.min("edited_at").alias("first"))
    later = days.select("my_id", "day", F.lead("first").over(Window.partitionBy("my_id").orderBy("day")).alias("later"))
    same_day = F.lead("edited_at").over(Window.partitionBy("my_id", "day").orderBy("edited_at"))
    edited = last.withColumn("next", same_day).join(later, ["my_id", "day"]).where(F.col("op") != "delete")
    edited = edited.select("my_id", F.col("edited_at").alias("valid_from"), F.coalesce("next", "later").alias("valid_to"), *fields)
    first = days.groupBy("my_id").agg(F.min("first").alias("valid_to"))
    stored = my_movies.select(*COLLECTION_COLUMNS).join(first, "my_id", "left")
    return stored.select("my_id", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", *fields).unionByName(edited)


def ratings_when_given(edits: DataFrame, snapshots: DataFrame, movies: DataFrame) -> DataFrame:
    """Every personal rating beside the public one of the snapshot that was current when it was given, and today's.

    Each snapshot is current until the next one. It is listed under every day of that time, so that a
    rating meets only the snapshots of its own day.
    """
    given = unique_edits(edits).where(F.col("op").isin(*SETTING_OPS) & F.col("personal_rating").isNotNull())
    given = given.select("edit_id", "movie_id", "personal_rating", "edited_at", _day("edited_at").alias("day"))
    last_day = given.agg(F.max("day")).first()[0]
    committed = snapshots.where("committed_at is not null")
    # One row per snapshot, so this window is short however large they are.
    commits = committed.select("committed_at").distinct().withColumn("next", F.lead("committed_at").over(Window.orderBy("committed_at")))
    first = _day("committed_at")
    until = F.greatest(first, F.coalesce(_day("next"), F.lit(last_day).cast("bigint")))
    current = commits.select("committed_at", "next", F.explode(F.sequence(first, until)).alias("day"))
    then = (F.col("g.day") == F.col("c.day")) & (F.col("edited_at") >= F.col("committed_at")) & (F.col("next").isNull() | (F.col("edited_at") < F.col("next")))
    given = given.alias("g").join(current.alias("c"), then, "left").drop("day", "next")
    old = committed.where("table_name = 'movies'").groupBy("committed_at", "movie_id").agg(F.max("rank").alias("rank_then"))
    now = movies.select("movie_id", F.col("rank").alias("rank_now"))
    return given.join(old, ["committed_at", "movie_id"], "left").join(now, "movie_id", "left").select(
        "edit_id", "movie_id", "personal_rating", "committed_at", "rank_then", "rank_now",
        (F.col("personal_rating") - F.col("rank_then")).alias("delta_then"), (F.col("personal_rating") - F.col("rank_now")).alias("delta_now"),
    )
