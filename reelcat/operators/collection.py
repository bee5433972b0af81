"""The owner's collection (``my_movies``) and its edit feed (``collection_edits``).

The collection references catalog movies; an entry's ``delta`` is its personal
rating minus the public rating. The edit feed is delivered at least once and
out of order, so every consumer first reduces it to one row per ``edit_id``
and orders edits of an entry by ``(edited_at, edit_id)``, never by arrival.

Merging the feed is an aggregation, not a replay: the last applying edit of
each entry is picked with a max over ``(edited_at, edit_id)``, which Spark
combines map-side, so an entry with very many edits costs no more than others.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions.columns import fold, norm_op, strip_ws
from reelcat.operators.catalog import decade

COLLECTION_COLUMNS = ["my_id", "movie_id", "location", "personal_rating", "notes"]
SETTING_OPS = ("insert", "update", "upsert")
APPLYING_OPS = SETTING_OPS + ("delete",)


def enriched(my_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Every entry with its catalog name, year and rating (null when unknown) and delta."""
    m = movies.select("movie_id", "name", "year", "rank")
    return my_movies.select(*COLLECTION_COLUMNS).join(m, "movie_id", "left").select(
        *COLLECTION_COLUMNS, "name", "year", "rank", (F.col("personal_rating") - F.col("rank")).alias("delta")
    )


def by_genre(my_movies: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Entries per genre; an entry counts once per genre row of its movie.

    Entries are counted per movie first, so the genre join sees one row per
    owned movie rather than per entry.
    """
    owned = my_movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("e")).join(
        movies.select("movie_id"), "movie_id", "left_semi"
    )
    return (
        owned.join(genres.select("movie_id", "genre"), "movie_id")
        .groupBy("genre")
        .agg(F.sum("e").cast("bigint").alias("movie_count"))
    )


def by_decade(my_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Entries per release decade of their movie (year 0 and null year their own rows)."""
    return (
        my_movies.select("movie_id")
        .join(movies.select("movie_id", "year"), "movie_id")
        .groupBy(decade().alias("decade"))
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


def rating_gap(my_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Count, mean delta and mean absolute delta over entries with a delta."""
    e = enriched(my_movies, movies).where(F.col("delta").isNotNull())
    return e.agg(
        F.count(F.lit(1)).alias("rated_count"),
        F.avg("delta").alias("avg_delta"),
        F.avg(F.abs("delta")).alias("avg_abs_delta"),
    )


def genre_affinity(my_movies: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre, how far the owner's ratings sit from the public's, best liked first."""
    e = my_movies.select("movie_id", "personal_rating").join(movies.select("movie_id", "rank"), "movie_id")
    e = e.select("movie_id", (F.col("personal_rating") - F.col("rank")).alias("delta"))
    return (
        e.join(genres.select("movie_id", "genre"), "movie_id")
        .groupBy("genre")
        .agg(F.count("delta").alias("rated_count"), F.avg("delta").alias("avg_delta"))
        .orderBy(F.col("avg_delta").desc_nulls_last(), F.col("genre").asc_nulls_last())
    )


def lookup(my_movies: DataFrame, movies: DataFrame, location: str | None = None, tag: str | None = None) -> DataFrame:
    """Enriched entries at a location (exact text) and/or whose notes contain a tag (any case)."""
    cond: Column = F.lit(True)
    if location is not None:
        cond = cond & (F.col("location") == F.lit(location))
    if tag is not None:
        cond = cond & F.coalesce(F.lower("notes").contains(tag.lower()), F.lit(False))
    return enriched(my_movies.where(cond), movies)


def location_summary(my_movies: DataFrame) -> DataFrame:
    """Entries, rated entries and mean personal rating per location (exact text)."""
    return my_movies.groupBy("location").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("personal_rating").alias("rated"),
        F.avg("personal_rating").alias("avg_rating"),
    )


def duplicate_owned(my_movies: DataFrame) -> DataFrame:
    """Movies held by two or more entries, with their entry ids and locations."""
    return (
        my_movies.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("my_id")).alias("my_ids"),
            F.array_sort(F.collect_set("location")).alias("locations"),
        )
        .where(F.col("copies") >= 2)
    )


def dashboard(my_movies: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Entries and ratings per genre, decade and location of owned movies, with a subtotal for each choice of them left out.

    ``all_genres``, ``all_decades`` and ``all_locations`` tell a column that is left out from one
    that is null. An entry counts once in each row, so subtotals over genres are taken from the entries
    themselves, not from their rows per genre.
    """
    entries = my_movies.select("movie_id", "location", "personal_rating").join(movies.select("movie_id", "year", "rank"), "movie_id")
    entries = entries.select(
        "movie_id", decade().alias("decade"), "location", "personal_rating", (F.col("personal_rating") - F.col("rank")).alias("delta")
    )
    labelled = entries.join(genres.select("movie_id", "genre").distinct(), "movie_id", "left").withColumn("all_genres", F.lit(False))
    rows = labelled.unionByName(entries.withColumn("genre", F.lit(None).cast("string")).withColumn("all_genres", F.lit(True)))
    for column, left_out in (("decade", "all_decades"), ("location", "all_locations")):
        rows = rows.withColumn(left_out, F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(column, F.when(~F.col(left_out), F.col(column)))
    return rows.groupBy("genre", "decade", "location", "all_genres", "all_decades", "all_locations").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("personal_rating").alias("rated_entries"),
        F.avg("personal_rating").alias("avg_personal_rating"),
        F.avg("delta").alias("avg_delta"),
    )


def tag_counts(my_movies: DataFrame) -> DataFrame:
    """Entries, rated entries and mean personal rating per free tag in the notes."""
    tags = F.array_distinct(
        F.filter(F.transform(F.split("notes", ","), lambda t: F.lower(strip_ws(t))), lambda t: t != "")
    )
    exploded = my_movies.where(F.col("notes").isNotNull()).select(
        "my_id", "personal_rating", F.explode(tags).alias("tag")
    )
    return exploded.groupBy("tag").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("personal_rating").alias("rated_entries"),
        F.avg("personal_rating").alias("avg_personal_rating"),
    )


def bulk_delete(my_movies: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Entries that remain after deleting those where ``predicate`` is true.

    Where the predicate is unknown because of nulls the entry stays. The default
    predicate removes entries lent out or rated below 2.0.
    """
    if predicate is None:
        predicate = (fold("location") == "lent out") | (F.col("personal_rating") < 2.0)
    return my_movies.where(~F.coalesce(predicate, F.lit(False))).select(*COLLECTION_COLUMNS)


def bulk_update_locations(my_movies: DataFrame) -> DataFrame:
    """Entries with location trimmed and lower-cased: one spelling per place."""
    return my_movies.select("my_id", "movie_id", fold("location").alias("location"), "personal_rating", "notes")


# ---------------------------------------------------------------- edit feed


def dedup_edits(edits: DataFrame) -> DataFrame:
    """One row per ``edit_id`` with ``deliveries``, the number of copies received.

    Copies of an edit are identical, so ``first`` of each column is the edit.
    """
    cols = [c for c in edits.columns if c != "edit_id"]
    return edits.groupBy("edit_id").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("deliveries")
    ).select("edit_id", *cols, "deliveries")


def unique_edits(edits: DataFrame) -> DataFrame:
    """The feed reduced to one row per edit, with ``op`` trimmed and case-folded."""
    return edits.dropDuplicates(["edit_id"]).withColumn("op", norm_op("op"))


def _version() -> Column:
    return F.struct(F.col("edited_at"), F.col("edit_id"))


def last_applied(edits: DataFrame) -> DataFrame:
    """Per entry, the last applying edit by ``(edited_at, edit_id)``.

    Columns: my_id, edited_at, edit_id, op (normalised), movie_id, location,
    personal_rating, notes. Edits with other ops are ignored. The choice is a
    max aggregate over a struct, so it is combined map-side.
    """
    e = unique_edits(edits).where(F.col("op").isin(*APPLYING_OPS))
    best = e.groupBy("my_id").agg(
        F.max(
            F.struct(
                "edited_at", "edit_id", "op", "movie_id", "location", "personal_rating", "notes"
            )
        ).alias("b")
    )
    return best.select("my_id", "b.*")


def apply_edits(my_movies: DataFrame, edits: DataFrame) -> DataFrame:
    """The collection after the whole feed: upserts applied, deletions removed.

    Entries without edits keep their row. Applying the same feed to the result
    again gives the same result, since the last edit of an entry sets all its
    columns.
    """
    last = last_applied(edits)
    base = my_movies.select(*COLLECTION_COLUMNS)
    edited = last.where(F.col("op") != "delete").select(*COLLECTION_COLUMNS)
    untouched = base.join(last.select("my_id"), "my_id", "left_anti")
    return untouched.unionByName(edited)


def utc_micros(instant) -> int:
    """Microseconds since the epoch of a UTC wall-clock text or a datetime (naive means UTC)."""
    t = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return (t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def state_as_of(my_movies: DataFrame, edits: DataFrame, as_of) -> DataFrame:
    """The collection as it stood at ``as_of``: only edits made by then apply."""
    return apply_edits(my_movies, edits.where(F.col("edited_at") <= F.timestamp_micros(F.lit(utc_micros(as_of)))))


def append_batch(my_movies: DataFrame, edits: DataFrame, last_id: int | None = None) -> DataFrame:
    """New collection rows from the feed's insert edits, with fresh increasing ids.

    Ids continue after ``last_id`` (default: the highest ``my_id`` stored), in
    order of ``(edited_at, edit_id)``. The order is assigned by a range-sorted,
    checkpointed copy of the batch: each partition's offset comes from the
    partition sizes, so no single task numbers the whole batch.
    """
    from reelcat.operators.common import ordered_index

    batch = unique_edits(edits).where(F.col("op") == "insert")
    if last_id is None:
        last_id_col = my_movies.agg(F.coalesce(F.max("my_id"), F.lit(0)).alias("last_id"))
    else:
        last_id_col = my_movies.sparkSession.range(1).select(F.lit(last_id).cast("bigint").alias("last_id"))
    idx = ordered_index(batch, ["edited_at", "edit_id"], "k")
    return idx.crossJoin(last_id_col).select(
        (F.col("last_id") + F.col("k")).cast("bigint").alias("my_id"),
        "movie_id",
        "location",
        "personal_rating",
        "notes",
        "edit_id",
    )


DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def month_of(ts: str = "edited_at") -> Column:
    """First instant of the UTC calendar month of ``ts``, whatever the session time zone.

    The instant is turned into a UTC day number, truncated to the month as a
    date (dates carry no zone) and turned back into an instant.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / DAY_US).cast("int"))
    first = F.unix_date(F.trunc(day, "month")).cast("bigint")
    return F.timestamp_micros(first * DAY_US)


def hour_of(ts: str = "edited_at") -> Column:
    """``ts`` cut down to the whole UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / HOUR_US).cast("bigint") * HOUR_US)


def activity_by_month(edits: DataFrame) -> DataFrame:
    """Edits, distinct entries and inserts, updates and deletes per month of editing."""
    e = unique_edits(edits)
    op = F.col("op")
    return e.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("my_id").alias("entries"),
        F.count(F.when(op == "insert", 1)).alias("inserts"),
        F.count(F.when(op == "update", 1)).alias("updates"),
        F.count(F.when(op == "delete", 1)).alias("deletes"),
    )


def delay_seconds() -> Column:
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("edited_at"))


def edit_lateness(edits: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per month of editing: edits, edits that arrived late, and the longest delay in seconds."""
    e = unique_edits(edits).withColumn("delay_us", delay_seconds())
    limit_us = late_after_hours * 3600 * 1_000_000
    return e.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.count(F.when(F.col("delay_us") > limit_us, 1)).alias("late_edits"),
        (F.max("delay_us") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def rating_history(my_movies: DataFrame, edits: DataFrame) -> DataFrame:
    """For each setting edit, the entry's personal rating just before it and the change.

    The rating before an edit is that left by the previous applying edit of the
    entry (null after a delete), or the stored entry's when it is the first.
    """
    e = unique_edits(edits).where(F.col("op").isin(*APPLYING_OPS))
    w = Window.partitionBy("my_id").orderBy("edited_at", "edit_id")
    prev_rating = F.when(F.lag("op").over(w) != "delete", F.lag("personal_rating").over(w))
    has_prev = F.lag("edit_id").over(w).isNotNull()
    e = e.select(
        "edit_id", "my_id", "edited_at", "op", "personal_rating", has_prev.alias("has_prev"), prev_rating.alias("pr")
    )
    stored = my_movies.select("my_id", F.col("personal_rating").alias("stored_rating"))
    out = e.where(F.col("op").isin(*SETTING_OPS)).join(stored, "my_id", "left")
    prev = F.when(F.col("has_prev"), F.col("pr")).otherwise(F.col("stored_rating"))
    return out.select(
        "edit_id",
        "my_id",
        "edited_at",
        "personal_rating",
        prev.alias("previous_rating"),
        (F.col("personal_rating") - prev).alias("rating_change"),
    )
