"""Hourly edit counts with wrong clocks, refused credit files, and hidden movies found by the recommender."""

import datetime as dt
import tempfile
from collections import Counter

from helpers import data_dir
from pyspark.sql import functions as F
from reelcat.operators import taste
from reelcat.sources.tables import SCHEMAS, read_table
from reelcat.streaming import edits


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_edit_dated_ahead_loses_no_later_edit(spark):
    source, root, checkpoint = _out(), _out(), _out()
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    at = lambda hours: start + dt.timedelta(hours=hours)
    # Made-up edits as (edit_id, hours until made, hours until received); the third one's clock is four days ahead.
    feed = [(1, 0.5, 1), (2, 1.5, 2), (3, 99, 3), (4, 3.5, 4), (4, 3.5, 4), (5, 0.6, 24.6), (6, 0.7, 24.8), (7, 26, 27), (8, 99.5, 100), (9, 150, 200)]
    rows = [(i, 1, " Update", None, None, None, None, at(made), at(got)) for i, made, got in feed]
    seen = []
    for k in range(0, len(rows), 2):
        spark.createDataFrame(rows[k : k + 2], SCHEMAS["collection_edits"]).coalesce(1).write.parquet(f"{source}/arrival-{k:02d}")
        edits.count_edit_stream(spark, f"{source}/*", root, checkpoint, files_per_batch=1).awaitTermination()
        seen.append({(r["window_start"], r["op"]): r["edits"] for r in edits.read_edit_counts(spark, root).collect()})
    want = Counter(int(made) for _, made, got in dict.fromkeys(feed) if got - made <= 24)
    del want[150]
    assert Counter({round((w.astimezone(dt.timezone.utc) - start).total_seconds() / 3600): n for (w, _), n in seen[-1].items()}) == want
    assert {op for _, op in seen[-1]} == {"update"}
    assert all(early.items() <= late.items() for early, late in zip(seen, seen[1:])), "a written hour never changes"


def test_recommender_finds_hidden_movies(spark):
    path = str(data_dir() / "sf0.1")
    fan, movies, genres = (read_table(spark, path, n) for n in ("fan_movies", "movies", "genres"))
    chosen = F.col("movie_id") % 5 == 0
    places = taste.hidden_hits(fan, movies, genres, chosen).collect()
    hidden = {r["movie_id"] for r in fan.where(chosen).join(movies, "movie_id", "left_semi").collect()}
    owned = {r["movie_id"] for r in fan.where(~chosen).collect()}
    assert [r["place"] for r in places] == list(range(1, 101)) and len({r["movie_id"] for r in places}) == 100
    assert [r["held_out"] for r in places] == [r["movie_id"] in hidden for r in places] and not owned & {r["movie_id"] for r in places}
    by_chance = 100 * len(hidden) / (movies.count() - len(owned))
    assert places[-1]["hits"] == sum(r["held_out"] for r in places) >= 3 * by_chance
    other = fan.withColumn("personal_rating", F.when(chosen, 0.5).otherwise(F.col("personal_rating"))).withColumn("notes", F.when(~chosen, F.col("notes")))
    assert taste.hidden_hits(other, movies, genres, chosen).collect() == places
