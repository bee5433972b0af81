"""Movies alike or stored twice, the search index, and monthly intake, on small made-up tables with odd rows."""

import datetime as dt
import tempfile

from helpers import data_dir
from reelcat.operators import history, intake
from reelcat.plans import catalog, collection
from reelcat.sources.storage import committed_times, last_given_id, read_published
from reelcat.sources.tables import SCHEMAS, read_table


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _tables(spark, films, credits):
    """Movies ``(id, name, year)``, credits ``(actor, movie)``, and all their actors but number 99."""
    movies = spark.createDataFrame([(*f, 0.0) for f in films], SCHEMAS["movies"])
    roles = spark.createDataFrame([(a, m, None) for a, m in credits], SCHEMAS["roles"])
    actors = spark.createDataFrame([(a, "", "", None) for a in {a for a, _ in credits} - {99}], SCHEMAS["actors"])
    return movies, roles, actors


def test_merged_tables_keep_all_rows_but_those_merged_away(spark):
    path, out = str(data_dir() / "odd"), _out()
    merged = {r["movie_id"]: r for r in catalog.duplicate_movie_merge(spark, path, output=out).collect()}
    assert merged and {r["kept_id"] for r in merged.values()}.isdisjoint(merged)
    for name in ("movies", "actors", "genres", "roles", "my_movies"):
        before, after = read_table(spark, path, name), read_table(spark, out, name)
        assert after.count() == before.count() - (len(merged) if name == "movies" else 0)
        if name != "actors":
            assert not {r["movie_id"] for r in after.select("movie_id").distinct().collect()} & set(merged)
    assert catalog.duplicate_movie_merge(spark, path, output=out).count() == 0


def _edits(spark, rows):
    """Edits ``(id, entry, op, rating, time)``."""
    return spark.createDataFrame([(i, e, op, 1, "shelf", rating, None, at, at) for i, e, op, rating, at in rows], SCHEMAS["collection_edits"])


def test_ratings_meet_the_snapshot_of_their_time(spark):
    at = [dt.datetime(2025, 1, 1, h) for h in range(6)]
    edits = _edits(spark, [(1, 1, "insert", 5.0, at[0]), (2, 1, " Update", 6.0, at[1]), (3, 1, "upsert", 7.0, at[4]), (4, 1, "delete", 8.0, at[4]), (5, 1, "insert", None, at[4])])
    old = [("movies", at[1], 1, 2.0), ("movies", at[1], 1, 3.0), ("movies", at[3], 2, 9.0), ("movies", None, 1, 1.0), ("genres", at[5], 1, None)]
    snapshots = spark.createDataFrame(old, "table_name string, committed_at timestamp, movie_id long, rank double")
    movies = spark.createDataFrame([(1, "x", 2000, 0.0)], SCHEMAS["movies"])
    got = {r["edit_id"]: tuple(r)[3:] for r in history.ratings_when_given(edits, snapshots, movies).collect()}
    assert got == {1: (None, None, 0.0, None, 5.0), 2: (at[1], 3.0, 0.0, 3.0, 6.0), 3: (at[3], None, 0.0, None, 7.0)}
    assert history.ratings_when_given(edits.where("false"), snapshots, movies).count() == 0


def test_intake_by_month_equals_one_run_and_goes_on_after_a_stop(spark):
    day = lambda month, d=1, h=0: dt.datetime(2025, month, d, h)
    edits = _edits(spark, [
        (1, 2, "insert", 1.0, day(1)), (2, 2, "delete", None, day(1, 2)), (3, 2, "upsert", 2.0, day(1, 2)), (4, 7, "delete", None, day(1, 3)),
        (5, 9, "update", 3.0, day(2)), (5, 9, "update", 3.0, day(2)), (6, 7, "Insert ", 4.0, day(2, 3)), (7, 2, "update", 5.0, day(2, 3, 1)), (8, 9, "delete", None, day(2, 9)),
        (9, 9, "insert", 6.0, day(4)), (10, 3, "rename", 7.0, day(4)),
    ])
    stored = spark.createDataFrame([(7, 1, "box", None, None), (4, None, None, 1.5, "kept")], SCHEMAS["my_movies"])
    first, last = _out(), _out()
    for folder, feed in ((first, edits.where("edit_id < 5")), (last, edits)):
        stored.write.parquet(f"{folder}/my_movies.parquet")
        feed.write.parquet(f"{folder}/collection_edits.parquet")
    root = _out()
    collection.collection_monthly_intake(spark, first, output=root)
    got = sorted((r["my_id"], r["feed_id"], r["personal_rating"]) for r in collection.collection_monthly_intake(spark, last, output=root).collect())
    # The second insert of entry 2 had id 9; entry 9 was created as 10 and again as 12.
    assert got == [(4, 4, 1.5), (9, 2, 5.0), (11, 7, 4.0), (12, 9, 6.0)]
    assert len(committed_times(spark, root)) == 3 and last_given_id(spark, root) == 12
    entries = stored.selectExpr("my_id", "my_id as feed_id", "movie_id", "location", "personal_rating", "notes")
    at_once, highest = intake.take_in(entries, edits, 7)
    assert sorted(map(str, at_once.collect())) == sorted(map(str, read_published(spark, root, "my_movies").select(at_once.columns).collect())) and highest == 12
