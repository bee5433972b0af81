"""Jobs that write tables: exports, refresh, append, upsert, layout and rewrites."""

import json
import tempfile
from collections import Counter

from helpers import data_dir, duck
from pyspark.sql import functions as F
from reelcat.plans import catalog, collection, delivery
from reelcat.sources.storage import latest_snapshot, read_published
from reelcat.sources.tables import read_table

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_movie_json_export(spark):
    path = str(data_dir() / "odd")
    out = _out()
    delivered_docs = catalog.movie_json_export(spark, path, output=out)
    con = duck(path)
    movies = {r[0]: r for r in con.execute("SELECT movie_id, name, year, rank FROM movies").fetchall()}
    genres, casts = {}, {}
    for m, g in con.execute("SELECT DISTINCT movie_id, genre FROM genres WHERE genre IS NOT NULL").fetchall():
        genres.setdefault(m, []).append(g)
    for m, a in con.execute("SELECT DISTINCT movie_id, actor_id FROM roles").fetchall():
        casts.setdefault(m, []).append(a)
    written = [json.loads(line) for line in spark.read.text(f"{out}/json").toLocalIterator() for line in [line["value"]]]
    assert len(written) == len(movies) == delivered_docs.count()
    for doc in written:
        m = movies[doc["movie_id"]]
        assert (doc["name"], doc["year"], doc["rank"]) == (m[1], m[2], m[3])
        assert doc["genres"] == sorted(genres.get(m[0], []))
        assert doc["actor_ids"] == sorted(casts.get(m[0], []))


# A made-up delivery that passes every check.
GOOD = {
    "movies_1.csv": ["id,name,year,rank", "1,One,2001,7.5", '2,"Two, too",1999,0', "3,Three,,6.1"],
    "actors_1.csv": ["id,first,last,gender", "10,Ann,Lee,F", "11,Bob,Ray,M"],
    "genres_1.csv": ["movie_id,genre", "1,Drama", "1,Drama", "4,Orphan"],
    "roles_1.csv": ["actor_id,movie_id,role", "10,1,Hero", "11,9,Ghost"],
}


def _lines(spark, files):
    return spark.createDataFrame([(f, i + 1, t) for f, ls in files.items() for i, t in enumerate(ls)], LINE_SCHEMA)


def test_clustered_layout_keeps_rows(spark):
    path = str(data_dir() / "odd")
    out = _out()
    got = Counter(tuple(r) for r in delivery.clustered_layout(spark, path, output=out).collect())
    want = Counter(duck(path).execute("SELECT actor_id, movie_id, role FROM roles").fetchall())
    assert got == want
    for name, key in (("roles_by_movie", "movie_id"), ("roles_by_actor", "actor_id")):
        files = spark.read.parquet(f"{out}/{name}.parquet").selectExpr("input_file_name() AS f", f"{key} AS k").groupBy("f")
        ranges = sorted((r["lo"], r["hi"]) for r in files.agg(F.min("k").alias("lo"), F.max("k").alias("hi")).collect())
        assert len(ranges) > 1 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:])), "each file holds a range of its own"


def test_appends_build_on_each_other(spark):
    path = str(data_dir() / "odd")
    out = _out()
    first = {r["my_id"] for r in collection.collection_append(spark, path, output=out).collect()}
    second = {r["my_id"] for r in collection.collection_append(spark, path, output=out).collect()}
    assert first and len(first) == len(second) and not first & second
    stored = read_table(spark, path, "my_movies").count()
    assert read_published(spark, out, "my_movies").count() == stored + len(first) + len(second)
    rows = read_table(spark, path, "my_movies").where("my_id is null").count()
    assert rows + collection.collection_bulk_update(spark, path, output=out).where("my_id is not null").count() == stored + 2 * len(first)


def test_collection_rewrites_publish(spark):
    path = str(data_dir() / "odd")
    out = _out()
    after = collection.collection_apply_edits(spark, path, output=out)
    again = collection.collection_apply_edits(spark, path, output=out)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, again.collect()))
    assert latest_snapshot(spark, out) is not None
