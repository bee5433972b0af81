"""Snapshot history, entry versions and actor centrality against brute force; appended tables read by other jobs."""

import datetime as dt
import tempfile
from collections import Counter

import numpy as np
from helpers import data_dir, duck
from reelcat.operators import collection as entries
from reelcat.operators import history
from reelcat.plans import catalog, collection, delivery
from reelcat.sources.tables import read_table


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def changes(rows):
    """What a refresh history says of ``(table_name, committed_at, ...)`` rows, snapshot by snapshot."""
    times = sorted({r["committed_at"] for r in rows if r["committed_at"]})
    out, before = {}, {}
    for at in times:
        now = {t: Counter(tuple(r)[2:] for r in rows if r["committed_at"] == at and r["table_name"] == t) for t in ("movies", "actors", "genres", "roles")}
        for t, held in now.items():
            old = before.get(t, Counter())
            added, removed = held - old, old - held
            keys = None
            if t in ("movies", "actors"):
                k = 0 if t == "movies" else 1
                both = {c[k] for c in held} & {c[k] for c in old} - {None}
                keys = len(both & {c[k] for c in [*added, *removed]})
            out[at, t] = (held.total(), added.total(), removed.total(), keys)
        before = now
    return out


def test_refresh_history_matches_brute_force(spark):
    path = str(data_dir() / "odd")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in delivery.catalog_refresh_history(spark, path).collect()}
    assert got == changes(read_table(spark, path, "catalog_snapshots").collect())
    assert any(r[3] for r in got.values())


def test_refresh_history_counts_repeated_rows(spark):
    day = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    rows = [("movies", at, i, None, name) for at, i, name in [
        (day[0], 1, "a"), (day[0], 1, "a"), (day[0], 2, None), (day[1], 1, "a"), (day[1], 2, None), (day[1], 2, ""), (day[1], None, "x"), (None, 9, "never committed"),
    ]] + [("genres", day[2], 1, None, "a"), ("genres", day[2], 1, None, "a")]
    snapshots = spark.createDataFrame(rows, "table_name string, committed_at timestamp, movie_id long, actor_id long, name string")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in history.refresh_history(snapshots).collect()} == changes(snapshots.collect())


def test_ids_of_deleted_entries_are_not_given_again(spark):
    path, out = str(data_dir() / "odd"), _out()
    first = {r["my_id"] for r in collection.collection_append(spark, path, output=out).collect()}
    collection.collection_bulk_delete(spark, path, predicate=entries.F.col("my_id") > 0, output=out)
    assert not read_table(spark, out, "my_movies").where("my_id > 0").count()
    second = {r["my_id"] for r in collection.collection_append(spark, path, output=out).collect()}
    assert min(second) == max(first) + 1


def test_versions_agree_with_the_state_at_any_time(spark):
    path = str(data_dir() / "odd")
    my_movies, edits = read_table(spark, path, "my_movies"), read_table(spark, path, "collection_edits")
    versions = history.versions(my_movies, edits).cache()
    for at in ("2024-12-31 00:00:00", "2025-06-30 12:00:00", "2026-02-01 00:00:00", "2027-01-01 00:00:00"):
        held = versions.where(f"(valid_from is null or valid_from <= '{at}') and (valid_to is null or valid_to > '{at}')")
        assert Counter(map(tuple, held.select(*entries.COLLECTION_COLUMNS).collect())) == Counter(map(tuple, entries.state_as_of(my_movies, edits, at).collect()))


def dense_scores(links):
    actors, films = sorted({a for a, _ in links}), sorted({m for _, m in links})
    b = np.zeros((len(actors), len(films)))
    for a, m in links:
        b[actors.index(a), films.index(m)] = 1
    spread = (b / b.sum(0)) @ (b / b.sum(1)[:, None]).T
    return dict(zip(actors, np.linalg.solve(np.eye(len(actors)) - 0.85 * spread, np.full(len(actors), 0.15 / len(actors)))))


def test_centrality_matches_a_dense_solution(spark):
    path = str(data_dir() / "sf0.001")
    con = duck(path)
    links = set(con.execute("SELECT DISTINCT actor_id, movie_id FROM roles WHERE actor_id IN (SELECT actor_id FROM actors)").fetchall())
    got = {r["actor_id"]: r["score"] for r in catalog.actor_centrality(spark, path).collect()}
    want = dense_scores(links)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 0.01
    assert max(abs(got[a] / want[a] - 1) for a in want) < 0.01
