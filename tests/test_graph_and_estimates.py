"""Co-star components, the estimated analytics and the taste model, against brute force."""

import math
from collections import Counter, defaultdict

import pytest

from helpers import data_dir, duck
from reelcat.plans import catalog, learning

FOLDERS = ["sf0.001", "odd"]


def _costar_components_brute(con):
    actors = [r[0] for r in con.execute("SELECT actor_id FROM actors").fetchall()]
    known = set(actors)
    parent = {a: a for a in actors}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_movie = defaultdict(set)
    for a, m in con.execute("SELECT DISTINCT actor_id, movie_id FROM roles").fetchall():
        if a in known:
            by_movie[m].add(a)
    for cast in by_movie.values():
        cast = sorted(cast)
        for other in cast[1:]:
            ra, rb = find(cast[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in actors:
        members[find(a)].append(a)
    return {a: (min(ms), len(ms)) for ms in members.values() for a in ms}


@pytest.mark.parametrize("folder", FOLDERS)
def test_costar_components(spark, folder):
    path = str(data_dir() / folder)
    want = _costar_components_brute(duck(path))
    got = {r["actor_id"]: (r["component_id"], r["component_size"]) for r in catalog.costar_components(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_costar_pairs(spark, folder):
    path = str(data_dir() / folder)
    exact = {
        (a, b): n
        for a, b, n in duck(path).execute(
            "WITH d AS (SELECT DISTINCT actor_id, movie_id FROM roles) "
            "SELECT x.actor_id, y.actor_id, count(*) FROM d x JOIN d y "
            "ON x.movie_id = y.movie_id AND x.actor_id < y.actor_id GROUP BY 1, 2"
        ).fetchall()
    }
    counts = sorted(exact.values(), reverse=True)
    k = counts[min(99, len(counts) - 1)]
    got = {(r["actor_a"], r["actor_b"]): r["shared_movies"] for r in catalog.approx_top_costar_pairs(spark, path).collect()}
    assert len(got) <= 100
    for pair, n in exact.items():
        if n >= 1.05 * k:
            assert pair in got
    for pair, n in got.items():
        assert exact[pair] >= 0.95 * k
        assert abs(n - exact[pair]) <= 0.05 * exact[pair]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_actors_per_genre(spark, folder):
    path = str(data_dir() / folder)
    exact = dict(
        duck(path).execute(
            "SELECT g.genre, count(DISTINCT r.actor_id) FROM roles r JOIN genres g USING (movie_id) "
            "WHERE g.genre IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["genre"]: r["distinct_actors"] for r in catalog.approx_distinct_actors_per_genre(spark, path).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n, g


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_rank_quantiles_by_genre(spark, folder):
    path = str(data_dir() / folder)
    ranks = defaultdict(list)
    for g, r in duck(path).execute(
        "SELECT g.genre, m.rank FROM genres g JOIN movies m USING (movie_id) WHERE g.genre IS NOT NULL AND m.rank IS NOT NULL"
    ).fetchall():
        ranks[g].append(r)
    got = {r["genre"]: r for r in catalog.approx_rank_quantiles_by_genre(spark, path).collect()}
    assert set(got) == set(ranks)
    for g, values in ranks.items():
        values.sort()
        n = len(values)
        assert got[g]["n"] == n
        for col, q in (("median_rank", 0.5), ("p90_rank", 0.9)):
            target = math.ceil(q * n)
            v = got[g][col]
            # 1-based positions holding the estimate must come within 0.01 n of the target.
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n, (g, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_taste_model_beats_mean(spark, folder):
    path = str(data_dir() / folder)
    report = learning.rating_model_report(spark, path).first()
    assert report["held_out"] > 0
    assert report["model_rmse"] <= 0.9 * report["mean_rmse"]
    con = duck(path)
    want = Counter(
        r[0]
        for r in con.execute(
            "SELECT my_id FROM my_movies c WHERE personal_rating IS NULL "
            "AND EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = c.movie_id)"
        ).fetchall()
    )
    got = learning.personal_rating_predictor(spark, path).collect()
    assert Counter(r["my_id"] for r in got) == want
    assert all(0.5 <= r["predicted_rating"] <= 10.0 for r in got)


def test_recommender_skips_owned(spark):
    path = str(data_dir() / "sf0.01")
    owned = {r[0] for r in duck(path).execute("SELECT movie_id FROM my_movies").fetchall()}
    got = learning.collection_recommender(spark, path).collect()
    assert len(got) == 20
    assert not owned & {r["movie_id"] for r in got}
    scores = [r["affinity"] for r in got]
    assert scores == sorted(scores, reverse=True)
