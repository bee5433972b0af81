"""Review scores against a dense solution of their equations."""

import random
import tempfile

import numpy as np
from reelcat.operators.reviews import publish_review_scores
from reelcat.sources.storage import read_published

REVIEW = "movie_id long, reviewer_id long, score double"


def solved(rows):
    """``({movie: (reviews, mean score, adjusted score)}, {reviewer: lean})`` for the rows that count."""
    rows = [r for r in rows if None not in r and 0 <= r[2] <= 10]
    mean = sum(r[2] for r in rows) / len(rows)
    names = sorted({(0, m) for m, _, _ in rows} | {(1, p) for _, p, _ in rows})
    at = {name: i for i, name in enumerate(names)}
    a, b = 5 * np.eye(len(names)), np.zeros(len(names))
    for m, p, score in rows:
        i, j = at[0, m], at[1, p]
        for x, y in ((i, i), (i, j), (j, j), (j, i)):
            a[x, y] += 1
        b[[i, j]] += score - mean
    lean = np.linalg.solve(a, b)
    scores = {m: [r[2] for r in rows if r[0] == m] for k, m in names if k == 0}
    return {m: (len(s), sum(s) / len(s), mean + lean[at[0, m]]) for m, s in scores.items()}, {p: lean[at[1, p]] for k, p in names if k == 1}


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_scores_match_a_dense_solution(spark):
    draw = random.Random(3)
    # Invented reviews: movie 1 and reviewer 1 have a third of them each, and some reviews repeat.
    rows = [(draw.choice([1, draw.randint(1, 60)]), draw.choice([1, draw.randint(1, 40)]), draw.randint(0, 20) / 2) for _ in range(1500)]
    rows += rows[:50] + [(None, 1, 5.0), (1, None, 5.0), (1, 1, None), (2, 2, 10.5), (2, 2, -1.0), (2, 2, float("nan")), (99, 1, 11.0)]
    root = _root()
    movies = {r["movie_id"]: tuple(r)[1:] for r in publish_review_scores(spark.createDataFrame(rows, REVIEW), root).collect()}
    want, leans = solved(rows)
    assert movies.keys() == want.keys()
    for m, (reviews, average, adjusted) in want.items():
        assert movies[m][0] == reviews and abs(movies[m][1] - average) < 1e-9 and abs(movies[m][2] / adjusted - 1) < 0.001
    reviewers = {r["reviewer_id"]: r["lean"] for r in read_published(spark, root, "reviewers").collect()}
    assert reviewers.keys() == leans.keys() and max(abs(reviewers[p] - leans[p]) for p in leans) < 0.01
    assert read_published(spark, root, "reviews").count() == sum(r[0] for r in want.values())


def test_one_review_equal_reviews_and_none(spark):
    for rows in ([(1, 1, 7.0)], [(1, 1, 0.0), (2, 1, 0.0)], []):
        got = publish_review_scores(spark.createDataFrame(rows, REVIEW), _root()).collect()
        assert [(r["movie_id"], round(r["adjusted_score"], 9)) for r in sorted(got)] == [(m, s) for m, _, s in rows]
