"""Groups that hold many rows, and ratings that no decimal holds."""

import re
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from reelcat.operators import catalog, common, quality
from reelcat.plans import named


def test_large_cast_gives_every_pair_once_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "BLOCK", 10)
    casts = {1: range(60), 2: range(5), 3: [7]}
    roles = spark.createDataFrame([(a, m) for m, cast in casts.items() for a in cast], "actor_id long, movie_id long")
    pairs = common.pairs_within(roles, roles, "movie_id", "actor_id")
    rows = pairs.withColumn("task", F.spark_partition_id()).collect()
    got = sorted((r["movie_id"], r["actor_id_a"], r["actor_id_b"]) for r in rows)
    assert got == sorted((m, a, b) for m, cast in casts.items() for a, b in combinations(cast, 2))
    assert len({r["task"] for r in rows if r["movie_id"] == 1}) > 1


def test_means_count_infinite_and_huge_ratings(spark):
    movies = spark.createDataFrame([(1, 8.0), (2, 1e11), (3, 1e25), (4, float("inf"))], "movie_id long, rank double")
    genres = spark.createDataFrame([(1, "a"), (2, "a"), (1, "b"), (3, "b"), (1, "c"), (4, "c")], "movie_id long, genre string")
    means = {r["genre"]: r["avg_rank"] for r in catalog.avg_genres(genres, movies).collect()}
    assert means == {"a": (8 + 1e11) / 2, "b": 5e24, "c": float("inf")}


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_A_TASK", 10)
    roles = spark.range(400).select(F.col("id").alias("actor_id"), F.floor(F.col("id") / 2).alias("movie_id"))
    tasks = common.dealt(roles, "movie_id").select("movie_id", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == 200 and len({r["task"] for r in tasks}) > 20


@pytest.mark.parametrize("ordered", [True, False])
def test_pair_totals_of_split_groups_and_busy_keys(spark, monkeypatch, ordered):
    monkeypatch.setattr(common, "BLOCK", 20)
    monkeypatch.setattr(common, "KEY_ROWS", 5)
    rows = [(k % 7 % 4 or None, k * k % 61 or None, k % 5 + (k % 2 << 40)) for k in range(400)]
    want = Counter()
    for (g, a, m), (h, b, n) in product(rows, rows):
        if g and g == h and a and b and (a < b or (not ordered and a > b)):
            want[a, b] += m % 1000 * (n % 1000)
    total = F.sum(F.col("n_a") % 1000 * (F.col("n_b") % 1000)).alias("total")
    df = spark.createDataFrame(rows, "movie_id long, actor_id long, n long")
    got = common.pair_totals(df, "movie_id", "actor_id", ["actor_id"], total, ("n",), ordered).collect()
    assert len(got) == len(want) and {(r["actor_id_a"], r["actor_id_b"]): r["total"] for r in got} == want


def test_pairs_of_costars_are_not_shuffled_one_by_one(spark):
    roles = spark.createDataFrame([(a, m, "") for m in range(3) for a in range(m, 5)], "actor_id long, movie_id long, role string")
    plan = catalog.costar_pairs_by_id(roles)._jdf.queryExecution().executedPlan().toString()
    after, made, _ = plan.partition("Generate inline")
    assert made and "Exchange" not in after


SPREAD = {
    "actor_filmography_counts": lambda t: catalog.actor_filmography_counts(t["roles"], t["movies"]),
    "prolific_actors": lambda t: catalog.prolific_actors(t["roles"], t["movies"], t["actors"]),
    "gender_share_by_genre": lambda t: catalog.gender_share_by_genre(t["roles"], t["actors"], t["genres"]),
    "foreign_key_audit": lambda t: quality.foreign_key_audit(t["genres"], t["roles"], t["genres"], t["movies"], t["actors"]),
    "career_gaps": lambda t: catalog.career_gaps(t["roles"], t["movies"]),
    "actor_genre_profile": lambda t: catalog.actor_genre_profile(t["roles"], t["genres"]),
    "movie_cast_size": lambda t: catalog.movie_cast_size(t["movies"], t["roles"]),
}


@pytest.mark.parametrize("job", SPREAD)
def test_more_credits_are_grouped_by_more_tasks(spark, monkeypatch, job):
    monkeypatch.setattr(common, "ROWS_A_TASK", 10)
    ids = spark.range(400)
    tables = {
        "roles": ids.select((F.col("id") % 90).alias("actor_id"), F.floor(F.col("id") / 2).alias("movie_id")),
        "movies": ids.select(F.col("id").alias("movie_id"), (F.col("id") % 50 + 1950).alias("year")),
        "actors": ids.selectExpr("id AS actor_id", "'A' AS first_name", "'B' AS last_name", "'f' AS gender"),
        "genres": ids.selectExpr("id AS movie_id", "'Drama' AS genre"),
    }
    plan = SPREAD[job](tables)._jdf.queryExecution().executedPlan().toString()
    parts = [int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert parts and min(parts) >= 40


def test_rows_without_a_movie_id_do_not_all_meet_each_other(spark, tmp_path):
    spark.range(3000).selectExpr("id % 700 AS actor_id", "0L AS movie_id", "'' AS role").write.parquet(f"{tmp_path}/roles.parquet")
    spark.range(2000).selectExpr("0L AS movie_id", "if(id % 2 = 0, 'Drama', 'Short') AS genre").write.parquet(f"{tmp_path}/genres.parquet")
    views = {n: spark.read.parquet(f"{tmp_path}/{n}.parquet") for n in ("roles", "genres")}
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    found = spark.sql(named.DEFAULT_SQL)
    assert [tuple(r) for r in found.collect()] == [("Drama", 700, 3_000_000), ("Short", 700, 3_000_000)]
    joined = re.search(r"Join .*", found._jdf.queryExecution().optimizedPlan().toString())
    below = found._jdf.queryExecution().optimizedPlan().toString()[joined.end():]
    assert below.count("Aggregate [movie_id") == 2
