"""Approximate aggregates with stated error bounds, for very large catalogs.

Each sketch is a built-in Spark aggregate that merges partial states, so the
work stays map-side combined and the group sizes never reach one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_actors_per_genre(roles: DataFrame, genres: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct actors per genre (HyperLogLog++, relative error ``rsd``).

    Repeated credits and links leave a sketch as it is, so they need no deduplication.
    """
    mg = genres.where(F.col("genre").isNotNull()).select("movie_id", "genre")
    return roles.select("actor_id", "movie_id").join(mg, "movie_id").groupBy("genre").agg(
        F.approx_count_distinct("actor_id", rsd).alias("distinct_actors")
    )


def approx_rank_quantiles_by_genre(genres: DataFrame, movies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile rating per genre (Greenwald-Khanna, rank error 1/accuracy)."""
    rows = genres.where(F.col("genre").isNotNull()).select("movie_id", "genre").join(
        movies.where(F.col("rank").isNotNull()).select("movie_id", "rank"), "movie_id"
    )
    q = rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("rank", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select("genre", "n", F.col("q")[0].alias("median_rank"), F.col("q")[1].alias("p90_rank"))
