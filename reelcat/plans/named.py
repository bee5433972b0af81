"""The four named analytics, selected by name, and ad-hoc Spark SQL over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcat.plans import catalog
from reelcat.sources.tables import TABLE_NAMES, register_views

# Name of each analytic, as a user asks for it, and its description.
NAMED = {
    "avg-genres": ("Average rating and movie count per genre", catalog.avg_genres),
    "top-actors": ("Top 20 actors by average rating (min 3 movies)", catalog.top_actors),
    "co-stars": ("Most frequent co-star pairs", catalog.co_stars),
    "above-genre-average": ("Movies rated above their genre's average", catalog.above_genre_average),
}


def list_named() -> list[tuple[str, str]]:
    """``(name, description)`` of every named analytic."""
    return [(n, d) for n, (d, _) in NAMED.items()]


def run_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Run the analytic called ``name``; an unknown name raises ``KeyError``."""
    if name not in NAMED:
        raise KeyError(f"unknown query {name!r}; known: {', '.join(NAMED)}")
    return NAMED[name][1](spark, folder)


def named_query_entry(spark: SparkSession, folder: str, name: str = "avg-genres") -> DataFrame:
    return run_named(spark, folder, name)


# A question the named analytics do not answer: distinct performers per genre. Equal rows are counted before
# the join: movies without a readable id share the id 0, whose rows would otherwise meet each of each other.
DEFAULT_SQL = """
WITH g AS (SELECT movie_id, genre, count(*) AS n FROM genres WHERE genre IS NOT NULL GROUP BY movie_id, genre),
r AS (SELECT movie_id, actor_id, count(*) AS n FROM roles GROUP BY movie_id, actor_id),
p AS (SELECT g.genre, r.actor_id, sum(g.n * r.n) AS n FROM g JOIN r ON g.movie_id = r.movie_id GROUP BY g.genre, r.actor_id)
SELECT genre, count(actor_id) AS actors, CAST(sum(n) AS BIGINT) AS credits
FROM p
GROUP BY genre
ORDER BY actors DESC, genre
"""


def adhoc_sql(spark: SparkSession, folder: str, text: str = DEFAULT_SQL, args: dict | None = None) -> DataFrame:
    """Register the stored tables as views and run ``text`` (Spark SQL, named ``:args``)."""
    register_views(spark, folder, TABLE_NAMES[:6])
    return spark.sql(text, args=args)
