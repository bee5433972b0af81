"""Statements that show what ad-hoc SQL supports: windows, frames, set operations, recursion, paging, JSON and dates.

Every statement returns ``id, n, t``: a number that tells rows apart, a count, and a text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.plans.named import adhoc_sql

STATEMENTS = {
    # Per movie: the one before it of the same year, and the name of the year's last one.
    "window": """
SELECT movie_id AS id, lag(movie_id) OVER (PARTITION BY year ORDER BY movie_id) AS n,
       last_value(name) OVER (PARTITION BY year ORDER BY movie_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS t
FROM movies
""",
    # Per entry of the collection: how many of the last ten are rated.
    "frame": """
SELECT my_id AS id, count(personal_rating) OVER (ORDER BY my_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS n, NULL AS t
FROM my_movies
""",
    # Movies that have genres and credits but are not in the catalog.
    "set": """
SELECT movie_id AS id, NULL AS n, NULL AS t
FROM (SELECT movie_id FROM genres INTERSECT SELECT movie_id FROM roles EXCEPT SELECT movie_id FROM movies)
""",
    # Movies per decade, decades without any included.
    "recursion": """
WITH RECURSIVE decades(decade) AS (SELECT 1890 UNION ALL SELECT decade + 10 FROM decades WHERE decade < 2020)
SELECT decade AS id, count(movie_id) AS n, NULL AS t
FROM decades LEFT JOIN movies ON (year DIV 10) * 10 = decade AND year > 0
GROUP BY decade
""",
    # The third page of fifty movies by name.
    "page": "SELECT movie_id AS id, NULL AS n, name AS t FROM movies ORDER BY name, movie_id LIMIT 50 OFFSET 100",
    # Genres gathered into a JSON array per movie, and expanded again.
    "json": """
SELECT id, NULL AS n, t
FROM (SELECT movie_id AS id, to_json(collect_list(genre)) AS labels FROM genres WHERE genre IS NOT NULL GROUP BY movie_id)
LATERAL VIEW explode(from_json(labels, 'array<string>')) AS t
""",
    # Days that an edit was under way, and the month it was made in, by the UTC calendar.
    "date": """
WITH days AS (
  SELECT DISTINCT edit_id, date_from_unix_date(CAST(floor(unix_micros(edited_at) / 86400000000) AS INT)) AS edited,
         date_from_unix_date(CAST(floor(unix_micros(received_at) / 86400000000) AS INT)) AS received
  FROM collection_edits)
SELECT edit_id AS id, datediff(received, edited) AS n, date_format(edited, 'yyyy-MM') AS t FROM days
""",
}

STATEMENT_RESULTS_SQL = """
SELECT 'window' AS statement, movie_id AS id, lag(movie_id) OVER (PARTITION BY year ORDER BY movie_id) AS n,
       first(name) OVER (PARTITION BY year ORDER BY movie_id DESC) AS t FROM movies
UNION ALL SELECT 'frame', a.my_id, count(b.personal_rating), NULL
FROM (SELECT *, row_number() OVER (ORDER BY my_id) AS k FROM my_movies) a
JOIN (SELECT *, row_number() OVER (ORDER BY my_id) AS k FROM my_movies) b ON b.k BETWEEN a.k - 9 AND a.k GROUP BY a.my_id
UNION ALL SELECT DISTINCT 'set', g.movie_id, NULL, NULL FROM genres g
WHERE g.movie_id IN (SELECT movie_id FROM roles) AND g.movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'recursion', d, (SELECT count(*) FROM movies WHERE year >= d AND year < d + 10), NULL FROM range(1890, 2030, 10) r(d)
UNION ALL SELECT 'page', movie_id, NULL, name FROM (SELECT * FROM movies ORDER BY name, movie_id LIMIT 50 OFFSET 100)
UNION ALL SELECT 'json', movie_id, NULL, genre FROM genres WHERE genre IS NOT NULL
UNION ALL SELECT DISTINCT 'date', edit_id, date_diff('day', edited_at, received_at), strftime(edited_at, '%Y-%m') FROM collection_edits
"""


def sql_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Run every statement as ad-hoc SQL; returns ``statement, id, n, t``."""
    columns = (F.col("id").cast("bigint").alias("id"), F.col("n").cast("bigint").alias("n"), F.col("t").cast("string").alias("t"))
    results = (adhoc_sql(spark, folder, text).select(F.lit(name).alias("statement"), *columns) for name, text in STATEMENTS.items())
    return reduce(DataFrame.unionAll, results)
