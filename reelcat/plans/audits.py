"""Data-quality jobs over the stored tables and the delivered files.

Constants named ``*_SQL`` state what a job returns as DuckDB SQL over the same
tables registered as views; the tests run both and compare. "White space" is
Unicode white space, as the jobs read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcat.operators import quality
from reelcat.sources import delivery
from reelcat.sources.tables import read_table

PROFILED = ("movies", "actors", "genres", "roles", "my_movies")


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "catalog_lines")
    return quality.primary_key_audit(
        {
            "movies": (read_table(spark, folder, "movies"), "movie_id"),
            "actors": (read_table(spark, folder, "actors"), "actor_id"),
            "my_movies": (read_table(spark, folder, "my_movies"), "my_id"),
            "delivered_movies": (delivery.load_movies(lines), "movie_id"),
            "delivered_actors": (delivery.load_actors(lines), "actor_id"),
        }
    )


ORPHAN_LINKS_SQL = """
SELECT 'genres.movie_id' AS child, movie_id AS key_value, count(*) AS orphan_rows FROM genres c
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies p WHERE p.movie_id = c.movie_id) GROUP BY 2
UNION ALL
SELECT 'roles.movie_id', movie_id, count(*) FROM roles c
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies p WHERE p.movie_id = c.movie_id) GROUP BY 2
UNION ALL
SELECT 'roles.actor_id', actor_id, count(*) FROM roles c
WHERE actor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM actors p WHERE p.actor_id = c.actor_id) GROUP BY 2
UNION ALL
SELECT 'my_movies.movie_id', movie_id, count(*) FROM my_movies c
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies p WHERE p.movie_id = c.movie_id) GROUP BY 2
"""


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = {n: read_table(spark, folder, n) for n in PROFILED}
    return quality.foreign_key_audit(t["genres"], t["roles"], t["my_movies"], t["movies"], t["actors"])


COLUMN_PROFILE_SQL = """
SELECT 'movies' AS table_name, 'movie_id' AS column_name, count(*) AS row_count, count(*) - count(movie_id) AS nulls, NULL::BIGINT AS empties, count(*) FILTER (WHERE movie_id = 0) AS zeros, count(DISTINCT movie_id) AS distinct_values FROM movies
UNION ALL
SELECT 'movies', 'name', count(*), count(*) - count(name), count(*) FILTER (WHERE regexp_full_match(name, '[\\s\\x0b\\x{85}\\pZ]*')), NULL::BIGINT, count(DISTINCT name) FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'year' AS column_name, count(*) AS row_count, count(*) - count(year) AS nulls, NULL::BIGINT AS empties, count(*) FILTER (WHERE year = 0) AS zeros, count(DISTINCT year) AS distinct_values FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'rank' AS column_name, count(*) AS row_count, count(*) - count(rank) AS nulls, NULL::BIGINT AS empties, count(*) FILTER (WHERE rank = 0) AS zeros, count(DISTINCT rank) AS distinct_values FROM movies
UNION ALL
SELECT 'actors' AS table_name, 'actor_id' AS column_name, count(*) AS row_count, count(*) - count(actor_id) AS nulls, NULL::BIGINT AS empties, count(*) FILTER (WHERE actor_id = 0) AS zeros, count(DISTINCT actor_id) AS distinct_values FROM actors
UNION ALL
SELECT 'actors', 'first_name', count(*), count(*) - count(first_name), count(*) FILTER (WHERE regexp_full_match(first_name, '[\\s\\x0b\\x{85}\\pZ]*')), NULL::BIGINT, count(DISTINCT first_name) FROM actors
UNION ALL
SELECT 'actors', 'last_name', count(*), count(*) - count(last_name), count(*) FILTER (WHERE regexp_full_match(last_name, '[\\s\\x0b\\x{85}\\pZ]*')), NULL::BIGINT, count(DISTINCT last_name) FROM actors
UNION ALL
SELECT 'actors', 'gender', count(*), count(*) - count(gender), count(*) FILTER (WHERE regexp_full_match(gender, '[\\s\\x0b\\x{85}\\pZ]*')), NULL::BIGINT, count(DISTINCT gender) FROM actors
UNION ALL
SELECT 'genres' AS table_name, 'movie_id' AS column_name, count(*) AS row_count, count(*) - count(movie_id) AS nulls, NULL::BIGINT AS empties, count(*) FILTER (WHERE movie_id = 0) AS zeros, count(DISTINCT movie_id) AS distinct_values FROM genres
UNION ALL
SELECT 'genres', 'genre', count(*), count(*) - count(genre), count(*) FILTER (WHERE regexp_full_match(genre, '[\\s\\x0b\\x{85}\\pZ]*')), NULL::BIGINT, count(DISTINCT genre) FROM genres
UNION ALL
SELECT 'roles' AS table_name, 'actor_id' AS column_name, count(*) AS row_count, count(*) - count(actor_id) AS nulls, NULL::BIGINT AS empties, count(*) FILTER (WHERE actor_id = 0) AS zeros, count(DISTINCT actor_id) AS distinct_values FROM roles
UNION ALL
SELECT 'roles' AS table_name, 'movie_id' AS column_name, count(*) AS row_count, count(*) - count(movie_id) AS nulls, NULL::BIGINT AS empties, count(*) FILTER (WHERE movie_id = 0) AS zeros, count(DISTINCT movie_id) AS distinct_values FROM roles
UNION ALL
SELECT 'roles', 'role', count(*), count(*) - count(role), count(*) FILTER (WHERE regexp_full_match(role, '[\\s\\x0b\\x{85}\\pZ]*')), NULL::BIGINT, count(DISTINCT role) FROM roles
UNION ALL
SELECT 'my_movies' AS table_name, 'my_id' AS column_name, count(*) AS row_count, count(*) - count(my_id) AS nulls, NULL::BIGINT AS empties, count(*) FILTER (WHERE my_id = 0) AS zeros, count(DISTINCT my_id) AS distinct_values FROM my_movies
UNION ALL
SELECT 'my_movies' AS table_name, 'movie_id' AS column_name, count(*) AS row_count, count(*) - count(movie_id) AS nulls, NULL::BIGINT AS empties, count(*) FILTER (WHERE movie_id = 0) AS zeros, count(DISTINCT movie_id) AS distinct_values FROM my_movies
UNION ALL
SELECT 'my_movies', 'location', count(*), count(*) - count(location), count(*) FILTER (WHERE regexp_full_match(location, '[\\s\\x0b\\x{85}\\pZ]*')), NULL::BIGINT, count(DISTINCT location) FROM my_movies
UNION ALL
SELECT 'my_movies' AS table_name, 'personal_rating' AS column_name, count(*) AS row_count, count(*) - count(personal_rating) AS nulls, NULL::BIGINT AS empties, count(*) FILTER (WHERE personal_rating = 0) AS zeros, count(DISTINCT personal_rating) AS distinct_values FROM my_movies
UNION ALL
SELECT 'my_movies', 'notes', count(*), count(*) - count(notes), count(*) FILTER (WHERE regexp_full_match(notes, '[\\s\\x0b\\x{85}\\pZ]*')), NULL::BIGINT, count(DISTINCT notes) FROM my_movies
"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile({n: read_table(spark, folder, n) for n in PROFILED})


REPEATED_CREDITS_SQL = """
SELECT actor_id, movie_id, count(*) AS credits, count(DISTINCT role) AS distinct_roles,
       count(*) - count(DISTINCT role) - max(CASE WHEN role IS NULL THEN 1 ELSE 0 END) AS repeated_rows
FROM roles GROUP BY 1, 2 HAVING count(*) > 1
"""


def duplicate_credit_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_credit_audit(read_table(spark, folder, "roles"))


MISSING_VALUES_SQL = """
SELECT count(*) AS movies, count(*) FILTER (WHERE rank = 0) AS zero_rank, count(*) FILTER (WHERE rank IS NULL) AS null_rank,
       count(*) FILTER (WHERE year = 0) AS zero_year, count(*) FILTER (WHERE year IS NULL) AS null_year,
       count(*) FILTER (WHERE name = '') AS empty_name
FROM movies
"""


def missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_value_report(read_table(spark, folder, "movies"))


NAMESAKES_SQL = """
WITH a AS (SELECT actor_id, first_name || ' ' || last_name AS full_name FROM actors),
n AS (SELECT actor_id, full_name, lower(regexp_replace(full_name, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS nn FROM a WHERE full_name IS NOT NULL)
SELECT nn AS normalized_name, count(DISTINCT actor_id) AS actor_count, count(DISTINCT full_name) AS exact_names,
       list_sort(list(actor_id)) AS actor_ids
FROM n GROUP BY 1 HAVING count(DISTINCT actor_id) >= 2
"""


def namesake_groups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.namesake_groups(read_table(spark, folder, "actors"))


LABEL_VARIANTS_SQL = """
WITH d AS (SELECT genre, lower(regexp_replace(genre, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS canonical, count(*) AS rows
           FROM genres WHERE genre IS NOT NULL GROUP BY 1, 2)
SELECT genre, canonical, rows FROM d WHERE canonical IN (SELECT canonical FROM d GROUP BY 1 HAVING count(*) >= 2)
"""


def genre_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.genre_label_audit(read_table(spark, folder, "genres"))


TABLE_SIZES_SQL = """
SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'actors', count(*) FROM actors
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'roles', count(*) FROM roles
UNION ALL SELECT 'my_movies', count(*) FROM my_movies
"""


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_row_counts({n: read_table(spark, folder, n) for n in PROFILED})
