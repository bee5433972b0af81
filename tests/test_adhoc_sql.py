"""Ad-hoc Spark SQL over the stored tables, one statement per capability, against DuckDB.

Where the two dialects spell a function differently, each engine gets its own
text for the same question.
"""

import pytest

from helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from reelcat.plans import named

SAME = None  # DuckDB runs the Spark text unchanged.

STATEMENTS = {
    "predicates": (
        "SELECT movie_id, CASE WHEN rank >= 8 THEN 'high' WHEN rank > 0 THEN 'rated' ELSE 'unrated' END AS band, "
        "coalesce(name, '?') AS name, nullif(year, 0) AS year FROM movies "
        "WHERE (year BETWEEN 1990 AND 1999 OR year IN (2001, 2002)) AND name LIKE '%a%' AND NOT rank IS NULL",
        SAME,
    ),
    "outer_join": (
        "SELECT m.movie_id, g.movie_id AS linked, g.genre FROM movies m FULL OUTER JOIN genres g ON m.movie_id = g.movie_id",
        SAME,
    ),
    "theta_join": (
        "SELECT b.lo, count(*) AS movies FROM movies m JOIN (VALUES (0.0, 5.0), (5.0, 10.5)) AS b(lo, hi) "
        "ON m.rank >= b.lo AND m.rank < b.hi GROUP BY b.lo",
        SAME,
    ),
    "subqueries": (
        "SELECT a.actor_id, (SELECT count(*) FROM roles r2 WHERE r2.actor_id = a.actor_id) AS credits FROM actors a "
        "WHERE EXISTS (SELECT 1 FROM roles r WHERE r.actor_id = a.actor_id) "
        "AND a.actor_id NOT IN (SELECT actor_id FROM roles WHERE role = 'Doctor') "
        "AND a.actor_id IN (SELECT r.actor_id FROM roles r JOIN movies m ON r.movie_id = m.movie_id "
        "WHERE m.rank > (SELECT avg(rank) FROM movies))",
        SAME,
    ),
    "distinct": ("SELECT count(DISTINCT genre) AS labels, count(*) AS pairs FROM (SELECT DISTINCT movie_id, genre FROM genres) t", SAME),
    "aggregates": (
        "SELECT genre, sum(rank) AS total, min(rank) AS lo, max(rank) AS hi, count(*) FILTER (WHERE rank > 5) AS good "
        "FROM genres JOIN movies USING (movie_id) GROUP BY genre",
        SAME,
    ),
    "ranking_windows": (
        "SELECT movie_id, row_number() OVER w AS rn, rank() OVER w AS rk, dense_rank() OVER w AS drk, ntile(4) OVER w AS q, "
        "percent_rank() OVER w AS pr, cume_dist() OVER w AS cd FROM movies WHERE year IS NOT NULL "
        "WINDOW w AS (PARTITION BY year ORDER BY rank DESC, movie_id)",
        SAME,
    ),
    "analytic_frames": (
        "SELECT movie_id, lag(rank) OVER w AS prev, lead(rank, 2) OVER w AS next2, first_value(rank) OVER w AS first, "
        "sum(rank) OVER (PARTITION BY year ORDER BY movie_id ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS around, "
        "count(*) OVER (PARTITION BY year ORDER BY movie_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far "
        "FROM movies WINDOW w AS (PARTITION BY year ORDER BY movie_id)",
        SAME,
    ),
    "set_operations": (
        "((SELECT movie_id FROM genres WHERE genre = 'Drama' INTERSECT SELECT movie_id FROM genres WHERE genre = 'Comedy') "
        "UNION (SELECT movie_id FROM movies WHERE year = 1995)) EXCEPT (SELECT movie_id FROM movies WHERE rank = 0) "
        "UNION ALL (SELECT movie_id FROM movies WHERE year = 2001)",
        SAME,
    ),
    "recursive_cte": (
        "WITH RECURSIVE d(decade) AS (SELECT 1900 UNION ALL SELECT decade + 10 FROM d WHERE decade < 2020) "
        "SELECT d.decade, count(m.movie_id) AS movies FROM d LEFT JOIN movies m "
        "ON CAST(floor(m.year / 10) * 10 AS BIGINT) = d.decade GROUP BY d.decade",
        SAME,
    ),
    "paging": ("SELECT movie_id, name FROM movies ORDER BY rank DESC NULLS LAST, movie_id LIMIT 10 OFFSET 20", SAME),
    "string_math": (
        "SELECT movie_id, length(name) AS n, lower(name) AS lo, substr(name, 2, 3) AS mid, trim(name) AS t, "
        "replace(name, 'a', 'o') AS r, instr(name, 'e') AS e, abs(rank - 5) AS a, floor(rank) AS f, power(rank, 2) AS p "
        "FROM movies",
        SAME,
    ),
    "dates": (
        "SELECT movie_id, make_date(CAST(year AS INT), 12, 31) AS last_day, "
        "extract(DOY FROM make_date(CAST(year AS INT), 12, 31)) AS days_in_year, "
        "CAST('2020-02-29' AS DATE) AS leap FROM movies WHERE year BETWEEN 1800 AND 2100",
        SAME,
    ),
    "json": (
        "SELECT movie_id, get_json_object(to_json(named_struct('id', movie_id, 'name', name)), '$.name') AS name "
        "FROM movies",
        "SELECT movie_id, json_extract_string(json_object('id', movie_id, 'name', name), '$.name') AS name FROM movies",
    ),
}


@pytest.mark.parametrize("capability", list(STATEMENTS))
def test_adhoc_sql(spark, capability):
    path = str(data_dir() / "sf0.001")
    spark_text, duck_text = STATEMENTS[capability]
    got = spark_rows(named.adhoc_sql(spark, path, spark_text))
    want = duck_rows(duck(path), duck_text or spark_text)
    assert_same_rows(got, want, ordered=capability == "paging")


def test_named_parameters(spark):
    path = str(data_dir() / "sf0.001")
    df = named.adhoc_sql(spark, path, "SELECT count(*) AS n FROM movies WHERE year >= :since", args={"since": 2000})
    want = duck(path).execute("SELECT count(*) FROM movies WHERE year >= 2000").fetchall()[0][0]
    assert df.first()["n"] == want


def test_named_analytics_by_name(spark):
    path = str(data_dir() / "sf0.001")
    assert [n for n, _ in named.list_named()] == ["avg-genres", "top-actors", "co-stars", "above-genre-average"]
    with pytest.raises(KeyError):
        named.run_named(spark, path, "no-such-query")
