"""Catalog jobs: each reads the stored tables under ``folder`` and returns a DataFrame.

The parameters a job's analytic takes are keyword arguments with the usual
defaults, so ``job(spark, folder)`` answers the standard question and
``job(spark, folder, k=50)`` a variant.

Constants named ``*_SQL`` state what a job returns, with its default
parameters, as DuckDB SQL over the same tables registered as views; the tests
run both and compare. Means rounded to two decimals are computed there from
integer tenths, so the half-way cases round exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.operators import catalog as cat
from reelcat.operators import centrality, costars, matching, search, sketches
from reelcat.operators.common import task_count
from reelcat.operators.ingest import clustered
from reelcat.sources.storage import fresh_folder, publish, write_parquet
from reelcat.sources.tables import current_paths, read_current, read_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


GENRE_MEANS_SQL = """
WITH j AS (SELECT g.genre, m.rank FROM genres g JOIN movies m USING (movie_id)),
a AS (SELECT genre, count(*) AS movie_count, count(rank) AS n, sum(round(rank * 10)::HUGEINT) AS s FROM j GROUP BY genre)
SELECT genre, movie_count, CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n)) / 100.0 END AS avg_rank
FROM a ORDER BY avg_rank DESC NULLS LAST, genre ASC NULLS LAST
"""


def avg_genres(spark: SparkSession, folder: str) -> DataFrame:
    genres, movies = _t(spark, folder, "genres", "movies")
    return cat.avg_genres(genres, movies)


GENRE_RATED_MEANS_SQL = """
WITH j AS (SELECT g.genre, m.rank FROM genres g JOIN movies m USING (movie_id)),
a AS (SELECT genre, count(*) AS movie_count, count(rank) FILTER (WHERE rank <> 0) AS n,
             sum(round(rank * 10)::HUGEINT) FILTER (WHERE rank <> 0) AS s FROM j GROUP BY genre)
SELECT genre, movie_count, n AS rated_count, CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n)) / 100.0 END AS avg_rank
FROM a ORDER BY avg_rank DESC NULLS LAST, genre ASC NULLS LAST
"""


def avg_genres_rated_only(spark: SparkSession, folder: str) -> DataFrame:
    genres, movies = _t(spark, folder, "genres", "movies")
    return cat.avg_genres_rated_only(genres, movies)


TOP_ACTORS_SQL = """
WITH c AS (SELECT r.actor_id, m.rank FROM roles r JOIN actors a USING (actor_id) JOIN movies m USING (movie_id)),
a AS (SELECT actor_id, count(*) AS movie_count, count(rank) AS n, sum(round(rank * 10)::HUGEINT) AS s
      FROM c GROUP BY actor_id HAVING count(*) >= 3)
SELECT x.first_name || ' ' || x.last_name AS actor_name, a.movie_count,
       CASE WHEN a.n > 0 THEN ((20 * a.s + a.n) // (2 * a.n)) / 100.0 END AS avg_rank
FROM a JOIN actors x USING (actor_id)
ORDER BY avg_rank DESC NULLS LAST, a.actor_id LIMIT 20
"""


def top_actors(spark: SparkSession, folder: str, min_credits: int = 3, k: int = 20) -> DataFrame:
    actors, roles, movies = _t(spark, folder, "actors", "roles", "movies")
    return cat.top_actors(actors, roles, movies, min_credits, k)


COSTAR_NAME_PAIRS_SQL = """
WITH r AS (SELECT r.movie_id, r.actor_id, a.first_name || ' ' || a.last_name AS nm
           FROM roles r JOIN actors a USING (actor_id))
SELECT r1.nm AS actor1, r2.nm AS actor2, count(*) AS shared_movies
FROM r r1 JOIN r r2 ON r1.movie_id = r2.movie_id AND r1.actor_id < r2.actor_id
GROUP BY 1, 2 ORDER BY shared_movies DESC, actor1 ASC NULLS LAST, actor2 ASC NULLS LAST LIMIT 20
"""


def co_stars(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    roles, actors = _t(spark, folder, "roles", "actors")
    return cat.co_stars(roles, actors, k)


COSTAR_ID_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT actor_id, movie_id FROM roles)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_movies
FROM d a JOIN d b ON a.movie_id = b.movie_id AND a.actor_id < b.actor_id GROUP BY 1, 2
"""


def costar_pairs_by_id(spark: SparkSession, folder: str) -> DataFrame:
    (roles,) = _t(spark, folder, "roles")
    return cat.costar_pairs_by_id(roles)


ABOVE_GENRE_MEAN_SQL = """
WITH j AS (SELECT g.genre, m.movie_id, m.name, m.rank FROM genres g JOIN movies m USING (movie_id)),
a AS (SELECT genre, count(rank) AS n, sum(round(rank * 10)::HUGEINT) AS s FROM j
      WHERE genre IS NOT NULL GROUP BY genre HAVING count(rank) > 0)
SELECT j.name, j.genre, j.rank, ((20 * a.s + a.n) // (2 * a.n)) / 100.0 AS genre_avg
FROM j JOIN a USING (genre)
WHERE round(j.rank * 10)::HUGEINT * a.n > a.s
ORDER BY (round(j.rank * 10)::HUGEINT * a.n - a.s) / (10.0 * a.n) DESC, j.movie_id, j.genre LIMIT 30
"""


def above_genre_average(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    genres, movies = _t(spark, folder, "genres", "movies")
    return cat.above_genre_average(genres, movies, k)


TOP_ACTORS_PER_GENRE_SQL = """
WITH c AS (SELECT g.genre, r.actor_id, m.rank FROM roles r JOIN actors a USING (actor_id)
           JOIN movies m USING (movie_id) JOIN genres g USING (movie_id) WHERE g.genre IS NOT NULL),
a AS (SELECT genre, actor_id, count(*) AS credits, count(rank) AS n, sum(round(rank * 10)::HUGEINT) AS s
      FROM c GROUP BY genre, actor_id HAVING count(*) >= 3),
b AS (SELECT *, CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n)) / 100.0 END AS avg_rank FROM a),
p AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rank DESC NULLS LAST, actor_id) AS place FROM b)
SELECT p.genre, p.place, p.actor_id, x.first_name || ' ' || x.last_name AS actor_name, p.credits, p.avg_rank
FROM p JOIN actors x USING (actor_id) WHERE p.place <= 5
"""


def top_actors_by_genre(spark: SparkSession, folder: str, min_credits: int = 3, k: int = 5) -> DataFrame:
    actors, roles, movies, genres = _t(spark, folder, "actors", "roles", "movies", "genres")
    return cat.top_actors_by_genre(actors, roles, movies, genres, min_credits, k)


CAST_SIZE_SQL = """
SELECT m.movie_id, count(r.movie_id) AS credits, count(DISTINCT r.actor_id) AS distinct_actors
FROM movies m LEFT JOIN roles r USING (movie_id) GROUP BY m.movie_id
"""


def movie_cast_size(spark: SparkSession, folder: str) -> DataFrame:
    movies, roles = _t(spark, folder, "movies", "roles")
    return cat.movie_cast_size(movies, roles)


MOVIES_WITHOUT_GENRE_SQL = """
SELECT m.movie_id, m.name FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM genres g WHERE g.movie_id = m.movie_id)
"""


def movies_without_genre(spark: SparkSession, folder: str) -> DataFrame:
    movies, genres = _t(spark, folder, "movies", "genres")
    return cat.movies_without_genre(movies, genres)


FILMOGRAPHY_COUNTS_SQL = """
SELECT r.actor_id, count(*) AS credits, count(DISTINCT r.movie_id) AS distinct_movies,
       min(m.year) FILTER (WHERE m.year <> 0) AS first_year, max(m.year) FILTER (WHERE m.year <> 0) AS last_year
FROM roles r JOIN movies m USING (movie_id) GROUP BY r.actor_id
"""


def actor_filmography_counts(spark: SparkSession, folder: str) -> DataFrame:
    roles, movies = _t(spark, folder, "roles", "movies")
    return cat.actor_filmography_counts(roles, movies)


GENRE_RATING_SPREAD_SQL = """
SELECT g.genre, count(*) AS rows, count(*) FILTER (WHERE m.rank > 0) AS rated,
       min(m.rank) FILTER (WHERE m.rank > 0) AS min_rank, max(m.rank) FILTER (WHERE m.rank > 0) AS max_rank,
       sum(m.rank) FILTER (WHERE m.rank > 0) AS sum_rank
FROM genres g JOIN movies m USING (movie_id) GROUP BY g.genre
"""


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    genres, movies = _t(spark, folder, "genres", "movies")
    return cat.genre_rating_stats(genres, movies)


GENRE_PODIUM_SQL = """
WITH d AS (SELECT DISTINCT genre, movie_id FROM genres WHERE genre IS NOT NULL),
j AS (SELECT d.genre, d.movie_id, m.rank FROM d JOIN movies m USING (movie_id) WHERE m.rank IS NOT NULL),
p AS (SELECT *, dense_rank() OVER (PARTITION BY genre ORDER BY rank DESC) AS place FROM j)
SELECT genre, movie_id, rank, place FROM p WHERE place <= 3
"""


def genre_movie_rank(spark: SparkSession, folder: str, places: int = 3) -> DataFrame:
    genres, movies = _t(spark, folder, "genres", "movies")
    return cat.genre_movie_rank(genres, movies, places)


YEARLY_TREND_SQL = """
WITH y AS (SELECT year, count(*) AS movies, avg(rank) AS avg_rank FROM movies WHERE year IS NOT NULL GROUP BY year)
SELECT a.year, a.movies, a.avg_rank,
       (SELECT avg(b.avg_rank) FROM y b WHERE b.year BETWEEN a.year - 4 AND a.year) AS moving_avg,
       (SELECT b.movies FROM y b WHERE b.year < a.year ORDER BY b.year DESC LIMIT 1) AS prev_year_movies
FROM y a
"""


def yearly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    (movies,) = _t(spark, folder, "movies")
    return cat.yearly_rating_trend(movies)


MOVIES_IN_BOTH_GENRES_SQL = """
SELECT DISTINCT a.movie_id FROM genres a JOIN genres b USING (movie_id)
WHERE a.genre = 'Drama' AND b.genre = 'Romance'
"""


def movies_in_both_genres(spark: SparkSession, folder: str, first: str = "Drama", second: str = "Romance") -> DataFrame:
    (genres,) = _t(spark, folder, "genres")
    return cat.movies_in_both_genres(genres, first, second)


def movie_json_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write one JSON document per movie per line to ``output``; return ``(movie_id, doc)``."""
    movies, genres, roles = _t(spark, folder, "movies", "genres", "roles")
    out = output or fresh_folder(spark, "movie_documents")
    docs = write_parquet(cat.movie_documents(movies, genres, roles), f"{out}/_documents.parquet")
    docs.select("doc").write.mode("overwrite").text(f"{out}/json")
    return docs


GENRE_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT movie_id, genre FROM genres WHERE genre IS NOT NULL)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM d a JOIN d b ON a.movie_id = b.movie_id AND a.genre < b.genre GROUP BY 1, 2
"""


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    (genres,) = _t(spark, folder, "genres")
    return cat.genre_cooccurrence(genres)


ACTOR_GENRE_PROFILE_SQL = """
SELECT r.actor_id, g.genre, count(DISTINCT r.movie_id) AS movies
FROM roles r JOIN genres g USING (movie_id) WHERE g.genre IS NOT NULL GROUP BY 1, 2
"""


def actor_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    roles, genres = _t(spark, folder, "roles", "genres")
    return cat.actor_genre_profile(roles, genres)


ROLE_NAME_COUNTS_SQL = """
WITH n AS (SELECT lower(regexp_replace(role, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS role_name FROM roles)
SELECT role_name, count(*) AS credits FROM n WHERE role_name IS NOT NULL AND role_name <> ''
GROUP BY 1 ORDER BY credits DESC, role_name LIMIT 50
"""


def role_name_frequency(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    (roles,) = _t(spark, folder, "roles")
    return cat.role_name_frequency(roles, k)


MOVIE_SEARCH_SQL = """
SELECT m.movie_id, m.name, m.year, m.rank FROM movies m
WHERE m.year BETWEEN 1990 AND 1999 AND contains(lower(m.name), 'the')
  AND EXISTS (SELECT 1 FROM genres g WHERE g.movie_id = m.movie_id AND g.genre IN ('Drama', 'Comedy'))
"""


def movies_filtered(spark: SparkSession, folder: str, **params) -> DataFrame:
    movies, genres = _t(spark, folder, "movies", "genres")
    return cat.movies_filtered(movies, genres, **params)


CATALOG_COVERAGE_SQL = """
SELECT m.movie_id,
       (SELECT count(*) FROM genres g WHERE g.movie_id = m.movie_id) AS genre_rows,
       (SELECT count(*) FROM roles r WHERE r.movie_id = m.movie_id) AS credit_rows
FROM movies m
"""


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    movies, genres, roles = _t(spark, folder, "movies", "genres", "roles")
    return cat.catalog_coverage(movies, genres, roles)


GENRE_DECADE_GRID_SQL = """
WITH j AS (SELECT g.genre, (m.year // 10) * 10 AS decade FROM genres g JOIN movies m USING (movie_id)),
gs AS (SELECT DISTINCT genre FROM j WHERE genre IS NOT NULL),
ds AS (SELECT DISTINCT decade FROM j WHERE decade IS NOT NULL)
SELECT gs.genre, ds.decade, (SELECT count(*) FROM j WHERE j.genre = gs.genre AND j.decade = ds.decade) AS movies
FROM gs CROSS JOIN ds
"""


def genre_decade_matrix(spark: SparkSession, folder: str) -> DataFrame:
    genres, movies = _t(spark, folder, "genres", "movies")
    return cat.genre_decade_matrix(genres, movies)


UNCREDITED_ACTORS_SQL = """
SELECT a.* FROM actors a WHERE NOT EXISTS (SELECT 1 FROM roles r WHERE r.actor_id = a.actor_id)
"""


def actors_without_credits(spark: SparkSession, folder: str) -> DataFrame:
    actors, roles = _t(spark, folder, "actors", "roles")
    return cat.actors_without_credits(actors, roles)


RANK_BANDS_SQL = """
WITH b(band, low, high) AS (VALUES ('unrated', 0.0, 0.0), ('1-2', 1.0, 2.0), ('2-3', 2.0, 3.0), ('3-4', 3.0, 4.0),
  ('4-5', 4.0, 5.0), ('5-6', 5.0, 6.0), ('6-7', 6.0, 7.0), ('7-8', 7.0, 8.0), ('8-9', 8.0, 9.0), ('9-10', 9.0, 10.0)),
m AS (SELECT coalesce((SELECT b.band FROM b WHERE (b.band = 'unrated' AND movies.rank = 0.0)
                 OR (b.band <> 'unrated' AND b.low <= movies.rank AND (movies.rank < b.high OR (b.high = 10.0 AND movies.rank = 10.0)))),
                 'none') AS band FROM movies),
all_b AS (SELECT band, low::DOUBLE AS low, high::DOUBLE AS high FROM b UNION ALL SELECT 'none', NULL, NULL)
SELECT all_b.band, all_b.low, all_b.high, (SELECT count(*) FROM m WHERE m.band = all_b.band) AS movies,
       (SELECT count(*) FROM m WHERE m.band = all_b.band) / (SELECT count(*) FROM movies)::DOUBLE AS share
FROM all_b
"""


def rank_band_counts(spark: SparkSession, folder: str, bands: DataFrame | None = None) -> DataFrame:
    (movies,) = _t(spark, folder, "movies")
    return cat.rank_band_counts(movies, bands)


SHARED_TITLES_SQL = """
WITH t AS (SELECT lower(regexp_replace(name, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS normalized_title, movie_id, year
           FROM movies WHERE name IS NOT NULL)
SELECT normalized_title, count(*) AS movie_count, list_sort(list(movie_id)) AS movie_ids,
       coalesce(list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL AND year <> 0)), []) AS years
FROM t WHERE normalized_title <> '' GROUP BY 1 HAVING count(*) >= 2
"""


def remake_title_groups(spark: SparkSession, folder: str) -> DataFrame:
    (movies,) = _t(spark, folder, "movies")
    return cat.remake_title_groups(movies)


COSTAR_DEGREE_SQL = """
WITH d AS (SELECT DISTINCT r.actor_id, r.movie_id FROM roles r JOIN actors a USING (actor_id)),
p AS (SELECT a.actor_id, count(DISTINCT b.actor_id) AS costars FROM d a JOIN d b ON a.movie_id = b.movie_id AND a.actor_id <> b.actor_id GROUP BY 1),
mv AS (SELECT actor_id, count(DISTINCT movie_id) AS movies FROM roles GROUP BY 1)
SELECT x.actor_id, coalesce(p.costars, 0) AS costars, coalesce(mv.movies, 0) AS movies
FROM actors x LEFT JOIN p USING (actor_id) LEFT JOIN mv USING (actor_id)
"""


def costar_degree(spark: SparkSession, folder: str) -> DataFrame:
    roles, actors = _t(spark, folder, "roles", "actors")
    return costars.costar_degree(roles, actors)


RANK_PERCENTILE_SQL = """
WITH m AS (SELECT movie_id, year, rank FROM movies WHERE year IS NOT NULL AND rank IS NOT NULL)
SELECT movie_id, year, rank,
       CASE WHEN count(*) OVER (PARTITION BY year) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY year ORDER BY rank) - 1) / (count(*) OVER (PARTITION BY year) - 1)::DOUBLE END AS pct_rank,
       ntile(10) OVER (PARTITION BY year ORDER BY rank, movie_id) AS decile
FROM m
"""


def movie_rank_percentile(spark: SparkSession, folder: str) -> DataFrame:
    (movies,) = _t(spark, folder, "movies")
    return cat.movie_rank_percentile(movies)


def approx_top_costar_pairs(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    (roles,) = _t(spark, folder, "roles")
    return costars.top_costar_pairs(roles, k)


NAME_PREFIX_SQL = """
SELECT actor_id, first_name || ' ' || last_name AS full_name FROM actors
WHERE starts_with(lower(regexp_replace(first_name || ' ' || last_name, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')), 'mir')
"""


def actor_name_search(spark: SparkSession, folder: str, prefix: str = "Mir") -> DataFrame:
    (actors,) = _t(spark, folder, "actors")
    return cat.actor_name_search(actors, prefix)


GENRE_LISTS_SQL = """
WITH d AS (SELECT DISTINCT movie_id, genre FROM genres WHERE genre IS NOT NULL),
l AS (SELECT movie_id, count(*) AS genre_count, array_to_string(list_sort(list(genre)), ', ') AS genre_list FROM d GROUP BY 1)
SELECT m.movie_id, coalesce(l.genre_count, 0) AS genre_count, l.genre_list FROM movies m LEFT JOIN l USING (movie_id)
"""


def movie_genre_list(spark: SparkSession, folder: str) -> DataFrame:
    movies, genres = _t(spark, folder, "movies", "genres")
    return cat.movie_genre_list(movies, genres)


NORMALIZED_GENRES_SQL = """
WITH c AS (SELECT genre, lower(regexp_replace(genre, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS k, count(*) AS n FROM genres WHERE genre IS NOT NULL GROUP BY 1, 2),
ch AS (SELECT DISTINCT ON (k) k, regexp_replace(genre, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g') AS chosen FROM c ORDER BY k, n DESC, genre)
SELECT g.movie_id, CASE WHEN g.genre IS NOT NULL THEN ch.chosen END AS genre
FROM genres g LEFT JOIN ch ON lower(regexp_replace(g.genre, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) = ch.k
"""


def genres_normalized(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the genre table with one spelling per label to ``output``; return it."""
    (genres,) = _t(spark, folder, "genres")
    out = output or fresh_folder(spark, "genres_normalized")
    return write_parquet(cat.genres_normalized(genres), f"{out}/genres.parquet")


GENDER_SHARE_SQL = """
SELECT g.genre, coalesce(nullif(upper(trim(a.gender)), ''), 'unknown') AS gender, count(*) AS credits
FROM roles r JOIN actors a USING (actor_id) JOIN genres g USING (movie_id) WHERE g.genre IS NOT NULL GROUP BY 1, 2
"""


def gender_share_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    roles, actors, genres = _t(spark, folder, "roles", "actors", "genres")
    return cat.gender_share_by_genre(roles, actors, genres)


RELEASES_PER_YEAR_SQL = """
SELECT year, count(*) AS movies, count(*) FILTER (WHERE rank > 0) AS rated, avg(rank) FILTER (WHERE rank > 0) AS avg_rated_rank
FROM movies GROUP BY year
"""


def movies_per_year(spark: SparkSession, folder: str) -> DataFrame:
    (movies,) = _t(spark, folder, "movies")
    return cat.movies_per_year(movies)


PROLIFIC_ACTORS_SQL = """
SELECT r.actor_id, a.first_name || ' ' || a.last_name AS actor_name, count(DISTINCT r.movie_id) AS movies
FROM roles r JOIN movies m USING (movie_id) JOIN actors a USING (actor_id)
GROUP BY r.actor_id, a.first_name, a.last_name ORDER BY movies DESC, r.actor_id LIMIT 100
"""


def prolific_actors(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    roles, movies, actors = _t(spark, folder, "roles", "movies", "actors")
    return cat.prolific_actors(roles, movies, actors, k)


COSTAR_REACH_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT r.actor_id, r.movie_id FROM roles r JOIN actors a USING (actor_id)),
e AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM d a JOIN d b ON a.movie_id = b.movie_id AND a.actor_id <> b.actor_id),
reach(actor_id, hops) AS (
  SELECT actor_id, 0 FROM actors WHERE actor_id = 3
  UNION
  SELECT e.dst, reach.hops + 1 FROM reach JOIN e ON e.src = reach.actor_id WHERE reach.hops < 3)
SELECT actor_id, min(hops) AS hops FROM reach WHERE actor_id <> 3 GROUP BY 1
"""


def costar_reach(spark: SparkSession, folder: str, seed: int = 3, max_hops: int = 3) -> DataFrame:
    roles, actors = _t(spark, folder, "roles", "actors")
    return costars.costar_reach(roles, actors, seed, max_hops)


def costar_components(spark: SparkSession, folder: str) -> DataFrame:
    roles, actors = _t(spark, folder, "roles", "actors")
    return costars.costar_components(roles, actors)


def approx_distinct_actors_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    roles, genres = _t(spark, folder, "roles", "genres")
    return sketches.approx_distinct_actors_per_genre(roles, genres)


def approx_rank_quantiles_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    genres, movies = _t(spark, folder, "genres", "movies")
    return sketches.approx_rank_quantiles_by_genre(genres, movies)


RANKED_MOVIES_SQL = """
SELECT movie_id, name, rank FROM movies ORDER BY rank DESC NULLS LAST, movie_id
"""


def movie_rank_listing(spark: SparkSession, folder: str) -> DataFrame:
    (movies,) = _t(spark, folder, "movies")
    return cat.movie_rank_listing(movies)


RANKED_MOVIES_PAGE_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY rank DESC NULLS LAST, movie_id) AS position, movie_id, name, rank FROM movies)
WHERE position BETWEEN 101 AND 150 ORDER BY position
"""


def movie_listing_page(spark: SparkSession, folder: str, page: int = 3, page_size: int = 50) -> DataFrame:
    (movies,) = _t(spark, folder, "movies")
    return cat.movie_listing_page(movies, page, page_size)


def actor_centrality(spark: SparkSession, folder: str, accuracy: float = 0.01) -> DataFrame:
    """How much each actor holds the co-star network together, as shares that sum to 1."""
    roles, actors = _t(spark, folder, "roles", "actors")
    return centrality.actor_centrality(roles, actors, accuracy)


CAREER_GAPS_SQL = """
WITH y AS (SELECT DISTINCT r.actor_id, m.year FROM roles r JOIN movies m USING (movie_id) WHERE m.year > 0),
g AS (SELECT actor_id, year, coalesce(lead(year) OVER (PARTITION BY actor_id ORDER BY year) - year - 1, 0) AS gap FROM y)
SELECT DISTINCT ON (actor_id) actor_id, gap AS gap_years, CASE WHEN gap > 0 THEN year + 1 END AS gap_from,
       CASE WHEN gap > 0 THEN year + gap END AS gap_to
FROM g ORDER BY actor_id, gap DESC, year
"""


def actor_career_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The longest run of years that each actor was without a release."""
    roles, movies = _t(spark, folder, "roles", "movies")
    return cat.career_gaps(roles, movies)


SIMILAR_MOVIES_SQL = """
WITH c AS (SELECT DISTINCT movie_id, actor_id FROM roles
           WHERE actor_id IN (SELECT actor_id FROM actors) AND movie_id IN (SELECT movie_id FROM movies)),
w AS (SELECT movie_id, actor_id, 1::DOUBLE / count(*) OVER (PARTITION BY actor_id) AS w FROM c),
t AS (SELECT movie_id, sum(w) AS t FROM w GROUP BY 1),
i AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.w) AS i FROM w a JOIN w b USING (actor_id) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2),
l AS (SELECT i.movie_id, similar_id, round(i / (x.t + y.t - i), 9) AS likeness
      FROM i JOIN t x ON x.movie_id = i.movie_id JOIN t y ON y.movie_id = similar_id),
p AS (SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY likeness DESC, similar_id) AS place, similar_id, likeness
      FROM l WHERE likeness >= 0.1)
SELECT * FROM p WHERE place <= 10
"""


def similar_movies(spark: SparkSession, folder: str, k: int = 10, least: float = 0.1) -> DataFrame:
    """More like this: for each movie, the others whose cast is most alike."""
    return matching.similar_movies(*_t(spark, folder, "roles", "actors", "movies"), k, least)


SAME_MOVIES_SQL = """
WITH RECURSIVE m AS (SELECT movie_id, year, lower(regexp_replace(name, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS title FROM movies WHERE year > 0),
c AS (SELECT DISTINCT movie_id, actor_id FROM roles JOIN actors USING (actor_id)),
n AS (SELECT movie_id, count(*) AS n FROM c GROUP BY 1),
p AS (SELECT x.movie_id AS a, y.movie_id AS b FROM m x JOIN m y ON x.title = y.title AND x.year = y.year AND x.movie_id <> y.movie_id AND x.title <> ''
      JOIN c s ON s.movie_id = x.movie_id JOIN c t ON t.movie_id = y.movie_id AND t.actor_id = s.actor_id
      JOIN n v ON v.movie_id = x.movie_id JOIN n w ON w.movie_id = y.movie_id
      GROUP BY 1, 2, v.n, w.n HAVING 2 * count(*) >= least(v.n, w.n)),
r AS (SELECT a, b FROM p UNION SELECT r.a, p.b FROM r JOIN p ON p.a = r.b),
k AS (SELECT a AS movie_id, min(b) AS kept_id FROM r GROUP BY 1 HAVING min(b) < a)
SELECT movie_id, kept_id, (SELECT count(*) FROM genres g WHERE g.movie_id = k.movie_id) AS genre_rows,
       (SELECT count(*) FROM roles o WHERE o.movie_id = k.movie_id) AS role_rows,
       (SELECT count(*) FROM my_movies y WHERE y.movie_id = k.movie_id) AS owned_rows
FROM k
"""


def duplicate_movie_merge(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish the catalog and the collection with one id for each movie; return the ids merged away.

    The lowest id of a movie stays, with its row. Genres, credits and owned entries of the others now refer to
    it; none is dropped. ``genre_rows``, ``role_rows`` and ``owned_rows`` count them.
    """
    root = output or fresh_folder(spark, "merged_movies")
    tables = {n: read_current(spark, folder, n, root) for n in ("movies", "actors", "genres", "roles", "my_movies")}
    merged = matching.same_movies(tables["movies"], tables["roles"], tables["actors"]).checkpoint()
    told = merged
    for name, column in (("genres", "genre_rows"), ("roles", "role_rows"), ("my_movies", "owned_rows")):
        told = told.join(tables[name].groupBy("movie_id").agg(F.count(F.lit(1)).alias(column)), "movie_id", "left")
    told = told.fillna(0).checkpoint()
    frames = {n: matching.with_kept_ids(tables[n], merged) for n in ("genres", "roles", "my_movies")}
    frames["movies"] = tables["movies"].join(merged, "movie_id", "left_anti")
    publish(root, frames, "merge", onto={"actors": current_paths(spark, folder, "actors", root)})
    return told


WORD_INDEX_SQL = """
WITH t AS (SELECT movie_id, name AS text, 1 AS place FROM movies
           UNION ALL SELECT movie_id, concat_ws(' ', first_name, last_name), 2 FROM roles JOIN actors USING (actor_id)
           UNION ALL SELECT movie_id, role, 3 FROM roles),
w AS (SELECT movie_id, place, lower(unnest(regexp_extract_all(text, '[\\pL\\pM\\pN]+'))) AS word FROM t)
SELECT word, movie_id, bool_or(place = 1) AS in_title, bool_or(place = 2) AS in_cast, bool_or(place = 3) AS in_roles
FROM w WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY 1, 2
"""


def catalog_search_index(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the word index of titles, cast and roles, and return it.

    It is ordered by word, so that Parquet's statistics let a search for one read few row groups.
    """
    movies, roles, actors = _t(spark, folder, "movies", "roles", "actors")
    index = clustered(search.word_index(movies, roles, actors), ["word", "movie_id"], task_count(roles))
    return write_parquet(index, f"{output or fresh_folder(spark, 'search_index')}/words.parquet")
