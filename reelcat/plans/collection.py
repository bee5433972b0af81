"""Collection jobs: the owner's entries (``my_movies``) and their edit feed.

Jobs that rewrite the collection publish the new table as a committed
snapshot under ``output`` (default: below the shared checkpoint folder) and
return the table read back from it. An ``output`` that holds a snapshot already is
where they start from.

Constants named ``*_SQL`` state what a job returns, with its default
parameters, as DuckDB SQL over the same tables registered as views; the tests
run both and compare. Operations are compared trimmed of white space and
lower-cased, as the jobs read them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelcat.operators import collection as col
from reelcat.operators import history, intake
from reelcat.sources.storage import committed_times, fresh_folder, last_given_id, publish, write_parquet
from reelcat.sources.tables import SCHEMAS, current_paths, read_current, read_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _publish_collection(df: DataFrame, output: str | None, label: str, before: DataFrame) -> DataFrame:
    """Publish the entries that ``before`` became. The highest id of these is kept, even if its entry is deleted."""
    spark = df.sparkSession
    root = output or fresh_folder(spark, "collection")
    snap = publish(root, {"my_movies": df}, label, last_id=before.agg(F.max("my_id")).first()[0])
    return spark.read.schema(SCHEMAS["my_movies"]).parquet(f"{snap}/my_movies.parquet")


ENRICHED_COLLECTION_SQL = """
SELECT c.my_id, c.movie_id, c.location, c.personal_rating, c.notes, m.name, m.year, m.rank,
       c.personal_rating - m.rank AS delta
FROM my_movies c LEFT JOIN movies m USING (movie_id)
"""


def collection_enriched(spark: SparkSession, folder: str) -> DataFrame:
    my_movies, movies = _t(spark, folder, "my_movies", "movies")
    return col.enriched(my_movies, movies)


COLLECTION_GENRES_SQL = """
SELECT g.genre, count(*) AS movie_count
FROM my_movies c JOIN movies m USING (movie_id) JOIN genres g USING (movie_id) GROUP BY 1
"""


def collection_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    my_movies, movies, genres = _t(spark, folder, "my_movies", "movies", "genres")
    return col.by_genre(my_movies, movies, genres)


COLLECTION_DECADES_SQL = """
SELECT (m.year // 10) * 10 AS decade, count(*) AS movie_count
FROM my_movies c JOIN movies m USING (movie_id) GROUP BY 1
"""


def collection_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    my_movies, movies = _t(spark, folder, "my_movies", "movies")
    return col.by_decade(my_movies, movies)


RATING_GAP_SQL = """
WITH d AS (SELECT c.personal_rating - m.rank AS delta FROM my_movies c LEFT JOIN movies m USING (movie_id))
SELECT count(delta) AS rated_count, avg(delta) AS avg_delta, avg(abs(delta)) AS avg_abs_delta FROM d
"""


def collection_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    my_movies, movies = _t(spark, folder, "my_movies", "movies")
    return col.rating_gap(my_movies, movies)


GENRE_AFFINITY_SQL = """
WITH d AS (SELECT g.genre, c.personal_rating - m.rank AS delta
           FROM my_movies c JOIN movies m USING (movie_id) JOIN genres g USING (movie_id))
SELECT genre, count(delta) AS rated_count, avg(delta) AS avg_delta FROM d GROUP BY 1
ORDER BY avg_delta DESC NULLS LAST, genre ASC NULLS LAST
"""


def collection_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    my_movies, movies, genres = _t(spark, folder, "my_movies", "movies", "genres")
    return col.genre_affinity(my_movies, movies, genres)


TAGGED_ENTRIES_SQL = """
SELECT c.my_id, c.movie_id, c.location, c.personal_rating, c.notes, m.name, m.year, m.rank,
       c.personal_rating - m.rank AS delta
FROM my_movies c LEFT JOIN movies m USING (movie_id) WHERE contains(lower(c.notes), 'rewatch')
"""


def collection_lookup(spark: SparkSession, folder: str, location: str | None = None, tag: str | None = "rewatch") -> DataFrame:
    my_movies, movies = _t(spark, folder, "my_movies", "movies")
    return col.lookup(my_movies, movies, location, tag)


APPENDED_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) *, lower(regexp_replace(op, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS o FROM collection_edits),
b AS (SELECT * FROM e WHERE o = 'insert')
SELECT (SELECT coalesce(max(my_id), 0) FROM my_movies) + row_number() OVER (ORDER BY edited_at, edit_id) AS my_id,
       movie_id, location, personal_rating, notes, edit_id
FROM b
"""


def collection_append(spark: SparkSession, folder: str, output: str | None = None, last_id: int | None = None) -> DataFrame:
    """Number the feed's inserts after all ids ever given under ``output`` and publish the grown collection.

    Returns the appended rows with the edit they came from.
    """
    root = output or fresh_folder(spark, "collection_append")
    before = current_paths(spark, folder, "my_movies", root)
    entries = read_current(spark, folder, "my_movies", root)
    if last_id is None:
        given = entries.agg(F.max("my_id")).first()[0]
        last_id = max(i for i in (0, given, last_given_id(spark, root)) if i is not None)
    batch = col.append_batch(entries, read_table(spark, folder, "collection_edits"), last_id)
    added = write_parquet(batch, f"{root}/_batches/{uuid.uuid4().hex}.parquet")
    publish(root, {"my_movies": added.select(*col.COLLECTION_COLUMNS)}, "append", onto={"my_movies": before}, last_id=max(last_id, added.agg(F.max("my_id")).first()[0] or last_id))
    return added


COLLECTION_AFTER_EDITS_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) *, lower(regexp_replace(op, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS o FROM collection_edits),
a AS (SELECT * FROM e WHERE o IN ('insert', 'update', 'upsert', 'delete')),
l AS (SELECT DISTINCT ON (my_id) * FROM a ORDER BY my_id, edited_at DESC, edit_id DESC)
SELECT my_id, movie_id, location, personal_rating, notes FROM l WHERE o <> 'delete'
UNION ALL
SELECT m.my_id, m.movie_id, m.location, m.personal_rating, m.notes FROM my_movies m
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.my_id = m.my_id)
"""


def collection_apply_edits(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    my_movies, edits = read_current(spark, folder, "my_movies", output), read_table(spark, folder, "collection_edits")
    return _publish_collection(col.apply_edits(my_movies, edits), output, "apply-edits", my_movies)


COLLECTION_AS_OF_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) *, lower(regexp_replace(op, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS o FROM collection_edits),
a AS (SELECT * FROM e WHERE o IN ('insert', 'update', 'upsert', 'delete') AND edited_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
l AS (SELECT DISTINCT ON (my_id) * FROM a ORDER BY my_id, edited_at DESC, edit_id DESC)
SELECT my_id, movie_id, location, personal_rating, notes FROM l WHERE o <> 'delete'
UNION ALL
SELECT m.my_id, m.movie_id, m.location, m.personal_rating, m.notes FROM my_movies m
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.my_id = m.my_id)
"""


def collection_state_as_of(spark: SparkSession, folder: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """``as_of`` is a UTC wall-clock time."""
    my_movies, edits = _t(spark, folder, "my_movies", "collection_edits")
    return col.state_as_of(my_movies, edits, as_of)


COLLECTION_AFTER_DELETE_SQL = """
SELECT * FROM my_movies
WHERE NOT coalesce(lower(regexp_replace(location, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) = 'lent out' OR personal_rating < 2.0, false)
"""


def collection_bulk_delete(spark: SparkSession, folder: str, predicate: Column | None = None,
                           output: str | None = None) -> DataFrame:
    my_movies = read_current(spark, folder, "my_movies", output)
    return _publish_collection(col.bulk_delete(my_movies, predicate), output, "bulk-delete", my_movies)


NORMALIZED_LOCATIONS_SQL = """
SELECT my_id, movie_id, lower(regexp_replace(location, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS location, personal_rating, notes
FROM my_movies
"""


def collection_bulk_update(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    my_movies = read_current(spark, folder, "my_movies", output)
    return _publish_collection(col.bulk_update_locations(my_movies), output, "bulk-update", my_movies)


LOCATION_SUMMARY_SQL = """
SELECT location, count(*) AS entries, count(personal_rating) AS rated, avg(personal_rating) AS avg_rating
FROM my_movies GROUP BY 1
"""


def collection_location_summary(spark: SparkSession, folder: str) -> DataFrame:
    (my_movies,) = _t(spark, folder, "my_movies")
    return col.location_summary(my_movies)


DUPLICATE_OWNED_SQL = """
SELECT movie_id, count(*) AS copies, list_sort(list(my_id)) AS my_ids,
       coalesce(list_sort(list(DISTINCT location) FILTER (WHERE location IS NOT NULL)), []) AS locations
FROM my_movies WHERE movie_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def collection_duplicate_owned(spark: SparkSession, folder: str) -> DataFrame:
    (my_movies,) = _t(spark, folder, "my_movies")
    return col.duplicate_owned(my_movies)


MONTHLY_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) *, lower(regexp_replace(op, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS o FROM collection_edits)
SELECT date_trunc('month', edited_at) AS month, count(*) AS edits, count(DISTINCT my_id) AS entries,
       count(*) FILTER (WHERE o = 'insert') AS inserts, count(*) FILTER (WHERE o = 'update') AS updates,
       count(*) FILTER (WHERE o = 'delete') AS deletes
FROM e GROUP BY 1
"""


def collection_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    (edits,) = _t(spark, folder, "collection_edits")
    return col.activity_by_month(edits)


TAG_COUNTS_SQL = """
WITH p AS (SELECT my_id, personal_rating, unnest(string_split(notes, ',')) AS piece FROM my_movies WHERE notes IS NOT NULL),
t AS (SELECT DISTINCT my_id, personal_rating, lower(regexp_replace(piece, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS tag FROM p)
SELECT tag, count(*) AS entries, count(personal_rating) AS rated_entries, avg(personal_rating) AS avg_personal_rating
FROM t WHERE tag <> '' GROUP BY 1
"""


def collection_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    (my_movies,) = _t(spark, folder, "my_movies")
    return col.tag_counts(my_movies)


DEDUPLICATED_EDITS_SQL = """
WITH c AS (SELECT edit_id, count(*) AS deliveries FROM collection_edits GROUP BY 1)
SELECT DISTINCT ON (e.edit_id) e.*, c.deliveries FROM collection_edits e JOIN c USING (edit_id)
"""


def collection_edits_dedup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the feed reduced to one row per edit, with its delivery count."""
    (edits,) = _t(spark, folder, "collection_edits")
    out = output or fresh_folder(spark, "collection_edits_dedup")
    return write_parquet(col.dedup_edits(edits), f"{out}/collection_edits.parquet")


EDIT_LATENESS_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) *, epoch_us(received_at) - epoch_us(edited_at) AS delay_us FROM collection_edits)
SELECT date_trunc('month', edited_at) AS month, count(*) AS edits,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_edits, max(trunc(delay_us / 1000000.0))::BIGINT AS max_delay_seconds
FROM e GROUP BY 1
"""


def collection_edit_lateness(spark: SparkSession, folder: str) -> DataFrame:
    (edits,) = _t(spark, folder, "collection_edits")
    return col.edit_lateness(edits)


RATING_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) *, lower(regexp_replace(op, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS o FROM collection_edits),
a AS (SELECT * FROM e WHERE o IN ('insert', 'update', 'upsert', 'delete')),
w AS (SELECT a.*,
             lag(CASE WHEN o = 'delete' THEN NULL ELSE personal_rating END) OVER (PARTITION BY my_id ORDER BY edited_at, edit_id) AS prev,
             row_number() OVER (PARTITION BY my_id ORDER BY edited_at, edit_id) AS rn FROM a),
h AS (SELECT w.edit_id, w.my_id, w.edited_at, w.personal_rating, w.o,
             CASE WHEN w.rn = 1 THEN m.personal_rating ELSE w.prev END AS previous_rating
      FROM w LEFT JOIN my_movies m USING (my_id))
SELECT edit_id, my_id, edited_at, personal_rating, previous_rating, personal_rating - previous_rating AS rating_change
FROM h WHERE o <> 'delete'
"""


def collection_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    my_movies, edits = _t(spark, folder, "my_movies", "collection_edits")
    return col.rating_history(my_movies, edits)


ENTRY_VERSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) *, lower(regexp_replace(op, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS o FROM collection_edits),
a AS (SELECT DISTINCT ON (my_id, edited_at) * FROM e WHERE o IN ('insert', 'update', 'upsert', 'delete') ORDER BY my_id, edited_at, edit_id DESC),
v AS (SELECT *, lead(edited_at) OVER (PARTITION BY my_id ORDER BY edited_at) AS valid_to FROM a)
SELECT my_id, edited_at AS valid_from, valid_to, movie_id, location, personal_rating, notes FROM v WHERE o <> 'delete'
UNION ALL
SELECT my_id, NULL, (SELECT min(edited_at) FROM a WHERE a.my_id = m.my_id), movie_id, location, personal_rating, notes FROM my_movies m
"""


def collection_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every entry with the time that it held."""
    my_movies, edits = _t(spark, folder, "my_movies", "collection_edits")
    return history.versions(my_movies, edits)


DASHBOARD_SQL = """
WITH e AS (SELECT c.movie_id, (m.year // 10) * 10 AS decade, c.location, c.personal_rating AS rating, c.personal_rating - m.rank AS delta
           FROM my_movies c JOIN movies m USING (movie_id)),
r AS (SELECT e.*, g.genre, false AS all_genres FROM e LEFT JOIN (SELECT DISTINCT movie_id, genre FROM genres) g USING (movie_id)
      UNION ALL SELECT e.*, NULL, true FROM e)
SELECT genre, decade, location, all_genres, grouping(decade) = 1 AS all_decades, grouping(location) = 1 AS all_locations,
       count(*) AS entries, count(rating) AS rated_entries, avg(rating) AS avg_personal_rating, avg(delta) AS avg_delta
FROM r GROUP BY all_genres, genre, CUBE (decade, location)
"""


def collection_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and ratings by genre, decade and location, with every subtotal."""
    my_movies, movies, genres = _t(spark, folder, "my_movies", "movies", "genres")
    return col.dashboard(my_movies, movies, genres)


RATINGS_WHEN_GIVEN_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM collection_edits
           WHERE lower(regexp_replace(op, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) IN ('insert', 'update', 'upsert')
             AND personal_rating IS NOT NULL),
c AS (SELECT DISTINCT committed_at FROM catalog_snapshots WHERE committed_at IS NOT NULL),
o AS (SELECT committed_at, movie_id, max(rank) AS rank FROM catalog_snapshots WHERE table_name = 'movies' GROUP BY 1, 2)
SELECT edit_id, e.movie_id, personal_rating, c.committed_at, o.rank AS rank_then, m.rank AS rank_now,
       personal_rating - o.rank AS delta_then, personal_rating - m.rank AS delta_now
FROM e ASOF LEFT JOIN c ON e.edited_at >= c.committed_at
LEFT JOIN o ON o.committed_at = c.committed_at AND o.movie_id = e.movie_id LEFT JOIN movies m ON m.movie_id = e.movie_id
"""


def ratings_when_given(spark: SparkSession, folder: str) -> DataFrame:
    """Every personal rating beside the public one at that time, and today's."""
    return history.ratings_when_given(*_t(spark, folder, "collection_edits", "catalog_snapshots", "movies"))


ENTRIES_WITH_OWN_IDS_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) *, lower(regexp_replace(op, '^[\\s\\x0b\\x{85}\\pZ]+|[\\s\\x0b\\x{85}\\pZ]+$', '', 'g')) AS o FROM collection_edits),
a AS (SELECT *, lag(o) OVER (PARTITION BY my_id ORDER BY edited_at, edit_id) AS before FROM e WHERE o IN ('insert', 'update', 'upsert', 'delete')),
s AS (SELECT *, o <> 'delete' AND coalesce(before, CASE WHEN my_id IN (SELECT my_id FROM my_movies) THEN 'stored' ELSE 'delete' END) = 'delete' AS creates FROM a),
n AS (SELECT *, CASE WHEN creates THEN (SELECT coalesce(max(my_id), 0) FROM my_movies) + count(*) FILTER (WHERE creates) OVER (ORDER BY edited_at, edit_id) END AS new_id FROM s),
i AS (SELECT my_id AS feed_id, max(new_id) AS new_id FROM n GROUP BY 1),
l AS (SELECT DISTINCT ON (my_id) * FROM a ORDER BY my_id, edited_at DESC, edit_id DESC)
SELECT coalesce(new_id, feed_id) AS my_id, feed_id, movie_id, location, personal_rating, notes FROM l JOIN i ON i.feed_id = l.my_id WHERE o <> 'delete'
UNION ALL
SELECT my_id, my_id, movie_id, location, personal_rating, notes FROM my_movies WHERE my_id NOT IN (SELECT my_id FROM l)
"""


def collection_monthly_intake(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Take the edit feed into the collection month by month, each month published under ``output``.

    Entries keep ids of their own; ``feed_id`` is the feed's. A run that starts again goes on after the last month that
    was published, and gives no id twice.
    """
    root = output or fresh_folder(spark, "monthly_intake")
    edits = read_table(spark, folder, "collection_edits")
    schema = StructType([*SCHEMAS["my_movies"].fields, StructField("feed_id", LongType())])
    month = F.trunc(intake.day(), "month")
    done = max((m[1] for m in (re.search(r"-intake(\d{6})-", c) for c in committed_times(spark, root)) if m), default="")
    months = [m for (m,) in edits.where("edited_at is not null").select(month).distinct().collect()]

    def stored() -> DataFrame:
        entries = spark.read.schema(schema).parquet(*current_paths(spark, folder, "my_movies", root))
        return entries.withColumn("feed_id", F.coalesce("feed_id", "my_id")).select(*intake.ENTRY_COLUMNS)

    last_id = last_given_id(spark, root)
    if last_id is None:
        last_id = stored().agg(F.max("my_id")).first()[0] or 0
    for m in sorted(m for m in months if f"{m:%Y%m}" > done):
        entries, last_id = intake.take_in(stored(), edits.where(month == F.lit(m)), last_id)
        publish(root, {"my_movies": entries}, f"intake{m:%Y%m}", last_id=last_id)
    return stored()
