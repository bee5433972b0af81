"""Delivery jobs: validate and load delivered CSV files, and apply them to the catalog.

A delivery is the ``catalog_lines`` table (one row per physical line of each
delivered file) stored beside the catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.operators import history, ingest
from reelcat.sources import delivery
from reelcat.sources.storage import committed_times, fresh_folder, publish, published_paths, write_parquet
from reelcat.sources.tables import CATALOG_TABLES, SCHEMAS, current_paths, read_current, read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_lines")


def load_movies(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.load_movies(_lines(spark, folder))


def load_actors(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.load_actors(_lines(spark, folder))


def load_genres(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.load_genres(_lines(spark, folder))


def load_roles(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.load_roles(_lines(spark, folder))


def csv_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.validate_files(_lines(spark, folder))


def catalog_delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.delivery_diff(read_table(spark, folder, "movies"), delivery.load_movies(_lines(spark, folder)))


def catalog_full_refresh(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Refresh the catalog kept under ``output`` from the delivery beside the tables."""
    root = output or fresh_folder(spark, "catalog")
    return ingest.full_refresh(_lines(spark, folder), root)


def catalog_append(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append the delivered movies and actors to those stored, or to those that ``output`` holds already.

    ``output`` can then be given to every job in place of ``folder``.
    """
    lines, root = _lines(spark, folder), output or fresh_folder(spark, "catalog_append")
    offered = {"movies": delivery.load_movies(lines), "actors": delivery.load_actors(lines)}
    stored = {n: read_current(spark, folder, n, root) for n in offered}
    return ingest.append(stored, offered, root, {n: current_paths(spark, folder, n, root) for n in CATALOG_TABLES})


def catalog_movie_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish the merged movies table under ``output`` and return it."""
    merged = ingest.movie_upsert(read_current(spark, folder, "movies", output), delivery.load_movies(_lines(spark, folder)))
    root = output or fresh_folder(spark, "movie_upsert")
    snap = publish(root, {"movies": merged}, "upsert")
    return spark.read.schema(merged.schema).parquet(f"{snap}/movies.parquet")


def clustered_layout(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write roles clustered by movie and by actor, and genres by movie; return the roles.

    Two copies of roles are kept, one per lookup key, since one file order
    cannot serve both keys.
    """
    out = output or fresh_folder(spark, "clustered")
    roles, genres = read_table(spark, folder, "roles"), read_table(spark, folder, "genres")
    by_movie = write_parquet(ingest.clustered(roles, ["movie_id", "actor_id"]), f"{out}/roles_by_movie.parquet")
    write_parquet(ingest.clustered(roles, ["actor_id", "movie_id"]), f"{out}/roles_by_actor.parquet")
    write_parquet(ingest.clustered(genres, ["movie_id", "genre"]), f"{out}/genres_by_movie.parquet")
    return by_movie.select(*SCHEMAS["roles"].fieldNames())


def catalog_refresh_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rows per table and snapshot of the catalog, and what changed since the snapshot before.

    Reads the table of past snapshots in ``folder``, or the snapshots that refreshes and appends published under ``output``.
    """
    if not output:
        return history.refresh_history(read_table(spark, folder, "catalog_snapshots"))
    schema = SCHEMAS["catalog_snapshots"]
    rows = spark.createDataFrame([], schema)
    for commit, at in committed_times(spark, output).items():
        for name, paths in published_paths(spark, output, commit).items():
            if name in CATALOG_TABLES:
                stored = spark.read.schema(SCHEMAS[name]).parquet(*paths)
                stored = stored.select(F.lit(name).alias("table_name"), F.lit(at).alias("committed_at"), "*")
                rows = rows.unionByName(stored, allowMissingColumns=True)
    return history.refresh_history(rows)
