"""Stored table specs and readers.

Each table has one explicit schema; nothing is inferred. Tables live as
Parquet folders or files named ``<table>.parquet`` under one catalog folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelcat.sources.storage import published_paths


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str | None = None
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, S, D, TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType()

MOVIES = TableSpec(
    "movies",
    _struct(("movie_id", L), ("name", S), ("year", L), ("rank", D)),
    key="movie_id",
    not_null=("name",),
)
ACTORS = TableSpec(
    "actors",
    _struct(("actor_id", L), ("first_name", S), ("last_name", S), ("gender", S)),
    key="actor_id",
)
GENRES = TableSpec(
    "genres",
    _struct(("movie_id", L), ("genre", S)),
    foreign_keys=(("movie_id", "movies", "movie_id"),),
)
ROLES = TableSpec(
    "roles",
    _struct(("actor_id", L), ("movie_id", L), ("role", S)),
    foreign_keys=(("actor_id", "actors", "actor_id"), ("movie_id", "movies", "movie_id")),
)
MY_MOVIES = TableSpec(
    "my_movies",
    _struct(("my_id", L), ("movie_id", L), ("location", S), ("personal_rating", D), ("notes", S)),
    key="my_id",
    foreign_keys=(("movie_id", "movies", "movie_id"),),
)
COLLECTION_EDITS = TableSpec(
    "collection_edits",
    _struct(
        ("edit_id", L), ("my_id", L), ("op", S), ("movie_id", L), ("location", S),
        ("personal_rating", D), ("notes", S), ("edited_at", TS), ("received_at", TS),
    ),
)
CATALOG_LINES = TableSpec(
    "catalog_lines",
    _struct(("file_name", S), ("line_no", L), ("line", S)),
)

#: Stored rows of past snapshots of the catalog; columns that a row's table lacks are null.
CATALOG_SNAPSHOTS = TableSpec(
    "catalog_snapshots",
    _struct(
        ("table_name", S), ("committed_at", TS), ("movie_id", L), ("actor_id", L), ("name", S), ("year", L), ("rank", D),
        ("first_name", S), ("last_name", S), ("gender", S), ("genre", S), ("role", S),
    ),
)
FAN_MOVIES = TableSpec("fan_movies", MY_MOVIES.schema, key="my_id")

SPECS = {
    s.name: s
    for s in (MOVIES, ACTORS, GENRES, ROLES, MY_MOVIES, COLLECTION_EDITS, CATALOG_LINES, CATALOG_SNAPSHOTS, FAN_MOVIES)
}
SCHEMAS = {name: spec.schema for name, spec in SPECS.items()}
CATALOG_TABLES = ("movies", "actors", "genres", "roles")
TABLE_NAMES = tuple(SPECS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    ``folder`` holds the tables themselves, or the snapshots of a job that publishes them; of
    these the newest is read, with all that was appended since.
    """
    return read_current(spark, folder, name, None)


def current_paths(spark: SparkSession, folder: str, name: str, root: str | None) -> list[str]:
    """Where a table lies now: in the newest snapshot under ``root`` or under ``folder``, or else in ``folder`` itself."""
    for published in (root, folder):
        if published and (paths := published_paths(spark, published).get(name)):
            return paths
    return [table_path(folder, name)]


def read_current(spark: SparkSession, folder: str, name: str, root: str | None) -> DataFrame:
    """The table as the last job left it under ``root``, so that jobs build on each other."""
    return spark.read.schema(SCHEMAS[name]).parquet(*current_paths(spark, folder, name, root))


def read_tables(spark: SparkSession, folder: str, names=CATALOG_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def register_views(spark: SparkSession, folder: str, names=TABLE_NAMES[:5]) -> dict[str, DataFrame]:
    """Register stored tables as temporary views, one per table name."""
    frames = read_tables(spark, folder, names)
    for n, df in frames.items():
        df.createOrReplaceTempView(n)
    return frames
