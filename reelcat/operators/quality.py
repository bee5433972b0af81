"""Data-quality audits. Each returns a DataFrame of findings and changes nothing.

Spark enforces no key or foreign key on Parquet tables, so the catalog's
constraints are checked as jobs: a repeated key is a group with more than one
row, an orphan link a left-anti join to its parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.functions.columns import full_name, fold, strip_ws
from reelcat.operators.common import dealt


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """``(table_name, key_value, occurrences)`` for key values held by several rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")
    )


def primary_key_audit(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated key values per source; ``sources`` maps a name to (frame, key column)."""
    parts = [repeated_keys(df, key, name) for name, (df, key) in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str, label: str) -> DataFrame:
    """Non-null child values with no parent row, and how many child rows hold each."""
    held = child.where(F.col(column).isNotNull()).select(F.col(column).alias("key_value"))
    values = dealt(held, "key_value").groupBy("key_value").agg(F.count(F.lit(1)).alias("orphan_rows"))
    keys = parent.select(F.col(parent_key).alias("key_value"))
    return values.join(keys, "key_value", "left_anti").select(F.lit(label).alias("child"), "key_value", "orphan_rows")


def foreign_key_audit(genres: DataFrame, roles: DataFrame, my_movies: DataFrame, movies: DataFrame,
                      actors: DataFrame) -> DataFrame:
    """Orphan link values of the catalog and the collection, by link."""
    return reduce(
        DataFrame.unionByName,
        [
            orphans(genres, "movie_id", movies, "movie_id", "genres.movie_id"),
            orphans(roles, "movie_id", movies, "movie_id", "roles.movie_id"),
            orphans(roles, "actor_id", actors, "actor_id", "roles.actor_id"),
            orphans(my_movies, "movie_id", movies, "movie_id", "my_movies.movie_id"),
        ],
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, blank strings, numeric zeros and distinct values per column.

    One aggregate pass per table computes every column's figures together;
    the wide result row is then unpivoted to one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs, cols = [F.count(F.lit(1)).alias("row_count")], []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            is_str = isinstance(f.dataType, T.StringType)
            aggs += [
                F.count(F.when(c.isNull(), 1)).alias(f"n{i}"),
                (F.count(F.when(strip_ws(c) == "", 1)) if is_str else F.lit(None)).cast("bigint").alias(f"e{i}"),
                (F.lit(None) if is_str else F.count(F.when(c == 0, 1))).cast("bigint").alias(f"z{i}"),
                F.count_distinct(c).alias(f"d{i}"),
            ]
            cols.append((i, f.name))
        wide = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(cn).alias("column_name"),
                        F.col(f"n{i}").alias("nulls"),
                        F.col(f"e{i}").alias("empties"),
                        F.col(f"z{i}").alias("zeros"),
                        F.col(f"d{i}").alias("distinct_values"),
                    )
                    for i, cn in cols
                ]
            )
        )
        parts.append(
            wide.select(F.lit(name).alias("table_name"), "row_count", rows.alias("p")).select(
                "table_name", "p.column_name", "row_count", "p.nulls", "p.empties", "p.zeros", "p.distinct_values"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_credit_audit(roles: DataFrame) -> DataFrame:
    """Actor-movie pairs with several credits: repeats versus distinct roles.

    Roles are first counted per (actor, movie, role), so the pair aggregate sees
    one row per distinct role value.
    """
    per_role = roles.groupBy("actor_id", "movie_id", "role").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_role.groupBy("actor_id", "movie_id")
        .agg(
            F.sum("c").alias("credits"),
            F.count("role").alias("distinct_roles"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("credits") > 1)
        .select(
            "actor_id",
            "movie_id",
            F.col("credits").cast("bigint"),
            F.col("distinct_roles").cast("bigint"),
            (F.col("credits") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        )
    )


def missing_value_report(movies: DataFrame) -> DataFrame:
    """Movies whose rating or year was unreadable (stored 0) or missing, and empty names."""
    return movies.agg(
        F.count(F.lit(1)).alias("movies"),
        F.count(F.when(F.col("rank") == 0.0, 1)).alias("zero_rank"),
        F.count(F.when(F.col("rank").isNull(), 1)).alias("null_rank"),
        F.count(F.when(F.col("year") == 0, 1)).alias("zero_year"),
        F.count(F.when(F.col("year").isNull(), 1)).alias("null_year"),
        F.count(F.when(F.col("name") == "", 1)).alias("empty_name"),
    )


def namesake_groups(actors: DataFrame) -> DataFrame:
    """Actors whose trimmed, lower-cased full names match, which name-based analytics merge."""
    fn = full_name()
    return (
        actors.select("actor_id", fn.alias("fn"))
        .where(F.col("fn").isNotNull())
        .withColumn("normalized_name", F.lower(strip_ws("fn")))
        .groupBy("normalized_name")
        .agg(
            F.count(F.lit(1)).alias("actor_count"),
            F.count_distinct("fn").alias("exact_names"),
            F.array_sort(F.collect_list("actor_id")).alias("actor_ids"),
        )
        .where(F.col("actor_count") >= 2)
    )


def genre_label_audit(genres: DataFrame) -> DataFrame:
    """Genre labels that differ from another label only in case or outer white space."""
    labels = (
        genres.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", fold("genre"))
    )
    shared = labels.groupBy("canonical").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    return labels.join(shared, "canonical").select("genre", "canonical", "rows")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows in each table, duplicates and rows with nulls included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
