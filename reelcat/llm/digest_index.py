"""Exact duplicates, by a lasting index of text digests that is bucketed and sorted by digest.

New texts are found with a sort-merge anti-join that reads the index in place, without a
shuffle of it, and are appended. Texts themselves never move; only digests and ids do.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm.store import written

BUCKETS = 64


def open_index(spark: SparkSession, path: str, buckets: int = BUCKETS) -> str:
    """The catalog name of the index in folder ``path``, which is made if it isn't there. Give it the same buckets each time."""
    name = f"digests_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Decide which rows of ``docs(doc_id, text)`` stay, and add their digests to the index.

    Of equal texts, compared as they are with null as empty, the row with the largest doc_id
    stays, unless the index has the text from an earlier batch: then that document stays.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row; ``group_size`` counts
    this batch. A batch that is given again, as after a failure, gets the same answers. Rows that
    share doc_id and text stay or go together. Rows without a doc_id stay only where no equal text has one.
    Where batches that ran at once both entered a text, the document with the largest doc_id counts from then on.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))
    rows = written(rows, "digests")
    groups = written(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "digest_groups")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    new = groups.select("digest", "keep_id").hint("merge").join(spark.table(index), "digest", "left_anti")
    new.repartition(buckets, "digest").write.insertInto(index)
    entries = spark.table(index).groupBy("digest").agg(F.max("keep_id").alias("keep_id"))
    answers = groups.select("digest", "group_size").join(entries, "digest")
    return rows.join(answers, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
