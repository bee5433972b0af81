"""Where jobs put what they write, and how a set of tables is published at once.

Jobs write only below a folder they are given, or below the session's shared
checkpoint folder (``spark.checkpoint.dir``), never to a machine-local path.

A publish writes every table of a set into a fresh snapshot folder and then
adds a commit marker that lists the folders of each table, so that an append writes
only new rows; readers take the newest committed snapshot. One job at a time may publish
to a root. A job that
fails or stops before the marker leaves the previous snapshot current, so a
set of tables changes all together or not at all. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
#: Where a commit marker keeps the highest id ever given.
LAST_ID = "#last_id"


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder below the session's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return "/".join([base.rstrip("/"), "reelcat", *parts])


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A shared folder that no other run has, so that earlier results stay as they are."""
    return shared_folder(spark, f"{name}-{uuid.uuid4().hex}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (replacing one this job wrote before)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, which must be new, and return the table read back from it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(root: str, frames: dict[str, DataFrame], label: str | None = None, onto: dict[str, list[str]] | None = None,
            last_id: int | None = None) -> str:
    """Write every frame as ``<snapshot>/<name>.parquet`` under ``root``, then commit.

    ``onto`` gives folders that a table has besides the new one. Tables that are not written stay
    as ``onto`` or else the snapshot before has them. ``last_id`` is remembered as the highest id ever given, see
    :func:`last_given_id`. Snapshot names sort by creation time. Returns the snapshot folder.
    """
    spark = next(iter(frames.values())).sparkSession
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    snap = f"{stamp}-{label or 'snapshot'}-{uuid.uuid4().hex[:8]}"
    folder = f"{root.rstrip('/')}/{snap}"
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    paths = published_paths(spark, root) | (onto or {})
    paths |= {name: [*(onto or {}).get(name, []), f"{folder}/{name}.parquet"] for name in frames}
    known = [i for i in (last_id, last_given_id(spark, root)) if i is not None]
    if known:
        paths[LAST_ID] = max(known)
    touch(spark, f"{root.rstrip('/')}/{COMMITS}/{snap}", json.dumps(paths))
    return folder


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest committed snapshot folder under ``root``, or None."""
    commits = list_names(spark, f"{root.rstrip('/')}/{COMMITS}")
    return f"{root.rstrip('/')}/{commits[-1]}" if commits else None


def _marker(spark: SparkSession, root: str, commit: str | None = None) -> dict:
    """What a commit marker says, by default the newest one; empty when there is none."""
    commits = [commit] if commit else list_names(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not commits:
        return {}
    fs, p = _fs(spark, f"{root.rstrip('/')}/{COMMITS}/{commits[-1]}")
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` from the newest committed snapshot under ``root``."""
    paths = published_paths(spark, root)
    if name not in paths:
        raise FileNotFoundError(f"no committed snapshot of {name} under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths[name])


def published_paths(spark: SparkSession, root: str, commit: str | None = None) -> dict[str, list[str]]:
    """The folders of each table in a committed snapshot, by default the newest; empty when there is none."""
    return {name: paths for name, paths in _marker(spark, root, commit).items() if name != LAST_ID}


def last_given_id(spark: SparkSession, root: str) -> int | None:
    """The highest id that any snapshot under ``root`` is known to have had, so that ids of deleted rows are not given again."""
    return _marker(spark, root).get(LAST_ID)


def committed_times(spark: SparkSession, root: str) -> dict[str, datetime]:
    """Every commit under ``root`` and when it was made, oldest first."""
    names = list_names(spark, f"{root.rstrip('/')}/{COMMITS}")
    return {n: datetime.strptime(n.split("-")[0], "%Y%m%dT%H%M%S%f").replace(tzinfo=timezone.utc) for n in names}
