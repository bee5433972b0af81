"""Shared test helpers: a local Spark session and result comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from pathlib import Path

import duckdb

TABLES = ("movies", "actors", "genres", "roles", "my_movies", "collection_edits", "catalog_lines", "catalog_snapshots")


def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def new_spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    return spark


def duck(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}/**/*.parquet', union_by_name=true)" if p.is_dir()
                        else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"


def parse_delivered_file(lines: list[tuple[int, str]]):
    """Parse one delivered CSV file character by character.

    ``lines`` are ``(line_no, text)``. Returns ``(records, bad_line)``: the
    records as ``(start_line_no, fields)`` with the header first, and the
    line where the first malformed record starts (None when well formed).
    """
    rows = sorted(lines)
    text = "\n".join(t[:-1] if t.endswith("\r") else t for _, t in rows)
    line_of = []
    for no, t in rows:
        line_of.extend([no] * (len(t[:-1] if t.endswith("\r") else t) + 1))
    records, i, n = [], 0, len(text)
    width = None
    while i <= n:
        start = line_of[i] if i < len(line_of) else None
        if i == n:
            break
        if text[i] == "\n":
            i += 1
            continue
        fields, bad = [], False
        while True:
            if i < n and text[i] == '"':
                i += 1
                buf = []
                while True:
                    if i >= n:
                        return records, start
                    if text[i] == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            buf.append('"')
                            i += 2
                            continue
                        i += 1
                        break
                    buf.append(text[i])
                    i += 1
                fields.append("".join(buf))
                if i < n and text[i] not in ",\n":
                    bad = True
            else:
                j = i
                while j < n and text[j] not in ",\n":
                    j += 1
                if '"' in text[i:j]:
                    bad = True
                fields.append(text[i:j])
                i = j
            if bad:
                return records, start
            if i < n and text[i] == ",":
                i += 1
                continue
            i += 1
            break
        if width is None:
            width = len(fields)
        elif len(fields) != width:
            return records, start
        records.append((start, fields))
    return records, None


def lenient_int_ref(s):
    """The integer rule: sign and digits only, else 0; clamp to 64 bits."""
    import re

    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return 0
    return max(-(2**63), min(2**63 - 1, int(s)))


def lenient_float_ref(s):
    """The float rule: decimal or hex float, inf/infinity; NaN is None; else 0.0."""
    import re

    if s is None:
        return 0.0
    if re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", s):
        return float(s)
    m = re.fullmatch(r"([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)", s)
    if m and (m.group(2) or m.group(3)):
        v = float.fromhex(f"0x{m.group(2) or '0'}.{m.group(3) or '0'}p{m.group(4)}")
        return -v if m.group(1) == "-" else v
    if re.fullmatch(r"(?i)[+-]?(?:inf|infinity)", s):
        return float("-inf") if s.startswith("-") else float("inf")
    if re.fullmatch(r"(?i)nan", s):
        return None
    return 0.0
