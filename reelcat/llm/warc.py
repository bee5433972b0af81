"""Web archives by way of a chunked record table.

A record of any size is some rows of record id and chunk number. Both ways it goes through
tasks chunk by chunk, with digests carried along, so that no task ever holds a whole payload.
Files are standard .warc.gz, a compressed member for each record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.store import file_system, new_folder, written

CHUNK = 1 << 20
#: A task begins a new file after so many compressed bytes.
FILE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_table(pages: DataFrame, least_bytes: int = 0, chunk: int = CHUNK) -> DataFrame:
    """``pages(page_id, url, html)`` as chunks: ``page_id, url, size, sha1, refers_to, chunk_no, data``.

    Of equal payloads of at least ``least_bytes``, all but the one with the smallest page_id refer
    to that one and carry no data. Null html counts as empty. A record's chunks stay together, in order.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumns({"size": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    groups = rows.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    repeated = written(groups.where("n > 1").select("sha1", "first_id"), "repeated_payloads")
    refers_to = F.when((F.col("size") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    rows = rows.join(repeated, "sha1", "left").withColumn("refers_to", refers_to)
    last = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(F.col("size") / chunk) - 1, F.lit(0))).otherwise(0).cast("int")
    rows = rows.select("page_id", "url", "size", "sha1", "refers_to", "payload", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"))
    data = F.when(F.col("refers_to").isNull(), F.expr(f"substring(payload, chunk_no * {chunk} + 1, {chunk})"))
    return rows.select("page_id", "url", "size", "sha1", "refers_to", "chunk_no", data.alias("data"))


def _base32(sha1: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def _head(page_id: int | None, url: str | None, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{_base32(sha1)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (size if refers_to is None else 0),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def _write(folder: str, date: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = member = path = None
        paths, written_bytes, left = [], 0, 0

        def put(data: bytes) -> None:
            nonlocal written_bytes
            out.write(data)
            written_bytes += len(data)

        for batch in batches:
            for page_id, url, size, sha1, refers_to, chunk_no, data in zip(*(c.to_pylist() if i < 6 else c for i, c in enumerate(batch.columns))):
                if chunk_no == 0:
                    if out is None or written_bytes >= FILE_BYTES:
                        if out:
                            out.close()
                        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                        system, name = file_system(path)
                        system.create_dir(name.rpartition("/")[0], recursive=True)
                        out, written_bytes = system.open_output_stream(name, compression=None), 0
                        paths.append(path)
                    member, left = zlib.compressobj(level, zlib.DEFLATED, 31), size if refers_to is None else 0
                    put(member.compress(_head(page_id, url, size, sha1, refers_to, date)))
                if left:
                    put(member.compress(data.as_buffer()))
                    left -= len(data.as_buffer())
                if not left:
                    put(member.compress(b"\r\n\r\n") + member.flush())
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return run


def write_archives(records: DataFrame, folder: str | None = None, date: str | None = None, level: int = 1) -> DataFrame:
    """Write a record table to .warc.gz files in ``folder`` (a new shared one by default); returns their ``path``.

    ``date`` is the records' WARC-Date, the present by default. Files that a lost task left are in no row.
    """
    spark = records.sparkSession
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return written(records.mapInArrow(_write(folder or new_folder(spark, "warc"), date, level), "path string"), "warc_files")


def _fields(lines: io.BufferedIOBase) -> dict[str, str]:
    out = {}
    while line := lines.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


CHUNKS = "page_id long, record_type string, refers_to long, chunk_no int, is_last boolean, payload_bytes long, payload_digest string, data binary"


def _read(chunk: int, with_data: bool):
    def records(path: str) -> Iterator[tuple]:
        system, name = file_system(path)
        with system.open_input_stream(name, compression=None, buffer_size=1 << 20) as raw, gzip.GzipFile(fileobj=raw) as lines:
            while lines.readline():
                head = _fields(lines)
                kind, left = head["warc-type"], int(head["content-length"])
                begin = lines.tell()
                lines.readline()
                http = _fields(lines)
                left -= lines.tell() - begin
                key = (_page(head["warc-record-id"]), kind, _page(head.get("warc-refers-to")))
                if kind == "revisit":
                    yield *key, 0, True, int(http["content-length"]), head["warc-payload-digest"].partition(":")[2], None
                else:
                    digest, size, n = hashlib.sha1(), 0, 0
                    while left or n == 0:
                        data = lines.read(min(chunk, left))
                        if left and not data:
                            raise EOFError(f"{path} ends within a record")
                        digest.update(data)
                        size, left = size + len(data), left - len(data)
                        yield *key, n, not left, size, base64.b32encode(digest.digest()).decode(), data if with_data else None
                        n += 1
                lines.read(left + 4)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in CHUNKS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for row in records(path):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if len(rows) >= 5000 or held >= 16 * CHUNK:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return run


def read_archives(files: DataFrame, with_data: bool = True, chunk: int = CHUNK) -> DataFrame:
    """The records of ``files(path)`` as chunks.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32) cover a payload up to and with the chunk, so that
    the last chunk has those of the whole. Revisits have one chunk without data, with those of the payload they repeat.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(tasks, "path").mapInArrow(_read(chunk, with_data), CHUNKS)
