"""Secret scans that never scan the same text twice under the same rules.

Every version of every file is addressed by the digest of its content. A ledger holds the
findings of each digest under each version of the rules. A scan looks only at pairs that the
ledger lacks, adds them, and joins findings back to all paths that have or had the content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.llm.store import new_folder, written
from reelcat.sources.storage import list_names


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  #: the part of a match whose length counts
    least: int = 1  #: shorter ones are dropped, after they have taken their place in the text


#: Assignments to telling names, cloud access keys, long hexadecimal runs; then keys that announce themselves.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
#: To be changed with the rules: what was scanned under another version is scanned again.
RULES_VERSION = "1"

LEDGER = "blob string, rules string, findings array<struct<start: long, rank: int, stop: long, kind: string>>"


def _matches(text: Column, rule: Rule) -> Column:
    """For each match: the characters between it and the one before, its own, and those of the part that counts."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    own = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    part = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else own
    return F.when(text.rlike(rule.pattern), F.slice(F.arrays_zip(between.alias("gap"), own.alias("size"), part.alias("part")), F.lit(1), F.size(own)))


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All findings in ``blobs(blob, text)``: ``blob, findings``, in order of their start, then of the rules.

    Places count characters (code points), the end is exclusive. Matches of a rule don't overlap.
    """
    each = [F.struct(F.lit(i).alias("rank"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"), _matches(F.col("text"), r).alias("matches")) for i, r in enumerate(rules)]
    found = blobs.select("blob", F.explode(F.array(*each)).alias("rule")).where("rule.matches is not null")
    found = found.select("blob", "rule.rank", "rule.kind", "rule.least", F.posexplode("rule.matches").alias("n", "m"))
    so_far = Window.partitionBy("blob", "rank").orderBy("n")
    found = found.withColumn("stop", F.sum(F.expr("cast(m.gap + m.size as long)")).over(so_far)).where(F.col("m.part") >= F.col("least"))
    finding = F.struct((F.col("stop") - F.col("m.size")).alias("start"), "rank", "stop", "kind")
    return found.groupBy("blob").agg(F.array_sort(F.collect_list(finding)).alias("findings"))


def scan_versions(versions: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES, version: str = RULES_VERSION) -> DataFrame:
    """Findings of every row of ``versions(path, text)``: ``path, blob, findings``.

    ``ledger`` is the folder of the ledger, a new one by default. Null texts count as empty. Rows with the
    same path or text each get their findings; texts without any get an empty list. Scans that run at once
    may both enter the same text into the ledger; it is read as one entry.
    """
    spark = versions.sparkSession
    ledger = ledger or new_folder(spark, "secret_ledger")
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2(F.col("text").cast("binary"), 256))
    paths = written(texts.select("path", "blob"), "versions")
    blobs = paths.groupBy("blob").agg(F.min("path").alias("path"))
    if list_names(spark, ledger):
        known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version)
        blobs = blobs.join(known, "blob", "left_anti")
    blobs = written(blobs, "unseen_blobs")
    same = (F.col("t.blob") == F.col("b.blob")) & F.col("t.path").eqNullSafe(F.col("b.path"))
    unseen = texts.alias("t").join(blobs.alias("b"), same, "left_semi").select("blob", "text")
    found = written(scan(unseen, rules).dropDuplicates(["blob"]), "findings")
    entries = blobs.select("blob").join(found, "blob", "left").select("blob", F.lit(version).alias("rules"), "findings")
    entries.write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules") == version) & F.col("findings").isNotNull())
    nothing = F.array().cast("array<struct<start: long, rank: int, stop: long, kind: string>>")
    return paths.join(known.select("blob", "findings").dropDuplicates(["blob"]), "blob", "left").select("path", "blob", F.coalesce("findings", nothing).alias("findings"))


def listed(findings: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")
