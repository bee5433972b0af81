"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm import (
    context_mixing, decontamination, digest_index, language, mixing, phrases, quality, secrets, surrogates, token_ids, warc,
)
from reelcat.llm.jaccard import near_duplicates
from reelcat.llm.store import new_folder, written


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % alike, and how many links each document has."""
    return near_duplicates(documents(spark, folder), words_per_shingle=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats runs of ten words of the benchmark, and of which items."""
    index = decontamination.build_index(documents(spark, folder))
    found = decontamination.contamination(index, spark.read.parquet(f"{folder}/benchmark.parquet"), n=10)
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of half as many words again, sources weighing 3, 1, 2 in turn."""
    sizes = documents(spark, folder).select("doc_id", "source", mixing.n_words("text").alias("size"))
    sizes = written(sizes, "sizes")
    mixed = mixing.mix(sizes, mixing.repeating_weights(sizes))
    same = F.col("s.doc_id").eqNullSafe(F.col("m.doc_id")) & F.col("s.source").eqNullSafe(F.col("m.source"))
    return sizes.alias("s").join(mixed.alias("m"), same).select(
        "s.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "s.source"
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files and read back where each document lies, with a checksum."""
    return token_ids.read_back(token_ids.write_ids(documents(spark, folder)))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal texts stays, by way of a fresh digest index."""
    return digest_index.deduplicate(documents(spark, folder), digest_index.open_index(spark, new_folder(spark, "digest_index")))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of these and all findings' places."""
    found = secrets.scan_versions(documents(spark, folder).select(F.col("doc_id").alias("path"), "text"))
    kinds = ("assign", "access", "hex")
    base = F.filter("findings", lambda f: f["kind"].isin(*kinds))
    counts = (F.expr(f"cast(size(filter(findings, f -> f.kind = '{k}')) as long) as n_{k}") for k in kinds)
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("findings")).alias("spans"))


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with made-up names, addresses and numbers in place of real ones.

    ``spark.reelcat.surrogateKey`` must be set to a secret, without which nobody can repeat the replacements.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    changed = surrogates.replaced(docs, spark.conf.get("spark.reelcat.surrogateKey", ""))
    n_replaced = F.aggregate("replaced", F.lit(0).cast("long"), lambda n, r: n + r["places"])
    return changed.select("doc_id", "text", n_replaced.alias("n_replaced"), F.array_join("replaced.kind", ",").alias("kinds"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read back what these hold of each."""
    files = warc.write_archives(warc.record_table(spark.read.parquet(f"{folder}/pages.parquet")))
    return warc.read_archives(files, with_data=False).where("is_last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a language model that learned from six sevenths of them."""
    docs = documents(spark, folder).select("doc_id", "text")
    return context_mixing.score_texts(docs, quality.held_out("doc_id", 7, 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labelled documents."""
    docs = documents(spark, folder)
    kept_out = quality.held_out("doc_id", 3, 1)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~kept_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality.scored(docs.select("doc_id", "text", "n_chars"), quality.train(docs, labels))
    return scores.select("doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def bound_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of two to four words of each language."""
    return phrases.collocations(documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as its text shows it, learned from two thirds of the documents."""
    docs, kept_out = documents(spark, folder), quality.held_out("doc_id", 3, 1)
    model = language.train(docs.where(~kept_out))
    return language.with_language(docs.select("doc_id", kept_out.alias("held_out"), "text"), model).drop("text")
