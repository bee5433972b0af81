"""Near-duplicate documents: an exact Jaccard join on the sets of their n-word shingles.

Shingles are put in one global order, rarest first, so two similar sets must share one of
their first few shingles (their prefixes). Only documents that meet there are compared,
and only if their lengths, the places of the shared shingle and parities by hash class still
allow the similarity. What remains is verified on the texts, once a pair.

Equal sets are one class from the start, so exact copies never become all their pairs. To find
the groups, each shingle's list is first linked to its most typical member, and what that joins
into one component needs no further comparison; only pairs across components follow. So a group
of n near copies is found with about n comparisons. All links lie within the groups. Where they are
counted, a group's sets are compared block by block, and only the counts leave a task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.llm.fixed_table import summed
from reelcat.llm.store import if_small, small_batches, written
from reelcat.llm.words import windows, words
from reelcat.operators.components import connected_components

#: Slots of the table that estimates how common a shingle is (a fixed 4 MB once it is scaled).
SLOT_BITS = 22
#: Members of a shingle's list that one task pairs with the rest.
LIST_BLOCK = 1024
#: Shingles of a group's sets that one block holds, unless one set has more; this bounds a task's memory.
BLOCK_SHINGLES = 1 << 20
#: Shingles that sets are compared by at once.
SHINGLES_AT_ONCE = 1 << 12


def commonness(docs: DataFrame, n: int) -> np.ndarray:
    """How often shingles occur over all documents, by slot of their hash, on a logarithmic scale."""

    def count(batch: pa.RecordBatch, table: np.ndarray) -> None:
        for w in words(batch.column(0)):
            np.add.at(table, (windows(w, n)[0] >> np.uint64(64 - SLOT_BITS)).astype(np.int64), 1)

    return (4 * np.log2(np.maximum(summed(docs.select("text"), count, 1 << SLOT_BITS), 1))).astype(np.uint8)


def _ordered_sets(column: pa.Array, n: int, common: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, ascending: by commonness, then by hash."""
    for w in words(column):
        grams, first = windows(w, n)
        if common is not None:
            level = common[(grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].astype(np.uint64)
            grams = (level << np.uint64(56)) | (grams & np.uint64((1 << 56) - 1))
        for i, j in zip(first[:-1], first[1:]):
            s = np.sort(grams[i:j])
            yield s[np.concatenate([[True], s[1:] != s[:-1]])] if len(s) > 1 else s


SETS = "doc_id long, size long, sum_a long, sum_b long, prefix array<long>, parts array<long>"


def _describe(n: int, percent: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            rows, sizes, heads, parts = [], [], [], []
            for s in _ordered_sets(batch.column(1), n, common):
                k = len(s)
                rows.append((k, s.sum(dtype=np.uint64), (s * (s >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64)))
                heads.append(s[: k - (percent * k + 99) // 100 + 1] if k else s)
                sizes.append(len(heads[-1]))
                parts.append(np.packbits(np.bincount((s & np.uint64(255)).astype(np.int64), minlength=256).astype(np.uint8) & 1))
            if not rows:
                continue
            stats = np.array(rows, dtype=np.uint64).view(np.int64)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(np.concatenate(heads).view(np.int64)))
            counts = pa.ListArray.from_arrays(np.arange(0, 4 * len(rows) + 1, 4, dtype=np.int32), pa.array(np.concatenate(parts).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in stats.T), lists, counts], ["doc_id", "size", "sum_a", "sum_b", "prefix", "parts"])

    return run


def _least_shared(percent: int) -> Column:
    """How many shingles sets x and y must share to be similar enough."""
    return F.ceil((F.col("x.size") + F.col("y.size")) * percent / (100 + percent) - 1e-6)


def _apart(x: Column, y: Column) -> Column:
    """In how many hash classes one set has an odd number of shingles and the other an even one. They differ in each of these."""
    return sum(F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(4))


def _may_link(percent: int) -> Column:
    """Whether sets x and y can be similar enough, from their sizes and the shared shingle's places."""
    size, other = F.col("x.size"), F.col("y.size")
    around = F.least("x.pos", "y.pos") + 1 + F.least(size - F.col("x.pos"), other - F.col("y.pos")) - 1
    return (F.least(size, other) * 100 >= F.greatest(size, other) * percent) & (around >= _least_shared(percent))


def _similar(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_ordered_sets(batch.column(2), n), _ordered_sets(batch.column(3), n)):
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common > 0 and 100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose texts are similar enough. Only texts that are in a pair leave the scan of ``docs``."""

    def texts(end: str) -> DataFrame:
        ids = if_small(written(pairs.select(F.col(end).alias("doc_id")).distinct(), "compared"))
        return docs.join(ids, "doc_id", "left_semi").select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}"))

    both = pairs.join(texts("a"), "a").join(texts("b"), "b").select("a", "b", "text_a", "text_b")
    with small_batches(pairs.sparkSession):
        return written(both.mapInArrow(_similar(n, percent), "a long, b long"), "links")


def _count_links(n: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        sets = list(_ordered_sets(table["text"], n))
        ids, own, named = (table[c].to_numpy() for c in ("id", "own", "named"))
        size = np.array([len(s) for s in sets])
        _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Only shingles of several sets are compared.
        again = times > 1
        row, gram = np.repeat(np.arange(len(sets)), size)[again[gram]], (np.cumsum(again) - 1)[gram[again[gram]]]
        order = np.argsort(gram, kind="stable")
        row, gram = row[order], gram[order]
        x, y = np.flatnonzero(own == table["i"][0].as_py()), np.flatnonzero(own == table["j"][0].as_py())
        both = np.zeros((len(x), len(y)), np.int64)
        for start in range(0, int(again.sum()), SHINGLES_AT_ONCE):
            lo, hi = np.searchsorted(gram, [start, start + SHINGLES_AT_ONCE])
            has = np.zeros((len(sets), gram[hi - 1] - start + 1), np.float32)
            has[row[lo:hi], gram[lo:hi] - start] = 1
            both += (has[x] @ has[y].T).astype(np.int64)
        alike = (both > 0) & (100 * both >= percent * (size[x][:, None] + size[y] - both)) & (ids[x][:, None] != ids[y])
        # Rows that share an id are one document, which is linked if one of its texts is.
        a, b = (np.unique(ids[side], return_index=True)[1] for side in (x, y))
        if len(x) and len(y):
            alike = np.logical_or.reduceat(np.logical_or.reduceat(alike, a, axis=0), b, axis=1)
        else:
            alike = np.zeros((len(a), len(b)), bool)
        found = [(ids[x[a]], alike @ named[y[b]])] + ([(ids[y[b]], alike.T @ named[x[a]])] if table["i"][0] != table["j"][0] else [])
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["id", "others"])

    return run


def _links_to_others(joined: DataFrame, classes: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``id, others``: how many documents with other sets are similar enough to ``id``, for the first of equal sets in each component."""
    members = joined.select("id", "component").unionByName(joined.select(F.col("component").alias("id"), "component")).distinct()
    members = members.join(classes.groupBy("id").agg(F.sum("named").alias("named"), F.sum("size").alias("size")), "id")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / LIST_BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    members = members.join(members.groupBy("component").agg(blocks.alias("blocks")), "component")
    members = members.select(F.col("id").alias("doc_id"), "component", "named", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("own"), "blocks")
    texts = docs.join(if_small(written(members, "members")), "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    texts = texts.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", F.col("doc_id").alias("id"), "named", "text")
    counted = texts.groupBy("component", "i", "j").applyInArrow(_count_links(n, percent), "id long, others long")
    return counted.groupBy("id").agg(F.sum("others").alias("others"))


def _labelled(sets: DataFrame, labels: DataFrame, same: list[str], *more: Column) -> DataFrame:
    """Every document with what ``labels`` says of its set."""
    return sets.join(labels, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), *more,
    )


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """Group documents that links of at least ``percent`` % Jaccard similarity join together.

    Returns ``doc_id, n_shingles, component_id, n_copies, n_links`` for every row of ``docs(doc_id,
    text)``: the size of its set, the smallest doc_id it is joined to (its own if none), the
    documents with just its set, and the other rows that it is linked to, those copies among
    them; then ``linked_to``, one document with the same set, or else one that is similar enough (null if there
    is none but copies of this one). Without ``count_links`` most links are never compared, and ``n_links``
    is left out. A text with fewer words than a shingle, but not none, has
    them all as its one shingle. Texts without words, null ones included, link with nothing.
    Rows that share a doc_id count as one document; a row without doc_id links with nothing
    and has no component. Other columns are ignored.
    """
    n, spark = words_per_shingle, docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    common = spark.sparkContext.broadcast(commonness(docs, n))
    sets = written(docs.mapInArrow(_describe(n, percent, common), SETS), "sets")

    same = ["size", "sum_a", "sum_b"]
    classes = sets.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n_copies"), F.count("doc_id").alias("named"))
    classes = written(classes, "classes")
    # The first of equal sets stands for all. The others are few enough to be broadcast, or else both sides are shuffled.
    copies = sets.select("doc_id", *same).join(classes.select("id", *same), same).where("doc_id != id").drop("id").distinct()
    members = sets.where("size > 0 and doc_id is not null").join(if_small(written(copies, "copies")), ["doc_id", *same], "left_anti").withColumnRenamed("doc_id", "id")
    lists = members.select("id", "size", F.posexplode("prefix").alias("pos", "gram"))
    shared = lists.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    lists = written(lists.join(shared, "gram"), "lists")
    heads = lists.groupBy("gram").agg(F.min(F.struct("pos", "size", "id")).alias("head")).select("gram", "head.*")

    parts = members.select("id", "parts")
    slack = F.col("x.size") + F.col("y.size") - 2 * _least_shared(percent)
    alike = _apart(F.col("x.parts"), F.col("y.parts")) <= slack

    def pairs(x: DataFrame, y: DataFrame, on: list[str], where: Column) -> DataFrame:
        met = x.alias("x").join(y.alias("y"), [F.col(f"x.{c}") == F.col(f"y.{c}") for c in on] + [where, _may_link(percent)])
        return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"), slack.alias("slack")).distinct()

    blocks = F.ceil(F.col("n") / LIST_BLOCK).cast("int")
    every_block, own_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")

    # Each place in a list meets one head, so these pairs are few, and parities can wait until they are distinct.
    compared = pairs(lists, heads, ["gram"], F.col("x.id") != F.col("y.id"))
    for end in ("a", "b"):
        compared = compared.join(parts.select(F.col("id").alias(end), F.col("parts").alias(f"parts_{end}")), end)
    compared = written(compared.where(_apart(F.col("parts_a"), F.col("parts_b")) <= F.col("slack")).select("a", "b").distinct(), "pairs")
    links = verified(compared, docs, n, percent)
    joined = connected_components(links).withColumnRenamed("node", "id")

    lists = lists.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = lists.groupBy("gram").agg(F.min(F.struct("pos", "size", "id", "component")).alias("head"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    main = main.where("lo < hi").select("gram", F.col("head.component").alias("main"))
    left = written(lists.join(main, "gram").join(parts, "id").withColumn("blocks", blocks), "open_lists")
    others = left.where("component != main").withColumn("block", every_block)
    across = (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
    left = left.withColumn("block", own_block)
    more = pairs(others, left, ["gram", "block"], across & alike).select("a", "b").distinct().join(compared, ["a", "b"], "left_anti")
    more = verified(written(more, "pairs"), docs, n, percent)
    links = links.unionByName(more)
    joined = connected_components(links).withColumnRenamed("node", "id")

    ends = links.select(F.col("a").alias("id"), F.col("b").alias("partner")).unionByName(links.select(F.col("b").alias("id"), F.col("a").alias("partner")))
    labels = classes.join(joined, "id", "left").join(ends.groupBy("id").agg(F.min("partner").alias("partner")), "id", "left")
    labels = labels.select(*same, "n_copies", "named", F.coalesce("component", "id").alias("component_id"), "id", "partner")
    linked_to = F.when(F.col("doc_id") != F.col("id"), F.col("id")).when(F.col("doc_id") == F.col("id"), F.col("partner")).alias("linked_to")
    if not count_links:
        return _labelled(sets, labels, same, linked_to)
    labels = labels.join(_links_to_others(joined, classes, docs, n, percent), "id", "left")
    n_links = F.when(F.col("doc_id").isNotNull(), F.col("named") - 1 + F.coalesce("others", F.lit(0)))
    return _labelled(sets, labels, same, F.coalesce(n_links, F.lit(0)).alias("n_links"), linked_to)


def without_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` but those that are linked to a document with a smaller id.

    Of rows that share a doc_id all stay or all go. Rows without a doc_id, and texts without words, stay.
    """
    groups = near_duplicates(docs, words_per_shingle, percent, count_links=False)
    copies = written(groups.where("component_id != doc_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
