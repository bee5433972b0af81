"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words. Its documents all have the same expected number
of copies; the whole part is taken at once, and the fraction is an inclusion probability.
The cube method moves these probabilities, two or three documents at a time, in directions
that change neither the number of documents nor of words taken, until each is 0 or 1. It
runs in blocks of documents; the few that stay open in each block meet in later ones. In the
end a dozen documents per source are left to land: of all ways to take or leave them, the one
that brings the source's words closest to what is due.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.llm.store import written

#: Open documents that one block holds, on average.
BLOCK = 4096
#: Documents of a source that are kept for landing. All ways to take them are tried: 2 to this power, times 4.
LANDING = 12
_NEAR = 1e-9


def n_words(text: Column | str) -> Column:
    """Words of a text: runs of anything but ASCII white space. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add each source's target to ``sizes(source, weight, source_size)``.

    The targets add up to ``share`` times all sizes and are in proportion to the weights, except
    that none exceeds ``most`` times its source; the others share what that frees, by weight.
    """
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    rows = sizes.withColumn("room", most * F.col("source_size")).select(
        "*", F.coalesce(F.sum("room").over(before), F.lit(0.0)).alias("room_before"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("weight_from"),
        (share * F.sum("source_size").over(everything)).alias("total"),
    )
    full = F.col("room_before") + F.col("room") / F.col("weight") * F.col("weight_from") <= F.col("total")
    rows = rows.withColumn("full", full)
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).over(everything)
    weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("room")).otherwise(F.least("room", left * F.col("weight") / weight))
    return rows.select("source", "source_size", target.cast("double").alias("target"))


def flight(chance: np.ndarray, size: np.ndarray, random: np.random.Generator, land: bool) -> np.ndarray:
    """Move chances towards 0 and 1; sums of chances and of chance times size stay as they are.

    At most two stay in between. With ``land`` some are held back at random, and settled together with
    those two so that chance times size is kept as well as can be.
    """
    p, z, draws = chance.tolist(), size.tolist(), random.random(2 * len(chance) + 4).tolist()
    active: list[int] = []
    waiting = [i for i in range(len(p)) if _NEAR < p[i] < 1 - _NEAR]
    random.shuffle(waiting)
    held = [waiting.pop() for _ in range(min(LANDING, len(waiting)))] if land else []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 3:
            break
        a, b, c = (z[i] for i in active)
        way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        up = min(((1 - p[i]) / w if w > 0 else -p[i] / w) for i, w in zip(active, way) if w)
        down = min((p[i] / w if w > 0 else (p[i] - 1) / w) for i, w in zip(active, way) if w)
        step = up if draws.pop() * (up + down) < down else -down
        for i, w in zip(active, way):
            p[i] += step * w
        active = [i for i in active if _NEAR < p[i] < 1 - _NEAR]
    if land and (last := active + held):
        ways = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        off = ways - np.array([p[i] for i in last])
        best = np.argmin(np.abs(off @ np.array([z[i] for i in last])) + 1e-3 * np.abs(off.sum(axis=1)))
        for i, taken in zip(last, ways[best].tolist()):
            p[i] = taken
    return np.clip(np.where(np.abs(np.round(p) - p) <= _NEAR, np.round(p), p), 0, 1)


def _fly(seed: int, level: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].combine_chunks().fill_null(0).to_numpy()
        size = table["size"].to_numpy()
        order = np.lexsort((size, ids))  # whatever order they came in
        source, block = table["source"][0].as_py(), table["block"][0].as_py()
        random = np.random.default_rng([seed, level, zlib.crc32(repr(source).encode()), block])
        chance = np.empty(len(ids))
        chance[order] = flight(table["chance"].to_numpy()[order], size[order].astype(float), random, table["blocks"][0].as_py() == 1)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))

    return run


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often each document is taken, so that sources come near their target words.

    ``docs(doc_id, source, size)`` and ``weights(source, weight)``, weights above 0 for every
    source; null is a source of its own. Returns one row per doc_id and source: ``doc_id,
    source, source_size, target, copies``. Rows that share both are taken together. No document is
    taken more than ``most`` times, rounded up. Documents without words are drawn like others. The
    same input and seed give the same mix, however the rows are dealt out.
    """
    units = docs.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    units = written(units, "units")
    totals = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = F.col("w.source").eqNullSafe(F.col("t.source"))
    goals = targets(totals.alias("t").join(weights.alias("w"), same).select("t.*", F.col("weight").cast("double")), share, most)
    goals = written(goals, "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(rate + _NEAR)
    now = units.alias("u").join(goals.alias("g"), F.col("u.source").eqNullSafe(F.col("g.source"))).select(
        "doc_id", "u.source", "size", whole.alias("whole"), F.greatest(rate - whole, F.lit(0.0)).alias("chance")
    )
    settled, level = [], 0
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    while True:
        level += 1
        counts = now.where(is_open).groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
        todo = now.where(is_open).alias("n").join(counts.alias("c"), F.col("n.source").eqNullSafe(F.col("c.source"))).select("n.*", "blocks")
        todo = todo.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.col("blocks")).cast("int"))
        settled.append(now.where(~is_open))
        done = todo.groupBy("source", "block").applyInArrow(_fly(seed, level), todo.schema)
        now = written(done.drop("blocks", "block"), "flight")
        if not now.where(is_open).limit(1).count():
            break
    every = reduce(DataFrame.unionByName, [*settled, now])
    out = every.alias("e").join(goals.alias("g"), F.col("e.source").eqNullSafe(F.col("g.source")))
    return out.select("doc_id", "e.source", "source_size", "target", (F.col("whole") + F.round("chance")).cast("int").alias("copies"))


def repeating_weights(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """``weights(source, weight)`` for the sources of ``docs`` by code point, null last: the given weights, over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*(F.lit(float(w)) for w in weights))
    return docs.select("source").distinct().select("source", F.get(values, place % len(weights)).alias("weight"))


def mixed(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs(doc_id, text, source, ...)``, each as often as the mix takes it."""
    sizes = written(docs.select("doc_id", "source", n_words("text").alias("size")), "sizes")
    taken = mix(sizes, weights if weights is not None else repeating_weights(sizes), share, most, seed).where("copies > 0")
    same = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & F.col("d.source").eqNullSafe(F.col("m.source"))
    rows = docs.alias("d").join(taken.select("doc_id", "source", "copies").alias("m"), same)
    number = max(docs.columns, key=len) + "_copy"  # a name that no column of docs can have
    return rows.select("d.*", F.explode(F.sequence(F.lit(1), F.col("m.copies"))).alias(number)).select(*(f"`{c}`" for c in docs.columns))
