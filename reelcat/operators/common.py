"""Building blocks shared by the jobs: skew-safe top-k and scans, and the steps of an iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SALTS = 64


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    salt_of: Column,
    place: str = "place",
    salts: int = SALTS,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbering them 1..k.

    ``order`` must be a total order within a group (end it with a unique key).
    A group is first split into ``salts`` sub-groups by ``salt_of``; each keeps
    its own first k, then the at most ``salts * k`` survivors of a group are
    ranked once more. A hot group is thus sorted by many tasks, never by one.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_of), F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = salted.withColumn("_p", F.row_number().over(w1)).where(F.col("_p") <= k).drop("_p", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(place, F.row_number().over(w2).cast("int")).where(F.col(place) <= k)


#: Rows that one task sorts or counts at a time, about.
ROWS_A_TASK = 500_000


def task_count(rows: DataFrame) -> int:
    """How many tasks ``rows`` are worth, at least as many as shuffles have by default."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, rows.count() // ROWS_A_TASK + 1)


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` partitioned by ``keys``, in more partitions the more rows there are.

    So the memory of a task doesn't grow with the table. Adaptive execution goes by bytes and would merge
    partitions of short rows, which compress well, until each holds millions of them.
    """
    return rows.repartition(task_count(rows), *keys)


#: Members of a group that one block holds, about: a block pair makes at most a million pairs.
BLOCK = 1000


def pairs_within(rows: DataFrame, counted: DataFrame, group: str, member: str) -> DataFrame:
    """Every pair of ``rows`` of one ``group``, the smaller ``member`` first.

    Columns of the first carry the suffix ``_a``, of the second ``_b``. ``member`` is unique
    within a group. Work grows with the square of a group, so a group is cut into blocks, their
    number in proportion to its rows in ``counted``, and every pair of blocks is joined apart:
    a huge group is spread over as many tasks as there are. Both sides are partitioned by
    block pair into a fixed number of partitions, which adaptive execution does not merge however few
    bytes they hold.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = counted.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("_n") / BLOCK), F.lit(1)).cast("bigint")
    split = rows.join(large, group, "left").withColumn("_blocks", blocks)
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))
    keys, others = [group, "_i", "_j"], [c for c in rows.columns if c != group]
    first = split.select(group, own.alias("_i"), each.alias("_j"), *(F.col(c).alias(f"{c}_a") for c in others))
    second = split.select(group, each.alias("_i"), own.alias("_j"), *(F.col(c).alias(f"{c}_b") for c in others))
    pairs = first.repartition(n, *keys).join(second.repartition(n, *keys), keys)
    return pairs.where(F.col(f"{member}_a") < F.col(f"{member}_b")).drop("_i", "_j")


#: Pairs that one task adds up, about.
PAIRS_A_TASK = 1_000_000
#: Rows of one key, about, whose pairs go to one task.
KEY_ROWS = 10_000


def pair_totals(rows: DataFrame, group: str, member: str, by: list[str], total: Column, both: tuple[str, ...] = (),
                ordered: bool = True) -> DataFrame:
    """``total`` over the pairs of ``rows`` of one ``group``, the smaller ``member`` first, for each pair of ``by``.

    Unless ``ordered``, every pair counts a second time the other way round. Columns of the first carry the
    suffix ``_a``, of the second ``_b``. ``total`` is an aggregate of the first's columns and of those of the
    second that are named in ``by`` and ``both``. Members that are null or equal make no pair.

    Pairs are not shuffled one by one: each row takes the list of its partners to the task that adds up
    its key, in partitions whose number grows with the pairs. Long values that all fit in 32 bits travel
    as such. Groups of more than ``BLOCK`` rows are cut into blocks, and partners of a key with very many
    rows are dealt over several tasks.
    """
    rows = rows.where(F.col(group).isNotNull() & F.col(member).isNotNull()).checkpoint()
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    largest, squares = sizes.agg(F.max("_n"), F.sum(F.col("_n").cast("double") * F.col("_n"))).first()
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least, int((squares or 0) / (2 if ordered else 1) / PAIRS_A_TASK) + 1)
    theirs = list(dict.fromkeys([*by, *both]))
    longs = [c for c in theirs if rows.schema[c].dataType == LongType()]
    ranges = rows.agg(F.lit(0), *(F.max(F.greatest(F.col(c), -1 - F.col(c))).alias(c) for c in longs)).first()
    short = [c for c in longs if (ranges[c] or 0) < 1 << 31]

    zero, key = F.lit(0).cast("bigint"), by[0]
    large = sizes.where(F.col("_n") > BLOCK).select(group, F.ceil(F.col("_n") / BLOCK).alias("_blocks"))
    busy = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > KEY_ROWS)
    busy = busy.select(key, F.ceil(F.col("_n") / KEY_ROWS).alias("_tasks"))
    # At most one row in BLOCK or KEY_ROWS makes a row of these two tables.
    split = rows.join(F.broadcast(large), group, "left").join(F.broadcast(busy), key, "left")
    split = split.withColumn("_blocks", F.coalesce("_blocks", F.lit(1).cast("bigint")))
    split = split.withColumn("_i", F.pmod(F.xxhash64(member), F.col("_blocks"))).repartition(parts, group, "_i")
    columns = [c for c in rows.columns if c != group]
    lists = split.groupBy(group, "_i", "_blocks").agg(F.collect_list(F.struct(*columns, "_tasks")).alias("_first"))
    met = lists.select("_first", F.col("_first").alias("_second"))
    if (largest or 0) > BLOCK:
        blocks, each = lists.where("_blocks > 1"), F.explode(F.sequence(zero, F.col("_blocks") - 1))
        first = blocks.select(group, "_i", each.alias("_j"), "_first").where("_i != _j")
        second = blocks.select(group, F.col("_i").alias("_j"), each.alias("_i"), F.col("_first").alias("_second")).where("_i != _j")
        keys = [group, "_i", "_j"]
        across = first.repartition(parts, *keys).join(second.repartition(parts, *keys), keys)
        met = met.unionByName(across.select("_first", "_second"))

    one = met.select(F.explode("_first").alias("_a"), "_second")
    mine = F.col("_a")[member]
    one = one.select("_a", F.filter("_second", lambda b: b[member] > mine if ordered else b[member] != mine).alias("_b"))
    tasks = F.col("_a._tasks")
    one = one.select("_a", "_b", F.explode(F.sequence(zero, F.coalesce(tasks, F.lit(1)) - 1)).alias("_task"))
    dealt_out = F.filter("_b", lambda b: F.pmod(F.xxhash64(b[key]), tasks) == F.col("_task"))
    one = one.select("_a", "_task", F.when(tasks.isNull(), F.col("_b")).otherwise(dealt_out).alias("_b"))
    lists_of = {c: F.col(f"_b.{c}").cast("array<int>") if c in short else F.col(f"_b.{c}") for c in theirs}
    one = one.select("_task", *(F.col(f"_a.{c}").alias(f"{c}_a") for c in columns), *(v.alias(f"{c}_b") for c, v in lists_of.items()))
    one = one.repartition(parts, f"{key}_a", "_task")
    pairs = one.select("_task", *(f"{c}_a" for c in columns), F.inline(F.arrays_zip(*(f"{c}_b" for c in theirs))))
    pairs = pairs.withColumns({f"{c}_b": F.col(f"{c}_b").cast("bigint") for c in short})
    return pairs.groupBy("_task", *(f"{c}_a" for c in by), *(f"{c}_b" for c in by)).agg(total).drop("_task")


def running_totals(df: DataFrame, key: list[str], order: str, specs: dict[str, tuple[Column, str]],
                   block_bits: int = 16) -> DataFrame:
    """Inclusive running ``sum`` or ``max`` per ``key`` in ascending ``order``.

    ``order`` must be an integer column, unique within a key. Rows
    are cut into blocks of 2**block_bits consecutive ``order`` values, so a
    block holds at most that many rows; a window runs within each block, block
    totals are scanned per key, and the two are combined. No window group is
    larger than a block or than the number of blocks of one key.
    """
    agg = {"sum": F.sum, "max": F.max}
    blk = "_scan_block"
    df = df.withColumn(blk, F.shiftright(F.col(order), block_bits))
    for name, (expr, _) in specs.items():
        df = df.withColumn(f"_v_{name}", expr)
    w_in = Window.partitionBy(*key, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = df.groupBy(*key, blk).agg(*[agg[how](f"_v_{n}").alias(f"_t_{n}") for n, (_, how) in specs.items()])
    w_blk = Window.partitionBy(*key).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *key, blk, *[agg[how](f"_t_{n}").over(w_blk).alias(f"_o_{n}") for n, (_, how) in specs.items()]
    )
    out = df.select("*", *[agg[how](f"_v_{n}").over(w_in).alias(f"_r_{n}") for n, (_, how) in specs.items()])
    out = out.join(offsets, [*key, blk], "left")
    for name, (_, how) in specs.items():
        r, o = F.col(f"_r_{name}"), F.col(f"_o_{name}")
        combined = F.coalesce(r, F.lit(0)) + F.coalesce(o, F.lit(0)) if how == "sum" else F.greatest(r, o)
        out = out.withColumn(name, combined)
    return out.drop(blk, *[f"_{p}_{n}" for n in specs for p in ("v", "r", "o")])


def ordered_index(df: DataFrame, order: list[Column | str], name: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ascending ``order`` (a total order), without a global window.

    The rows are range-partitioned and sorted, then checkpointed so the same
    partitioning serves both the partition sizes and the rows. A partition's
    first number is one plus the rows of all earlier partitions; the sizes
    table has one row per partition and is broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


@contextmanager
def fixed_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """While this is open, every shuffle makes as many partitions as ``rows`` are worth, and checkpoints keep them.

    Rows that were checkpointed by a key then meet others by that key without being shuffled again, which counts in
    jobs that do so round after round. Adaptive execution forgets at a checkpoint how rows are partitioned, so it is off.
    """
    parts = max(spark.sparkContext.defaultParallelism, rows // ROWS_A_TASK + 1)
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(parts)}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def conjugate_gradients(start: DataFrame, key: str, weight: Column, image: Callable[[DataFrame], DataFrame], smallest: Column, near: float) -> DataFrame:
    """Solve a linear system that is symmetric once its rows are multiplied by ``weight``, and positive.

    ``start`` has one row per ``key`` with a first ``value`` and the ``rest`` that it leaves of the right side;
    other columns stay. ``image`` gives ``key, image``: the system applied to the column ``step``. Rounds end when no
    ``rest`` is larger than ``near`` times the least ``smallest``. Each is cut with a checkpoint, and shuffles nothing but
    what ``image`` does if rows are partitioned by ``key``, see :func:`fixed_partitions`.
    """
    state, before = start.withColumn("step", F.lit(0.0)).checkpoint(), None
    while True:
        worst, least, size = state.agg(F.max(F.abs("rest")), F.min(smallest), F.sum(weight * F.col("rest") * F.col("rest"))).first()
        if not size or worst <= least * near:
            return state.drop("step")
        state = state.withColumn("step", F.col("rest") + (size / before if before else 0.0) * F.col("step"))
        state = state.join(image(state), key).checkpoint()
        length = size / state.agg(F.sum(weight * F.col("step") * F.col("image"))).first()[0]
        state = state.withColumns({"value": F.col("value") + length * F.col("step"), "rest": F.col("rest") - length * F.col("image")}).drop("image")
        before = size
