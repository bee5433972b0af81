"""Word groups that belong together, per language: phrases seen far more often than their parts suggest.

A first pass counts words, and pairs of words by a short hash. Then every word that begins a
frequent pair gives one window: the word and those after it, as far as all pairs are frequent. The
windows are sorted, not put in a hash table: those that begin with the same two words are
neighbours, so one pass over the stream counts phrases of all lengths. The frequent phrases are
merge-joined with themselves: by their beginnings for the left parts' counts, by their ends for
the right parts', and both ways for the longer phrases around them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.store import written
from reelcat.llm.words import Words, mix, words
from reelcat.operators.common import top_k_per_group

#: Bytes that end a piece of text; no phrase reaches across them. Blanks and tabs end words only.
ENDS_PIECE = np.isin(np.arange(256), [*map(ord, ".,;:!?"), *range(0x0A, 0x0E)])
ENDS_WORD = ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])

#: Bits of a window's place in the order that its third word decides, so that a frequent pair can be split over tasks.
SPREAD = np.uint64(16)
#: One in so many documents decides where the sorted windows are cut into partitions. Nothing else depends on them.
SAMPLED = 50

#: Pairs are first counted by so many bits of their hash. Pairs that share them count as more frequent than they are; the windows' counts are exact.
PAIR_BITS = 40
#: Bits of the set of frequent pairs that every task gets, 16 MB. If it fills up, more windows are sorted than need be.
FILTER_BITS = 27

FIRST = "pair long, lang string, phrase string, n long"
WINDOWS = "part int, place long, lang string, window string, n long"
COUNTS = "lang string, words int, phrase string, n long"


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - start
    edges = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(edges[-1]) + np.repeat(start - edges[:-1], size)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data[at]))


def _language_keys(lang: pa.Array) -> np.ndarray:
    coded = lang.dictionary_encode()
    return np.array([zlib.crc32(x.encode()) for x in coded.dictionary.to_pylist()], dtype=np.uint64)[coded.indices.to_numpy()]


def _prefix_keys(w: Words, lang: np.ndarray, first: np.ndarray, size: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the first 0, 1, ... ``longest`` words from ``first`` on, each with its language. Shorter windows keep their last one."""
    keys = [lang]
    for k in range(longest):
        keys.append(np.where(size > k, mix(keys[-1] + w.hash[np.minimum(first + k, len(w.hash) - 1)]), keys[-1]))
    return keys


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array, np.ndarray, np.ndarray]]:
    """Some texts' words at a time, with each word's language, its key, and how many words are left in its piece of text."""
    for batch in batches:
        for w in words(batch.column(1), ENDS_WORD):
            if len(w.start):
                text = w.text_of_word()
                lang = batch.column(0).slice(w.rows.start, w.rows.stop - w.rows.start)
                piece = np.cumsum(ENDS_PIECE[w.data])[w.start] + text
                yield w, lang.take(pa.array(text)), _language_keys(lang)[text], np.searchsorted(piece, piece, side="right") - np.arange(len(piece))


def _words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pairs by hash, words by language, and all words of a language (as the phrase of no words)."""
    for w, lang, key, left in _texts(batches):
        keys = _prefix_keys(w, key, np.arange(len(key)), left, 2)
        pair, n = np.unique(keys[2][left > 1] >> np.uint64(64 - PAIR_BITS), return_counts=True)
        none = pa.nulls(len(pair), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), none, none, pa.array(n)], ["pair", "lang", "phrase", "n"])
        for k in (0, 1):
            _, chosen, n = np.unique(keys[k], return_index=True, return_counts=True)
            phrase = _strings(w.data, w.start[chosen], (w.end if k else w.start)[chosen])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(n), pa.int64()), lang.take(pa.array(chosen)), phrase, pa.array(n)], ["pair", "lang", "phrase", "n"])


def _windows(longest: int, pairs, edges: np.ndarray):
    """The distinct windows of some texts at a time. ``edges`` are the places where partitions end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w, lang, key, left in _texts(batches):
            first = np.arange(len(key))
            slot = _prefix_keys(w, key, first, left, 2)[2] >> np.uint64(64 - FILTER_BITS)
            frequent = (left > 1) & (pairs.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0)
            length, going = np.ones(len(key), np.int64), np.ones(len(key), bool)
            for k in range(longest - 1):
                going[: len(key) - k] &= frequent[k:]
                length += going
            first = np.flatnonzero(frequent)
            keys = _prefix_keys(w, key[first], first, length[first], longest)
            _, chosen, n = np.unique(keys[-1], return_index=True, return_counts=True)
            place = ((keys[2] >> SPREAD << SPREAD) | (keys[min(3, longest)] & ((np.uint64(1) << SPREAD) - np.uint64(1))))[chosen].view(np.int64)
            chosen = first[chosen]
            size = w.end - w.start + 1
            end = np.cumsum(size)
            data = np.append(w.data, np.uint8(9))[np.arange(end[-1]) + np.repeat(w.start - end + size, size)]
            data[end - 1] = 9
            windows = _strings(data, (end - size)[chosen], end[chosen + length[chosen] - 1] - 1)
            part = np.searchsorted(edges, place).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(place), lang.take(pa.array(chosen)), windows, pa.array(n)], ["part", "place", "lang", "window", "n"])

    return run


def _counted(longest: int, least: int):
    """Count the phrases that the ordered windows begin with.

    Windows of one pair of words are all at hand, unless the pair is that of the first or last
    window. Counts for these two pairs are passed on however low, to be added up later.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(3), ENDS_WORD):
                _, place, lang, _, n = (c.slice(w.rows.start, w.rows.stop - w.rows.start) for c in batch.columns)
                n, size, first = n.to_numpy(), np.diff(w.first), w.first[:-1]
                pair = place.to_numpy() >> np.int64(SPREAD)
                open_end = (pair == pair[0]) | (pair == pair[-1])
                keys = _prefix_keys(w, _language_keys(lang), first, size, longest)
                rows = np.arange(len(size))
                for k in range(2, longest + 1):
                    rows = rows[size[rows] >= k]
                    if not len(rows):
                        break
                    rows = rows[np.argsort(keys[k][rows], kind="stable")]
                    key = keys[k][rows]
                    begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
                    total = np.add.reduceat(n[rows], begin)
                    keep = (total >= least) | open_end[rows[begin]]
                    chosen = rows[begin[keep]]
                    rows = rows[np.repeat(keep, np.diff(np.append(begin, len(rows))))]
                    phrases = _strings(w.data, w.start[first[chosen]], w.end[first[chosen] + k - 1])
                    columns = [lang.take(pa.array(chosen)), pa.array(np.full(len(chosen), k, np.int32)), phrases, pa.array(total[keep])]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"])

    return run


def _filter(pairs: DataFrame) -> np.ndarray:
    """The pairs as a set of bits, of a fixed size however many they are."""
    slot = F.shiftright("pair", PAIR_BITS - FILTER_BITS) + 1  # buckets and bits are counted from the value 1 on
    parts = pairs.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for bucket, bits in parts.toLocalIterator():
        at = (bucket - 1) * len(bits)
        out[at : at + len(bits)] = np.frombuffer(bits, dtype=np.uint8)[: len(out) - at]
    return out


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, words, phrase, n`` for all phrases of up to ``longest`` words that occur ``least`` times or more.

    A phrase's words are joined by tabs. The row of no words holds the number of all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    first = texts.mapInArrow(_words_and_pairs, FIRST).groupBy("pair", "lang", "phrase").agg(F.sum("n").alias("n"))
    first = written(first.where((F.col("n") >= least) | (F.col("phrase") == "")), "words_and_pairs")
    pairs = docs.sparkSession.sparkContext.broadcast(_filter(first.where("pair is not null")))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0).mapInArrow(_windows(longest, pairs, np.empty(0, np.int64)), WINDOWS)
    edges = some.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] if parts > 1 else None
    windows = texts.mapInArrow(_windows(longest, pairs, np.array(edges or [], np.int64)), WINDOWS)
    windows = windows.repartitionById(parts, "part").sortWithinPartitions("place")
    counts = windows.mapInArrow(_counted(longest, least), COUNTS).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    single = first.where("pair is null").select("lang", (F.col("phrase") != "").cast("int").alias("words"), "phrase", "n")
    return counts.where(F.col("n") >= least).unionByName(single)


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, most tightly bound first.

    A phrase that occurs ``a`` times is cut in two after each word; ``l`` and ``r`` are the counts
    of its parts, and 2,000,000 a / (l + r), rounded down, is the cut's score. The weakest cut
    counts (of equal ones, the first). A phrase is left out where a longer one around it occurs
    at least ``percent`` % as often. Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the
    number of all words of the language. Equal scores are ordered by ``a``, then by phrase.

    Only ``docs(lang, text)`` is read. Null and empty texts have no words; a null language counts
    as ``und``. Repeated rows count as often as they are there. A-Z count as a-z. Without words the result is empty.
    """
    counts = written(phrase_counts(docs, longest, least), "phrase_counts")
    known = counts.where("words > 0").select("lang", "phrase", "n")
    parts = F.split("phrase", "\t")
    cuts = counts.where("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), parts.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    )
    cuts = cuts.select(
        "lang", "phrase", "words", "a", "cut", F.array_join(F.slice("w", 1, F.col("cut")), "\t").alias("head"),
        F.array_join(F.slice("w", F.col("cut") + 1, F.col("words") - F.col("cut")), "\t").alias("tail"),
    )
    by_head = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    by_tail = known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    weighed = cuts.join(by_head.hint("merge"), ["lang", "head"]).join(by_tail.hint("merge"), ["lang", "tail"])
    # Decimals, since the product may not fit a long; div cuts the quotient instead of rounding it.
    weighed = weighed.withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)"))
    scored = weighed.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    # A phrase occurs at least as often as any longer one around it, so those longer by one word decide.
    longer = cuts.where("cut = words - 1").select("lang", F.col("head").alias("phrase"), "a")
    longer = longer.unionByName(cuts.where("cut = 1").select("lang", F.col("tail").alias("phrase"), "a"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    open_ends = scored.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * percent)
    )
    rows = open_ends.select("lang", F.translate("phrase", "\t", " ").alias("phrase"), "a", "weakest.l", "weakest.r", "weakest.score")
    best = top_k_per_group(rows, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, F.col("phrase"), "rank")
    sizes = counts.where("words = 0").select("lang", "n")
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
