"""Benchmark decontamination with a positional inverted index of the training documents.

The index is written once and serves any number of benchmarks. It has segments of some
thousand documents. A segment's words are numbered in order, with a gap between documents;
for each word the index keeps the places where it occurs. A phrase is found by taking the
places of its rarest word, shifted back by the word's offset, and keeping those where the
next rarest word stands at its own offset, and so on. Allowing some places more or less
gives proximity matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.store import small_batches, written
from reelcat.llm.words import NOT_ALPHANUMERIC, slices, words

#: Free places between two documents of a segment: longer than any phrase and its slack.
GAP = 256
#: Bytes of text that a segment holds at most, unless one text is longer; this and the size of batches bound a task's memory.
SEGMENT_BYTES = 12 << 20
#: Benchmark items are searched for in blocks of about so many words, so that what each task gets stays small.
BLOCK_WORDS = 1_000_000

#: A row holds the places of one word in one segment, or (word null) the segment's documents,
#: as little-endian bytes: differences of 32-bit places; 64-bit ids, places and word counts.
INDEX = "segment string, word long, n long, places binary"


def _binary(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Slices of an array as binary values."""
    offsets = (edges * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    task = TaskContext.get()
    for number, batch in enumerate(s for b in batches for s in slices(b, SEGMENT_BYTES)):
        hashes, places, counts, at = [], [], [], 0
        for w in words(batch.column(1), NOT_ALPHANUMERIC):
            count = np.diff(w.first)
            places.append(at + np.arange(len(w.hash)) + np.repeat(np.arange(len(count)) * GAP, count))
            at += len(w.hash) + len(count) * GAP
            hashes.append(w.hash)
            counts.append(count)
        if not counts:
            continue
        word, place, count = np.concatenate(hashes), np.concatenate(places), np.concatenate(counts).astype(np.int64)
        order = np.argsort(word)
        word = word[order]
        new = np.concatenate([[True], word[1:] != word[:-1]]) if len(word) else np.empty(0, bool)
        rank = np.cumsum(new).astype(np.int64) - 1
        place = np.sort((rank << 32) | place[order]) & 0xFFFFFFFF
        edges = np.append(np.flatnonzero(new), len(word))
        step = np.diff(place, prepend=0)
        step[edges[:-1]] = place[edges[:-1]]
        begin = np.concatenate([[0], np.cumsum(count + GAP)])[:-1]
        ids = batch.column(0).fill_null(-1 << 63).to_numpy()
        segment = f"{task.partitionId()}-{number}"
        rows = len(edges) - 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([segment] * (rows + 1)),
                pa.concat_arrays([pa.array(word[edges[:-1]].view(np.int64)), pa.nulls(1, pa.int64())]),
                pa.array(np.append(np.diff(edges), len(ids))),
                pa.concat_arrays([_binary(step.astype("<i4"), edges), pa.array([np.concatenate([ids, begin, count]).astype("<i8").tobytes()])]),
            ],
            ["segment", "word", "n", "places"],
        )


def build_index(docs: DataFrame) -> DataFrame:
    """Write the positional index of ``docs(doc_id, text)`` to the shared folder."""
    with small_batches(docs.sparkSession):
        return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index, INDEX), "word_index")


@dataclass
class Phrases:
    """Benchmark windows: words, rarest first, and their offsets; shorter ones are padded by repeating a word."""

    item: np.ndarray  #: number of the item
    words: np.ndarray
    offsets: np.ndarray
    length: np.ndarray


def phrases(texts: list[str | None], n: int) -> Phrases:
    """All runs of n words of each text; a text of fewer words, but not none, is one run."""
    item, found, offsets, length = [], [], [], []
    for w in words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC):
        for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
            size = min(n, b - a)
            for start in range(a, b - size + 1) if size else ():
                place = np.minimum(np.arange(n), size - 1)
                item.append(w.rows.start + i)
                found.append(w.hash[start + place])
                offsets.append(place)
                length.append(size)
    shape = (len(item), n)
    return Phrases(np.array(item, np.int64), np.array(found, np.uint64).reshape(shape), np.array(offsets, np.int64).reshape(shape), np.array(length, np.int64))


def _rarest_first(p: Phrases, known: np.ndarray, n: np.ndarray) -> Phrases:
    """Order each phrase's words by how often they occur; known is sorted. Phrases with a word that never occurs go."""
    at = np.searchsorted(known, p.words)
    at[at == len(known)] = 0
    there = (known[at] == p.words).all(axis=1) if len(known) else np.zeros(len(p.item), bool)
    order = np.argsort(n[at[there]], axis=1, kind="stable") if len(known) else np.empty((0, p.words.shape[1]), np.int64)
    return Phrases(p.item[there], np.take_along_axis(p.words[there], order, 1), np.take_along_axis(p.offsets[there], order, 1), p.length[there])


def _starts(lists: dict[int, np.ndarray], terms: list[int], offsets: list[int], slack: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Where a phrase begins, by intersecting its words' shifted lists, with some slack for all but the first."""
    starts = lists[terms[0]] - offsets[0] if starts is None else starts
    for term, offset in zip(terms[1:], offsets[1:]):
        if not len(starts):
            break
        places = lists[term]
        lowest = np.searchsorted(places, starts + offset - slack)
        starts = starts[(lowest < len(places)) & (places[np.minimum(lowest, len(places) - 1)] <= starts + offset + slack)]
    return starts


FOUND = "segment string, row int, doc_id long, n_words long, hits array<int>, items array<int>, near_items array<int>"


def _search(shared, slack: int):
    def run(table: pa.Table) -> pa.Table:
        p: Phrases = shared.value
        places = table["places"].to_pylist()
        head = next(i for i, v in enumerate(table["word"].is_null().to_pylist()) if v)
        ids, begin, count = np.frombuffer(places[head], "<i8").reshape(3, -1)
        word = table["word"].combine_chunks().fill_null(0).to_numpy().view(np.uint64)
        row = {int(w): i for i, w in enumerate(word.tolist()) if i != head}
        here = np.isin(p.words, np.fromiter(row, np.uint64, len(row))).all(axis=1)
        lists: dict[int, np.ndarray] = {}
        hit, items, near = [], [], []
        for i in np.flatnonzero(here):
            terms, offsets = p.words[i].tolist(), p.offsets[i].tolist()
            for t in terms:
                if t not in lists:
                    lists[t] = np.cumsum(np.frombuffer(places[row[t]], "<i4").astype(np.int64))
            close = _starts(lists, terms, offsets, slack)
            if len(close):
                doc = np.searchsorted(begin, close + offsets[0], side="right") - 1
                near.append(np.column_stack([doc, np.full(len(doc), p.item[i])]))
                exact = _starts(lists, terms, offsets, 0, close)
                doc = np.searchsorted(begin, exact, side="right") - 1
                items.append(np.column_stack([doc, np.full(len(doc), p.item[i])]))
                hit.append((exact[:, None] + np.arange(p.length[i])).ravel())
        places = np.concatenate(hit) if hit else np.empty(0, np.int64)
        doc = np.searchsorted(begin, places, side="right") - 1

        def by_doc(found: list[np.ndarray]) -> pa.Array:
            pairs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)
            edges = np.searchsorted(pairs[:, 0], np.arange(len(ids) + 1))
            return pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(pairs[:, 1].astype(np.int32)))

        return pa.table(
            [
                pa.array([table["segment"][0].as_py()] * len(ids)), pa.array(np.arange(len(ids), dtype=np.int32)),
                pa.array(ids, mask=ids == -1 << 63), pa.array(count), by_doc([np.column_stack([doc, places - begin[doc]])]), by_doc(items), by_doc(near),
            ],
            names=["segment", "row", "doc_id", "n_words", "hits", "items", "near_items"],
        )

    return run


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str | None]]]:
    """The items, as many at a time as BLOCK_WORDS allows."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "") // 4 + 1
        if size >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids or size == 0:
        yield ids, texts


def contamination(index: DataFrame, benchmark: DataFrame, n: int = 10, slack: int = 2) -> DataFrame:
    """Which words of each indexed document lie in a run of n words of a benchmark item.

    Returns for every document ``doc_id, n_words, hits, items, near_items``: the numbers (from 0)
    of its words that lie in such runs, the ids (as strings) of items with a run in it, and of
    items with a run whose words all stand at most ``slack`` places from where the phrase has
    them, counted from its rarest word. Words are
    runs of letters and digits, A-Z as a-z. An item of fewer words is one run; items and
    documents without words, null ones included, match nothing. Items that share an id count
    once, those without an id add hits but no id. Every row of the index gives a row, repeated
    documents too. An empty benchmark gives rows without hits.
    """
    spark = index.sparkSession
    results = []
    for ids, texts in _blocks(benchmark):
        wanted = phrases(texts, n)
        vocabulary = np.unique(wanted.words).view(np.int64)
        terms = F.broadcast(spark.createDataFrame(pa.table({"word": pa.array(vocabulary, pa.int64())})))
        counts = index.select("word", "n").join(terms, "word").groupBy("word").agg(F.sum("n")).toArrow()
        known = counts.column(0).to_numpy().view(np.uint64)
        order = np.argsort(known)
        ready = spark.sparkContext.broadcast(_rarest_first(wanted, known[order], counts.column(1).to_numpy()[order]))
        rows = index.join(terms, "word", "left_semi").unionByName(index.where("word is null"))
        found = rows.groupBy("segment").applyInArrow(_search(ready, slack), FOUND)
        names = F.lit([None if i is None else str(i) for i in ids] or [None]).cast("array<string>")
        named = (F.array_compact(F.array_distinct(F.transform(c, lambda i: F.get(names, i)))).alias(c) for c in ("items", "near_items"))
        results.append(found.select("segment", "row", "doc_id", "n_words", "hits", *named))
    if len(results) > 1:
        every = reduce(DataFrame.unionByName, results).groupBy("segment", "row")
        lists = (F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items"))
        results = [every.agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *lists)]
    return results[0].drop("segment", "row")


def without_leaks(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The rows of ``docs`` whose doc_id has no text that repeats a run of n benchmark words. Rows without a doc_id stay."""
    found = contamination(build_index(docs), benchmark, n)
    leaks = written(found.where(F.size("hits") > 0).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
