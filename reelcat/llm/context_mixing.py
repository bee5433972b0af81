"""Language-model scores of whole texts by logistic context mixing.

A text is read bit by bit. For each bit several predictors, each with its own context, look up
how often a 0 and a 1 followed it, in the texts learned from and in this one so far. A small
network adds up their log odds; its weights depend on the bit's place in the byte and the
byte's in the word. It starts each text as the other texts left it and goes on learning while
it reads, so the order of words counts, and what a text repeats costs it less.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.llm.fixed_table import summed
from reelcat.llm.store import written
from reelcat.llm.words import Words, mix, powers, slices, words

SLOT_BITS = 22
#: Contexts of a bit that all texts share: one, two and three bytes before it, the word so far, and its length.
SHARED = 5
#: One more is looked up in the text itself only: the word before and the word so far.
CONTEXTS = SHARED + 1
PLACES = 4
#: Bytes that are looked at together. What a text teaches is kept for so many bytes, then learned anew.
WINDOW_BITS = 18
#: The weights of a text change after each so many bytes.
STEP = 256
RATE = 0.002
#: Bytes of text that a segment holds, unless one text is longer; this bounds a task's memory.
SEGMENT_BYTES = 12 << 20
#: Bytes of text that one shard holds, from which weights are learned in one go. Shards grow beyond MOST_SHARDS of them.
SHARD_BYTES = 4 << 20
MOST_SHARDS = 10_000
#: Rows of a segment that Spark gets together.
ROWS_AT_ONCE = 1 << 16

_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Stream:
    """Texts as the model reads them: a space after each word, and a zero byte after each text."""

    data: np.ndarray
    first: np.ndarray  #: where each text begins, and the end
    near: np.ndarray  #: each byte's place in its word, PLACES - 1 at most
    contexts: np.ndarray  #: hashes, by context and byte; the low eight bits are free


def _stream(w: Words) -> Stream:
    count = np.diff(w.first)
    ends = np.cumsum(count + 1) - 1
    is_word = np.ones(len(w.hash) + len(count), bool)
    is_word[ends] = False
    size, source, name = np.ones(len(is_word), np.int64), np.zeros(len(is_word), np.int64), np.zeros(len(is_word) + 1, np.uint64)
    size[is_word] += w.end - w.start
    source[is_word] = w.start
    name[1:][is_word] = w.hash
    begin = np.concatenate([[0], np.cumsum(size)])
    data = np.append(w.data, np.uint8(0))[np.arange(begin[-1]) + np.repeat(source - begin[:-1], size)]
    data[begin[1:] - 1] = np.where(is_word, 32, 0)
    first = begin[np.concatenate([[0], ends + 1])]

    start, wide = np.repeat(begin[:-1], size), data.astype(np.uint64)
    place, in_text = np.arange(len(data)) - start, np.arange(len(data)) - np.repeat(first[:-1], np.diff(first))
    before = []
    for k in (1, 2, 3):
        last = np.concatenate([np.zeros(min(k, len(data)), np.uint64), wide[:-k]])
        before.append(np.where(in_text >= k, last + np.uint64(1), np.uint64(0)))
    up, down = powers(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((wide + np.uint64(1)) * up[: len(data)])])
    so_far = (total[:-1] - total[start]) * down[start]
    one, two = before[0], before[0] | before[1] << np.uint64(9)
    contexts = np.stack([one, two, two | before[2] << np.uint64(18), so_far, np.minimum(place, 15).astype(np.uint64), so_far ^ mix(np.repeat(name[:-1], size))])
    contexts = mix(contexts * np.uint64(8) + np.arange(CONTEXTS, dtype=np.uint64)[:, None])
    return Stream(data, first, np.minimum(place, PLACES - 1), contexts & ~np.uint64(255))


def _nodes(contexts: np.ndarray, data: np.ndarray, i: int) -> np.ndarray:
    """Hashes of a context and the bits of the byte before bit i."""
    return (contexts ^ mix((data.astype(np.uint64) | np.uint64(256)) >> np.uint64(8 - i))) * _ODD


def _slots(nodes: np.ndarray) -> np.ndarray:
    return (nodes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count(batch: pa.RecordBatch, table: np.ndarray) -> None:
    for w in words(batch.column(0)):
        s = _stream(w)
        for context in s.contexts[:SHARED]:
            # Equal bytes after equal contexts are counted together.
            both = np.sort(context | s.data)
            new = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
            n, data = np.diff(np.append(new, len(both))).astype(np.uint32), (both[new] & np.uint64(255)).astype(np.uint8)
            for i in range(8):
                np.add.at(table, _slots(_nodes(both[new] & ~np.uint64(255), data, i)) * 2 + (data >> (7 - i) & 1), n)


def _windows(s: Stream) -> Iterator[tuple[slice, np.ndarray]]:
    """Stretches of whole texts, or of parts of a longer one, and the text of each byte."""
    most, i = 1 << WINDOW_BITS, 0
    text = np.repeat(np.arange(len(s.first) - 1), np.diff(s.first))
    while i < len(s.data):
        whole = int(s.first[np.searchsorted(s.first, i + most, side="right") - 1])
        j = whole if whole > i else min(i + most, len(s.data))
        yield slice(i, j), text[i:j]
        i = j


@dataclass
class Mixer:
    counts: np.ndarray  #: of zeros and ones, by slot
    weights: np.ndarray  #: by place in the word, bit and context

    def _odds(self, context: np.ndarray, k: int, data: np.ndarray, i: int, text: np.ndarray, learned: np.ndarray) -> np.ndarray:
        """A predictor's log odds for bit i of each byte, from the other texts and what came before in its own."""
        n, low = len(data), np.uint64((1 << WINDOW_BITS) - 1)
        nodes, bit, place = _nodes(context, data, i), data >> (7 - i) & 1, np.arange(n)
        ranked = np.sort((nodes ^ text) * _ODD & ~low | place.astype(np.uint64))
        at, ranked = (ranked & low).view(np.int64), ranked >> np.uint64(WINDOW_BITS)
        new = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        size = np.diff(np.append(new, n))
        ones = np.concatenate([[0], np.cumsum(bit[at], dtype=np.int64)])
        ones_from, zeros_from = ones[new], new - ones[new]
        if k < SHARED:  # the counts of all texts hold those of this one, if it was learned from
            known, more = learned[at[new]], ones[new + size] - ones[new]
            ones_from, zeros_from = ones_from + more * known, zeros_from + (size - more) * known
        here = np.empty((n, 2), np.float32)
        here[:, 0], here[:, 1] = place - ones[:-1] - np.repeat(zeros_from, size), ones[:-1] - np.repeat(ones_from, size)
        # Both counts of a slot are moved as one value.
        seen = np.empty(n, np.uint64)
        seen[at] = here.view(np.uint64)[:, 0]
        seen = seen.view(np.float32).reshape(n, 2)
        if k < SHARED:
            seen += self.counts.view(np.uint64)[:, 0].take(_slots(nodes)).view(np.float32).reshape(n, 2)
            np.maximum(seen, 0, out=seen)
        return np.log((seen[:, 1] + np.float32(0.3)) / (seen[:, 0] + np.float32(0.3)))

    def read(self, w: Words, learned: np.ndarray, keep: bool = False) -> np.ndarray:
        """The natural logarithm of each text's probability. ``learned`` tells which texts the counts hold.

        With ``keep``, texts are read one after the other as if they were one, and the weights stay as the last left them.
        """
        s, out = _stream(w), np.zeros(len(learned))
        for window, text in _windows(s):
            data, who = s.data[window], np.zeros_like(text) if keep else text - text[0]
            begin = np.maximum(s.first[text], window.start) if not keep else window.start
            step = (np.arange(window.start, window.stop) - begin) // STEP
            group = (step * (who[-1] + 1) + who) * PLACES + s.near[window]
            order = np.argsort(group, kind="stable")
            salt, known = mix(text.astype(np.uint64) + np.uint64(1)), learned[text]
            x = np.empty((8, CONTEXTS, len(data)), np.float32)
            for k, context in enumerate(s.contexts[:, window]):
                for i in range(8):
                    x[i, k] = self._odds(context, k, data, i, salt, known)[order]
            group, sign = group[order], 1 - 2 * np.unpackbits(data[order][None], axis=0).astype(np.float32)
            new = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            size, whose = np.diff(np.append(new, len(data))), group[new] % ((who[-1] + 1) * PLACES)
            weights = np.tile(self.weights, (who[-1] + 1, 1, 1))
            cost = np.empty(len(data))
            steps = np.searchsorted(group[new], np.arange(step.max() + 2) * (who[-1] + 1) * PLACES)
            for a, b in zip(steps[:-1], steps[1:]):
                part = slice(new[a], new[b - 1] + size[b - 1])
                now = x[:, :, part]
                against = sign[:, part] * (np.repeat(weights[whose[a:b]].transpose(1, 2, 0), size[a:b], axis=2) * now).sum(axis=1)
                odds = np.exp(np.clip(against, -80, 80))
                cost[part] = np.log1p(odds).sum(axis=0)
                error = -sign[:, part] * (odds / (1 + odds))
                weights[whose[a:b]] += RATE * np.add.reduceat(error[:, None] * now, new[a:b] - new[a], axis=2).transpose(2, 0, 1)
            if keep:
                self.weights = weights
            out -= np.bincount(text[order], cost, len(out))
        return out


def learn(texts: DataFrame) -> Mixer:
    """Learn from the first column of ``texts``: first all counts, then the weights.

    Texts are put into shards by a hash of their row, and each shard is read online in the order of
    these hashes; the weights are averaged by the number of bytes read. So what is learned does not
    depend on how the rows were partitioned.
    """
    spark = texts.sparkSession
    # Single precision keeps the ratio of any two counts.
    counts = summed(texts, _count, 2 << SLOT_BITS).astype(np.float32).reshape(-1, 2)
    start = Mixer(counts, np.full((PLACES, 8, CONTEXTS), 1 / CONTEXTS, dtype=np.float32))
    shared = spark.sparkContext.broadcast(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, n = Mixer(shared.value.counts, shared.value.weights), 0
        for batch in batches:
            for w in words(batch.column(0)):
                mixer.read(w, np.ones(len(w.first) - 1, bool), keep=True)
                n += len(w.data) + len(w.first) - 1
        yield pa.RecordBatch.from_arrays([pa.array([float(n)]), pa.array([mixer.weights.ravel().astype(float).tolist()])], ["n", "weights"])

    place = F.posexplode("weights").alias("place", "weight")
    n_bytes = texts.agg(F.sum(F.octet_length(texts.columns[0]).cast("long"))).first()[0] or 0
    row = F.xxhash64(*texts.columns)
    shards = texts.repartition(min(n_bytes // SHARD_BYTES + 1, MOST_SHARDS), row).sortWithinPartitions(row)
    parts = shards.mapInArrow(run, "n double, weights array<double>").where("n > 0").select("n", place)
    means = parts.groupBy("place").agg((F.sum(F.col("n") * F.col("weight")) / F.sum("n")).alias("weight")).collect()
    weights = start.weights.ravel().copy()
    for place, weight in means:
        weights[place] = weight
    return Mixer(counts, weights.reshape(start.weights.shape))


#: A row is a distinct word in a segment of documents, or (docs not null) the documents themselves.
SEGMENTS = "segment long, key long, n long, place int, docs binary"


def _split(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, mixer = TaskContext.get().partitionId(), shared.value
        for number, batch in enumerate(s for b in batches for s in slices(b, SEGMENT_BYTES)):
            held = batch.column(2).to_numpy(zero_copy_only=False)
            keys, counts, lengths, scores = [], [], [], []
            for w in words(batch.column(1)):
                count = np.diff(w.first)
                # The end of a text is a token, too.
                keys.append(np.insert(w.hash, w.first[1:], 0))
                counts.append(count + 1)
                lengths.append(np.bincount(w.text_of_word(), w.end - w.start, len(count)).astype(np.int64) + count + 1)
                scores.append(mixer.read(w, ~held[w.rows]) / np.log(10))
            if not keys:
                continue
            count = np.concatenate(counts)
            key, which = np.unique(np.concatenate(keys), return_inverse=True)
            learned = np.bincount(which, np.repeat(~held, count), len(key)).astype(np.int64)
            ids = batch.column(0).fill_null(-1 << 63).to_numpy()
            docs = np.stack([ids, held.astype(np.int64), np.concatenate(lengths), count, np.concatenate(scores).view(np.int64)]).astype("<i8").tobytes() + which.astype("<i4").tobytes()
            n = len(key)
            rows = pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n + 1, (task << 32) + number)), pa.array(np.append(key, np.uint64(0)).view(np.int64)), pa.array(np.append(learned, len(ids))),
                    pa.array(np.append(np.arange(n), 0), pa.int32()), pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array([docs])]),
                ],
                [c.split()[0] for c in SEGMENTS.split(", ")],
            )
            yield from (rows.slice(i, ROWS_AT_ONCE) for i in range(0, n + 1, ROWS_AT_ONCE))

    return run


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"


def _add_up(total: int):
    def run(table: pa.Table) -> pa.Table:
        head = table["docs"].is_valid().to_pylist().index(True)
        n, data = table["n"][head].as_py(), table["docs"][head].as_py()
        ids, held, length, size, score = np.frombuffer(data, "<i8", 5 * n).reshape(5, n)
        which, score = np.frombuffer(data, "<i4", offset=40 * n), score.view("<f8")
        rows = np.delete(np.arange(len(table)), head)
        seen = np.zeros(len(rows))
        seen[table["place"].to_numpy()[rows]] = table["n"].to_numpy()[rows]
        begin = np.cumsum(size) - size
        known, base = (np.add.reduceat(v[which], begin) for v in ((seen > 0).astype(np.int64), np.log10((seen + 1) / total)))
        return pa.table([pa.array(ids, mask=ids == -1 << 63), pa.array(held == 1), *map(pa.array, (size, known, base, score, -score / np.log10(2) / length))], names=[c.split()[0] for c in SCORES.split(", ")])

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` with a model learned from those that aren't held out.

    A text is its words, A-Z as a-z, and an end; all these are its tokens. Returns ``doc_id, held_out,
    n_tokens, n_known, base_score, score, bits_per_byte, train_tokens``: known tokens occur in the texts learned
    from, ``base_score`` comes from their plain counts plus one, ``score`` is the decimal logarithm of the text's
    probability by the model, also given as bits for each byte of the tokens with one space or end after
    each. A text that was learned from is scored by what the others taught. Null texts count as empty and have
    an end only. Rows count each for itself, also where they share an id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    mixer = spark.sparkContext.broadcast(learn(rows.where("not held_out").select("text", "doc_id")))
    segments = written(rows.mapInArrow(_split(mixer), SEGMENTS), "segments")
    found = segments.where("docs is null")
    vocabulary = written(found.groupBy("key").agg(F.sum("n").alias("n")), "vocabulary")
    train_tokens, train_types = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    places = found.select("segment", "key", "place").join(vocabulary, "key").select("segment", "n", "place", F.lit(None).cast("binary").alias("docs"))
    texts = segments.where("docs is not null").select("segment", "n", "place", "docs")
    out = places.unionByName(texts).groupBy("segment").applyInArrow(_add_up(train_tokens + train_types + 1), SCORES)
    return out.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
