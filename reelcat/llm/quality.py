"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

A document's score is b + sum w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j, squashed to 0..1. The
pairwise part is found in linear time as half the difference between the squared sum and the
sum of squares of the v_i x_i.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.llm.words import slices, text_groups, words

#: Labelled documents that a model is fitted on at most: those first by a hash of their id.
SAMPLE = 10_000
WORD_BITS, FACTORS, EPOCHS, BATCH = 16, 8, 8, 64
#: Small samples are gone over more often, until so many batches were learned from.
LEAST_BATCHES = 1000
BINS = 16
#: Bytes of text whose features a task holds at once, unless one text is longer.
AT_ONCE = 1 << 21
#: Structure statistics of a text, each in 0..1 or on a logarithmic scale brought to 0..1.
STATISTICS = (
    "characters", "words", "mean_word", "distinct_words", "lines", "distinct_lines",
    "upper", "digits", "punctuation", "symbols", "white_space", "words_ending_in_symbols",
)
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[65:91], _KIND[48:58] = 1, 2
_KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 3
_KIND[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 4
_KIND[[0x20, *range(0x09, 0x0E)]] = 5


def _statistics(column: pa.Array) -> np.ndarray:
    """All STATISTICS but those of words and lines' repetition, which need the words."""
    out = []
    for _, data, offsets in text_groups(column):
        kind = _KIND[data]
        sums = [np.concatenate([[0], np.cumsum(kind == k)])[offsets] for k in (1, 2, 3, 4, 5)]
        breaks = np.concatenate([[0], np.cumsum(data == 10)])[offsets]
        size = np.diff(offsets)
        out.append(np.column_stack([size, np.diff(breaks), *(np.diff(s) / np.maximum(size, 1) for s in sums)]))
    return np.concatenate(out) if out else np.empty((0, 7))


def features(column: pa.Array, metadata: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values and where each text's begin (one more entry than texts)."""
    basic, ids, values, sizes = _statistics(column), [], [], []
    lines = [len(set(x.split("\n"))) if x else 0 for x in column.to_pylist()]
    row = 0
    for w in words(column):
        n = len(w.first) - 1
        key = np.sort((w.text_of_word().astype(np.uint64) << np.uint64(WORD_BITS)) | (w.hash >> np.uint64(64 - WORD_BITS)))
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
        text = (key[new] >> np.uint64(WORD_BITS)).astype(np.int64)
        distinct = np.bincount(text, minlength=n)
        count = np.diff(w.first)
        length = np.bincount(w.text_of_word(), weights=w.end - w.start, minlength=n)
        last = _KIND[w.data[w.end - 1]] == 4
        odd = np.bincount(w.text_of_word(), weights=last, minlength=n)
        size, breaks, *shares = basic[row : row + n].T
        some = np.maximum(count, 1)
        upper, digits, punctuation, symbols, white = shares
        stats = np.column_stack([
            np.log2(size + 1) / 24, np.log2(count + 1) / 20, np.log2(length / some + 1) / 8, distinct / some,
            np.log2(breaks + 1) / 16, np.array(lines[row : row + n]) / (breaks + 1),
            upper, digits * 2, punctuation * 3, symbols * 3, white * 2, odd / some,
            *(np.log2(np.maximum(np.nan_to_num(m[row : row + n]), 0) + 1) / 24 for m in metadata),
        ])
        level = np.minimum((np.clip(stats, 0, 1) * BINS).astype(np.int64), BINS - 1) + np.arange(stats.shape[1]) * BINS + (1 << WORD_BITS)
        order = np.argsort(np.concatenate([text, np.repeat(np.arange(n), stats.shape[1])]), kind="stable")
        ids.append(np.concatenate([(key[new] & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64), level.ravel()])[order])
        values.append(np.concatenate([1 / np.sqrt(distinct[text]), np.full(level.size, 1 / np.sqrt(stats.shape[1]))])[order])
        sizes.append(distinct + stats.shape[1])
        row += n
    first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1, np.int64)
    return (np.concatenate(ids), np.concatenate(values).astype(np.float32), first) if ids else (np.empty(0, np.int64), np.empty(0, np.float32), first)


@dataclass
class FactorisationMachine:
    bias: float
    weight: np.ndarray  #: one per feature
    factors: np.ndarray  #: FACTORS per feature

    def parts(self, ids: np.ndarray, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before squashing, and the sums of v_i x_i. Every text has some features."""
        vx = self.factors[ids] * x[:, None]
        sums = np.add.reduceat(vx, first[:-1])
        squares = np.add.reduceat(np.einsum("ij,ij->i", vx, vx), first[:-1])
        return self.bias + np.add.reduceat(self.weight[ids] * x, first[:-1]) + ((sums**2).sum(1) - squares) / 2, sums

    def score(self, column: pa.Array, metadata: list[np.ndarray]) -> np.ndarray:
        ids, x, first = features(column, metadata)
        return 1 / (1 + np.exp(-np.clip(self.parts(ids, x, first)[0].astype(np.float64), -30, 30))) if len(first) > 1 else np.empty(0)


def fit(ids: np.ndarray, x: np.ndarray, first: np.ndarray, label: np.ndarray, n_features: int, seed: int = 7) -> FactorisationMachine:
    """Log loss by AdaGrad over small batches. Without documents, or with one label only, the score is constant."""
    random = np.random.default_rng(seed)
    share = (label.sum() + 1) / (len(label) + 2)
    m = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(n_features, np.float32), random.normal(0, 0.05, (n_features, FACTORS)).astype(np.float32))
    if len(set(label.tolist())) < 2:
        m.factors[:] = 0
        return m
    seen_w, seen_v = np.full(n_features, 1e-3, np.float32), np.full((n_features, FACTORS), 1e-3, np.float32)
    epochs = max(EPOCHS, -(-LEAST_BATCHES * BATCH // len(label)))
    for epoch in range(epochs):
        order, rate = random.permutation(len(label)), 0.2 / (1 + 4 * epoch / epochs)
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            size = first[rows + 1] - first[rows]
            begin = np.concatenate([[0], np.cumsum(size)])
            take = np.arange(begin[-1]) + np.repeat(first[rows] - begin[:-1], size)
            i, v = ids[take], x[take]
            z, sums = m.parts(i, v, begin)
            error = np.repeat(1 / (1 + np.exp(-np.clip(z, -30, 30))) - label[rows], size).astype(np.float32) / len(rows) * v
            by_feature = np.argsort(i)
            same = i[by_feature]
            edges = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
            unique = same[edges]
            g_w = np.add.reduceat(error[by_feature], edges) + 1e-5 * m.weight[unique]
            g_v = error[:, None] * (np.repeat(sums, size, axis=0) - m.factors[i] * v[:, None])
            g_v = np.add.reduceat(g_v[by_feature], edges) + 1e-5 * m.factors[unique]
            seen_w[unique] += g_w**2
            seen_v[unique] += g_v**2
            m.weight[unique] -= rate * g_w / np.sqrt(seen_w[unique])
            m.factors[unique] -= rate / 4 * g_v / np.sqrt(seen_v[unique])
    return m


def _numbers(column: pa.Array) -> np.ndarray:
    return column.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b, AT_ONCE)):
        ids, x, first = features(batch.column(1), [_numbers(c) for c in batch.columns[2:]])
        at = pa.array(first.astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(at, pa.array(ids.astype(np.int32))), pa.ListArray.from_arrays(at, pa.array(x))], ["label", "ids", "x"])


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",), sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled documents. ``labels(doc_id, label)`` holds 0 or 1; null ones are left out.

    Only features of the sample reach the driver, a few kilobytes a document.
    """
    chosen = labels.where("label is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select(F.col("label").cast("int"), "text", *metadata)
    found = rows.mapInArrow(_extract, "label int, ids array<int>, x array<float>").toArrow().combine_chunks()
    n_features = (1 << WORD_BITS) + (len(STATISTICS) + len(metadata)) * BINS
    if not len(found):
        return fit(*(np.empty(0, np.int64),) * 2, np.zeros(1, np.int64), np.empty(0, np.int64), n_features)
    ids, x = (found[c].combine_chunks() for c in ("ids", "x"))
    first = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
    return fit(ids.flatten().to_numpy(), x.flatten().to_numpy(), first, found["label"].to_numpy(), n_features)


def scored(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row of ``docs``; null texts count as empty.

    A column of ``docs`` that is called score already is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, AT_ONCE, names.index("text"))):
            score = shared.value.score(batch.column("text"), [_numbers(batch.column(c)) for c in metadata])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], [*names, "score"])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("score")).schema)


def held_out(doc_id: Column | str, parts: int, which: int) -> Column:
    """Whether a document is kept from learning: by the checksum of its id, so every run agrees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == which, F.lit(False))


def kept(docs: DataFrame, model: FactorisationMachine, least: float = 0.5, metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """The rows of ``docs``, columns as they are, that score at least ``least``."""
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, AT_ONCE, names.index("text"))):
            score = shared.value.score(batch.column(names.index("text")), [_numbers(batch.column(names.index(c))) for c in metadata])
            yield batch.filter(pa.array(score >= least))

    return docs.mapInArrow(run, docs.schema)
