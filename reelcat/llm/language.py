"""Language identification: sparse multinomial logistic regression on TF-IDF weights of character n-grams.

N-grams of one to three characters fall into slots by their hash. A text's value for a slot is the
slot's share of its n-grams, weighted down by the number of texts that have it, so a text's scores are a mean
over its n-grams and take linear time. Weights are learned one text at a time by
follow-the-regularised-leader with an elastic net, which leaves most of them at zero; texts that
took no part in that set the temperature, so that the scores can be read as probabilities.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.fixed_table import summed
from reelcat.llm.store import written
from reelcat.llm.words import text_groups
from reelcat.operators.common import top_k_per_group

#: Labelled texts that weights are learned from at most, over all languages.
SAMPLE = 8_000
SLOT_BITS, LONGEST = 18, 3
#: Learning rate, its damping, and the two penalties of the elastic net.
ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 0.02, 0.1, 3
#: The language of texts without letters.
UNKNOWN = "und"
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@cache
def _characters() -> np.ndarray:
    """What each character counts as: letters in lower case, marks as they are, all others as a blank."""
    out = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        if unicodedata.category(chr(code))[0] in "LM":
            lower = chr(code).lower()
            out[code] = ord(lower) if len(lower) == 1 else code
    return out


def ngrams(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, slots, first) for some texts at a time: the slots of text i's n-grams are at first[i]:first[i + 1].

    Runs of blanks count as one. Texts without letters have no n-grams.
    """
    for rows, data, offsets in text_groups(column):
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        codes = _characters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)]
        keep = codes != 32
        keep[1:] |= codes[:-1] != 32
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep].astype(np.uint64)
        size = np.diff(starts)
        letters = np.concatenate([[0], np.cumsum(codes != 32)])[starts]
        end = np.repeat(np.where(np.diff(letters) > 0, starts[1:], 0), size)
        place, key = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        slots, inside = np.empty((len(codes), LONGEST), np.int32), np.empty((len(codes), LONGEST), bool)
        for n in range(LONGEST):
            key *= np.uint64(0x110001)
            key[: len(codes) - n] += codes[n:]
            slots[:, n] = (key + np.uint64(n)) * _SPREAD >> np.uint64(64 - SLOT_BITS)
            inside[:, n] = place + n < end
        yield rows, slots[inside], np.concatenate([[0], np.cumsum(inside.sum(axis=1))])[starts]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many of ``texts(text)`` have each slot, over all of them, and how many there are."""

    def count(batch: pa.RecordBatch, table: np.ndarray) -> None:
        seen = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for _, slots, first in ngrams(batch.column(0)):
            for i, j in zip(first[:-1], first[1:]):
                if i < j:
                    # Of equal slots the last place stays, so each is counted once.
                    here, place = slots[i:j], np.arange(i, j)
                    seen[here] = place
                    table[here[seen[here] == place]] += 1

    return summed(texts.select("text"), count, 1 << SLOT_BITS), texts.count()


@dataclass
class LanguageModel:
    languages: list[str]
    weight: np.ndarray  #: slots x languages, inverse document frequency and temperature included

    def predict(self, column: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The likeliest language and its probability for each text."""
        best, score = np.full(len(column), len(self.languages)), np.zeros(len(column))
        for rows, slots, first in ngrams(column) if self.languages else ():
            z = np.zeros((len(first) - 1, len(self.languages)))
            some = np.flatnonzero(np.diff(first))
            for k in range(len(self.languages) if len(some) else 0):
                z[some, k] = np.add.reduceat(self.weight[k][slots], first[some], dtype=np.float64) / np.diff(first)[some]
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            best[rows.start + some], score[rows.start + some] = p.argmax(axis=1)[some], p.max(axis=1)[some]
        return pa.array([*self.languages, UNKNOWN]).take(pa.array(best)), pa.array(score)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, n_languages: int, seed: int = 3) -> np.ndarray:
    """Weights (slots x languages) from each text's slots and values, seen in random order."""
    z, n = np.zeros((1 << SLOT_BITS, n_languages)), np.zeros((1 << SLOT_BITS, n_languages))

    def weights(slots: np.ndarray) -> np.ndarray:
        push = np.maximum(np.abs(z[slots]) - L1, 0) * -np.sign(z[slots])
        return push / ((BETA + np.sqrt(n[slots])) / ALPHA + L2)

    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in random.permutation(len(texts)):
            slots, x = texts[i]
            w = weights(slots)
            p = _softmax(x @ w)
            p[label[i]] -= 1
            g = x[:, None] * p
            z[slots] += g - (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / ALPHA * w
            n[slots] += g * g
    return weights(np.arange(1 << SLOT_BITS))


def _softmax(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def temperature(z: np.ndarray, label: np.ndarray) -> float:
    """What to divide scores by for the least log loss. One more text of each other language is assumed, so certainty stays finite."""
    if not len(label) or z.shape[1] < 2:
        return 1.0
    target = np.full(z.shape, 1 / (len(label) + z.shape[1]))
    target[np.arange(len(label)), label] += 1 - target.sum(axis=1)
    grid = np.exp(np.linspace(np.log(0.01), np.log(10), 200))
    return float(grid[np.argmin([-(target * np.log(_softmax(z / t) + 1e-300)).sum() for t in grid])])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, slots, first in ngrams(batch.column(1)):
            found = [np.unique(slots[i:j], return_counts=True) for i, j in zip(first[:-1], first[1:])]
            at = pa.array(np.concatenate([[0], np.cumsum([len(s) for s, _ in found])]).astype(np.int32))
            lists = (pa.ListArray.from_arrays(at, pa.array(np.concatenate(c).astype(np.int32))) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(rows.start, len(first) - 1), *lists], ["lang", "slots", "counts"])


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``; rows without a language are left out.

    Document frequencies count all texts. Weights come from at most ``sample`` texts, as many of each language
    as there are languages to share them, chosen by a hash of their id; a fifth of them sets the
    temperature. Only n-gram counts of the sample reach the driver, some kilobytes a text.
    """
    docs = docs.where("lang is not null").select("doc_id", "text", "lang")
    spark = docs.sparkSession
    languages = sorted(r["lang"] for r in docs.select("lang").distinct().limit(sample).collect())
    if not languages:
        return LanguageModel([], np.empty((0, 1 << SLOT_BITS), np.float32))
    chosen = top_k_per_group(docs.select("doc_id", "lang"), ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], max(sample // len(languages), 1), F.col("doc_id"))
    chosen = written(chosen.select("doc_id", "lang").distinct(), "language_sample")
    found = docs.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text").mapInArrow(_counts, "lang string, slots array<int>, counts array<int>").toArrow()
    having, total = document_frequencies(docs)
    idf = np.log((1 + total) / (1 + having.astype(np.float64)))
    number = {x: i for i, x in enumerate(languages)}
    texts, label = [], []
    for lang, slots, counts in zip(found["lang"].to_pylist(), found["slots"], found["counts"]):
        slots, counts = slots.values.to_numpy(), counts.values.to_numpy()
        if len(slots):
            texts.append((slots, counts / counts.sum() * idf[slots]))
            label.append(number[lang])
    # Rows come in any order; the same rows are to give the same model.
    order = sorted(range(len(texts)), key=lambda i: (label[i], texts[i][0].tobytes(), texts[i][1].tobytes()))
    order = np.random.default_rng(1).permutation(np.array(order, dtype=np.int64))
    texts, label = [texts[i] for i in order], np.array(label, dtype=np.int64)[order]
    aside = len(texts) // 5
    weight = fit(texts[aside:], label[aside:], len(languages))
    scores = np.array([x @ weight[slots] for slots, x in texts[:aside]]).reshape(-1, len(languages))
    return LanguageModel(languages, np.ascontiguousarray((weight * idf[:, None] / temperature(scores, label[:aside])).T, dtype=np.float32))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); columns that are called so already are replaced.

    Null texts, texts without letters, and all texts if nothing was learned, are ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    shared, names = docs.sparkSession.sparkContext.broadcast(model), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *shared.value.predict(batch.column(names.index("text")))], [*names, "lang_pred", "score"])

    return docs.mapInArrow(run, docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)
