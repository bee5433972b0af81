"""Token ids of whole texts, in Simple-8b files that are ordered by document.

A file holds, little-endian: the packed words; where each block's words begin; the escaped
numbers; the documents' ids; their numbers of tokens; and five 64-bit counts of these in
that order, the last being the number of tokens.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.llm import simple8b
from reelcat.llm.store import file_system, new_folder, written
from reelcat.llm.words import WHITE_SPACE, slices, words

#: Blocks that are written or read at a time.
AT_ONCE = 256
NO_ID = -1 << 63


#: Texts are encoded in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 6 << 20
#: Pieces of words whose ids a worker remembers.
REMEMBERED = 400_000

#: Bytes of a-z and of letters from U+00C0 to U+024F and U+0400 to U+047F; three in there are treated as others.
_LETTER = np.isin(np.arange(256), [*range(97, 123), *range(0x80, 0xC0), *range(0xC3, 0xCA), 0xD0, 0xD1])
_NOT_LETTERS = (0xC397, 0xC3B7, 0xC4B0)  # the signs for times and divide; a letter that lower case makes two of
_MARK = np.isin(np.arange(256), [b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b != 0x27])
_OTHER = ~(_LETTER | _MARK | WHITE_SPACE)

#: Byte-level vocabularies write printable bytes as the character of that number, others as those from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TEXT = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _letters_from_marks(data: np.ndarray) -> np.ndarray:
    """Where letters meet ASCII punctuation, in words that hold nothing else: tokenizers cut there, too."""
    letter, mark, other = _LETTER[data], _MARK[data], _OTHER[data]
    for pair in _NOT_LETTERS:
        other[1:] |= (data[:-1] == pair >> 8) & (data[1:] == pair & 255)
    meet = np.flatnonzero((letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])) + 1
    word = np.cumsum(WHITE_SPACE[data], dtype=np.int32)
    mixed = np.zeros(int(word[-1]) + 1 if len(word) else 1, dtype=bool)
    mixed[word[other]] = True
    return meet[~mixed[word[meet]]]


#: How a tokenizer prepares texts whose words can be encoded one by one: in lower case, without white space,
#: letters and punctuation apart, as bytes.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _word_by_word(definition: dict) -> bool:
    prepare, cut = definition.get("normalizer") or {}, definition.get("pre_tokenizer") or {}
    steps = cut.get("pretokenizers") or []
    return (
        prepare.get("normalizers") == _NORMALIZERS
        and [s["type"] for s in steps] == ["Split", "ByteLevel"]
        and steps[0] == {"type": "Split", "pattern": {"Regex": _CUTS}, "behavior": "Removed", "invert": True}
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
    )


class TextEncoder:
    """Token ids of many texts at once, each distinct word encoded once.

    That holds for tokenizers that drop white space, never look across it and keep letters and punctuation
    apart; with any other, texts are encoded whole. Special tokens may stand anywhere, so that texts with
    something like one are encoded whole, too.
    """

    #: Pieces that the model can take as they are: letters whose lower case is known, or ASCII punctuation.
    PLAIN = re.compile(r"[a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u0400-\u047f]+|[^a-z0-9'\x00-\x20\x7f-\U0010ffff]+")

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id, self.pieces = Tokenizer.from_str(definition), end_id, {}
        self.word_by_word = _word_by_word(json.loads(definition))

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def look_up(self, texts: list[str]) -> list[list[int]]:
        """Ids of pieces of words, from memory where they are known."""
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        pieces, tokenize = self.pieces, self.tokenizer.model.tokenize
        new = [t for t in texts if t not in pieces]
        plain = self.PLAIN.fullmatch
        other = [t for t in new if not plain(t)]
        pieces.update(zip(other, self.whole(other)))
        for t in new:
            if t not in pieces:
                as_bytes = t if t.isascii() else t.lower().encode().decode("latin-1").translate(_BYTE_TEXT)
                pieces[t] = [token.id for token in tokenize(as_bytes)]
        return [pieces[t] for t in texts]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the end id, and where each text's begin (one more entry than texts)."""
        if not self.word_by_word:
            texts = [[*ids, self.end_id] for ids in self.whole([t or "" for t in column.to_pylist()])]
            first = np.cumsum([0, *map(len, texts)])
            return np.fromiter(chain.from_iterable(texts), np.uint32, int(first[-1])), first
        groups = list(words(column, cuts=_letters_from_marks))
        if not groups:
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        hashes = np.concatenate([w.hash for w in groups])
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(ranked) else np.empty(0, bool)
        which = np.empty(len(hashes), np.int64)
        which[order] = np.cumsum(new) - 1
        example, distinct, at = np.sort(order[new]), [], 0
        for w in groups:
            mine = example[np.searchsorted(example, at) : np.searchsorted(example, at + len(w.hash))] - at
            distinct += self.look_up(w.texts(mine))
            at += len(w.hash)
        place = np.empty(len(example), np.int64)  # distinct words are in order of their examples
        place[which[example]] = np.arange(len(example))
        which = place[which]
        count = np.concatenate([np.diff(w.first) for w in groups])
        first = np.concatenate([[0], np.cumsum(count)])
        end, nothing = len(distinct), len(distinct) + 1
        distinct += [[self.end_id], []]
        for row in {w.rows.start + int(np.searchsorted(w.offsets, m.start(), side="right")) - 1 for w in groups for m in re.finditer(rb"<\|", w.data)}:
            which[first[row] : first[row + 1]] = nothing
            which[first[row]] = len(distinct)
            distinct += self.whole([column[row].as_py()])
        which = np.insert(which, first[1:], end)
        size = np.fromiter(map(len, distinct), np.int64, len(distinct))
        ids = np.fromiter(chain.from_iterable(distinct), np.uint32, int(size.sum()))
        length = size[which]
        total = np.cumsum(length)
        ids = ids[np.arange(total[-1]) + np.repeat((np.cumsum(size) - size)[which] - total + length, length)]
        return ids, np.concatenate([[0], total])[first + np.arange(len(first))]


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> TextEncoder:
    """One encoder for all tasks of a worker, so that it remembers what it has seen."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks run side by side already
    return TextEncoder(definition, end_id)


def _write(folder: str, definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = _encoder(definition.value, end_id), TaskContext.get().partitionId()
        path = f"{folder}/ids-{part:06d}-{uuid.uuid4().hex}.s8b"  # another attempt writes another file
        system, name = file_system(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        first, escapes, docs, sizes, left, n_words = [np.zeros(1, np.int64)], [], [], [], np.empty(0, np.uint32), 0
        with system.open_output_stream(name) as out:

            def put(values: np.ndarray) -> None:
                nonlocal n_words
                packed = simple8b.pack(values, sum(map(len, escapes)))
                out.write(packed.words.astype("<u8").tobytes())
                first.append(packed.first[1:] + n_words)
                escapes.append(packed.escapes)
                n_words += len(packed.words)

            for batch in chain.from_iterable((slices(b, SLICE_BYTES) for b in batches)):
                ids, edges = encoder.encode(batch.column(1))
                docs.append(batch.column(0).fill_null(NO_ID).to_numpy())
                sizes.append(np.diff(edges))
                ids = np.concatenate([left, ids])
                whole = len(ids) // simple8b.BLOCK * simple8b.BLOCK
                left = ids[whole:].copy()
                for at in range(0, whole, AT_ONCE * simple8b.BLOCK):
                    put(ids[at : min(at + AT_ONCE * simple8b.BLOCK, whole)])
            put(left)
            tables = [np.concatenate([np.empty(0, np.int64), *t]) for t in (first, escapes, docs, sizes)]
            for table in tables:
                out.write(table.astype("<u8" if table is tables[1] else "<i8").tobytes())
            n_ids = int(tables[3].sum())
            out.write(np.array([n_words, *map(len, tables[:3]), n_ids], dtype="<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [n_ids]})

    return run


def write_ids(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write the ids, in ascending order of doc_id, to files in ``folder``.

    Returns ``part, path, n_ids`` of the files; parts are in the documents' order. ``end_id`` follows
    each text, null and empty ones too. Rows that share a doc_id all stay, next to each other; those
    without one come first. Files that a lost task left are in no row. The folder is a new one in the
    shared folder by default, the tokenizer word_bpe_49k.json in the folder TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(_write(folder or new_folder(spark, "token_ids"), definition, end_id), "part long, path string, n_ids long")
    return written(files, "token_files")


def read_file(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, sizes, ids) of a file's documents, some at a time; memory is bounded by the longest document."""
    system, name = file_system(path)
    with system.open_input_file(name) as f:

        def load(at: int, n: int, kind: str = "<i8") -> np.ndarray:
            return np.frombuffer(f.read_at(8 * n, at), dtype=kind)

        n_words, n_first, n_escapes, n_docs, n_ids = load(f.size() - 40, 5).tolist()
        at = np.cumsum([0, n_words, n_first, n_escapes, n_docs, n_docs]) * 8
        first, escapes = load(int(at[1]), n_first), load(int(at[2]), n_escapes, "<u8")
        docs, sizes = load(int(at[3]), n_docs), load(int(at[4]), n_docs)
        ends, done, left = np.cumsum(sizes), 0, np.empty(0, np.uint64)
        for b in range(0, n_first - 1, AT_ONCE):
            edges = first[b : b + AT_ONCE + 1]
            n = min(n_ids, (b + len(edges) - 1) * simple8b.BLOCK) - b * simple8b.BLOCK
            left = np.concatenate([left, simple8b.unpack(load(int(edges[0]) * 8, int(edges[-1] - edges[0]), "<u8"), edges - edges[0], n, escapes)])
            upto = int(np.searchsorted(ends, b * simple8b.BLOCK + n, side="right"))
            if upto > done:
                take = int(sizes[done:upto].sum())
                yield docs[done:upto], sizes[done:upto], left[:take]
                done, left = upto, left[take:]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for docs, sizes, ids in read_file(path):
                ends = np.cumsum(sizes)
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, mask=docs == NO_ID), pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )
                start += int(ends[-1])


def read_back(files: DataFrame) -> DataFrame:
    """What the files hold of each document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is of its ids as
    little-endian 32-bit numbers.
    """
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = written(files.select("path", before.alias("start")), "token_file_starts")
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(tasks, "path").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")
