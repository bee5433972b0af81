"""Spelling variants: which words of a corpus differ from another by one letter, and which is the usual form.

Words are looked up in an index of grams of varying length. A gram that too many words hold says
little, so the dictionary has the longer grams that begin with it instead. Each place of a word
then begins at most one gram, and the gram depends on nothing but the letters that it covers. One
changed letter touches at most the grams over one place. If that is ``touched`` grams at worst,
a near word must be in one of the shortest ``touched + 1`` lists of the word's grams, and no
other lists are merged. What is found there is verified. Words with too few grams for that bound
are compared with each other by their forms with one letter left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.llm.store import written

#: Letters, as the inside of a character class: Latin ones up to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lengths of grams, with a mark at each end of a word, and how many words a gram's list holds at most.
SHORTEST, LONGEST, LIST = 4, 6, 300
#: Distinct runs that a task counts before it passes them on.
AT_ONCE = 200_000


def _count(letters: int):
    """Count the runs of each task's texts, AT_ONCE distinct ones at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = re.compile(f"[{LETTERS}]{{{letters},}}"), Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(runs.findall(text.as_py() or ""))
                if len(counts) > AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["run", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["run", "n"])

    return run


def word_counts(docs: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """``word, n`` for runs of at least ``letters`` letters that occur ``least`` times or more; A-Z count as a-z."""
    word = F.translate("run", _UPPER, _UPPER.lower()).alias("word")
    counts = docs.select("text").mapInArrow(_count(letters), "run string, n long").groupBy(word)
    return counts.agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _places(words: DataFrame) -> DataFrame:
    """``word, size, grams``: all grams at all places of each word, shortest first at each."""
    return words.selectExpr("word", "length(word) as size", "concat('^', word, '$') as marked").selectExpr(
        "word", "size",
        f"""flatten(transform(sequence(1, greatest(size + 3 - {SHORTEST}, 1)), p ->
            transform(sequence({SHORTEST}, greatest(least({LONGEST}, size + 3 - p), {SHORTEST})), q -> struct(p, q, substring(marked, p, q) as gram)))) as grams""",
    )


def gram_dictionary(words: DataFrame) -> DataFrame:
    """``gram, held_by``: grams that at most LIST words hold, but none that begins with another one."""
    grams = _places(words).select(F.explode(F.array_distinct("grams.gram")).alias("gram"))
    rare = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("held_by")).where(F.col("held_by") <= LIST)
    shorter = rare.select(F.col("gram").alias("start"))
    start = F.expr("substring(gram, 1, length(gram) - 1)")
    return rare.join(shorter, start == F.col("start"), "left_anti")


def gram_index(words: DataFrame) -> DataFrame:
    """``word, size, p, gram, probe``: each word's grams and their places.

    A word's probes are the rarest of its grams, one more than a changed letter can touch. A word
    with fewer grams has none.
    """
    places = _places(words).select("word", "size", F.inline("grams"))
    found = places.join(written(gram_dictionary(words), "grams"), "gram")
    word = Window.partitionBy("word")
    before = word.orderBy("p").rangeBetween(1 - LONGEST, 0)
    found = found.withColumn("ends", F.collect_list(F.col("p") + F.col("q")).over(before))
    found = found.withColumn("touched", F.size(F.filter("ends", lambda end: end > F.col("p"))))
    found = found.withColumn("touched", F.max("touched").over(word)).withColumn("all", F.count(F.lit(1)).over(word))
    place = F.row_number().over(word.orderBy("held_by", "p"))
    return found.select("word", "size", "p", "gram", ((F.col("all") > F.col("touched")) & (place <= F.col("touched") + 1)).alias("probe"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, other``: all pairs, both ways round, that differ by one inserted, deleted or replaced letter."""
    index = written(gram_index(words), "gram_index")
    x, y = index.where("probe").alias("x"), index.alias("y")
    # A letter changed after a gram leaves its distance from the word's start, one before it that from the end.
    same_place = (F.col("x.p") == F.col("y.p")) | (F.col("x.size") - F.col("x.p") == F.col("y.size") - F.col("y.p"))
    one_apart = F.levenshtein("x.word", "y.word", 1) == 1
    met = x.join(y, (F.col("x.gram") == F.col("y.gram")) & same_place & (F.abs(F.col("x.size") - F.col("y.size")) <= 1) & one_apart)
    met = met.select(F.col("x.word").alias("word"), F.col("y.word").alias("other"))

    rest = words.select("word").join(index.where("probe").select("word"), "word", "left_anti")
    without = F.expr("transform(sequence(1, length(word)), i -> concat(substring(word, 1, i - 1), substring(word, i + 1)))")
    forms = rest.select("word", F.explode(F.array_distinct(F.concat(F.array("word"), without))).alias("form"))
    x, y = forms.alias("x"), forms.alias("y")
    more = x.join(y, (F.col("x.form") == F.col("y.form")) & one_apart).select(F.col("x.word").alias("word"), F.col("y.word").alias("other"))
    return met.unionByName(met.select(F.col("other").alias("word"), F.col("word").alias("other"))).unionByName(more).distinct()


def last_forms(links: DataFrame) -> DataFrame:
    """``word, root``: where each word of ``links(word, form)`` ends if forms are followed to the last."""
    roots = written(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        roots = step.select("word", "root")


def spelling_variants(docs: DataFrame, letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of ``docs(text)`` with its usual spelling, if another one is ``ratio`` times as frequent.

    Words are runs of Latin letters, at least ``letters`` long, that occur at least ``least``
    times. Returns ``word, form, root, n, n_near, form_n``: the most frequent word that is one letter
    away (of equal ones the first by code point; null unless it is frequent enough), the word at
    the end of that chain (the word itself without a form), the word's count, the number of words one
    letter away, and the form's count. Only ``text`` is read; null and empty texts have no words,
    and repeated rows count each time. Without words the result is empty.
    """
    words = written(word_counts(docs.select("text"), letters, least), "words")
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form"), F.col("other_n").alias("form_n")))
    near = near_words(words).join(others, "other").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.col("best.form_n") >= F.col("n") * ratio
    out = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form_n")).alias("form_n"),
    )
    out = written(out, "variants")
    roots = last_forms(out.where("form is not null"))
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
