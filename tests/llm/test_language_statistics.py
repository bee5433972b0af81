"""Phrases, spelling variants and languages against brute force and held-out accuracy, on made-up texts."""

import collections
import itertools
import random
import re

import pytest

from reelcat.llm import language, phrases, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, n long, word string"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, lang, 1, "x") for i, (text, lang) in enumerate(rows)], COLUMNS).repartition(3)


def best_phrases(rows, least, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        frequent = {p: a for p, a in f.items() if a >= least}
        for p, a in frequent.items():
            inside = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if len(p) > 1 and not any(100 * b >= 80 * a for b in inside):
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("least, top", [(3, 2000), (8, 12)])
def test_phrases_match_brute_force(spark, monkeypatch, least, top):
    rng = random.Random(least)
    vocabulary = ["a", "of", "The", "ÉTÉ", "漢字", "x\x01", "new", "york", *("".join(rng.choices("abé", k=3)) for _ in range(12))]
    rows = [(None, "en"), ("", None), (" . ,\t", "en"), ("one", "und"), ("new york city hall " * 400, "en")]
    for _ in range(300):
        parts = rng.choices([*vocabulary, "new york", "of the new york", "a\tb"], k=rng.randint(1, 40))
        rows.append(("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for p in parts), rng.choice(["en", "de", None])))
    rows += rows[:20]
    got = phrases.collocations(table(spark, rows), least=least, top=top).collect()
    assert {tuple(r) for r in got} == best_phrases(rows, least, top) and len(got) > 20
    # With nearly all pairs taken for frequent, and tasks that each see few texts, counts stay the same.
    monkeypatch.setattr(phrases, "FILTER_BITS", 16)
    again = phrases.collocations(table(spark, rows).repartition(40), least=least, top=top).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in got}


def test_no_words_no_phrases(spark):
    assert phrases.collocations(table(spark, [(None, None), ("", "en")])).count() == 0
    assert phrases.collocations(table(spark, [("a", "en")]).where("false")).count() == 0


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("list_length", [2, 30, 300])
def test_spelling_variants_match_brute_force(spark, monkeypatch, list_length):
    monkeypatch.setattr(spelling, "LIST", list_length)
    rng = random.Random(list_length)
    words = ["".join(rng.choices("abcé", k=rng.randint(5, 9))) for _ in range(150)] + ["a" * k for k in range(5, 40)] + ["internationalisation"]
    for w in words[:120]:
        i = rng.randrange(len(w))
        words += [w[:i] + w[i + 1 :], w[:i] + "Z" + w[i:], w[:i] + "ÿ" + w[i + 1 :]]
    texts = [None, "", "12 §", *(rng.choice([" ", "1", "漢", "×"]).join([w, w.upper()] * rng.choice([1, 2, 3, 9, 60])) for w in words)]
    texts += ["chainaa " * 6, "chainab " * 40, "chainbb " * 300]
    counts = collections.Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = collections.defaultdict(list)
    for a, b in itertools.permutations(counts, 2):
        if one_apart(a, b):
            near[a].append((-counts[b], b))
    form = {w: min(near[w])[1] for w in counts if near[w] and -min(near[w])[0] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(form) > 20 and any(root(w) != form[w] for w in form)
    assert {tuple(r) for r in spelling.spelling_variants(table(spark, [(t, "x") for t in texts])).collect()} == want


def test_no_words_no_variants(spark):
    assert spelling.spelling_variants(table(spark, [(None, None), ("short", "en")])).count() == 0


def test_languages_of_texts_held_out(spark):
    rng = random.Random(4)
    syllables = {"aa": "the ing er on th".split(), "bb": "la que es ión el".split(), "cc": "のは です 漢 を".split()}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 80)))

    rows = [(text(x), x) for x in syllables for _ in range(80)]
    odd = [(None, "aa"), ("", "bb"), ("12 + 3 😀", "cc"), ("q", None), (text("aa") * 3000, "aa")]
    model = language.train(table(spark, rows + odd))
    tests = [(text(x), x) for x in syllables for _ in range(40)]
    out = language.with_language(table(spark, tests + odd), model).orderBy("doc_id").collect()
    assert len(out) == len(tests) + len(odd) and all(0 <= r["score"] <= 1 for r in out)
    assert sum(r["lang"] == r["lang_pred"] for r in out[: len(tests)]) >= 0.97 * len(tests)
    assert [r["lang_pred"] for r in out[len(tests) : len(tests) + 3]] == ["und"] * 3 and out[-1]["lang_pred"] == "aa"
    assert out[len(tests) + 3]["lang_pred"] in syllables


def test_without_labelled_texts_every_language_is_unknown(spark):
    docs = table(spark, [("some text", None), (None, None)])
    assert {r["lang_pred"] for r in language.with_language(docs, language.train(docs)).collect()} == {"und"}
    assert language.with_language(docs.where("false"), language.train(docs)).count() == 0
