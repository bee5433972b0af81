"""Personal data replaced by made-up data of the same kind.

Mail addresses, telephone, card, account and social security numbers, network addresses and names get surrogates that a
secret key decides. The same person, address or number gets the same surrogate in every text,
two different ones never share one, and none is real data of another place in the corpus. Names
keep gender and script, numbers their layout and check digits, and all keep their letter case.
"""

from __future__ import annotations

import hmac
import ipaddress
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelcat.llm.store import written
from reelcat.llm.words import slices

#: Titles and common given names that tell a person's name, by gender (f, m, or unknown).
TITLES = {
    "f": "Mrs Ms Miss Frau Madame Mme Mademoiselle Señora Sra Signora госпожа Госпожа Κυρία κυρία",
    "m": "Mr Mister Herr Herrn Monsieur Señor Sr Signor господин Господин Κύριος κύριος",
    "": "Dr Prof Professor Доктор доктор",
}
GIVEN_NAMES = {
    "f": """Mary Maria María Marie Anna Emma Elizabeth Jennifer Linda Sarah Laura Julia Sophie Claire Ursula Carmen Lucía Patricia Barbara Susan Jessica Karen Lisa
    Nancy Betty Sandra Margaret Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley
    Brenda Pamela Nicole Katherine Catherine Christine Samantha Debra Janet Rachel Carolyn Heather Diane Olivia Julie Joyce Victoria Kelly Christina Joan
    Evelyn Lauren Judith Megan Andrea Cheryl Hannah Jacqueline Martha Gloria Teresa Ann Sara Madison Frances Kathryn Janice Abigail Alice Sophia Grace
    Denise Amber Doris Marilyn Danielle Beverly Isabella Theresa Diana Natalie Brittany Charlotte Rose Alexis Kayla Helen Ruth Virginia Ella Mia Ava Chloe Lucy
    Fiona Siobhan Niamh Bridget Eleanor Harriet Zoe Monika Sabine Petra Renate Helga Ingrid Heike Katrin Birgit Gisela Brigitte Greta Lena Franziska Hélène
    Isabelle Nathalie Sylvie Valérie Céline Amélie Camille Élodie Chantal Françoise Ana Isabel Pilar Dolores Rosa Elena Paula Marta Cristina Beatriz Inés Sofía
    Valentina Camila Gabriela Daniela Mariana Fernanda Juana Giulia Chiara Francesca Paola Federica Alessandra Giovanna Priya Anjali Deepika Kavita Sunita Lakshmi
    Pooja Neha Ananya Divya Meera Aisha Fatima Zainab Khadija Maryam Leila Yasmin Noor Amina Mei Yuki Sakura Yoko Keiko Aiko Hana Akiko Naomi Linh Thuy Ngozi Chioma
    Amara Adaeze Wanjiru Astrid Sigrid Freja Linnea Agnieszka Katarzyna Małgorzata Zofia Ewa Magdalena Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана
    Екатерина Людмила Юлия Дарья Анастасия Галина Валентина Нина Ελένη Μαρία Κατερίνα Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Ιωάννα""",
    "m": """John James Robert Michael William David Thomas Peter Hans Jürgen Pierre Jean José Juan Carlos Luis Richard Joseph Charles Christopher Daniel Matthew Anthony
    Mark Donald Steven Andrew Paul Joshua Kenneth Kevin Brian George Timothy Ronald Jason Edward Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin
    Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler Aaron Henry Douglas Adam Nathan Zachary Kyle Walter Harold Carl Jeremy
    Gerald Keith Roger Arthur Terry Lawrence Sean Albert Jesse Austin Bruce Willie Billy Bryan Ralph Louis Eugene Russell Philip Harry Howard Oliver Liam Noah Ethan
    Lucas Mason Logan Simon Graham Nigel Ian Alan Colin Stuart Neil Trevor Declan Connor Klaus Wolfgang Günter Dieter Stefan Andreas Matthias Uwe Heinz Karl Fritz
    Otto Jens Lars Sven Björn Erik Olaf Anders Michel Philippe François Jacques Henri Antoine Olivier Laurent Nicolas Julien Étienne René Manuel Francisco Antonio
    Miguel Javier Pedro Pablo Diego Fernando Jorge Alejandro Rafael Sergio Ricardo Eduardo Andrés Jesús João Paulo Marco Giuseppe Giovanni Luca Matteo Paolo
    Francesco Alessandro Lorenzo Raj Rahul Amit Sanjay Vijay Arjun Rohan Vikram Suresh Ramesh Anil Ravi Mohammed Muhammad Mohamed Ahmed Ali Omar Hassan Hussein
    Ibrahim Yusuf Khalid Tariq Mustafa Hiroshi Takashi Kenji Haruto Satoshi Wei Jun Hao Chen Minh Duc Kwame Kofi Chinedu Emeka Tunde Piotr Krzysztof Andrzej Tomasz
    Paweł Иван Сергей Алексей Александр Дмитрий Андрей Михаил Владимир Николай Павел Евгений Юрий Виктор Олег Игорь Максим Γιώργος Νίκος Γιάννης Δημήτρης
    Κώστας Παναγιώτης Βασίλης Χρήστος""",
}
_TITLE_GENDER = {t: g for g, titles in TITLES.items() for t in titles.split()}
_GIVEN_GENDER = {n: g for g, names in GIVEN_NAMES.items() for n in names.split()}


def _one_of(names: Iterable[str]) -> str:
    """A pattern for any of the names that reads common beginnings once, so that long lists stay fast."""
    rest = defaultdict(set)
    for name in names:
        rest[name[:1]].add(name[1:])
    options = "|".join(re.escape(c) + (_one_of(more) if more != {""} else "") for c, more in sorted(rest.items()) if c)
    return f"(?:{options})" + "?" * ("" in rest)


_CAPITALISED = r"[A-ZÀ-ÖØ-ÞΆ-ΫА-ЯЁ][^\W\d_]+(?:['’-][^\W\d_]+)*"
_WORD = re.compile(r"[^\W\d_]+(?:['’-][^\W\d_]+)*")


def _name_pattern(given: Iterable[str]) -> re.Pattern:
    return re.compile(
        rf"(?<!\w)(?:({'|'.join(_TITLE_GENDER)})\.?[ ]((?:{_CAPITALISED}[ ]){{0,2}}{_CAPITALISED})"
        rf"|({_one_of(given)}[ ](?:{_CAPITALISED}[ ])?{_CAPITALISED}))(?!\w)"
    )


_NAME = _name_pattern(_GIVEN_GENDER)
_PATTERNS = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])"),
    "ip": re.compile(r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])"),
    "ipv6": re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:]|\.\w)"),
    "ssn": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:[ ][A-Z0-9]{4}){2,7}(?:[ ][A-Z0-9]{1,3})?)(?!\w)"),
    "card": re.compile(r"(?<![\w.])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)"),
    "phone": re.compile(
        r"(?<![\w+])(?:\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}|\+[2-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{1,4}\)?){2,5}"
        r"|\([0-9]{2,5}\)[ ]?[0-9]{3,4}[ -][0-9]{3,5}|[0-9]{3}([-. ])[0-9]{3}\1[0-9]{4})(?!\w)"
    ),
}


def _perhaps(given: Iterable[str]) -> str:
    """Every text with personal data has a match of this; the others are left alone without a closer look.

    Most characters fail its first test, which spares them the long list of names.
    """
    return (
        r"(?=[@:0-9A-ZÀ-ÞͰ-ӿ])(?:@|:[0-9A-Fa-f]{0,4}:|[0-9](?:\.[0-9]+\.[0-9]+\.[0-9]|(?:[ ().-]{0,3}[0-9]){6})|[A-Z]{2}[0-9]{2}[ A-Z0-9]{11}"
        rf"|{_one_of([*_TITLE_GENDER, *given])}[. ])"
    )


#: Letters and endings of made-up names: consonants, vowels, given names (f, m, unknown), family names (f, m or unknown).
_SCRIPTS = {
    "latin": ("bdfgklmnprstv", "aeiou", {"f": "na la ra", "m": "ton ric mar", "": "ley lin ris"}, {"f": "er son ard well", "": "er son ard well"}),
    "cyrillic": ("бвгдклмнпрст", "аеиоу", {"f": "на ла ра", "m": "мир слав тон", "": "ли ри ни"}, {"f": "ова ина ева", "": "ов ин ев"}),
    "greek": ("βγδκλμνπρστ", "αειου", {"f": "νη λα ρα", "m": "νος λης ρας", "": "νι λι ρι"}, {"f": "ιδου ακη", "": "ιδης ακης"}),
}

FOUND = "digest binary, part int, spans array<struct<start: int, stop: int, kind: string, entity: string>>"
#: Copies of a text are spread over this many tasks.
PARTS = 64


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _check_digit(digits: str) -> str:
    """The digit that a card number needs after these."""
    doubled = (int(d) * (1 + (i % 2 == 0)) for i, d in enumerate(reversed(digits)))
    return str(-sum(x - 9 * (x > 9) for x in doubled) % 10)


def _iban_rest(account: str) -> int:
    """What an account number leaves when divided as its check digits ask: 1 if they are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _entity(kind: str, found: str) -> str | None:
    """What a match stands for, however it is written; None if it is no such thing."""
    digits = _digits(found)
    if kind == "card":
        return digits if digits[0] in "3456" and _check_digit(digits[:-1]) == digits[-1] else None
    if kind == "ip":
        octets = [int(x) for x in found.split(".")]
        return ".".join(map(str, octets)) if max(octets) < 256 else None
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(found)) if digits else None
        except ValueError:
            return None
    if kind == "ssn":
        return digits if digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000" else None
    if kind == "iban":
        account = found.replace(" ", "")
        return account if _iban_rest(account) == 1 else None
    if kind == "phone":
        return ("+" if found[0] == "+" else "") + digits if 8 <= len(digits) <= 15 else None
    return found.lower()


def script_of(word: str) -> str:
    return "cyrillic" if re.search("[Ѐ-ӿ]", word) else "greek" if re.search("[Ͱ-Ͽ]", word) else "latin"


def _names(text: str, given_gender: dict[str, str], pattern: re.Pattern) -> Iterator[tuple[int, int, str, str]]:
    """Parts of names: with a title or a common given name first, then wherever the text repeats them alone."""
    kinds: dict[str, str] = {}
    for m in pattern.finditer(text):
        *given, family = (m[2] or m[3]).split(" ")
        gender = _TITLE_GENDER.get(m[1], "") or next((given_gender[g] for g in given if g in given_gender), "")
        kinds.setdefault(family, f"family {gender if gender == 'f' and script_of(family) != 'latin' else ''}".strip())
        for g in given:
            kinds.setdefault(g, f"given {given_gender.get(g, gender)}".strip())
    if not kinds:
        return
    in_names = {m.start() for n in pattern.finditer(text) for m in _WORD.finditer(text, n.start(2) if n[2] else n.start(3), n.end())}
    ordinary = {w.strip(".,;:!?()\"'") for w in text.split() if not w.istitle()}
    for m in _WORD.finditer(text):
        if m[0] in kinds and (m.start() in in_names or m[0].lower() not in ordinary):
            yield m.start(), m.end(), kinds[m[0]], m[0].lower()


def find(text: str, given_gender: dict[str, str] = _GIVEN_GENDER, names: re.Pattern = _NAME) -> list[tuple[int, int, str, str]]:
    """(start, stop, kind, entity) of all personal data of a text, in order and without overlaps."""
    found = list(_names(text, given_gender, names))
    for kind, pattern in _PATTERNS.items():
        m = pattern.search(text)
        while m:
            entity, stop = _entity(kind, m[0]), m.end()
            while kind == "iban" and not entity and " " in text[m.start() : stop]:  # the next words may look like a part of it
                stop = text.rindex(" ", m.start(), stop)
                entity = _entity(kind, text[m.start() : stop])
            if entity:
                found.append((m.start(), stop, kind, entity))
            m = pattern.search(text, stop if entity else m.start() + 1)
    out, last = [], 0
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        if span[0] >= last:
            out.append(span)
            last = span[1]
    return out


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """Made-up data in place of an entity. Each attempt gives another; names and addresses grow with it."""
    rng = random.Random(hmac.digest(key, f"{kind}\n{attempt}\n{entity}".encode(), "sha256"))
    if kind == "ip":
        return ".".join(str(rng.randint(1, 254)) for _ in range(4))
    if kind == "ipv6":
        return str(ipaddress.IPv6Address((0x20010DB8 << 96) | rng.getrandbits(96)))  # a range kept for examples
    if kind == "ssn":
        return f"{rng.choice([*range(1, 666), *range(667, 900)]):03}{rng.randint(1, 99):02}{rng.randint(1, 9999):04}"
    if kind == "iban":
        rest = "".join(rng.choice("0123456789" if c.isdigit() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ") for c in entity[4:])
        return f"{entity[:2]}{98 - _iban_rest(f'{entity[:2]}00{rest}'):02}{rest}"
    if kind == "card":
        digits = entity[0] + "".join(rng.choices("0123456789", k=len(entity) - 2))
        return digits + _check_digit(digits)
    if kind == "phone":
        keep = (2 if entity[1] in "17" else 3) if entity[0] == "+" else 1
        return entity[:keep] + rng.choice("23456789") + "".join(rng.choices("0123456789", k=len(entity) - keep - 1))
    consonants, vowels, given, family = _SCRIPTS[script_of(entity)]
    if kind == "email":
        local, domain = entity.rsplit("@", 1)
        local = "".join(rng.choice("0123456789") if c.isdigit() else rng.choice(consonants + vowels) if c.isalpha() else c for c in local)
        host = random.Random(hmac.digest(key, domain.encode(), "sha256"))
        return f"{local}{''.join(rng.choices('0123456789', k=attempt))}@{''.join(host.choices('bcdfghklmnprst', k=8))}.example"
    part, _, gender = kind.partition(" ")
    stem = "".join(rng.choice(consonants) + rng.choice(vowels) for _ in range(2 + (attempt + 1) // 2))
    return stem + rng.choice((given if part == "given" else family)[gender].split())


def in_form_of(found: str, kind: str, new: str) -> str:
    """Write a surrogate the way that the text writes what it replaces."""
    if kind == "iban":
        letters = iter(new)
        return "".join(c if c == " " else next(letters) for c in found)
    if kind == "ipv6":
        return new.upper() if found.isupper() else new
    if kind in ("card", "phone", "ssn"):
        digits = iter(_digits(new))
        return "".join(next(digits) if c in "0123456789" else c for c in found)
    if found.isupper():
        return new.upper()
    return new.capitalize() if found[0].isupper() else new


def _find_all(batches: Iterator[pa.RecordBatch], given_gender: dict[str, str], names: re.Pattern) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("digest", pa.binary()), ("part", pa.int32()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string()), ("entity", pa.string())]))),
    ])
    for batch in (s for b in batches for s in slices(b, 1 << 22)):
        rows = []
        for digest, text, part in zip(*(c.to_pylist() for c in batch.columns)):
            spans = find(text, given_gender, names)
            if spans:
                rows.append({"digest": digest, "part": part, "spans": [dict(zip(("start", "stop", "kind", "entity"), s)) for s in spans]})
        yield pa.RecordBatch.from_pylist(rows, schema)


def assign(entities: DataFrame, key: str, most_attempts: int = 200) -> DataFrame:
    """A surrogate for each row of ``entities(kind, entity)``, which must be distinct: ``kind, entity, surrogate``.

    Of entities that come to the same surrogate, the first in order has it; the others, and those
    whose surrogate is itself an entity, try again. Each round handles only what the last one left.
    """
    secret = key.encode()

    def try_all(kind: pd.Series, entity: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(secret, *row) for row in zip(kind, entity, attempt)], dtype=object)

    tried_by = F.pandas_udf(try_all, StringType())
    real = entities.select("kind", F.col("entity").alias("surrogate"))
    left, done = entities.select("kind", "entity"), None
    for attempt in range(most_attempts):
        tried = written(left.select("kind", "entity", tried_by("kind", "entity", F.lit(attempt)).alias("surrogate")), "tried_surrogates")
        taken = real if done is None else real.unionByName(done.select("kind", "surrogate"))
        first = tried.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        won = written(first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "entity", "surrogate"), "surrogates")
        done = won if done is None else done.unionByName(won)
        left = tried.join(won, ["kind", "entity"], "left_anti")
        if left.isEmpty():
            return done
    raise RuntimeError(f"no free surrogates for some entities after {most_attempts} attempts")


@F.pandas_udf(StringType())
def _rewritten(texts: pd.Series, edits: pd.Series) -> pd.Series:
    out = []
    for text, changes in zip(texts, edits):
        pieces, last = [], 0
        for e in changes if changes is not None else ():
            pieces += text[last : e["start"]], in_form_of(text[e["start"] : e["stop"]], e["kind"], e["surrogate"])
            last = e["stop"]
        out.append("".join([*pieces, text[last:]]) if pieces else text)
    return pd.Series(out, dtype=object)


def replaced(docs: DataFrame, key: str, given_names: DataFrame | None = None) -> DataFrame:
    """``docs(doc_id, text, ...)`` with personal data in ``text`` replaced, and ``replaced``: how many places, by kind.

    All rows and columns stay; a column that is called replaced already gives way. Texts without
    personal data, null and empty ones among them, are unchanged, and only texts with some are
    shuffled. Rows with the same text get the same new text. ``key`` decides all surrogates: who
    has it can tell which surrogate a known name gets, so keep it secret.
    A person is found by a title or a given name before the family name. ``given_names(name, gender)``, gender
    f, m or empty, takes the place of the built-in given names; it must fit in memory.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    given = _GIVEN_GENDER if given_names is None else {r["name"]: r["gender"] or "" for r in given_names.where("name != ''").select("name", "gender").collect()}
    names = _name_pattern(given or ["\0"])
    docs = docs.drop("replaced")
    perhaps = F.coalesce(F.col("text").rlike(_perhaps(given)), F.lit(False))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part")
    found = written(docs.where(perhaps).select(digest, "text", part).mapInArrow(lambda batches: _find_all(batches, given, names), FOUND), "personal_data")

    spans = found.dropDuplicates(["digest"]).select("digest", F.inline("spans"))
    entities = written(spans.groupBy("kind", "entity").agg(F.count(F.lit(1)).alias("uses")), "entities")
    surrogates = assign(entities, key).join(entities, ["kind", "entity"])
    # At most 100,000 entities can each have so large a share of all places: these are broadcast, so none makes a hot key.
    share = (entities.agg(F.sum("uses")).first()[0] or 0) / 100_000
    frequent = F.broadcast(surrogates.where(F.col("uses") > share))
    others = surrogates.where(F.col("uses") <= share)
    named = spans.join(frequent, ["kind", "entity"], "left")
    named = written(named.select("digest", "start", "stop", "kind", "entity", "surrogate"), "named_places")
    rest = named.where("surrogate is null").drop("surrogate").join(others, ["kind", "entity"])
    columns = ["digest", F.struct("start", "stop", "kind", "surrogate").alias("edit")]
    edits = named.where("surrogate is not null").select(*columns).unionByName(rest.select(*columns))
    edits = edits.groupBy("digest").agg(F.array_sort(F.collect_list("edit")).alias("edits"))
    edits = written(found.select("digest", "part").distinct().join(edits, "digest"), "edits")

    rows = docs.where(perhaps).select(F.struct("*").alias("row"), digest, part).join(edits, ["digest", "part"], "left")
    kinds = F.transform("edits", lambda e: F.split_part(e["kind"], F.lit(" "), F.lit(1)))
    counts = F.transform(F.array_sort(F.array_distinct(kinds)), lambda k: F.struct(k.alias("kind"), F.size(F.filter(kinds, lambda x: x == k)).alias("places")))
    nothing = F.array().cast("array<struct<kind: string, places: int>>")
    text = _rewritten("row.text", "edits")
    changed = rows.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns), F.coalesce(counts, nothing).alias("replaced"))
    return docs.where(~perhaps).withColumn("replaced", nothing).unionByName(changed)
