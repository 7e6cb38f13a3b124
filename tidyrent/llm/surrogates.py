"""Replace personal data in texts by keyed surrogates of the same kind.

A surrogate is a keyed permutation of its entity: every character moves within
its own class (digit, letter, vowel of a script), so the format stays, equal
entities get equal surrogates everywhere, and different ones stay different.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrent.llm.given_names import GIVEN_NAMES
from tidyrent.llm.tables import add_results
from tidyrent.session import ship_package

TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora"]
# Words between given names and surnames; they stay as they are.
PARTICLES = ["von", "van", "der", "den", "de", "del", "la", "las", "los", "le", "du", "di", "da", "dos", "zu", "zum", "ter", "bin", "al"]
# Letters that change places with each other in surnames and words.
CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
           "áéíóú", "äöü", "ÁÉÍÓÚ", "ÄÖÜ", "аеиоу", "бвгджзклмнпрстфхцчш", "АЕИОУ", "БВГДЖЗКЛМНПРСТФХЦЧШ", "ыэюяё", "ЭЮЯЁ", "ь", "ъ", "й",
           "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "άέήίόύώ", "ΆΈΉΊΌΎΏ", "ς"]
# Endings of surnames that show gender; they stay as they are.
GENDERED = ("ова", "ева", "ина", "ская", "ов", "ев", "ин", "ский")
HEX = ["0123456789abcdef"]
ROUNDS = 6

# Phone numbers; # is a digit with what may stand before it. Forms of fixed
# length come first, so that a number that follows is not taken in.
PHONES = [
    r"\+(?:[17]#{10}|3[34](?: ?\(0\))?#{9}|44(?: ?\(0\))?#{10}|\d#{7,14})",
    r"0[1-9](?:[ .-]?\d\d){4}",
    r"\(?0[1-9]#{7,10}",
    r"(?:[18][ .-]?)?\(?[2-9]\d\d\)?[ .-]?\d{3}[ .-]?\d\d[ .-]?\d\d",
    r"[6-9]\d{8}",
    r"\d{10,12}",
    r"(?:\(\d{1,5}\)[ .-]?)?\d{2,5}(?:[ ./-]\d{2,5}){1,4}",
]

def _any_of(words: Sequence[str]) -> str:
    """A pattern for any of the words, which are grouped by first letter."""
    return "|".join(f"{first}(?:{'|'.join(w[1:] for w in own)})" for first, own in groupby(words, lambda w: w[0]))


NAMED = {*TITLES, *(n for names in GIVEN_NAMES.values() for n in names)}
LETTERS = [c for c in map(chr, range(1 << 16)) if c.isalpha()]
CAPITAL = "[" + "".join(c for c in LETTERS if c.isupper() or c.istitle()) + "]"
# A letter of a script without capitals.
UNCASED = "[^\\W\\d_" + "".join(c for c in LETTERS if c.isupper() or c.istitle() or c.islower()) + "]"
PARTICLE = f"(?:(?:{'|'.join(PARTICLES)}) )*"
# Capitalised words, with hyphens or apostrophes inside, and initials.
SURNAME = rf"{CAPITAL}(?:[^\W\d_]*(?:[-'’][^\W\d_]{{2,}})+|[^\W\d_]+|\.)"
SURNAMES = f"{SURNAME}(?: {SURNAME})*"

KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "card": r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<![\w.+-])(?<!\b\d/)(?<!\b\d\d/)(?!\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d(?!\d))(?:"
             + "|".join(PHONES).replace("#", r"(?:[ ./()-]{0,2}\d)") + r")(?![\w-]|\.\d)",
    "secret": r"(?<![\w-])(?=[A-Za-z_-]*\d)(?=[\d_-]*[A-Za-z])[\w-]{20,}(?![\w-])",
    "person": rf"(?<!\w)(?=[^\W\d_])(?:(?:(?:{'|'.join(TITLES)})\.? )+(?:{PARTICLE}{SURNAMES}|{UNCASED}+(?: {UNCASED}+)?)"
              rf"|(?:{_any_of(sorted(NAMED - {*TITLES}))})(?:-[^\W\d_]+)? {PARTICLE}{SURNAMES})(?!\w)",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
LEAST_PHONE_DIGITS = 9
# Entities hold a digit, an @, a title or a given name. Only the surroundings
# of such spots are searched, as far as REACH characters beyond them.
SPOT = re.compile(rf"[\d@]|{CAPITAL}[^\W\d_]+")
REACH = 64


def permute(places: Sequence[int], sizes: Sequence[int], key: bytes) -> list[int]:
    """A keyed permutation of the tuples with places[i] < sizes[i].

    Each round adds to one half of the places amounts that depend on the other
    half only, so every round, and the whole, can be undone.
    """
    now, half = list(places), (len(places) + 1) // 2
    parts = (range(half), range(half, len(places)))
    for turn in range(ROUNDS):
        own, other = parts[turn % 2], parts[1 - turn % 2]
        seen = ",".join(f"{now[i]}/{sizes[i]}" for i in other)
        for i in own:
            digest = hashlib.blake2b(f"{turn}:{i}:{len(now)}:{seen}".encode(), key=key, digest_size=8).digest()
            now[i] = (now[i] + int.from_bytes(digest, "big")) % sizes[i]
    return now


@cache
def letter_class(char: str) -> str:
    """The characters that a letter or digit changes places with: its class in
    CLASSES, or those of its script and case nearby. Empty for other ones."""
    def like(c: str) -> tuple[str, str]:
        return unicodedata.category(c), unicodedata.name(c, "").split("-")[0].split(" ")[0]

    if own := next((c for c in CLASSES if char in c), ""):
        return own
    if not (char.isalpha() or char.isdecimal()):
        return ""
    row = ord(char) & ~127
    return "".join(c for c in map(chr, range(row, row + 128)) if like(c) == like(char) and not any(c in own for own in CLASSES))


def permute_text(text: str, key: bytes, classes: Sequence[str] | None = None) -> str:
    """Permute the characters of a text within the given classes, or those of
    letter_class; others stay."""
    own = [letter_class(ch) if classes is None else next((c for c in classes if ch in c), "") for ch in text]
    known = [(i, c, c.index(text[i])) for i, c in enumerate(own) if c]
    moved = permute([p for _, _, p in known], [len(c) for _, c, _ in known], key)
    out = list(text)
    for (i, c, _), place in zip(known, moved):
        out[i] = c[place]
    return "".join(out)


def _check_digit(digits: str) -> int:
    """The digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _fill(pattern: str, digits: str) -> str:
    """The pattern with its digits replaced in order."""
    rest = iter(digits)
    return re.sub(r"\d", lambda _: next(rest), pattern)


def _surname(word: str, key: bytes) -> str:
    """A surname with its letters permuted, its gender kept. Results that are
    given names or have another ending are permuted on, so that different
    words never meet."""
    def ending(w: str) -> str:
        return next((e for e in GENDERED if w.endswith(e) and len(w) > len(e) + 1), "")

    kept, out = ending(word), word
    while True:
        out = permute_text(out.removesuffix(kept), key) + kept
        if out not in NAMED and ending(out) == kept:
            return out


@cache
def _next_names(group: str, key: bytes) -> dict[str, str]:
    """The surrogate of every given name of a group: the next one in an order
    that only the key tells, so one known pair says nothing about the others."""
    order = sorted(GIVEN_NAMES[group], key=lambda name: hashlib.blake2b(name.encode(), key=key).digest())
    return dict(zip(order, order[1:] + order[:1]))


def _person(name: str, key: bytes) -> str:
    """Titles and particles stay, given names change within script and gender,
    and surnames within their letters."""
    out = []
    for word in re.split(r"([^\w.]+)", name):
        given = next((_next_names(group, key)[word] for group, names in GIVEN_NAMES.items() if word in names), None)
        if word.rstrip(".") in TITLES or word in PARTICLES or not word[:1].isalpha():
            out.append(word)
        elif given:
            out.append(given)
        else:
            out.append(_surname(word, key))
    return "".join(out)


def _mentions(people: Sequence[str]) -> re.Pattern | None:
    """A pattern for single names of the people, also with a genitive s."""
    words = {w for name in people for w in re.split(r"[^\w.]+", name)
             if len(w) > 1 and w[-1] != "." and w not in TITLES and w not in PARTICLES}
    return re.compile(rf"(?<!\w)(?:{'|'.join(sorted(words))})(?=s?(?!\w))") if words else None


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The surrogate of one entity. Spellings of one number or address agree."""
    key = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "email":
        return permute_text(entity.lower(), key) + ".example"
    if kind == "ip":
        return ".".join(map(str, permute([int(p) for p in entity.split(".")], [256] * 4, key)))
    if kind == "person":
        return _person(entity, key)
    if kind == "secret":
        return permute_text(entity, key, HEX if re.fullmatch("[0-9a-f]+", entity) else None)
    digits = re.sub(r"\D", "", entity)
    if kind == "card":
        start = permute_text(digits[:-1], key)
        off = int(digits[-1]) - _check_digit(digits[:-1])
        return _fill(entity, start + str((_check_digit(start) + off) % 10))
    return _fill(entity, permute_text(digits, key))


@dataclass(frozen=True)
class Found:
    kind: str
    entity: str
    surrogate: str


def likely_parts(text: str) -> list[tuple[int, int]]:
    """Parts of the text, cut at white space, outside which no entity lies."""
    parts: list[tuple[int, int]] = []
    for spot in SPOT.finditer(text):
        if spot[0][0].isalpha() and spot[0] not in NAMED:
            continue
        at = spot.start()
        if parts and at < parts[-1][1]:
            if at + REACH <= parts[-1][1]:
                continue
            start = parts.pop()[0]
        else:
            start = at
            while start and not text[start - 1].isspace():
                start -= 1
        end = min(len(text), at + 2 * REACH)
        while end < len(text) and not text[end].isspace():
            end += 1
        parts.append((start, end))
    return parts


def replace_entities(text: str, key: bytes) -> tuple[str, list[Found]]:
    """The text with surrogates, and what was replaced, in order. Names of a
    person found anywhere in the text are replaced wherever they stand alone."""
    spans = []
    for start, end in likely_parts(text):
        for match in ENTITY.finditer(text[start:end]):
            kind, entity = match.lastgroup, match[0]
            if kind != "phone" or len(re.sub(r"\D", "", entity)) >= LEAST_PHONE_DIGITS:
                spans.append((start + match.start(), start + match.end(), kind))
    if mentions := _mentions([text[start:end] for start, end, kind in spans if kind == "person"]):
        gaps = zip([0, *(end for _, end, _ in spans)], [*(start for start, _, _ in spans), len(text)])
        spans += [(*match.span(), "person") for low, high in gaps for match in mentions.finditer(text, low, high)]
        spans.sort()
    out, found, done = [], [], 0
    for start, end, kind in spans:
        entity = text[start:end]
        found.append(Found(kind, entity, surrogate(kind, entity, key)))
        out += [text[done:start], found[-1].surrogate]
        done = end
    return "".join([*out, text[done:]]), found


def _identity(kind: str, text: str) -> str:
    """What two spellings of one entity have in common."""
    if kind == "ip":
        return ".".join(str(int(part)) for part in text.split("."))
    return re.sub(r"\D", "", text) if kind in ("card", "phone") else text.lower() if kind == "email" else text


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for several entities, and entities with several
    surrogates, over all documents: (kind, name, different)."""
    pairs = replaced.select(F.explode("entities").alias("e")).select("e.kind", "e.entity", "e.surrogate").distinct()
    def clashes(one: str, many: str) -> DataFrame:
        return pairs.groupBy("kind", F.col(one).alias("name")).agg(
            F.count(F.lit(1)).alias("different")).filter("different > 1")
    return clashes("surrogate", "entity").union(clashes("entity", "surrogate"))


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace emails, IP addresses, card and phone numbers, secrets and names.

    text holds the surrogates, n_entities the number replaced, entities their
    kinds and fingerprints (keyed hashes of entity and surrogate, not the
    values). Null texts stay null, with no entities. Rows and other columns
    stay; input columns with the added names are replaced.
    """
    ship_package(docs.sparkSession)

    def mark(kind: str, text: str) -> int:
        digest = hashlib.blake2b(f"{kind}:{_identity(kind, text)}".encode(), key=key, digest_size=8).digest()
        return int.from_bytes(digest, "big", signed=True)

    @F.arrow_udf("struct<text: string, entities: array<struct<kind: string, entity: long, surrogate: long>>>")
    def replace(texts: pa.Array) -> pa.Array:
        out, entities = [], []
        for text in texts.to_pylist():
            new, found = replace_entities(text, key) if text else (text, [])
            out.append(new)
            entities.append([{"kind": f.kind, "entity": mark(f.kind, f.entity), "surrogate": mark(f.kind, f.surrogate)} for f in found])
        item = pa.struct([("kind", pa.string()), ("entity", pa.int64()), ("surrogate", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(entities, pa.list_(item))], ["text", "entities"])

    done = add_results(docs, {"_done": replace(F.col("text"))})
    return add_results(done, {
        "text": F.col("_done.text"), "entities": F.col("_done.entities"),
        "n_entities": F.size("_done.entities").cast("long"),
    }).drop("_done")


def replace_distinctly(docs: DataFrame, key: bytes) -> DataFrame:
    """replace_personal_data, checked over all documents: if two entities share
    a surrogate, or one has two, all are replaced anew under the next key."""
    while True:
        replaced = replace_personal_data(docs, key)
        if collisions(replaced).isEmpty():
            return replaced
        key = hashlib.blake2b(b"next", key=key, digest_size=32).digest()
