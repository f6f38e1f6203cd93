"""Replacement of personal data and secrets by keyed surrogates of the same type and format.

A surrogate comes from a keyed permutation of all values with the same pattern: digits stay digits, vowels vowels,
consonants consonants, and letter case, separators and check digits keep their rules. Being a permutation, it gives
different people different surrogates and the same person the same one in every document, without a shared table.
A last check inside each document makes sure that no surrogate equals a value that was really there.

Found are e-mail addresses, phone numbers, payment cards, IPv4 addresses, bank accounts, social security numbers,
access keys, assigned passwords and tokens, and people: full names with a listed given name, and names after a title, an
introduction (my name is), a salutation or the closing line of a letter.
"""

from __future__ import annotations

import functools
import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from turnstile.llm.given_names import (CHINESE_SURNAMES, CHINESE_TITLES, GIVEN, INTRODUCTIONS, NOBODY, PARTICLES, PLACES, SALUTATIONS, SIGNATURES,
                                       TITLES)

#: Letters that may stand for each other.
CLASSES = ["aeiou", "bcdfghjklmnpqrstvwxyz", "0123456789", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "áéíóú", "äöü", "àèù", "âêîôû"]
HEX = ["0123456789", "abcdef"]
#: Signs that may stand for each other in a secret.
SIGNS = "!@#$%^*?~"
#: Characters that are permuted as one number; a longer text takes several.
BLOCK = 256

#: A word that does not start with a small letter, with its parts after hyphens and apostrophes.
SMALL = "".join(c for c in map(chr, range(1 << 16)) if c.islower())
NAME = f"(?![{SMALL}])[^\\W\\d_]+(?:['’-](?!s\\b)[^\\W\\d_]+)*"
KNOWN = {name for names in GIVEN.values() for name in names}
INITIALS = {first: sorted(name[1:] for name in KNOWN if name[0] == first) for first in sorted({name[0] for name in KNOWN})}
GIVEN_NAME = f"(?:{'|'.join(f'{first}(?:{"|".join(rest)})' for first, rest in INITIALS.items())})"
SMALL_PARTS = f"(?:(?:{'|'.join(PARTICLES)})[ ]|[^\\W\\d_]\\.[ ]){{0,3}}"
FULL_NAME = f"{GIVEN_NAME}(?:[ ]{GIVEN_NAME})*[ ]{SMALL_PARTS}{NAME}"
PERSON = f"(?P<person>{FULL_NAME}|{SMALL_PARTS}{NAME}(?:[ ]{SMALL_PARTS}{NAME})?)"
#: A value in quotes ends at the closing one, any other at white space.
SECRET = (r"(?i)(?:(?<![A-Za-z0-9])|(?=(?-i:[A-Z])))(?:password|passwd|pwd|secret|token|api[_-]?key)(?:[_-][\w-]*|(?-i:[A-Z][a-z])[\w-]*)?"
          r"(?:\\?[\"'`])?[ \t]{0,3}[=:][ \t]{0,3}(?P<quote>\\?[\"'`])?(?P<value>(?(quote)(?:(?!(?P=quote))(?:\\.|[^\n]))+(?=(?P=quote))|(?![\"'`]{2})\S{6,}))")
FINDERS = {
    "secret": ("=:", re.compile(SECRET)),
    "email": ("@", re.compile(r"(?<![\w.+-])[\w+-][\w.+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b")),
    "access_key": ("", re.compile(r"\b(?:AKIA|ASIA)(?P<value>[A-Z0-9]{16})\b")),
    "account": ("0123456789", re.compile(r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b")),
    "card": ("0123456789", re.compile(r"(?<![\w.+-])[3-6]\d{3}(?:([ -]?)\d{4}\1\d{4}\1\d{4}|([ -]?)\d{6}\2\d{5})(?![\w-])")),
    "address": ("0123456789", re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)")),
    "phone": ("0123456789", re.compile(r"(?<![\w+.-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|(?:\(\d{3}\)[ ]?|\d{3}[.-])\d{3}[.-]\d{4})(?![\w-])")),
    "social_security": ("-", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")),
    "titled": ("", re.compile(rf"\b(?:{'|'.join(TITLES)})\.?[ ]{PERSON}")),
    "introduced": (INTRODUCTIONS, re.compile(rf"(?:{'|'.join(INTRODUCTIONS)})[ ]{PERSON}")),
    "greeted": ("", re.compile(rf"(?m)^[ \t>]*(?i:{'|'.join(SALUTATIONS)})[ ]{PERSON}(?=[ ]*(?:[,!:]|$))")),
    "signed": ("", re.compile(rf"(?m)^[ \t>]*(?i:(?:[a-z]+[ ]){{0,2}}(?:{'|'.join(SIGNATURES)}))[,.!]?\s*\n[ \t>]*{PERSON}(?=[ ]*[,.]?[ ]*$)")),
    "name": ("", re.compile(rf"\b(?P<person>{FULL_NAME})\b")),
    "chinese": (CHINESE_TITLES, re.compile(rf"(?P<person>[{CHINESE_SURNAMES}][\u4e00-\u9fff]{{0,2}}?)(?:{'|'.join(CHINESE_TITLES)})")),
}
WORDS = re.compile(rf"\b{NAME}")


@functools.cache
def alphabets() -> dict[str, str]:
    """For small letters and letters without case outside ``CLASSES``: those of the same script that may stand for them."""
    groups: dict[tuple, list[str]] = {}
    for c in map(chr, range(0xC0, 0xD7A4)):
        if unicodedata.category(c) in ("Ll", "Lo") and (c.upper() == c or c.upper().lower() == c):
            groups.setdefault((unicodedata.name(c, "").split(" ")[0], unicodedata.category(c), ord(c) >> 12, c < "\u0180"), []).append(c)
    return {c: letters for own in groups.values() for letters in ["".join(own)] for c in own}


def shuffled(value: int, size: int, key: bytes, forward: bool = True) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network, repeated until the result is in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mix(i: int, part: int) -> int:
        digest = hashlib.blake2b(b"%d:%d:%d" % (i, size, part), key=key, digest_size=64).digest()
        wide = int.from_bytes(digest, "big")
        while wide.bit_length() < half - 8:
            wide = wide << 512 | int.from_bytes(hashlib.blake2b(digest := digest[::-1], key=key).digest(), "big") | 1 << 511
        return wide & mask

    while True:
        left, right = value >> half, value & mask
        for i in range(6) if forward else range(5, -1, -1):
            left, right = (right, left ^ mix(i, right)) if forward else (right ^ mix(i, left), left)
        value = left << half | right
        if value < size:
            return value


def permuted(text: str, key: bytes, classes: list[str] = CLASSES, fixed: frozenset[int] = frozenset(), leading: frozenset[int] = frozenset()) -> str:
    """Another text of the same pattern, never the same one if the pattern allows two.

    ``fixed`` positions stay; a digit at a ``leading`` position changes only within 0 to 1 or 2 to 9. Each block of a
    long text has a key of its own, made from the blocks before it, so the whole is a permutation too.
    """
    places = []
    for i, c in enumerate(text):
        group = next((g for g in (["01", "23456789"] if i in leading else classes) if c.lower() in g), None) or alphabets().get(c.lower())
        if group and i not in fixed and len(c.lower()) == 1:
            places.append((i, group))
    out = list(text)
    for at in range(0, len(places), BLOCK):
        block = places[at:at + BLOCK]
        size, rank = 1, 0
        for i, group in block:
            rank = rank * len(group) + group.index(text[i].lower())
            size *= len(group)
        rank = shuffled((shuffled(rank, size, key) + 1) % size, size, key, forward=False)
        for i, group in reversed(block):
            rank, one = divmod(rank, len(group))
            out[i] = group[one].upper() if text[i].isupper() else group[one]
        key = hashlib.blake2b("".join(text[i] for i, _ in block).encode(), key=key).digest()
    return "".join(out)


def luhn(digits: str) -> int:
    """Check digit that follows these digits on a payment card."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def email(value: str, key: bytes) -> str:
    local, domain = value.rsplit("@", 1)
    labels = domain.split(".")
    reserved = labels[-2].lower() == "example" and labels[-1].lower() in ("com", "net", "org")
    inner = ".".join(labels[:-2] if reserved else labels[:-1])
    changed = permuted(f"{local}@{inner}", key)
    return f"{changed}{'.' if inner and reserved else ''}{'.'.join(labels[-2:]) if reserved else '.' + labels[-1] + '.example'}"


def card(value: str, key: bytes) -> str:
    """Keeps the network digit and whether the check digit fits."""
    digits = re.sub(r"\D", "", value)
    changed = permuted(digits[:-1], key, fixed=frozenset([0]))
    check = (luhn(changed) + int(digits[-1]) - luhn(digits[:-1])) % 10
    rest = iter(changed + str(check))
    return re.sub(r"\d", lambda _: next(rest), value)


def phone(value: str, key: bytes) -> str:
    """Keeps the country code, the separators and an exchange reserved for fiction."""
    code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", value)
    fixed = set(range(code.end() if code else 0))
    fixed |= {i for m in re.finditer(r"(?<!\d)555(?!\d)", value) for i in range(*m.span())}
    return permuted(value, key, fixed=frozenset(fixed), leading=frozenset(m.start() for m in re.finditer(r"(?<!\d)\d{3}(?!\d)", value)))


def account(value: str, key: bytes) -> str:
    """Keeps the country and computes the check digits anew."""
    changed = permuted(value, key, fixed=frozenset(range(4)))
    moved = changed.replace(" ", "")[4:] + value[:2] + "00"
    return f"{value[:2]}{98 - int(''.join(str(int(c, 36)) for c in moved)) % 97:02d}{changed[4:]}"


def address(value: str, key: bytes) -> str:
    number = functools.reduce(lambda n, part: n * 256 + int(part), value.split("."), 0)
    number = shuffled((shuffled(number, 1 << 32, key) + 1) % (1 << 32), 1 << 32, key, forward=False)
    return ".".join(str(number >> shift & 255) for shift in (24, 16, 8, 0))


def given_name(value: str, key: bytes) -> str:
    """Another name of the same script and gender."""
    names = next(names for names in GIVEN.values() if value in names)
    at = shuffled((shuffled(names.index(value), len(names), key) + 1) % len(names), len(names), key, forward=False)
    return names[at]


def secret(value: str, key: bytes) -> str:
    return permuted(value, key, HEX if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) else [*CLASSES, SIGNS])


MAKERS = {"email": email, "card": card, "phone": phone, "account": account, "address": address, "secret": secret, "access_key": permuted,
          "social_security": permuted, "given_name": given_name, "surname": permuted}


@functools.lru_cache(200_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    return MAKERS[kind](value, key)


def unused(kind: str, value: str, key: bytes, barred: set[str], text: str) -> str:
    """The first surrogate along the permutation that is not barred; a given name must not stand in the text either.

    When no listed given name is left, one is generated letter by letter, and a longer one when those run out too.
    """
    tried, new = set(), surrogate(kind, value, key)
    while new in barred or kind == "given_name" and new in text:
        if new in tried:
            if kind not in ("given_name", "surname"):
                return new
            return unused("surname", value if kind == "given_name" else value + value[-1].lower(), key, barred, text)
        tried.add(new)
        new = surrogate(kind, new, key)
    return new


def entities(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of all finds; where two overlap, the kind that is listed first wins."""
    taken: list[tuple[int, int]] = []
    for kind, (hints, finder) in FINDERS.items():
        if hints and not any(h in text for h in hints):
            continue
        for match in finder.finditer(text):
            groups = {k: v for k, v in match.groupdict().items() if v}
            if "person" in groups:
                first = match.start("person")
                words = [(first + w.start(), first + w.end(), w.group()) for w in WORDS.finditer(groups["person"])]
                if kind == "greeted" and any(w in NOBODY for _, _, w in words):
                    continue
                if kind == "name" and words[-1][2] in PLACES:
                    continue
                family = words[-1] if len(words) > 1 or kind == "titled" else None
                spans = [(*w[:2], "given_name" if w[2] in KNOWN and w != family else "surname") for w in words]
            else:
                spans = [(*match.span("value" if "value" in groups else 0), kind)]
            for start, end, what in spans:
                if all(end <= a or start >= b for a, b in taken):
                    taken.append((start, end))
                    yield start, end, what


def replaced(text: str | None, key: bytes) -> tuple[str | None, list[str]]:
    """The text with surrogates, and the kinds of what was replaced in reading order."""
    found = sorted(entities(text)) if text else []
    if not found:
        return text, []
    people = {text[a:b]: kind for a, b, kind in found if kind in ("given_name", "surname") and b - a > 1}
    if people:  # later mentions by one name only; Chinese has no spaces around them
        known = {a for a, _, _ in found}
        spans = [(a, b) for a, b, _ in found]
        for match in re.finditer("|".join(re.escape(p) if p > "\u3000" else rf"\b{re.escape(p)}\b" for p in sorted(people, key=len, reverse=True)), text):
            if match.start() not in known and all(match.end() <= a or match.start() >= b for a, b in spans):
                found.append((*match.span(), people[match.group()]))
        found.sort()
    originals = {(kind, text[a:b]) for a, b, kind in found}
    barred, chosen = {value for _, value in originals}, {}
    for kind, value in sorted(originals):
        chosen[kind, value] = unused(kind, value, key, barred, text)
        barred.add(chosen[kind, value])
    parts, at = [], 0
    for start, end, kind in found:
        parts += [text[at:start], chosen[kind, text[start:end]]]
        at = end
    return "".join([*parts, text[at:]]), [kind for _, _, kind in found]


RESULT = StructType([StructField("text", StringType()), StructField("kinds", ArrayType(StringType()))])


def with_surrogates(docs: DataFrame, key: str, kinds_as: str | None = None) -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` replaced; ``kinds_as`` names a column of their kinds.

    The same key gives the same surrogates in every run. Null texts stay null; texts without a find stay as they are.
    """
    secret_key = hashlib.blake2b(key.encode()).digest()

    @F.pandas_udf(RESULT)
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([replaced(text, secret_key) for text in texts], columns=["text", "kinds"], dtype=object)

    done = docs.withColumn("__replaced", run("text")).withColumn("text", F.col("__replaced.text"))
    return (done.withColumn(kinds_as, F.col("__replaced.kinds")) if kinds_as else done).drop("__replaced")
