"""Language identification with unigram piece models that sum over all segmentations of a word.

Each language has a probability for every piece of a fixed public vocabulary. The probability of a word is the sum,
over every way to cut it into pieces, of the product of their probabilities; a forward pass computes it without
listing the cuts. Piece probabilities are fitted by expectation maximisation on the words of labelled documents.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from turnstile.llm.shared import bounded_sample

LETTERS = re.compile(r"[^\W\d_]+")
#: Longest run of letters scored as one word; longer runs are scored in several parts.
RUN = 40
#: Factor for each letter that keeps the probabilities of long words within the range of doubles.
LIFT = 24.0
#: Probability of a single letter that no piece covers.
UNSEEN = 1e-7
MARK = "▁"
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case, cut where they exceed the longest run."""
    found = []
    for word in LETTERS.findall((text or "").lower()):
        if not word.isalpha():
            word = "".join(c for c in word if c.isalpha())
        found += [word] if len(word) <= RUN else [word[i:i + RUN] for i in range(0, len(word), RUN)]
    return [w for w in found if w]


@functools.cache
def vocabulary(path: str) -> list[str]:
    """The letter pieces of a SentencePiece model, in lower case, with or without the mark of a word's start."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix(MARK).isalpha())


MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(state: np.ndarray, letter: np.ndarray) -> np.ndarray:
    state = (state ^ letter) * MULTIPLIER
    return state ^ (state >> np.uint64(29))


def letters_of(words: list[str]) -> np.ndarray:
    """Code points, a row for each word of one common length."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


class Pieces:
    """Finds vocabulary pieces inside words by hashes of their letters."""

    def __init__(self, pieces: list[str]):
        hashes = np.array([functools.reduce(lambda h, c: mixed(h, np.array([ord(c)], np.uint64)), p, np.zeros(1, np.uint64))[0] for p in pieces], np.uint64)
        self.bits = np.uint64(64 - 22)
        self.slots = np.full(1 << 22, len(pieces), np.int32)
        self.slots[hashes >> self.bits] = np.arange(len(pieces), dtype=np.int32)
        self.hashes = np.r_[hashes, np.uint64(0)]
        self.longest = max(map(len, pieces), default=1)
        lost = np.flatnonzero(self.slots[hashes >> self.bits] != np.arange(len(pieces)))
        self.lost = {int(hashes[i]): int(i) for i in lost}

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of the piece with each hash, or the number of pieces where there is none."""
        at = self.slots[hashes >> self.bits]
        at = np.where(self.hashes[at] == hashes, at, len(self.hashes) - 1)
        for value, index in self.lost.items():
            at[hashes == np.uint64(value)] = index
        return at

    def inside(self, words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """For words of one length: the piece between each start and end; the mark counts as position 0."""
        letters = letters_of([MARK + w for w in words])
        size, found = letters.shape[1], {}
        for start in range(size):
            state = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(size, start + self.longest) + 1):
                state = mixed(state, letters[:, end - 1])
                if end > 1:  # the mark alone is no piece
                    found[start, end] = self.find(state)
        return found


@dataclass
class Model:
    """Piece probabilities for each language: the last row stands for anything outside the vocabulary."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray

    @functools.cached_property
    def index(self) -> Pieces:
        return Pieces(self.pieces)

    def __getstate__(self):
        return {"languages": self.languages, "pieces": self.pieces, "chances": self.chances}


def factors(chances: np.ndarray, found: np.ndarray, start: int, end: int) -> np.ndarray:
    """Lifted probability of the pieces between two positions; an uncovered single letter has a small one."""
    single = end - start == 1 or (start, end) == (0, 2)
    value = chances[found] * LIFT ** (end - max(start, 1))
    return np.maximum(value, UNSEEN * LIFT) if single else value


def forward(model: Model, found: dict[tuple[int, int], np.ndarray], count: int, size: int) -> list[np.ndarray]:
    """Sum over all segmentations of each prefix, for every word (row) and language (column)."""
    sums = [np.zeros((count, len(model.languages))) for _ in range(size + 1)]
    sums[0] += 1
    for end in range(2, size + 1):
        for start in range(max(0, end - model.index.longest), end):
            if start != 1 and (start, end) in found:
                sums[end] += sums[start] * factors(model.chances, found[start, end], start, end)
    return sums


def by_length(words: list[str], most: int = 5_000) -> Iterator[np.ndarray]:
    """Positions of words that share a length, in blocks."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        yield from (same[i:i + most] for i in range(0, len(same), most))


def log_chances(model: Model, words: list[str]) -> np.ndarray:
    """Log probability of each word in each language."""
    out = np.zeros((len(words), len(model.languages)))
    for block in by_length(words):
        own = [words[i] for i in block]
        size = len(own[0]) + 1
        out[block] = np.log(forward(model, model.index.inside(own), len(own), size)[size]) - (size - 1) * np.log(LIFT)
    return out


def refit(model: Model, words: list[str], counts: np.ndarray) -> Model:
    """One step of expectation maximisation: how often each piece is expected over all segmentations."""
    expected = np.zeros_like(model.chances)
    for block in by_length(words):
        own = [words[i] for i in block]
        size, found = len(own[0]) + 1, model.index.inside(own)
        ahead = forward(model, found, len(own), size)
        behind = [np.zeros_like(ahead[0]) for _ in range(size)] + [counts[block] / ahead[size]]
        for start in range(size - 1, -1, -1):
            for end in range(max(start + 1, 2), min(size, start + model.index.longest) + 1):
                if start != 1 and (start, end) in found:
                    factor = factors(model.chances, found[start, end], start, end)
                    behind[start] += factor * behind[end]
                    share = ahead[start] * factor * behind[end]
                    for lang in range(len(model.languages)):
                        expected[:, lang] += np.bincount(found[start, end], share[:, lang], len(expected))
    expected[-1] = 0
    expected += 0.01 * (expected.sum(axis=1, keepdims=True) > 0)
    chances = expected / expected.sum(axis=0)
    chances[-1] = 0
    return Model(model.languages, model.pieces, chances)


def fit(docs: DataFrame, vocabulary_file: str, per_language: int = 400, steps: int = 3) -> Model:
    """Learn from (text, lang) rows; of each language, the ``per_language`` documents with the smallest text hash.

    Rows without text or language are passed over. The driver receives counts of the words in that bounded sample.
    """
    sample = bounded_sample(docs.where("text IS NOT NULL AND lang IS NOT NULL"), "lang", per_language)
    split = F.udf(words_of, "array<string>")
    counted = sample.select("lang", F.explode(split("text")).alias("word")).groupBy("lang", "word").count().toPandas()
    if not len(counted):
        return Model([], [], np.zeros((1, 0)))
    table = counted.pivot_table(index="word", columns="lang", values="count", fill_value=0.0, sort=True)
    words, languages, pieces = list(table.index), list(table.columns), vocabulary(vocabulary_file)
    even = np.full((len(pieces) + 1, len(languages)), 1 / max(1, len(pieces)))
    even[-1] = 0
    model = Model(languages, pieces, even)
    for _ in range(steps):
        model = refit(model, words, table.to_numpy(float))
    seen = np.flatnonzero(model.chances[:-1].sum(axis=1) > 0)
    return Model(languages, [pieces[i] for i in seen], model.chances[np.r_[seen, -1]])


RESULT = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def language(model: Model):
    """Column function: the likeliest language of a text and its share of the probability of all languages."""

    @F.pandas_udf(RESULT)
    def of(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for at in range(0, len(texts), 256):
            split = [words_of(t) for t in texts.iloc[at:at + 256]]
            sizes = np.array([len(s) for s in split])
            codes, distinct = pd.factorize(np.array([w for s in split for w in s], object))
            owners = np.repeat(np.arange(len(split)), sizes)
            logs = log_chances(model, list(distinct))[codes] if len(codes) and model.languages else np.zeros((len(codes), len(model.languages)))
            sums = np.stack([np.bincount(owners, column, len(split)) for column in logs.T], axis=1) if model.languages else None
            for i, n in enumerate(sizes):
                if not n or sums is None:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                weights = np.exp(sums[i] - sums[i].max())
                langs.append(model.languages[int(np.argmax(weights))])
                scores.append(float(weights.max() / weights.sum()))
        return pd.DataFrame({"lang": langs, "score": scores})

    return of


def with_language(docs: DataFrame, model: Model, name: str = "predicted") -> DataFrame:
    """``docs`` with a struct column ``name``: lang (``und`` with score 0 for a text without letters) and score."""
    return docs.withColumn(name, language(model)("text"))
