"""Toxicity scores from a weighted finite-state grammar over clauses.

Transducers for insults, threats, targets, negation and reported speech are composed. One machine reads a clause from
its end and finds targets ahead ("kill you", "idiots like you"), a second one reads it from its start and finds what
came before. Every insult or threat is weighed by what surrounds it: aimed at someone, negated or reported. A threat
needs an object, so "you should kill the process" is only a mention of violence. Insults and their weights, the effect of each context and the scale of the scores are learned from
labelled documents; an Aho-Corasick automaton finds the clauses that need reading.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.shared import frozen

#: Words that open a context, in English, German, French and Spanish.
TARGETS = frozenset("you your you're u du dich dir ihr euch sie tu te toi vous tú ti usted ustedes vosotros".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't nicht kein keine nie ne pas jamais nunca jamás".split())
REPORTS = frozenset("said says called calls wrote quoted reported claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió".split())
THREATS = frozenset("kill hurt destroy töten umbringen tuer frapper matar golpear".split())
#: Targets that stand before their verb, as in "ich werde dich töten" or "te voy a matar".
OBJECTS = frozenset("dich dir euch te vous".split())
#: How many words a negation and reported speech reach.
REACH = 4
#: How many words may stand between a threat or insult and a target after it, or an object and its verb, plus one.
NEAR = 3
CONTEXTS = ["plain", "aimed", "negated", "reported", "threat", "mention"]

CLAUSE = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def opener(words: frozenset[str], changes: dict[str, str], reach: int):
    """Transducer that changes what was read as ``changes`` say, within ``reach`` words of one of its own words."""

    def step(state: int, word: str, read: str | None) -> tuple[int, str | None]:
        if word in words:
            return reach, read
        return max(0, state - 1), changes.get(read, read) if state else read

    return step


def threats(state: int, word: str, read: str | None) -> tuple[int, str | None]:
    """Transducer that reads a threatening word as a mention of violence; a target makes it a threat."""
    return state, "mention" if word in THREATS and read is None else read


def composed(*machines):
    """Feed what each transducer reads to the next one, word by word."""

    def run(state: tuple[int, ...], word: str, read: str | None) -> tuple[tuple[int, ...], str | None]:
        states = []
        for machine, own in zip(machines, state):
            new, read = machine(own, word, read)
            states.append(new)
        return tuple(states), read

    return run, (0,) * len(machines)


#: Read from the end of a clause.
AHEAD, AHEAD_START = composed(threats, opener(TARGETS, {"plain": "aimed", "mention": "threat"}, NEAR))
#: Read from its start; a mention of violence that is denied or reported stays one.
BEFORE, BEFORE_START = composed(
    opener(TARGETS, {"plain": "aimed"}, 1000),
    opener(OBJECTS, {"mention": "threat"}, NEAR),
    opener(NEGATIONS, dict.fromkeys(["plain", "aimed", "threat"], "negated"), REACH),
    opener(REPORTS, dict.fromkeys(["plain", "aimed", "threat", "negated"], "reported"), REACH),
)


def contexts(words: list[str], insults: list[bool]) -> list[str | None]:
    """The context of every insult and threat of a clause, None for its other words."""
    read: list[str | None] = ["plain" if insult else None for insult in insults]
    state = AHEAD_START
    for i in reversed(range(len(words))):
        state, read[i] = AHEAD(state, words[i], read[i])
    state = BEFORE_START
    for i, word in enumerate(words):
        state, read[i] = BEFORE(state, word, read[i])
    return read


@dataclass
class Model:
    """Weights of insults (whole words, and beginnings marked with ``*``), and of the contexts they stand in."""

    insults: dict[str, float]
    effects: np.ndarray
    base: float

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry in [*self.insults, *THREATS]:
            found.add_word(entry.rstrip("*"), len(entry))
        found.make_automaton()
        return found

    def weight(self, word: str) -> float:
        starts = (word[:n] + "*" for n in BEGINNINGS if len(word) > n)
        return max([self.insults.get(word, 0.0), *(self.insults.get(s, 0.0) for s in starts)])

    def __getstate__(self):
        return {"insults": self.insults, "effects": self.effects, "base": self.base}


BEGINNINGS = (4, 5, 6)


def clause_weights(model: Model, text: str | None) -> np.ndarray:
    """Sum of the weights of insults and threats by context, over all clauses; the root dampens repetition."""
    out, text = np.zeros(len(CONTEXTS)), (text or "").lower()
    if not len(model.automaton) or next(model.automaton.iter(text), None) is None:
        return out
    for clause in CLAUSE.split(text):
        if next(model.automaton.iter(clause), None) is None:
            continue
        words = WORD.findall(clause)
        weights = [model.weight(word) for word in words]
        for weight, read in zip(weights, contexts(words, [w > 0 for w in weights])):
            if read:
                out[CONTEXTS.index(read)] += weight or 1.0
    return np.sqrt(out)


def marks(text: str | None) -> list[str]:
    """The distinct words of a text and their beginnings."""
    words = set(WORD.findall((text or "").lower()))
    return sorted(words | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) > n})


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[DataFrame, dict[int, int]]:
    """Distinct (text, toxic) rows and the number of labelled documents of each label.

    Only ids and text hashes meet the labels; of each label, the ``per_label`` texts with the smallest hash are read.
    """
    hashed = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("hash"))
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counted = frozen(hashed.join(known, "doc_id").groupBy("toxic", "hash").count())
    shares = {r.toxic: r.n for r in counted.groupBy("toxic").agg(F.sum("count").alias("n")).collect()}
    # Hashes fall evenly into 4,096 ranges a label; only those ranges that hold the smallest ones are sorted.
    part = F.shiftright("hash", 52).alias("part")
    sizes = counted.groupBy("toxic", part).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("toxic").orderBy("part")) - F.col("n")
    first = sizes.withColumn("before", before).where(F.col("before") < per_label).select("toxic", "part")
    leading = counted.select("toxic", "hash", part).join(F.broadcast(first), ["toxic", "part"])
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy("hash"))
    chosen = leading.select("toxic", "hash", rank.alias("rank")).where(F.col("rank") <= per_label).select("toxic", "hash")
    # At most ``per_label`` rows for each of the two labels.
    texts = docs.select("text", F.xxhash64("text").alias("hash")).join(F.broadcast(chosen), "hash")
    return frozen(texts.groupBy("toxic", "hash").agg(F.first("text").alias("text"))), shares


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 5000, least: float = 0.01, times: float = 30.0) -> Model:
    """Learn from the texts of (doc_id, text) rows whose (doc_id, toxic) row in ``labels`` holds 0 or 1.

    Of each label, the ``per_label`` texts with the smallest hash are learned from, copies once. An insult is a word,
    or a beginning, that a share of at least ``least`` of the toxic texts holds (and five of them), ``times`` as often
    as the others. Rows without text or label are passed over.
    """
    sample, shares = labelled_sample(docs, labels, per_label)
    if len(shares) < 2:
        return Model({}, np.zeros(len(CONTEXTS)), 6.0 if shares.get(1) else -6.0)
    sizes = dict(sample.groupBy("toxic").count().collect())

    @F.pandas_udf("array<string>")
    def marked(texts: pd.Series) -> pd.Series:
        return texts.map(marks)

    counted = sample.select("toxic", F.explode(marked("text")).alias("mark")).groupBy("mark").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1))
    found = counted.where(F.col("toxic") >= max(5, least * sizes[1])).select("mark", odds.alias("odds")).where(F.col("odds") > np.log(times)).toPandas()
    model = Model(dict(zip(found["mark"], found["odds"])), np.ones(len(CONTEXTS)), 0.0)

    @F.pandas_udf("array<double>")
    def weighed(texts: pd.Series) -> pd.Series:
        return texts.map(functools.partial(clause_weights, model))

    rows = sample.select("toxic", weighed("text").alias("weights")).toPandas()
    x, y = np.stack(rows["weights"]), rows["toxic"].to_numpy(float)
    importance = np.where(y == 1, shares[1] / sizes[1], shares[0] / sizes[0])
    model.effects, model.base = regression(x, y, importance / importance.sum())
    return model


def regression(x: np.ndarray, y: np.ndarray, importance: np.ndarray, steps: int = 50) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton steps; effects of contexts stay at or above zero."""
    x = np.c_[x, np.ones(len(x))]
    ridge = np.diag(np.r_[np.full(x.shape[1] - 1, 1e-3), 1e-6])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (importance * (p - y)) + ridge @ beta
        bend = (x * (importance * p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(beta))
        beta -= np.clip(np.linalg.solve(bend, slope), -2, 2)
        beta[:-1] = np.maximum(beta[:-1], 0)
    return beta[:-1], float(beta[-1])


def toxicity(model: Model):
    """Column function: probability that a text is toxic; an empty text gets that of a text without a matched clause."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        totals = np.array([clause_weights(model, t) @ model.effects for t in texts], float) + model.base
        return pd.Series(1 / (1 + np.exp(-np.clip(totals, -30, 30))))

    return score
