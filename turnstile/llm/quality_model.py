"""Quality scores from a linear model over n-grams: Naive Bayes ratios inside a support vector machine.

A text is described by the words, word pairs, word forms and form pairs it holds, each counted once. Every such n-gram
is scaled by how much likelier it is in good texts than in bad ones (the log ratio of the class counts), and a linear
model with hinge loss is fitted to the scaled indicators by dual coordinate descent. Margins become probabilities by a
logistic curve fitted to texts that the model had not seen.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.shared import frozen
from turnstile.llm.toxicity import regression

#: Hash ranges in which labelled texts are counted before a sample is drawn.
RANGES = 1 << 20
REMEMBERED = 300_000
LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")
#: Form of a word that repeats the one before it. Forms start with a tab, which no word holds.
SAME = "\t="


def cased(run: re.Match) -> str:
    letters = run.group()
    return "x" if letters.islower() else "X" if letters.isupper() and len(letters) > 1 else "Xx"


@functools.cache
def known_forms() -> dict[str, str]:
    return {}


def form(word: str) -> str:
    """How a word is written: the case of its letters and the signs around them."""
    known = known_forms()
    found = known.get(word)
    if found is None:
        if len(known) > REMEMBERED:
            known.clear()
        found = known[word] = "\t" + DIGITS.sub("0", LETTERS.sub(cased, word))[:20]
    return found


def ngrams(text: str | None) -> set:
    """Distinct words, word pairs, forms and form pairs of a text; pairs are tuples."""
    words = (text or "").split()
    forms = [SAME if word == before else form(word) for before, word in zip(["", *words], words)]
    return {*words, *zip(words, words[1:]), *forms, *zip(forms, forms[1:])}


@dataclass
class Model:
    """Log ratio and fitted weight of every n-gram, the model's bias, and slope and base of the logistic curve."""

    ratios: dict
    weights: dict
    bias: float = 0.0
    slope: float = 0.0
    base: float = 0.0

    def score(self, text: str | None) -> float:
        found = ngrams(text) & self.ratios.keys()
        length = sum(self.ratios[f] ** 2 for f in found) ** 0.5
        margin = self.bias + (sum(self.weights[f] for f in found) / length if length else 0.0)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.base, -30, 30))))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> tuple[DataFrame, dict[int, int]]:
    """Distinct (hash, label, text) rows of a sample, and the number of labelled documents of each label.

    Texts are taken in order of their hash until a label has ``per_label`` of them. Where to stop follows from counts
    per hash range, so no label's rows have to be sorted in one place.
    """
    hashed = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("hash"))
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    counted = frozen(hashed.join(known, "doc_id").groupBy("label", "hash").count())
    totals = {r["label"]: r["n"] for r in counted.groupBy("label").agg(F.sum("count").alias("n")).collect()}
    part = F.pmod("hash", F.lit(RANGES))
    before = Window.partitionBy("label").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = counted.groupBy("label", part.alias("part")).agg(F.count("*").alias("n")).withColumn("n", F.sum("n").over(before))
    chosen = counted.withColumn("part", part).join(ranges.where(F.col("n") <= per_label), ["label", "part"]).select("label", "hash")
    # At most ``per_label`` rows for each of the two labels.
    texts = docs.select("text", F.xxhash64("text").alias("hash")).join(F.broadcast(chosen), "hash")
    return frozen(texts.groupBy("label", "hash").agg(F.first("text").alias("text"))), totals


def hinge_weights(rows: list[np.ndarray], ratios: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Weights (the bias last) that minimise half their square and the weighted hinge loss of all rows.

    Dual coordinate descent: one dual variable per row moves at a time to where its own part of the dual is least.
    ``rows`` hold the positions of their n-grams; values are the ratios, scaled to length 1, and 1 for the bias.
    """
    weights, duals, order = np.zeros(len(ratios) + 1), np.zeros(len(rows)), np.random.default_rng(0)
    places = [np.append(row, len(ratios)) for row in rows]
    values = [np.append(ratios[row] / max(np.linalg.norm(ratios[row]), 1e-12), 1.0) for row in rows]
    squares = np.array([v @ v for v in values])
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            at, value = places[i], values[i]
            slope = y[i] * (weights[at] @ value) - 1
            dual = min(max(duals[i] - slope / squares[i], 0.0), cost[i])
            if dual != duals[i]:
                weights[at] += (dual - duals[i]) * y[i] * value
                moved = max(moved, abs(dual - duals[i]))
                duals[i] = dual
        if moved < 1e-3:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 5000, least: int = 5,
        most: int = 200_000) -> Model:
    """Learn from the texts of (doc_id, text) rows whose (doc_id, ``label``) row in ``labels`` holds 0 or 1.

    Learns from at most ``per_label`` distinct texts of each label. Of the n-grams that ``least`` of them hold, the
    ``most`` with the largest ratios are used. A fifth of the sample is first held back to fit the logistic curve;
    the model is then fitted to all of it. Rows without text or label are passed over. With one label only, every
    text is given that label; with none, every score is a half.
    """
    sample, totals = labelled_texts(docs, labels, label, per_label)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Model({}, {}, base=0.0 if not sizes else 6.0 if 1 in sizes else -6.0)

    @F.pandas_udf("array<array<string>>")
    def held(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [[n] if isinstance(n, str) else [*n] for n in ngrams(t)])

    counts = sample.select("label", F.explode(held("text")).alias("ngram")).groupBy("ngram").agg(
        F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")).where(F.col("good") + F.col("bad") >= least)
    ratio = F.log((F.col("good") + 1) / (sizes[1] + 2)) - F.log((F.col("bad") + 1) / (sizes[0] + 2))
    found = counts.select("ngram", ratio.alias("ratio")).orderBy(F.desc(F.abs("ratio")), "ngram").limit(most).toPandas()
    keys = [n[0] if len(n) == 1 else tuple(n) for n in found["ngram"]]
    ratios, place = found["ratio"].to_numpy(float), {n: i for i, n in enumerate(keys)}

    @F.pandas_udf("array<int>")
    def places(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(place[n] for n in ngrams(t) & place.keys()))

    told = sample.select("label", "hash", places("text").alias("places")).orderBy("hash", "label").toPandas()
    rows, good = [np.array(p, np.int64) for p in told["places"]], told["label"].to_numpy(float)
    y, cost = 2 * good - 1, len(good) / 2 / np.where(good == 1, sizes[1], sizes[0])
    importance = np.where(good == 1, totals[1] / sizes[1], totals[0] / sizes[0])
    later = np.arange(len(rows)) % 5 == 0

    early = hinge_weights([r for r, late in zip(rows, later) if not late], ratios, y[~later], cost[~later])
    margins = np.array([early[-1] + early[r] @ ratios[r] / max(np.linalg.norm(ratios[r]), 1e-12) for r, late in zip(rows, later) if late])
    slope, base = regression(margins[:, None], good[later], importance[later] / importance[later].sum())
    weights = hinge_weights(rows, ratios, y, cost)
    return Model(dict(zip(keys, ratios)), dict(zip(keys, weights[:-1] * ratios)), float(weights[-1]), float(slope[0]), base)


def quality(model: Model):
    """Column function: probability that a text is good; null and empty texts get that of a text without n-grams."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return score
