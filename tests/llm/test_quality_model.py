"""The quality model on made-up texts: order by held-out margin, the fitted minimum and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm import quality_model

DOCS, LABELS = "doc_id long, text string", "doc_id long, quality int"
WORDS = "the river ran past old stone houses while children played and merchants sold bread near a wide market square".split()


def prose(draw, n=40):
    return " ".join(draw.choice(WORDS, n)).capitalize() + "."


def junk(draw, n=40):
    kind = draw.integers(3)
    words = draw.choice(WORDS, n)
    return " ".join([words[0]] * n if kind == 0 else [w.upper() + "!!" for w in words] if kind == 1 else [w + "$$$" for w in words])


def test_unseen_texts_are_told_apart(spark):
    draw = np.random.default_rng(3)
    texts = [(i, junk(draw) if i % 4 == 0 else prose(draw)) for i in range(400)]
    docs, labels = spark.createDataFrame(texts[:300] + [(900, None)], DOCS), spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(900, 1), (901, None)], LABELS)
    model = quality_model.fit(docs.withColumn("label", F.lit("x")), labels.withColumn("text", F.lit("y")))
    scores = [model.score(text) for _, text in texts[300:]]
    assert all((score > 0.5) == (i % 4 != 0) for (i, _), score in zip(texts[300:], scores))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "the river " * 50_000)], DOCS)
    found = {r.doc_id: r.score for r in odd.select("doc_id", quality_model.quality(model)("text").alias("score")).collect()}
    assert found[1] == found[2] and all(0 <= s <= 1 for s in found.values())


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)])
def test_too_few_labels(spark, rows, score):
    model = quality_model.fit(spark.createDataFrame([(1, "Some text.")] if rows else [], DOCS), spark.createDataFrame(rows, LABELS))
    assert model.score("Any text") == pytest.approx(score, abs=0.01)


def test_sample_is_bounded_and_holds_copies_once(spark):
    docs = spark.createDataFrame([(i, f"text {i % 200}") for i in range(600)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], LABELS)
    sample, totals = quality_model.labelled_texts(docs, labels, "quality", 50)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    assert totals == {0: 300, 1: 300}
    assert sizes == {0: 50, 1: 50}


def test_weights_minimise_the_hinge_loss():
    draw = np.random.default_rng(4)
    ratios = draw.normal(size=12)
    rows = [np.sort(draw.choice(12, 4, replace=False)) for _ in range(60)]
    y, cost = np.where(draw.random(60) < 0.5, 1.0, -1.0), np.full(60, 0.7)
    values = np.zeros((60, 13))
    for i, row in enumerate(rows):
        values[i, row], values[i, -1] = ratios[row] / np.linalg.norm(ratios[row]), 1.0

    def loss(weights):
        return weights @ weights / 2 + cost @ np.maximum(0, 1 - y * (values @ weights))

    found = quality_model.hinge_weights(rows, ratios, y, cost, rounds=500)
    assert all(loss(found) <= loss(found + step) + 1e-3 for step in draw.normal(size=(300, 13)) * 0.05)
