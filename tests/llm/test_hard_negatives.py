"""Hard negatives against a comparison of all vectors. All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int"


def plainly(rows, anchors, steps=256):
    """Every anchor's hard negatives from all scores."""
    usable = {i: (np.array([math.floor(steps * float(np.float32(x))) for x in v], object), label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in anchors & usable.keys():
        vector, label = usable[a]
        scores = sorted((-int(vector @ v), i, l == label) for i, (v, l) in usable.items() if i != a and len(v) == len(vector))
        for positive, p, _ in [s for s in scores if s[2]][:5]:
            near = [s for s in scores if not s[2] and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            found |= {(a, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(near, 1)}
    return found


def mined(spark, rows, schema=SCHEMA):
    found = mining.hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_all_hard_negatives_are_found(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "BUCKET", 32)
    monkeypatch.setattr(mining, "PARTS", 2)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(4, 8))
    rows = [(i, (scale * draw.uniform(0.2, 2) * (centres[i % 4] + draw.normal(size=8) * 0.4)).tolist(), int(draw.integers(3))) for i in range(400)]
    rows += [(1000 + i, rows[5][1], 1) for i in range(20)]
    expected = plainly(rows, {r[0] for r in rows if r[0] % 10 == 0})
    assert len(expected) > 200
    assert mined(spark, rows) == expected


def test_rows_without_a_part_in_it(spark):
    fine = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.1], 2), (3, [0.0, 0.0], 2)]
    odd = [(4, None, 2), (5, [1.0, None], 2), (6, [float("nan"), 1.0], 2), (7, [float("inf"), 1.0], 2), (8, [1.0, 0.0], None), (9, [1.0], 2), (10, [], 1)]
    assert mined(spark, fine + odd) == plainly(fine, {0}) == {(0, 1, 1, 2, 65536, 58880)}
    assert mined(spark, [(*r, "x") for r in fine], SCHEMA + ", score string") == plainly(fine, {0})


def test_no_vectors(spark):
    assert mined(spark, []) == set()


def test_lists_leave_out_only_vectors_that_score_too_low():
    draw = np.random.default_rng(2)
    directions = draw.normal(size=(500, 6))
    vectors = (256 * directions / np.linalg.norm(directions, axis=1)[:, None]).astype(np.int64)
    bucket = mining.Bucket(np.arange(500), np.zeros(500, np.int64), vectors)
    anchor = vectors[0]
    scores, length = vectors @ anchor, float(np.linalg.norm(anchor))
    least = int(np.sort(scores)[-10])
    chosen = bucket.candidates(anchor, length, least)
    assert set(np.flatnonzero(scores >= least)) <= set(chosen.tolist())
    assert len(chosen) < 250
