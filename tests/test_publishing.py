"""Jobs that store tables and documents: what they write, and when they refuse to."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from turnstile import jobs
from turnstile.plans import pipeline
from turnstile.sources.readers import read_raw


def test_segments_are_stored(spark, sf001):
    built = jobs.build_fan_segments(spark, sf001)
    assert spark.table("fan_segments").count() == built.count() == jobs.dedupe_fans(spark, sf001).count()


def test_analyses_and_findings(spark, sf001, scratch_dir):
    clean, segments = pipeline.materialised_clean(spark, read_raw(spark, sf001))
    counts = {r["analysis"]: r["rows"] for r in pipeline.run_analyses(spark, clean, segments, scratch_dir).collect()}
    assert set(counts) == set(pipeline.ANALYSES)
    for name, n in counts.items():
        files = glob.glob(os.path.join(scratch_dir, "analyses", name, "*.csv"))
        assert len(files) == 1
        with open(files[0], newline="") as lines:
            rows = list(csv.DictReader(lines))
        assert len(rows) == n
        if name == "campaign_performance":
            assert [int(r["roi_rank"]) for r in rows] == sorted(int(r["roi_rank"]) for r in rows)
    advice = spark.read.json(os.path.join(scratch_dir, "findings", "recommendations"))
    assert advice.where("kind = 'insight'").count() == 5
    sized = {r["topic"]: r["audience"] for r in advice.where("kind = 'action'").collect()}
    assert len(sized) == 6 and sized["Reduce no-shows"] > 0 and sized["Strengthen weak sponsor activations"] == 2
    numbers = spark.read.json(os.path.join(scratch_dir, "findings", "key_numbers")).first()
    best = jobs.campaign_performance(spark, sf001).first()
    assert numbers["best_campaign"] == best["campaign_id"]
    assert numbers["best_campaign_cost_per_conversion"] == best["cost_per_conversion"]


def test_load_stops_when_a_check_fails(spark, sf001, scratch_dir):
    with pytest.raises(pipeline.QualityCheckFailed) as stopped:
        pipeline.clean_and_load(spark, sf001, scratch_dir)
    assert stopped.value.failed
    assert os.path.exists(os.path.join(scratch_dir, "reports", "quality_report"))
    assert not os.path.exists(os.path.join(scratch_dir, "tables"))
