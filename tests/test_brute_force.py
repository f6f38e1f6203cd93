"""Jobs that SQL cannot state simply, compared with plain-Python brute force on the smallest tables."""

from __future__ import annotations

import os
from collections import defaultdict

from turnstile import jobs
from turnstile.operators.cleaning import CleanTables
from turnstile.sources.readers import read_raw


def test_approximate_buyers_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    exact = {r["game_id"]: r["n"] for r in CleanTables(read_raw(spark, sf001)).sales_unimputed
             .groupBy("game_id").agg(F.count_distinct("fan_id").alias("n")).collect()}
    for r in jobs.approx_unique_buyers_by_game(spark, sf001).collect():
        n = exact[r["game_id"]]
        assert (r["buyers_estimate"] == n) if n <= 100 else abs(r["buyers_estimate"] - n) <= 0.05 * n


def test_approximate_threshold_within_one_rank_point(spark, sf001):
    from turnstile.operators.segments import non_member_buyer_spend
    from turnstile.operators.summaries import fan_summary

    c = CleanTables(read_raw(spark, sf001))
    summary = fan_summary(c.fans, c.games, c.ticket_sales, c.attendance, c.campaign_responses)
    values = sorted(r[0] for r in non_member_buyer_spend(summary).select("total_spend").collect())
    n = len(values)
    est = jobs.approx_high_value_threshold(spark, sf001).collect()[0]["threshold_estimate"]
    lo, hi = values[int(0.79 * (n - 1))], values[-(-81 * (n - 1) // 100)]
    assert lo <= est <= hi


def test_fan_upsert_is_idempotent_and_keeps_latest(spark, sf001, scratch_dir):
    from turnstile.operators.profiles import upsert_fans
    from turnstile.sources.readers import read_table

    records = read_table(spark, sf001, "fans")
    table = os.path.join(scratch_dir, "fans")
    halves = records.randomSplit([0.5, 0.5], seed=3)
    upsert_fans(spark, halves[1], table, 0)
    upsert_fans(spark, halves[0], table, 1)
    once = upsert_fans(spark, records, table, 2)
    direct = jobs.fan_profile_upsert(spark, sf001)
    assert once.exceptAll(direct).count() == 0 and direct.exceptAll(once).count() == 0
    assert once.count() == records.select("fan_id").distinct().count()
