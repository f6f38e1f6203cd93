"""Steps that many jobs share: late corrections in the segment refresh, and work that is done once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from turnstile.jobs import measure_table
from turnstile.operators.cleaning import CleanTables, imputed_revenue, revenue_medians
from turnstile.operators.datasets import campaign_detail, games_needing_support, no_show_by_tier
from turnstile.operators.measures import SeasonModel
from turnstile.operators.segments import fan_profile, fan_segments, rfm_scores, segments_from_profile
from turnstile.plans.pipeline import season_analyses
from turnstile.session import stored
from turnstile.sources.readers import read_raw
from turnstile.sources.schemas import  TICKET_SALES

DAY = dt.date(2031, 10, 7)


def _sale(fan: str, hour: int) -> tuple:
    return ("T1", fan, "G1", "Single Game", "Upper Bowl", 1, None, DAY, "Website", None, dt.datetime(2031, 10, 1, hour))


def test_sales_are_not_moved_to_find_comparable_prices(spark, sf001):
    by_group, _ = revenue_medians(read_raw(spark, sf001).ticket_sales)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = by_group._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_game_analyses_start_from_one_stored_summary(spark, sf001):
    clean = CleanTables(read_raw(spark, sf001))
    results = season_analyses(clean, fan_segments(clean))
    for name in ("game_performance", "opponent_and_weekday"):
        assert not [f for f in results[name].inputFiles() if "stored-" not in f]


def test_section_prices_are_found_only_where_a_group_has_none(spark):
    def sale(number: int, kind: str, section: str, revenue: str | None) -> tuple:
        return (f"T{number}", "F1", "G1", kind, section, 2, Decimal(revenue) if revenue else None, DAY, "Website", None,
                dt.datetime(2031, 10, 1, 9))

    sales = spark.createDataFrame([
        sale(1, "Single Game", "Upper Bowl", None), sale(2, "Single Game", "Upper Bowl", "40.00"),
        sale(3, "Season Ticket", "Lower Bowl", None), sale(4, "Single Game", "Lower Bowl", "90.00"),
        sale(5, "Single Game", "Lower Bowl", "110.00"),
    ], TICKET_SALES)
    by_group, by_section = revenue_medians(sales)
    assert [tuple(r) for r in by_group.collect()] == [("G1", "Upper Bowl", "Single Game", 20.0)]
    assert [tuple(r) for r in by_section.collect()] == [("Lower Bowl", 50.0)]
    filled = {r.transaction_id: r.ticket_revenue for r in imputed_revenue(sales).collect()}
    assert filled == {"T1": 40.0, "T3": 100.0}


def test_scores_are_given_without_moving_the_profiles(spark, sf001):
    profile = stored(fan_profile(CleanTables(read_raw(spark, sf001))))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = segments_from_profile(profile)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan and "hashpartitioning(fan_id" not in plan


def test_few_buyers_and_unknown_games_are_scored(spark):
    # The last fan's only game is unknown, so its recency is null and ranks last.
    rows = [("F1", "Non-Member", 1, 10.0, 5), ("F2", "Non-Member", 1, 10.0, 5), ("F3", "Non-Member", 2, 5.0, None),
            ("F4", "Non-Member", 0, 0.0, None)]
    summary = spark.createDataFrame(rows, "fan_id string, membership_status string, games_purchased long, "
                                          "total_spend double, recency_days long")
    assert {tuple(r) for r in rfm_scores(summary).collect()} == {
        ("F1", 1, 1, 3, 5), ("F2", 3, 3, 5, 11), ("F3", 5, 5, 1, 11), ("F4", 0, 0, 0, 0)}


def test_findings_read_headline_figures_that_are_stored(spark, sf001):
    clean = CleanTables(read_raw(spark, sf001))
    kpis = season_analyses(clean, fan_segments(clean))["season_kpis"]
    assert kpis.inputFiles() and not set(kpis.inputFiles()) & set(clean.ticket_sales.inputFiles())


def test_visuals_of_games_and_campaigns_read_stored_totals(spark, sf001):
    clean = CleanTables(read_raw(spark, sf001))
    plain, totalled = SeasonModel(clean), SeasonModel(clean)
    totalled.store_totals()
    for visual in (games_needing_support, no_show_by_tier, campaign_detail):
        out = visual(totalled)
        assert not set(out.inputFiles()) & {f for t in ("ticket_sales", "attendance", "campaign_responses")
                                            for f in clean[t].inputFiles()}
        assert out.collect() == visual(plain).collect()


def test_measures_read_scans_that_were_matched_once(spark, sf001):
    out = measure_table(spark, sf001)
    assert not [f for f in out.inputFiles() if f.endswith("/attendance.parquet")]
