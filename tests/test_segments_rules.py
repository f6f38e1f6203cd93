"""Segment rules on hand-made seasons: lapse boundary, season halves and empty segments."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from turnstile.operators.findings import active_segments, winback_opportunity
from turnstile.operators.segments import fan_segments
from turnstile.operators.summaries import season_half_flags

START = dt.date(2031, 10, 1)


def _season(spark, sales_rows, n_games=41, members=()):
    games = spark.createDataFrame(
        [(f"G{i:03d}", "Opp", START + dt.timedelta(days=3 * i), "Monday", "Weekday", "Regular Season", "Home",
          "Standard", 100) for i in range(1, n_games + 1)],
        "game_id string, opponent string, game_date date, weekday string, day_type string, game_type string, "
        "home_away string, opponent_tier string, capacity long")
    fan_ids = sorted({r[1] for r in sales_rows} | set(members) | {"F_PROSPECT"})
    fans = spark.createDataFrame(
        [(f, "Alder", "25-34", "Web", "Season Ticket Member" if f in members else "Non-Member") for f in fan_ids],
        "fan_id string, city string, age_group string, acquisition_channel string, membership_status string")
    sales = spark.createDataFrame(
        [(tx, fan, game, kind, 2, "100.00") for tx, fan, game, kind in sales_rows],
        "transaction_id string, fan_id string, game_id string, ticket_type string, quantity long, "
        "ticket_revenue string").selectExpr("*", "CAST(ticket_revenue AS DECIMAL(18,2)) AS rev").drop(
        "ticket_revenue").withColumnRenamed("rev", "ticket_revenue")
    attendance = spark.createDataFrame([], "attendance_id string, transaction_id string, fan_id string, "
                                           "game_id string, tickets_scanned long, scanned_flag long")
    responses = spark.createDataFrame([], "response_id string, campaign_id string, fan_id string, opened long, "
                                          "clicked long, converted long")
    return SimpleNamespace(fans=fans, games=games, ticket_sales=sales, attendance=attendance,
                           campaign_responses=responses)


def test_lapse_boundary_is_strictly_above_sixty_days(spark):
    # Games are three days apart: G021 is 60 days before the last game (G041), G020 is 63 days before it.
    rows = [("T1", "F_A", "G001", "Single Game"), ("T2", "F_A", "G021", "Single Game"),
            ("T3", "F_B", "G001", "Single Game"), ("T4", "F_B", "G020", "Single Game"),
            ("T5", "F_C", "G041", "Single Game")]
    seg = {r["fan_id"]: r for r in fan_segments(_season(spark, rows)).collect()}
    assert seg["F_A"]["recency_days"] == 60 and seg["F_A"]["segment"] == "Repeat Attendee"
    assert seg["F_B"]["recency_days"] == 63 and seg["F_B"]["segment"] == "At-Risk Fan"
    assert seg["F_C"]["segment"] == "First-Time Buyer"
    assert seg["F_PROSPECT"]["segment"] == "Prospect" and seg["F_PROSPECT"]["rfm_score"] == 0


def test_halves_split_twenty_and_twenty_one(spark):
    rows = [("T1", "F_A", "G020", "Single Game"), ("T2", "F_B", "G021", "Single Game"),
            ("T3", "F_C", "G001", "Season Ticket")]
    season = _season(spark, rows)
    flags = {r["fan_id"]: (r["bought_first_half"], r["bought_second_half"])
             for r in season_half_flags(season.ticket_sales, season.games).collect()}
    assert flags == {"F_A": (1, 0), "F_B": (0, 1)}


def test_empty_segments_give_zero_counts_and_null_means(spark):
    rows = [("T1", "F_A", "G041", "Single Game")]
    out = winback_opportunity(fan_segments(_season(spark, rows))).collect()[0]
    assert out["at_risk_fans"] == 0 and out["at_risk_spend"] == 0.0 and out["at_risk_avg_spend"] is None
    assert out["repeat_avg_spend"] is None and out["first_time_buyers"] == 1


def test_active_segments_follow_exact_revenue(spark):
    totals = spark.createDataFrame([("A", 100.0, 99.6), ("B", 100.0, 100.4), ("C", 0.0, 0.0)],
                                   "segment string, total_revenue double, exact_revenue double")
    conversions = spark.createDataFrame([("A", 0, 0.0), ("C", 3, 1.5)],
                                        "segment string, conversions long, conversion_rate_pct double")
    found = {tuple(r) for r in active_segments(totals, conversions).collect()}
    assert found == {("revenue", "B", 100.0, 1), ("revenue", "A", 100.0, 2), ("conversions", "C", 3.0, 1)}
