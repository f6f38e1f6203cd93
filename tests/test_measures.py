"""Measure semantics on a tiny hand-made season: selections flow from dimensions to facts only."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from turnstile.operators.datasets import fan_cards
from turnstile.operators.measures import SeasonModel, measure_table


def _model(spark, spend=80.0):
    day = dt.date(2031, 10, 3)
    games = spark.createDataFrame(
        [("G1", "Opp A", day, "Friday", "Weekend", "Regular Season", "Home", "Marquee", 10),
         ("G2", "Opp B", day + dt.timedelta(days=3), "Monday", "Weekday", "Regular Season", "Home", "Value", 100)],
        "game_id string, opponent string, game_date date, weekday string, day_type string, game_type string, "
        "home_away string, opponent_tier string, capacity long")
    fans = spark.createDataFrame([("F1", "Alder", "25-34", "Web", "Non-Member")],
                                 "fan_id string, city string, age_group string, acquisition_channel string, "
                                 "membership_status string")
    sales = spark.createDataFrame(
        [("T1", "F1", "G1", "Single Game", "Lower", 1, 50.0, None), ("T2", "F1", "G1", "Group", "Lower", 4, 160.0, None)],
        "transaction_id string, fan_id string, game_id string, ticket_type string, seat_section string, "
        "quantity long, ticket_revenue double, campaign_id string")
    attendance = spark.createDataFrame([("A1", "T1", "F1", "G1", 1, 1)],
                                       "attendance_id string, transaction_id string, fan_id string, game_id string, "
                                       "tickets_scanned long, scanned_flag long")
    empty = spark.createDataFrame([], "campaign_id string, campaign_name string, campaign_type string, channel string, "
                                      "target_segment string, cost double, conversions long, revenue_generated double")
    segments = spark.createDataFrame([("F1", "Repeat Attendee", 3, 3, 2, 0, 1, spend, 60, 0, 0)],
                                     "fan_id string, segment string, r_score long, f_score long, m_score long, "
                                     "plan_candidate long, games_purchased long, total_spend double, "
                                     "engagement_score long, bought_first_half long, bought_second_half long")
    clean = SimpleNamespace(games=games, fans=fans, ticket_sales=sales, attendance=attendance, campaigns=empty,
                            campaign_responses=spark.createDataFrame([], "fan_id string, campaign_id string, "
                                                                         "clicked long, converted long"),
                            sponsorship=spark.createDataFrame([], "game_id string, sponsor_id string, "
                                                                  "impressions long, engagements long, "
                                                                  "estimated_value double"))
    return SeasonModel(clean, segments)


def test_game_without_sales_keeps_capacity_and_has_no_no_show(spark):
    rows = {r["game_id"]: r for r in measure_table(
        _model(spark), ["unsold_seats", "no_show_rate", "tickets_sold"], by=["game_id"]).collect()}
    assert rows["G2"]["unsold_seats"] == 100 and rows["G2"]["no_show_rate"] is None
    assert rows["G2"]["tickets_sold"] == 0


def test_ticket_type_filter_reaches_sales_only(spark):
    model = _model(spark)
    all_rows = measure_table(model, ["tickets_sold", "capacity", "tickets_scanned"]).collect()[0]
    group = measure_table(model, ["tickets_sold", "capacity", "tickets_scanned"],
                          where={"ticket_type": ["Group"]}).collect()[0]
    assert (all_rows["tickets_sold"], group["tickets_sold"]) == (5, 4)
    assert all_rows["capacity"] == group["capacity"] == 110
    assert all_rows["tickets_scanned"] == group["tickets_scanned"] == 1


def test_tier_grouping_repeats_fan_measures(spark):
    rows = measure_table(_model(spark), ["tickets_sold", "buyers_in_segment"], by=["opponent_tier"]).orderBy(
        "opponent_tier").collect()
    assert [(r["opponent_tier"], r["tickets_sold"], r["buyers_in_segment"]) for r in rows] == [
        ("Marquee", 5, 1), ("Value", 0, 1)]


def test_fan_slices_aggregate_per_fan_first(spark):
    rows = measure_table(_model(spark), ["tickets_sold", "unique_buyers", "ticket_revenue", "tickets_scanned"],
                         by=["segment"]).collect()
    assert [(r["segment"], r["tickets_sold"], r["unique_buyers"], r["ticket_revenue"], r["tickets_scanned"])
            for r in rows] == [("Repeat Attendee", 5, 1, 210.0, 1)]


def test_spend_per_buyer_is_zero_without_spending_and_blank_without_buyers(spark):
    assert fan_cards(_model(spark)).first()["avg_spend_per_buyer"] == 80.0
    assert fan_cards(_model(spark, spend=0.0)).first()["avg_spend_per_buyer"] == 0.0
    assert fan_cards(_model(spark), cities=["Nowhere"]).first()["avg_spend_per_buyer"] is None
