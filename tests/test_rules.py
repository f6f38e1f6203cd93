"""Hand-made inputs for the business rules whose edge cases are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnstile.functions.ranking import band_score, exact_quantile, global_rank, ntile_from_rank
from turnstile.functions.text import canonical_channel, standardize_city
from turnstile.operators.cleaning import impute_revenue
from turnstile.operators.analyses import game_performance
from turnstile.operators.inventory import fill_to_capacity, sequence_ids
from turnstile.operators.profiles import upsert_fans
from turnstile.operators.summaries import add_engagement


def test_band_scores_seven_buyers(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "r long")
    scores = [r[0] for r in df.select(band_score(F.col("r"), F.lit(7))).orderBy("r").collect()]
    assert scores == [1, 1, 2, 3, 4, 5, 5]


def test_global_rank_matches_sorted_order_with_heavy_ties(spark):
    rows = [(i % 3, f"F{i:05d}") for i in range(500)]
    df = spark.createDataFrame(rows, "k long, fan_id string")
    ranked = global_rank(df, [F.col("k"), F.col("fan_id")], name="r", total="n").collect()
    expected = {fan: i + 1 for i, (_, fan) in enumerate(sorted(rows))}
    assert all(r["r"] == expected[r["fan_id"]] and r["n"] == 500 for r in ranked)


def test_ntile_puts_extra_rows_in_first_buckets(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 24)], "r long")
    got = [r[0] for r in df.select(ntile_from_rank(F.col("r"), F.lit(23), 10)).orderBy("r").collect()]
    assert got == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7, 8, 8, 9, 9, 10, 10]


def test_interpolated_80th_percentile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert abs(exact_quantile(df, "v", 0.8).collect()[0]["quantile"] - 5.8) < 1e-9


def test_city_title_case_and_of(spark):
    # Made-up city labels for the test.
    df = spark.createDataFrame([("  SAINT-BRIELLE\t",), ("O'HARA",), ("PORT OF ALDER",), ("Offutt",), (None,)],
                               "c string")
    got = [r[0] for r in df.select(standardize_city(F.col("c"))).collect()]
    assert got == ["Saint-Brielle", "O'Hara", "Port of Alder", "Offutt", None]


def test_channel_spellings(spark):
    df = spark.createDataFrame([("mobile  app",), ("WEB",), ("Website ",), ("Box Office",)], "c string")
    got = [r[0] for r in df.select(canonical_channel(F.col("c"))).collect()]
    assert got == ["Mobile App", "Website", "Website", "Box Office"]


def test_engagement_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 8, 7, 0, 0)],
                               "games_purchased long, tickets_purchased long, tickets_scanned long, "
                               "messages_opened long, messages_received long")
    assert add_engagement(df).collect()[0]["engagement_score"] == 52


def test_imputation_uses_group_median(spark):
    day = dt.date(2031, 10, 1)
    rows = [("T1", "F1", "G1", "Single Game", "Lower", 1, "10.00", day),
            ("T2", "F1", "G1", "Single Game", "Lower", 1, "20.00", day),
            ("T3", "F2", "G1", "Single Game", "Lower", 3, None, day),
            ("T4", "F2", "G2", "Group", "Upper", 2, None, day)]
    df = spark.createDataFrame(rows, "transaction_id string, fan_id string, game_id string, ticket_type string, "
                                     "seat_section string, quantity long, ticket_revenue string, purchase_date date")
    df = df.withColumn("ticket_revenue", F.col("ticket_revenue").cast("decimal(18,2)"))
    got = {r["transaction_id"]: r["ticket_revenue"] for r in impute_revenue(df).collect()}
    assert float(got["T3"]) == 45.0 and got["T4"] is None


def test_fill_to_capacity_keeps_prefix(spark):
    games = spark.createDataFrame([("G1", 6)], "game_id string, capacity long")
    day = dt.date(2031, 10, 1)
    sales = spark.createDataFrame(
        [("T1", "G1", "Single Game", 4, day), ("T2", "G1", "Single Game", 5, day), ("T3", "G1", "Group", 1, day)],
        "transaction_id string, game_id string, ticket_type string, quantity long, purchase_date date")
    assert [r["transaction_id"] for r in fill_to_capacity(games, sales).collect()] == ["T1"]


def test_imputed_half_cents_round_up(spark):
    # The middle price is 44.675, so three tickets cost 134.025.
    rows = [("T1", "G1", "Single Game", "Lower", 1, "44.67"), ("T2", "G1", "Single Game", "Lower", 1, "44.68"),
            ("T3", "G1", "Single Game", "Lower", 3, None)]
    df = spark.createDataFrame(rows, "transaction_id string, game_id string, ticket_type string, seat_section string, "
                                     "quantity long, ticket_revenue string")
    df = df.withColumn("ticket_revenue", F.col("ticket_revenue").cast("decimal(18,2)"))
    got = {r["transaction_id"]: str(r["ticket_revenue"]) for r in impute_revenue(df).collect()}
    assert got["T3"] == "134.03"


def test_game_percentages_round_half_up(spark):
    row = ("G1", dt.date(2031, 10, 1), "Opponent", "Value", "Monday", "Regular Season", 7565, 5000, 2435, 0.7565, 0.2345, 10.0, 75650.0)
    summary = spark.createDataFrame([row], "game_id string, game_date date, opponent string, opponent_tier string, weekday string, "
                                           "game_type string, tickets_sold long, tickets_scanned long, unsold_seats long, "
                                           "sell_through double, no_show_rate double, avg_ticket_price double, ticket_revenue double")
    got = game_performance(summary).first()
    assert (got["sell_through_pct"], got["no_show_pct"]) == (75.7, 23.5)


def test_sequence_ids_longer_than_the_width_stay_whole(spark):
    df = spark.createDataFrame([(f"T{i:02d}",) for i in range(12)], "transaction_id string")
    ids = [r["seq_id"] for r in sequence_ids(df, order=("transaction_id",), width=1).orderBy("seq").collect()]
    assert ids == [f"S{i}" for i in range(1, 13)]
