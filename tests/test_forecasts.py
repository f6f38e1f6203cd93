"""Forecasts keep to their error bounds and never look ahead."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from turnstile import jobs
from turnstile.operators import forecasts
from turnstile.operators.cleaning import CleanTables
from turnstile.sources.readers import read_raw


def test_demand_forecast_beats_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    forecast = jobs.game_demand_forecast(spark, folder)
    assert forecast.count() == 3 * spark.read.parquet(f"{folder}/games.parquet").count()
    errors = spark.table("game_demand_forecast_errors").collect()
    assert {r["days_before"] for r in errors} == {30, 14, 7}
    assert all(r["mean_error"] <= 0.75 * r["error_of_the_mean"] for r in errors)


def test_later_purchases_never_change_a_forecast(spark, sf001):
    clean = CleanTables(read_raw(spark, sf001))
    games, sales = clean.games, clean.sales_unimputed
    day = games.agg(F.date_add(F.min("game_date"), 90).alias("day")).first()["day"]
    spoken = games.select("game_id", "game_date")

    def known(rows):
        found = forecasts.game_demand_forecast(games, rows).join(spoken, "game_id")
        found = found.where(F.expr("date_sub(game_date, int(days_before))") <= F.lit(day))
        return {(r["game_id"], r["days_before"]): (r["sold_so_far"], r["forecast_pct"], r["needs_support"]) for r in found.collect()}

    assert known(sales) == known(sales.where(F.col("purchase_date") <= F.lit(day)))


def test_no_show_chances_rank_and_sum_up(spark, data_root):
    jobs.no_show_risk(spark, os.path.join(data_root, "sf0.01"))
    quality = spark.table("no_show_risk_quality").first()
    assert quality["sales"] >= 10_000
    assert quality["ranked_right"] >= 0.7
    assert abs(quality["mean_chance"] - quality["no_shows"]) <= 0.03


def test_scans_of_the_same_or_a_later_date_never_change_a_chance(spark, sf001):
    clean = CleanTables(read_raw(spark, sf001))
    dates = [r["game_date"] for r in clean.games.select("game_date").distinct().orderBy("game_date").collect()]
    day = dates[int(len(dates) * 0.75)]
    later = clean.games.where(F.col("game_date") >= F.lit(day)).select("game_id", F.lit(True).alias("later"))
    # Scans of later games are emptied for the test.
    emptied = clean.attendance.join(later, "game_id", "left").withColumn(
        "tickets_scanned", F.when(F.col("later"), 0).otherwise(F.col("tickets_scanned"))).drop("later")

    def chances(scans):
        scored = forecasts.no_show_risk(clean.fans, clean.games, clean.sales_unimputed, scans)
        held = scored.join(clean.games.where(F.col("game_date") <= F.lit(day)).select("game_id"), "game_id")
        return {r["transaction_id"]: round(r["no_show_chance"], 9) for r in held.collect()}

    assert chances(clean.attendance) == chances(emptied)


def test_scans_are_read_once_for_all_steps(spark, sf001):
    clean = CleanTables(read_raw(spark, sf001))
    read = spark.sparkContext.accumulator(0)

    def counted(tickets):
        read.add(1)
        return tickets

    scans = clean.attendance.withColumn("tickets_scanned", F.udf(counted, "long")("tickets_scanned"))
    forecasts.no_show_risk(clean.fans, clean.games, clean.sales_unimputed, scans).collect()
    assert read.value == clean.attendance.count()
