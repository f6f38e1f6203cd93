"""Conversion propensity judges a message only by what was known on the day of sending."""

from __future__ import annotations

import datetime as dt

from turnstile.operators.propensity import FEATURES, fan_days, known_before


def _day(n: int) -> dt.date:
    return dt.date(2031, 10, n)


def _history(spark, sales):
    """Features of messages to F1 on 10 October and to F2, who is new; all rows are made up for the test."""
    games = spark.createDataFrame([("G1", _day(5)), ("G2", _day(10))], "game_id string, game_date date")
    scans = spark.createDataFrame([("F1", "G1", 2), ("F1", "G2", 7)], "fan_id string, game_id string, tickets_scanned long")
    sent = spark.createDataFrame(
        [("F1", _day(1), _day(3), 1, 1), ("F1", _day(8), _day(12), 1, 1), ("F1", _day(10), _day(12), 1, 1)],
        "fan_id string, send_date date, end_date date, opened long, clicked long")
    sold = spark.createDataFrame(sales, "fan_id string, purchase_date date, quantity long, ticket_revenue double")
    asked = spark.createDataFrame([("F1", _day(10), 1.0), ("F2", _day(10), 0.0)], "fan_id string, day date, label double")
    rows = known_before(asked, fan_days(games, sold, scans, sent)).collect()
    return {r["fan_id"]: tuple(r[c] for c in FEATURES) for r in rows}


def test_history_ends_the_day_before_the_message(spark):
    past = [("F1", _day(2), 2, 50.0), ("F1", _day(2), 1, 20.0), ("F1", _day(6), 1, None)]
    known = _history(spark, past)
    # tickets, spend, purchase days, scanned, messages, opened, clicked, days since the last purchase
    assert known == {"F1": (4.0, 70.0, 2.0, 2.0, 2.0, 1.0, 1.0, 4.0), "F2": (0.0,) * 7 + (365.0,)}
    later = [("F1", _day(10), 9, 900.0), ("F1", _day(11), 9, 900.0), ("F2", _day(10), 1, 10.0), ("F1", None, 5, 5.0)]
    assert _history(spark, past + later) == known
