"""Readers, writers and SQL views: a CSV round trip keeps types, and views answer SQL by name."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from turnstile.operators.cleaning import CleanTables
from turnstile.sources.readers import read_raw, read_table, read_typed
from turnstile.sources.schemas import TICKET_SALES
from turnstile.sources.writers import register_views, write_tables


def test_csv_round_trip_keeps_declared_types(spark, sf001, scratch_dir):
    sales = read_table(spark, sf001, "ticket_sales")
    write_tables({"ticket_sales.csv": sales}, scratch_dir, fmt="csv")
    back = read_typed(spark, os.path.join(scratch_dir, "ticket_sales.csv"), TICKET_SALES, fmt="csv")
    assert back.schema == sales.schema
    # CSV cannot tell an empty campaign id from a missing one; both read back as null.
    sales = sales.withColumn("campaign_id", F.when(F.col("campaign_id") != "", F.col("campaign_id")))
    assert back.exceptAll(sales).count() == 0 and sales.exceptAll(back).count() == 0


def test_malformed_csv_values_become_null(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w") as f:
        # Made-up rows for the test; the second has an unreadable quantity and date.
        f.write("transaction_id,fan_id,game_id,ticket_type,seat_section,quantity,ticket_revenue,purchase_date,"
                "purchase_channel,campaign_id,ingested_at\n")
        f.write("T1,F1,G1,Single Game,Lower,2,20.50,2031-10-01,Website,,2031-10-01T10:00:00Z\n")
        f.write("T2,F1,G1,Single Game,Lower,two,abc,someday,Website,C1,2031-10-01T11:00:00Z\n")
    rows = {r["transaction_id"]: r for r in read_typed(spark, path, TICKET_SALES, fmt="csv").collect()}
    assert rows["T1"]["quantity"] == 2 and float(rows["T1"]["ticket_revenue"]) == 20.5
    assert rows["T2"]["quantity"] is None and rows["T2"]["purchase_date"] is None


def test_views_answer_sql_by_name(spark, sf001):
    clean = CleanTables(read_raw(spark, sf001))
    names = register_views(spark, clean)
    assert {"v_game_summary", "v_fan_summary", "ticket_sales"} <= set(names)
    assert spark.sql("SELECT count(*) AS n FROM v_game_summary").collect()[0]["n"] == 41
    fans = spark.sql("SELECT count(*) AS n FROM v_fan_summary").collect()[0]["n"]
    assert fans == clean.fans.count()
