"""Feed ingestion across several landing files and a restart matches the batch definition."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from turnstile import jobs
from turnstile.operators.cleaning import dedupe_sales, is_invalid_quantity, keep_first, normalise_sales_labels
from turnstile.sources.readers import read_table
from turnstile.streaming import feeds


def _land(df, folder: str, parts: int) -> None:
    """Write the table as ``parts`` landing files in arrival (ingested_at) order, one folder per file."""
    ordered = df.withColumn("__bucket", F.ntile(parts).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("ingested_at")))
    for i in range(1, parts + 1):
        ordered.where(F.col("__bucket") == i).drop("__bucket").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:03d}"))


def test_sales_ingest_with_restart_matches_batch_cleaning(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "ticket_sales")
    landing = os.path.join(scratch_dir, "landing")
    _land(raw, landing, 4)
    source = os.path.join(landing, "*")
    table, ckpt = os.path.join(scratch_dir, "sales"), os.path.join(scratch_dir, "ckpt")
    feeds.ingest_sales(spark, source, table, ckpt, max_files_per_trigger=1)
    # A second run with the same checkpoint finds nothing new and must not add rows.
    feeds.ingest_sales(spark, source, table, ckpt, max_files_per_trigger=1)
    got = feeds.clean_sales_table(spark, table)
    first = dedupe_sales(raw)
    want = normalise_sales_labels(first.where(~is_invalid_quantity(F.col("quantity")))).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_scans_wait_for_late_sales(spark, sf001, scratch_dir):
    sales = read_table(spark, sf001, "ticket_sales")
    scans = read_table(spark, sf001, "attendance")
    sales_landing, scan_landing = os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "a")
    early = sales.where(F.col("purchase_date") < "2031-10-01")
    late = sales.where(F.col("purchase_date") >= "2031-10-01")
    early.write.parquet(os.path.join(sales_landing, "p1"))
    scans.write.parquet(os.path.join(scan_landing, "p1"))
    sales_table, scan_table = os.path.join(scratch_dir, "st"), os.path.join(scratch_dir, "at")
    feeds.ingest_sales(spark, os.path.join(sales_landing, "*"), sales_table, os.path.join(scratch_dir, "c1"))
    feeds.ingest_scans(spark, os.path.join(scan_landing, "*"), sales_table, scan_table, os.path.join(scratch_dir, "c2"))
    late.write.parquet(os.path.join(sales_landing, "p2"))
    feeds.ingest_sales(spark, os.path.join(sales_landing, "*"), sales_table, os.path.join(scratch_dir, "c1"))
    # An empty landing file triggers a batch that re-checks the pending scans.
    scans.limit(0).write.parquet(os.path.join(scan_landing, "p2"))
    feeds.ingest_scans(spark, os.path.join(scan_landing, "*"), sales_table, scan_table, os.path.join(scratch_dir, "c2"))
    got = {r["game_id"]: (r["scans"], r["tickets_scanned"]) for r in feeds.scans_by_game(spark, scan_table, sales_table).collect()}
    known = feeds.clean_sales_table(spark, sales_table).select("transaction_id")
    want = {r["game_id"]: (r["n"], r["t"]) for r in scans.join(known, "transaction_id", "left_semi")
            .groupBy("game_id").agg(F.count(F.lit(1)).alias("n"), F.sum("tickets_scanned").alias("t")).collect()}
    assert got == want


def test_daily_sales_count_the_first_arrival(spark, sf001, scratch_dir):
    sale = read_table(spark, sf001, "ticket_sales").where("quantity > 0").limit(1).withColumn("quantity", F.lit(2).cast("int"))
    later = sale.withColumn("quantity", F.lit(5).cast("int")).withColumn("ingested_at", F.expr("ingested_at + INTERVAL 1 DAY"))
    source, table = os.path.join(scratch_dir, "resent"), os.path.join(scratch_dir, "resent_sales")
    later.union(sale).coalesce(1).write.parquet(source)
    feeds.ingest_sales(spark, source, table, os.path.join(scratch_dir, "resent_checkpoint"))
    assert [(r.transactions, r.tickets) for r in feeds.daily_sales(feeds.clean_sales_table(spark, table)).collect()] == [(1, 2)]


def test_jobs_resume_in_their_output_folder(spark, sf001, scratch_dir):
    source, output = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "resumed")
    sales, scans = read_table(spark, sf001, "ticket_sales"), read_table(spark, sf001, "attendance")
    half = F.crc32(F.col("transaction_id").cast("binary")) % 2
    sales.where(half == 0).write.parquet(f"{source}/ticket_sales.parquet")
    scans.write.parquet(f"{source}/attendance.parquet")
    before = jobs.attendance_stream_ingest(spark, source, output).agg(F.sum("scans")).first()[0]
    sales.where(half == 1).write.mode("append").parquet(f"{source}/ticket_sales.parquet")
    # Only sales have landed since; the scans that waited for them count now.
    after = jobs.attendance_stream_ingest(spark, source, output)
    assert after.agg(F.sum("scans")).first()[0] > before
    assert sorted(after.collect()) == sorted(jobs.attendance_stream_ingest(spark, source).collect())


def test_lost_history_is_an_error(spark, sf001, scratch_dir):
    sales = read_table(spark, sf001, "ticket_sales")
    source, table, checkpoint = (os.path.join(scratch_dir, name) for name in ("landed", "first_place", "progress"))
    sales.limit(50).write.parquet(f"{source}/one")
    feeds.ingest_sales(spark, f"{source}/*", table, checkpoint)
    sales.limit(60).write.parquet(f"{source}/two")
    with pytest.raises(StreamingQueryException):
        feeds.ingest_sales(spark, f"{source}/*", os.path.join(scratch_dir, "elsewhere"), checkpoint)


def test_a_batch_is_worked_out_once(spark, sf001, scratch_dir, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(game):
        seen.add(1)
        return game

    def first(*args):
        return keep_first(*args).withColumn("game_id", F.udf(counted, "string")("game_id"))

    monkeypatch.setattr(feeds, "keep_first", first)
    jobs.attendance_stream_ingest(spark, sf001, scratch_dir)
    sales, scans = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("ticket_sales", "attendance"))
    assert seen.value == sales.select("transaction_id").distinct().count() + scans.select("attendance_id").distinct().count()
