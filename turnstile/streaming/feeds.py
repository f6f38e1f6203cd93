"""Structured Streaming ingestion of the sales and gate-scan feeds.

Each feed is a folder (or glob) of Parquet files that grows as rows land. Queries run with a checkpoint location,
so a stopped job resumes where it left off; micro-batch outputs are written to ``batch_id=<n>`` partitions with
overwrite, so a batch replayed after a failure replaces its own output instead of adding to it (exactly once).

* :func:`ingest_sales` keeps the first received row per transaction: rows already stored (clean or quarantined) are
  dropped, zero or negative quantities go to quarantine, labels are normalised.
* :func:`ingest_scans` admits a scan once its sale is in the clean sales table; scans whose sale is unknown wait in
  a pending set that is re-checked on every batch and every reading of the totals, so a late sale re-admits them.
* :func:`daily_sales` sums the ingested sales; :func:`hourly_scans` is a stateful streaming aggregation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from turnstile.functions.numeric import round_money
from turnstile.operators.cleaning import is_invalid_quantity, keep_first, normalise_sales_labels
from turnstile.sources.schemas import ATTENDANCE, TICKET_SALES

SALES_OUTPUT = ("transaction_id", "fan_id", "game_id", "ticket_type", "seat_section", "quantity", "ticket_revenue",
                "purchase_date", "purchase_channel", "campaign_id")


def _stored(spark: SparkSession, path: str, schema: StructType, exclude_batch: int | None = None) -> DataFrame:
    """Rows of a batch-partitioned table, without the given batch (so a replayed batch ignores its own output).

    Only before the first batch may the table be missing. History that is gone or can't be read later on is an error:
    taken as empty, it would let earlier rows count again.
    """
    read_schema = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])
    try:
        df = spark.read.schema(read_schema).parquet(path)
    except AnalysisException as error:
        if exclude_batch or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if exclude_batch is not None:
        df = df.where(F.col("batch_id") != exclude_batch)
    return df.drop("batch_id")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


@contextmanager
def _kept(df: DataFrame) -> Iterator[DataFrame]:
    """Rows of a batch that go to two tables, worked out once and kept until both are written."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _run(query_builder, checkpoint: str, foreach=None, output_mode: str = "append"):
    writer = query_builder.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if foreach is not None:
        writer = writer.foreachBatch(foreach)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TICKET_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_sales(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Append the first received row of every new transaction to ``table/clean`` or ``table/quarantine``."""
    clean_path, quarantine_path = os.path.join(table, "clean"), os.path.join(table, "quarantine")
    stored_schema = StructType(TICKET_SALES.fields)

    def process(batch: DataFrame, batch_id: int) -> None:
        first = keep_first(batch, "transaction_id", [F.col("ingested_at").asc_nulls_last()])
        seen = _stored(spark, clean_path, StructType(stored_schema.fields), batch_id).select("transaction_id").unionByName(
            _stored(spark, quarantine_path, StructType(stored_schema.fields), batch_id).select("transaction_id")
        )
        bad = is_invalid_quantity(F.col("quantity"))
        with _kept(first.join(seen, "transaction_id", "left_anti")) as fresh:
            _write_batch(normalise_sales_labels(fresh.where(~bad)), clean_path, batch_id)
            _write_batch(fresh.where(bad), quarantine_path, batch_id)

    _run(sales_stream(spark, source, max_files_per_trigger), checkpoint, process)


def clean_sales_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested clean sales, columns as the raw table without the load time."""
    return _stored(spark, os.path.join(table, "clean"), StructType(TICKET_SALES.fields)).select(*SALES_OUTPUT)


def ingest_scans(spark: SparkSession, source: str, sales_table: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Admit scans whose sale is known; keep the others pending and re-check them every batch."""
    accepted_path, pending_root = os.path.join(table, "accepted"), os.path.join(table, "pending")
    reader = spark.readStream.schema(ATTENDANCE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted = _stored(spark, accepted_path, StructType(ATTENDANCE.fields), batch_id)
        previous = _latest_pending(spark, pending_root, batch_id)
        candidates = keep_first(batch.unionByName(previous), "attendance_id", [F.col("ingested_at").asc_nulls_last()])
        candidates = candidates.join(accepted.select("attendance_id"), "attendance_id", "left_anti")
        known = _stored(spark, os.path.join(sales_table, "clean"), StructType(TICKET_SALES.fields)).select(
            "transaction_id", F.lit(True).alias("__known")
        )
        with _kept(candidates.join(known, "transaction_id", "left")) as scans:
            _write_batch(scans.where("__known").drop("__known"), accepted_path, batch_id)
            _write_batch(scans.where("__known IS NULL").drop("__known"), pending_root, batch_id)

    _run(reader.parquet(source), checkpoint, process)


def _latest_pending(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The pending scans as left by the last batch (before batch ``before``)."""
    read_schema = StructType(list(ATTENDANCE.fields) + [StructField("batch_id", LongType(), True)])
    try:
        df = spark.read.schema(read_schema).parquet(root)
    except AnalysisException as error:
        if before or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ATTENDANCE)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    last = df.agg(F.max("batch_id").alias("__b"))
    return df.join(last, F.col("batch_id") == F.col("__b")).select(*ATTENDANCE.fieldNames())


def scans_by_game(spark: SparkSession, table: str, sales_table: str) -> DataFrame:
    """Scans, scanned tickets and scanned transactions per game over the admitted scans.

    Scans that wait for their sale count as soon as it has arrived, whether new scans have landed since or not.
    """
    waiting = _latest_pending(spark, os.path.join(table, "pending"))
    accepted = _stored(spark, os.path.join(table, "accepted"), StructType(ATTENDANCE.fields)).unionByName(
        waiting.join(clean_sales_table(spark, sales_table).select("transaction_id"), "transaction_id", "left_semi"))
    return accepted.groupBy("game_id").agg(
        F.count(F.lit(1)).cast("long").alias("scans"),
        F.sum("tickets_scanned").cast("long").alias("tickets_scanned"),
        F.count_if(F.col("scanned_flag") == 1).cast("long").alias("fans_scanned"),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Transactions, tickets and revenue per game and purchase day of the ingested sales.

    Ingestion stores the first arrival of each transaction once, so re-sent copies never count, and late arrivals
    count in their purchase day.
    """
    return sales.groupBy("game_id", "purchase_date").agg(
        F.count(F.lit(1)).cast("long").alias("transactions"), F.sum("quantity").cast("long").alias("tickets"),
        round_money(F.sum("ticket_revenue")).alias("revenue"),
    )


def hourly_scans(spark: SparkSession, source: str, output: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Scan rows and scanned tickets per game and UTC arrival hour, every row counted in its own hour."""
    reader = spark.readStream.schema(ATTENDANCE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ingested_at") / 3600) * 3600)
    agg = reader.parquet(source).groupBy("game_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("scan_rows"), F.sum("tickets_scanned").cast("long").alias("tickets_scanned")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    _run(agg, checkpoint, publish, output_mode="complete")
