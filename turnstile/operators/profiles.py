"""Fan dimension upserts: merge incoming profile records so each fan holds its latest profile."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.text import standardize_city
from turnstile.operators.cleaning import keep_first
from turnstile.sources.schemas import FANS


def latest_profiles(records: DataFrame) -> DataFrame:
    """One row per fan_id from its latest record, city standardized; independent of order and batching."""
    latest = keep_first(records, "fan_id", [F.col("updated_at").desc_nulls_last()])
    return latest.withColumn("city", standardize_city(F.col("city"))).select(*FANS.fieldNames())


def upsert_fans(spark: SparkSession, updates: DataFrame, table: str, version: int) -> DataFrame:
    """Merge ``updates`` into the fan table stored at ``table/version=<n>`` and write version ``version``.

    The merge keeps, per fan, the record with the latest updated_at among the stored row and the updates, so
    replaying the same records (in any order or batching) leaves the table unchanged. Each version is written to
    its own folder, so readers of the previous version are never disturbed. Version 0 starts the table; a later one
    raises if its predecessor cannot be read.
    """
    previous = os.path.join(table, f"version={version - 1}")
    current = spark.read.schema(FANS).parquet(previous) if version > 0 else spark.createDataFrame([], FANS)
    merged = latest_profiles(current.unionByName(updates.select(*FANS.fieldNames())))
    target = os.path.join(table, f"version={version}")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(FANS).parquet(target)
