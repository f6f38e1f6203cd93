"""Readers for the raw tables.

Each table lives at ``<base>/<name>.<format>`` (a file or a folder of part files). Readers apply the declared
schema; text formats are read as strings and converted with ``try_cast`` so that a malformed value becomes null
instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from turnstile.functions.text import blank_to_null
from turnstile.sources.schemas import RAW_SCHEMAS, TICKET_SALES


class Tables(dict):
    """A name to DataFrame mapping with attribute access (``tables.ticket_sales``)."""

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def replace(self, **changes: DataFrame) -> Tables:
        out = Tables(self)
        out.update(changes)
        return out


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_typed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with the declared column types; values that do not fit become null."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
        reader = spark.read.schema(text_schema)
        if fmt == "csv":
            df = reader.options(header=True, encoding="UTF-8", ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False).csv(path)
        else:
            df = reader.format(fmt).load(path)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    return read_typed(spark, table_path(base, name, fmt), RAW_SCHEMAS[name], fmt)


def read_raw(spark: SparkSession, base: str, names: Iterable[str] | None = None, fmt: str = "parquet") -> Tables:
    """Read the raw tables (all ten by default) with their declared schemas. Nothing is scanned until used."""
    wanted = list(names) if names is not None else list(RAW_SCHEMAS)
    return Tables({name: read_table(spark, base, name, fmt) for name in wanted})


def read_typed_raw_sales(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Raw sales with declared types, every row kept; blank campaign ids become null."""
    df = read_typed(spark, table_path(base, "ticket_sales", fmt), TICKET_SALES, fmt)
    return df.withColumn("campaign_id", blank_to_null(F.col("campaign_id")))
