"""Writers and SQL registration for clean tables, analysis results and findings."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators.summaries import fan_summary, game_summary


def write_tables(tables: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet") -> None:
    """Replace each table under ``out_dir/<name>`` in the given format (CSV gets a header)."""
    for name, df in tables.items():
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            # Keep text exactly (padding included) and timestamps to the microsecond.
            writer = writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                                    timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        writer.save(os.path.join(out_dir, name))


def register_views(spark: SparkSession, clean, segments: DataFrame | None = None) -> list[str]:
    """Make the clean tables, the segment table and both summaries queryable by name with ``spark.sql``."""
    views = {name: clean[name] for name in ("fans", "games", "ticket_sales", "attendance", "campaigns",
                                            "campaign_responses", "sponsorship")}
    views["v_game_summary"] = game_summary(clean.games, clean.ticket_sales, clean.attendance)
    views["v_fan_summary"] = fan_summary(clean.fans, clean.games, clean.ticket_sales, clean.attendance,
                                         clean.campaign_responses)
    if segments is not None:
        views["fan_segments"] = segments
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def export_results(results: Mapping[str, DataFrame], out_dir: str) -> None:
    """One ordered CSV output with a header per analysis; the sort of each result is kept across part files."""
    for name, df in results.items():
        df.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, name))


def export_findings(df: DataFrame, path: str) -> None:
    """Write a findings frame (a handful of rows) as JSON in a single file."""
    df.coalesce(1).write.mode("overwrite").json(path)
