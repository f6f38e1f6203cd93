"""Batch reports over the raw feeds: arrival delays of sales rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of an instant, whatever the session time zone."""
    return F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("long")


def day_number(d: Column) -> Column:
    return F.datediff(d, F.lit("1970-01-01").cast("date")).cast("long")


def late_arrivals(sales: DataFrame, late_days: int = 2) -> DataFrame:
    """Per purchase day: raw rows, rows that landed ``late_days`` or more UTC days later, and the largest delay."""
    delay = utc_day_number(F.col("ingested_at")) - day_number(F.col("purchase_date"))
    return sales.groupBy("purchase_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(delay >= late_days).cast("long").alias("late_rows"),
        F.max(delay).cast("long").alias("max_delay_days"),
    )


# Reference SQL of the arrival report over the raw sales table.
REFERENCE_SQL = {
    "late_arrivals_report": """
        SELECT purchase_date, CAST(count(*) AS BIGINT) AS rows,
               CAST(count(*) FILTER (WHERE CAST(floor(epoch(ingested_at) / 86400) AS BIGINT)
                                          - (purchase_date - DATE '1970-01-01') >= 2) AS BIGINT) AS late_rows,
               CAST(max(CAST(floor(epoch(ingested_at) / 86400) AS BIGINT) - (purchase_date - DATE '1970-01-01'))
                    AS BIGINT) AS max_delay_days
        FROM ticket_sales GROUP BY purchase_date
    """,
}

# Batch statements of what the streaming jobs hold once every row has arrived (after the clean tables prefix).
REFERENCE_SQL.update({
    "sales_stream_ingest": """
        SELECT transaction_id, fan_id, game_id, ticket_type, seat_section, quantity, ticket_revenue, purchase_date,
               purchase_channel, campaign_id
        FROM valid_sales
    """,
    "attendance_stream_ingest": """
        SELECT game_id, CAST(count(*) AS BIGINT) AS scans, CAST(sum(tickets_scanned) AS BIGINT) AS tickets_scanned,
               CAST(count(*) FILTER (WHERE scanned_flag = 1) AS BIGINT) AS fans_scanned
        FROM attendance WHERE transaction_id IN (SELECT transaction_id FROM valid_sales) GROUP BY game_id
    """,
    "daily_sales_by_game": """
        SELECT game_id, purchase_date, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(quantity) AS BIGINT) AS tickets,
               CAST(round(sum(ticket_revenue), 2) AS DOUBLE) AS revenue
        FROM valid_sales GROUP BY game_id, purchase_date
    """,
    "hourly_gate_scans": """
        SELECT game_id, CAST(to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS TIMESTAMP) AS hour,
               CAST(count(*) AS BIGINT) AS scan_rows, CAST(sum(tickets_scanned) AS BIGINT) AS tickets_scanned
        FROM attendance GROUP BY 1, 2
    """,
    "read_typed_raw_sales": """
        SELECT * REPLACE (CASE WHEN campaign_id IS NULL OR regexp_full_match(campaign_id, '{ws}*') THEN NULL
                               ELSE campaign_id END AS campaign_id)
        FROM ticket_sales
    """,
})


def _fill_ws() -> None:
    from turnstile.operators.reference_tables import WS

    REFERENCE_SQL["read_typed_raw_sales"] = REFERENCE_SQL["read_typed_raw_sales"].replace("{ws}", WS)


_fill_ws()
