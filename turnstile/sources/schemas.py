"""Declared schemas of the raw input tables. One schema per table; readers never infer types."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T = StringType(), LongType(), DateType(), TimestampType()

FANS = _schema(
    ("fan_id", S), ("age_group", S), ("city", S), ("acquisition_channel", S), ("membership_status", S),
    ("join_date", D), ("updated_at", T),
)
GAMES = _schema(
    ("game_id", S), ("opponent", S), ("game_date", D), ("weekday", S), ("game_type", S), ("home_away", S),
    ("opponent_tier", S), ("capacity", L),
)
OPPONENTS = _schema(("opponent", S), ("opponent_tier", S))
SECTION_PRICES = _schema(("seat_section", S), ("base_price", MONEY))
ACTIVATION_RATES = _schema(("activation_name", S), ("cpm", MONEY))
TICKET_SALES = _schema(
    ("transaction_id", S), ("fan_id", S), ("game_id", S), ("ticket_type", S), ("seat_section", S),
    ("quantity", L), ("ticket_revenue", MONEY), ("purchase_date", D), ("purchase_channel", S),
    ("campaign_id", S), ("ingested_at", T),
)
ATTENDANCE = _schema(
    ("attendance_id", S), ("transaction_id", S), ("fan_id", S), ("game_id", S), ("tickets_scanned", L),
    ("scanned_flag", L), ("ingested_at", T),
)
CAMPAIGNS = _schema(
    ("campaign_id", S), ("campaign_name", S), ("campaign_type", S), ("channel", S), ("target_segment", S),
    ("send_date", D), ("end_date", D), ("cost", MONEY), ("impressions", L), ("clicks", L), ("conversions", L),
    ("revenue_generated", MONEY),
)
CAMPAIGN_RESPONSES = _schema(
    ("response_id", S), ("campaign_id", S), ("fan_id", S), ("opened", L), ("clicked", L), ("converted", L),
)
SPONSORSHIP = _schema(
    ("sponsorship_id", S), ("sponsor_id", S), ("sponsor_name", S), ("activation_name", S), ("game_id", S),
    ("impressions", L), ("engagements", L), ("estimated_value", MONEY),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "fans": FANS,
    "games": GAMES,
    "ticket_sales": TICKET_SALES,
    "attendance": ATTENDANCE,
    "campaigns": CAMPAIGNS,
    "campaign_responses": CAMPAIGN_RESPONSES,
    "sponsorship": SPONSORSHIP,
    "opponents": OPPONENTS,
    "section_prices": SECTION_PRICES,
    "activation_rates": ACTIVATION_RATES,
}

# The seven tables of the season model, in publishing order, with their primary keys.
CORE_TABLES = ("fans", "games", "ticket_sales", "attendance", "campaigns", "campaign_responses", "sponsorship")
PRIMARY_KEYS = {
    "fans": "fan_id",
    "games": "game_id",
    "campaigns": "campaign_id",
    "ticket_sales": "transaction_id",
    "attendance": "attendance_id",
    "campaign_responses": "response_id",
    "sponsorship": "sponsorship_id",
}
