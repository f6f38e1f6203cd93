"""The season as it stood on an earlier day, and how fans moved between segments since."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.numeric import round_ratio, sql_round_ratio
from turnstile.operators.segments import SEGMENTS_CTES


@dataclass(frozen=True)
class SeasonSoFar:
    """Clean tables that hold only the games up to a day, with their sales and scans. Fans and messages stay."""

    fans: DataFrame
    games: DataFrame
    ticket_sales: DataFrame
    attendance: DataFrame
    campaign_responses: DataFrame


def season_until(clean, last_day: date | None) -> SeasonSoFar:
    games = clean.games.where(F.col("game_date") <= F.lit(last_day))
    played = games.select("game_id")
    return SeasonSoFar(clean.fans, games, clean.ticket_sales.join(played, "game_id", "left_semi"),
                       clean.attendance.join(played, "game_id", "left_semi"), clean.campaign_responses)


def days_before_end(games: DataFrame, days: int) -> date | None:
    """The day ``days`` before the last game; null without games."""
    return games.agg(F.date_sub(F.max("game_date"), days).alias("day")).first()["day"]


def segment_migration(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Fans per pair of earlier and later segment, with their share of the earlier one and their spend in both."""
    spend = F.col("total_spend").cast("decimal(20,2)")
    before = earlier.select("fan_id", F.col("segment").alias("from_segment"), spend.alias("from_spend"))
    after = later.select("fan_id", F.col("segment").alias("to_segment"), spend.alias("to_spend"))
    pairs = before.join(after, "fan_id").groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("fans"), F.sum("from_spend").cast("double").alias("from_spend"), F.sum("to_spend").cast("double").alias("to_spend"))
    sizes = pairs.groupBy("from_segment").agg(F.sum("fans").alias("size"))
    return pairs.join(sizes, "from_segment").select(
        "from_segment", "to_segment", "fans", round_ratio(100 * F.col("fans"), F.col("size"), 1).alias("pct_of_from"), "from_spend", "to_spend")


#: The segment table over all games and over those up to 60 days before the last one.
REFERENCE_SQL = {
    "segment_migration": f"""
        , all_games AS (SELECT * FROM clean_games), all_sales AS (SELECT * FROM clean_sales), all_scans AS (SELECT * FROM clean_attendance),
        later AS (WITH one AS (SELECT 1) {SEGMENTS_CTES} SELECT * FROM segments),
        earlier AS (
            WITH clean_games AS (SELECT * FROM all_games WHERE game_date <= (SELECT max(game_date) - 60 FROM all_games)),
            clean_sales AS (SELECT * FROM all_sales WHERE game_id IN (SELECT game_id FROM clean_games)),
            clean_attendance AS (SELECT * FROM all_scans WHERE game_id IN (SELECT game_id FROM clean_games))
            {SEGMENTS_CTES} SELECT * FROM segments),
        moved AS (
            SELECT e.segment AS a, l.segment AS b, count(*) AS fans, sum(CAST(e.total_spend AS DECIMAL(20, 2))) AS early,
                   sum(CAST(l.total_spend AS DECIMAL(20, 2))) AS late
            FROM earlier e JOIN later l USING (fan_id) GROUP BY ALL)
        SELECT a, b, fans, {sql_round_ratio('100 * fans', 'CAST(sum(fans) OVER (PARTITION BY a) AS BIGINT)', 1)}, CAST(early AS DOUBLE), CAST(late AS DOUBLE)
        FROM moved
    """,
}
