"""Per-game and per-fan summaries, recency, engagement, season halves and the game calendar.

Facts are always aggregated before they are joined, so sales never multiply scans or messages. The per-fan sales
figures and the season-half flags come from one pre-aggregate per (fan, game), which keeps the guest checkout
account (a large share of all sales) from landing whole in one task: map-side partial aggregation collapses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.config import SEASON_TICKET
from turnstile.functions.numeric import div, round_half_up, round_money


def game_summary(games: DataFrame, sales: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per game with at least one sale and one scan row: totals, price and the three 4-dp ratios."""
    sold = sales.groupBy("game_id").agg(
        F.sum("quantity").alias("tickets_sold"), F.sum("ticket_revenue").alias("__revenue")
    )
    scanned = attendance.groupBy("game_id").agg(F.sum("tickets_scanned").alias("tickets_scanned"))
    joined = games.join(sold, "game_id").join(scanned, "game_id")
    return joined.select(
        "game_id", "game_date", "opponent", "opponent_tier", "weekday", "day_type", "game_type", "capacity",
        F.col("tickets_sold").cast("long").alias("tickets_sold"),
        F.col("tickets_scanned").cast("long").alias("tickets_scanned"),
        round_money("__revenue").alias("ticket_revenue"),
        round_half_up(div("__revenue", "tickets_sold"), 2).alias("avg_ticket_price"),
        round_half_up(div("tickets_sold", "capacity"), 4).alias("sell_through"),
        round_half_up(div("tickets_scanned", "tickets_sold"), 4).alias("attendance_rate"),
        round_half_up(F.lit(1.0) - div("tickets_scanned", "tickets_sold"), 4).alias("no_show_rate"),
        (F.col("capacity") - F.col("tickets_sold")).cast("long").alias("unsold_seats"),
    )


def numbered_games(games: DataFrame) -> DataFrame:
    """Games numbered 1..N by date then id, with N and the half (1 for number <= N div 2, else 2).

    Games are a dimension (tens per season), so a single ordered window is fine here.
    """
    w = Window.orderBy("game_date", "game_id")
    numbered = games.select("game_id", "game_date", F.row_number().over(w).alias("game_number"))
    numbered = numbered.withColumn("n_games", F.count(F.lit(1)).over(Window.partitionBy()))
    half = F.when(F.col("game_number") <= F.floor(F.col("n_games") / 2), 1).otherwise(2)
    return numbered.withColumn("half", half)


def fan_game_rollup(sales: DataFrame, games: DataFrame) -> DataFrame:
    """One row per (fan, game) with sales: tickets, spend (decimal), whether any non-season ticket was bought,
    the game's date and its season half."""
    per_pair = sales.groupBy("fan_id", "game_id").agg(
        F.sum("quantity").alias("tickets"),
        F.sum("ticket_revenue").alias("spend"),
        F.max((F.col("ticket_type") != F.lit(SEASON_TICKET)).cast("int")).alias("non_season"),
    )
    return per_pair.join(numbered_games(games).select("game_id", "game_date", "half"), "game_id", "left")


def season_half_flags(sales: DataFrame, games: DataFrame) -> DataFrame:
    """Fans with a non-season sale, flagged for buying in the first and in the second half of the season."""
    rollup = fan_game_rollup(sales.where(F.col("ticket_type") != F.lit(SEASON_TICKET)), games)
    return rollup.groupBy("fan_id").agg(
        F.max(F.when(F.col("half") == 1, 1).otherwise(0)).cast("long").alias("bought_first_half"),
        F.max(F.when(F.col("half") == 2, 1).otherwise(0)).cast("long").alias("bought_second_half"),
    )


def fan_summary(
    fans: DataFrame, games: DataFrame, sales: DataFrame, attendance: DataFrame, responses: DataFrame,
    with_halves: bool = False,
) -> DataFrame:
    """Per clean fan: purchase, attendance and messaging totals (0 when absent), last game date.

    With ``with_halves`` the season-half flags ride along from the same (fan, game) aggregate.
    """
    rollup = fan_game_rollup(sales, games)
    non_season = F.col("non_season") == 1
    bought = rollup.groupBy("fan_id").agg(
        F.count(F.lit(1)).alias("games_purchased"),
        F.sum("tickets").alias("tickets_purchased"),
        F.sum("spend").alias("spend"),
        F.max("game_date").alias("last_game_date"),
        F.max(F.when(non_season & (F.col("half") == 1), 1).otherwise(0)).alias("bought_first_half"),
        F.max(F.when(non_season & (F.col("half") == 2), 1).otherwise(0)).alias("bought_second_half"),
    )
    scans = attendance.groupBy("fan_id").agg(
        F.sum("scanned_flag").alias("games_attended"), F.sum("tickets_scanned").alias("tickets_scanned")
    )
    messages = responses.groupBy("fan_id").agg(
        F.count(F.lit(1)).alias("messages_received"),
        F.sum("opened").alias("messages_opened"),
        F.sum("converted").alias("campaign_conversions"),
    )
    joined = fans.select("fan_id", "membership_status").join(bought, "fan_id", "left").join(
        scans, "fan_id", "left"
    ).join(messages, "fan_id", "left")

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    cols = [
        "fan_id", "membership_status", zero("games_purchased"), zero("tickets_purchased"),
        round_money(F.coalesce(F.col("spend"), F.lit(0).cast("decimal(18,2)"))).alias("total_spend"),
        "last_game_date", zero("games_attended"), zero("tickets_scanned"), zero("messages_received"),
        zero("messages_opened"), zero("campaign_conversions"),
    ]
    if with_halves:
        cols += [zero("bought_first_half"), zero("bought_second_half")]
    return joined.select(*cols)


def season_end(games: DataFrame) -> DataFrame:
    """One row: the latest game date of all games."""
    return games.agg(F.max("game_date").alias("season_end"))


def add_recency(summary: DataFrame, games: DataFrame) -> DataFrame:
    """recency_days from the fan's last purchased game to the season's last game (null without sales)."""
    end = season_end(games)
    return summary.crossJoin(F.broadcast(end)).withColumn(
        "recency_days", F.datediff("season_end", "last_game_date").cast("long")
    ).drop("season_end")


def add_engagement(summary: DataFrame, weights: tuple[float, float] = (0.6, 0.4)) -> DataFrame:
    """attendance_rate (buyers only, unrounded), open_rate (0 without messages) and engagement_score 0-100,
    rounded half to even from the unrounded rate; 0 for non-buyers."""
    w_att, w_open = weights
    buyer = F.col("games_purchased") > 0
    rate = F.when(buyer, div("tickets_scanned", "tickets_purchased"))
    open_rate = F.coalesce(div("messages_opened", "messages_received"), F.lit(0.0))
    raw_score = F.lit(100.0) * (F.lit(w_att) * F.coalesce(F.col("attendance_rate"), F.lit(0.0))
                                + F.lit(w_open) * F.col("open_rate"))
    return summary.withColumn("attendance_rate", rate).withColumn("open_rate", open_rate).withColumn(
        "engagement_score", F.when(buyer, F.bround(raw_score, 0)).otherwise(F.lit(0)).cast("long")
    )


def game_calendar(games: DataFrame) -> DataFrame:
    """Display label ('Oct 07 Opponent'), month label ('Oct 2031'), month sort (yyyymm) and weekday sort (Mon=1)."""
    d = F.col("game_date")
    return games.select(
        "game_id",
        F.concat_ws(" ", F.date_format(d, "MMM"), F.date_format(d, "dd"), F.col("opponent")).alias("game_label"),
        F.concat_ws(" ", F.date_format(d, "MMM"), F.date_format(d, "yyyy")).alias("month_label"),
        (F.year(d) * 100 + F.month(d)).cast("long").alias("month_sort"),
        (F.weekday(d) + 1).cast("long").alias("weekday_sort"),
    )
