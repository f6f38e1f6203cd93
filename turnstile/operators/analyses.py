"""The twelve season analyses.

Each returns an ordered DataFrame with the columns of its export file. Percentages are 100 x the ratio; rounding is
half away from zero. Means of already-rounded per-game values are taken over decimals so that they do not depend on
the order rows are added in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile import config as C
from turnstile.functions.numeric import (
    div, exact_mean, pct, round_half_up, round_money, round_ratio, scaled_units, sql_div, sql_round, sql_round_ratio,
)
from turnstile.functions.ranking import global_rank, ntile_from_rank


def _money(c: str) -> Column:
    return F.col(c).cast("decimal(18,2)")


def _avg_exact(c: str, scale: int = 4) -> Column:
    """Mean of rounded doubles, summed as decimals."""
    return exact_mean(c, scale)


def season_kpis(games: DataFrame, sales: DataFrame, attendance: DataFrame, campaigns: DataFrame,
                sponsorship: DataFrame) -> DataFrame:
    """One row of headline figures. Campaign figures come from the stored campaign totals."""
    g = games.agg(F.count(F.lit(1)).alias("home_games"), F.sum("capacity").alias("capacity"))
    s = sales.agg(
        F.sum("quantity").alias("sold"), F.sum("ticket_revenue").alias("revenue"),
        F.count_distinct("fan_id").alias("unique_buyers"),
    )
    a = attendance.agg(F.sum("tickets_scanned").alias("scanned"))
    c = campaigns.agg(
        F.sum("conversions").alias("conversions"), F.sum("impressions").alias("impressions"),
        F.sum("revenue_generated").alias("campaign_revenue"),
    )
    p = sponsorship.agg(F.sum("engagements").alias("engagements"), F.sum("estimated_value").alias("value"))
    row = g.crossJoin(s).crossJoin(a).crossJoin(c).crossJoin(p)
    return row.select(
        F.col("home_games").cast("long"),
        F.col("sold").cast("long").alias("tickets_sold"),
        F.col("scanned").cast("long").alias("tickets_scanned"),
        round_money("revenue", 0).alias("ticket_revenue"),
        round_half_up(div("revenue", "home_games"), 0).alias("revenue_per_game"),
        round_half_up(div("revenue", "sold"), 2).alias("avg_ticket_price"),
        pct("sold", "capacity", 1).alias("sell_through_pct"),
        pct("scanned", "sold", 1).alias("attendance_rate_pct"),
        round_half_up(F.lit(100.0) * (F.lit(1.0) - div("scanned", "sold")), 1).alias("no_show_pct"),
        F.col("unique_buyers").cast("long"),
        round_half_up(div("revenue", "unique_buyers"), 0).alias("avg_spend_per_fan"),
        pct("conversions", "impressions", 2).alias("campaign_conversion_pct"),
        round_money("campaign_revenue", 0).alias("campaign_revenue"),
        F.col("engagements").cast("long").alias("sponsor_engagements"),
        round_money("value", 0).alias("partner_value"),
    )


def game_performance(summary: DataFrame) -> DataFrame:
    """Per game: sales, scans, unsold seats, revenue rank and sell-through against the mean, by date.

    ``summary`` is the game summary (one row per game), a dimension-sized table, so whole-table windows are fine.
    """
    everyone = Window.partitionBy()
    # 100 x (st - mean st) = (n * st4 - sum st4) / (100 n) in units of 10^-4 of sell-through: exact integers.
    st4 = scaled_units("sell_through", 4)
    gap = F.count(F.lit(1)).over(everyone) * st4 - F.sum(st4).over(everyone)
    out = summary.select(
        "game_id", "game_date", "opponent", "opponent_tier", "weekday", "game_type", "tickets_sold",
        "tickets_scanned", "unsold_seats",
        round_ratio(scaled_units("sell_through", 4), F.lit(100), 1).alias("sell_through_pct"),
        round_ratio(scaled_units("no_show_rate", 4), F.lit(100), 1).alias("no_show_pct"),
        "avg_ticket_price", "ticket_revenue",
        F.rank().over(Window.orderBy(F.col("ticket_revenue").desc())).cast("long").alias("revenue_rank"),
        round_ratio(gap, F.count(F.lit(1)).over(everyone) * F.lit(100), 1).alias("sell_through_vs_avg_pts"),
    )
    return out.orderBy("game_date", "game_id")


def tier_order(tier: Column) -> Column:
    return F.when(tier == "Marquee", 1).when(tier == "Standard", 2).otherwise(3)


def opponent_and_weekday(summary: DataFrame) -> DataFrame:
    """Unweighted means of per-game demand by opponent tier and day type.

    Means of already-rounded values are taken exactly: the values are summed as integer units and divided once,
    with half-away rounding of the exact quotient.
    """
    games = F.count(F.lit(1))
    out = summary.groupBy("opponent_tier", "day_type").agg(
        games.cast("long").alias("games"),
        round_ratio(F.sum(scaled_units("sell_through", 4)), games * F.lit(100), 1).alias("avg_sell_through_pct"),
        round_ratio(F.sum(scaled_units("no_show_rate", 4)), games * F.lit(100), 1).alias("avg_no_show_pct"),
        round_ratio(F.sum(scaled_units("avg_ticket_price", 2)), games * F.lit(100), 2).alias("avg_ticket_price"),
        round_ratio(F.sum(scaled_units("ticket_revenue", 2)), games * F.lit(100), 0).alias("avg_ticket_revenue"),
        round_ratio(F.sum("unsold_seats"), games, 0).alias("avg_unsold_seats"),
    )
    return out.orderBy(tier_order(F.col("opponent_tier")), "opponent_tier", "day_type")


def segment_value(segments: DataFrame) -> DataFrame:
    """Size, revenue share, spend, games, attendance, engagement and RFM per segment, revenue first."""
    return segment_totals(segments).orderBy(F.col("exact_revenue").desc(), "segment").drop("exact_revenue")


def segment_totals(segments: DataFrame) -> DataFrame:
    """The rows of ``segment_value``, unordered, with the revenue before rounding as ``exact_revenue``."""
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("fans"),
        F.sum(_money("total_spend")).alias("__rev"),
        F.avg(_money("total_spend")).alias("__avg_spend"),
        F.avg("games_purchased").alias("__avg_games"),
        F.sum("tickets_scanned").alias("__scanned"),
        F.sum("tickets_purchased").alias("__purchased"),
        F.avg("engagement_score").alias("__eng"),
        F.avg("rfm_score").alias("__rfm"),
    )
    total = F.sum("__rev").over(Window.partitionBy())
    return per.select(
        "segment", F.col("fans").cast("long"),
        round_money("__rev", 0).alias("total_revenue"),
        round_half_up(F.lit(100.0) * div(F.col("__rev"), total), 1).alias("pct_of_revenue"),
        round_half_up(F.col("__avg_spend").cast("double"), 0).alias("avg_spend_per_fan"),
        round_half_up("__avg_games", 1).alias("avg_games"),
        pct("__scanned", "__purchased", 1).alias("attendance_rate_pct"),
        round_half_up("__eng", 0).alias("avg_engagement_score"),
        round_half_up("__rfm", 1).alias("avg_rfm_score"),
        F.col("__rev").alias("exact_revenue"),
    )


def repeat_and_retention(segments: DataFrame) -> DataFrame:
    """Repeat purchase and first-to-second-half retention among non-member buyers."""
    base = segments.where((F.col("games_purchased") > 0) & (F.col("segment") != F.lit(C.SEGMENT_MEMBER)))
    agg = base.agg(
        F.count(F.lit(1)).alias("non_member_buyers"),
        F.count_if(F.col("games_purchased") >= 2).alias("repeat_buyers"),
        F.coalesce(F.sum("bought_first_half"), F.lit(0)).alias("first_half_buyers"),
        F.count_if((F.col("bought_first_half") == 1) & (F.col("bought_second_half") == 1)).alias("retained"),
    )
    return agg.select(
        F.col("non_member_buyers").cast("long"), F.col("repeat_buyers").cast("long"),
        pct("repeat_buyers", "non_member_buyers", 1).alias("repeat_purchase_rate_pct"),
        F.col("first_half_buyers").cast("long"), F.col("retained").cast("long"),
        pct("retained", "first_half_buyers", 1).alias("retention_rate_pct"),
    )


def _roi(revenue: Column, cost: Column) -> Column:
    return div((revenue - cost), cost)


def campaign_performance(campaigns: DataFrame) -> DataFrame:
    """Per campaign from its stored totals: rates, revenue, cost per conversion and ROI with its rank."""
    roi = _roi(F.col("revenue_generated"), F.col("cost"))
    out = campaigns.select(
        "campaign_id", "campaign_name", "campaign_type", "channel", "target_segment",
        F.col("cost").cast("double").alias("cost"), "impressions", "clicks", "conversions",
        pct("clicks", "impressions", 1).alias("response_rate_pct"),
        pct("conversions", "impressions", 2).alias("conversion_rate_pct"),
        round_money("revenue_generated", 0).alias("revenue_generated"),
        round_half_up(div("cost", "conversions"), 2).alias("cost_per_conversion"),
        round_half_up(roi, 2).alias("roi"),
        F.rank().over(Window.orderBy(roi.desc_nulls_last())).cast("long").alias("roi_rank"),
    )
    return out.orderBy(F.col("roi").desc_nulls_last(), "campaign_id")


def campaign_type_performance(campaigns: DataFrame) -> DataFrame:
    """Campaign totals pooled by type, with ROI of the sums."""
    per = campaigns.groupBy("campaign_type").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("impressions").alias("impressions"),
        F.sum("conversions").alias("conversions"), F.sum("cost").alias("__cost"),
        F.sum("revenue_generated").alias("__rev"),
    )
    out = per.select(
        "campaign_type", F.col("campaigns").cast("long"), F.col("impressions").cast("long"),
        F.col("conversions").cast("long"),
        pct("conversions", "impressions", 2).alias("conversion_rate_pct"),
        round_money("__cost", 0).alias("cost"), round_money("__rev", 0).alias("revenue_generated"),
        round_half_up(_roi(F.col("__rev"), F.col("__cost")), 2).alias("roi"),
    )
    return out.orderBy(F.col("roi").desc_nulls_last(), "campaign_type")


def conversion_by_segment(responses: DataFrame, segments: DataFrame) -> DataFrame:
    """Message response and conversion rates per segment; messages of unknown fans are dropped.

    Messages are first summed per fan, so the join is one row per fan on each side.
    """
    per_fan = responses.groupBy("fan_id").agg(
        F.count(F.lit(1)).alias("m"), F.sum("clicked").alias("c"), F.sum("converted").alias("v")
    )
    joined = per_fan.join(segments.select("fan_id", "segment"), "fan_id")
    per = joined.groupBy("segment").agg(
        F.sum("m").alias("messages"), F.sum("c").alias("clicks"), F.sum("v").alias("conversions")
    )
    out = per.select(
        "segment", F.col("messages").cast("long"),
        pct("clicks", "messages", 1).alias("response_rate_pct"),
        F.col("conversions").cast("long"),
        pct("conversions", "messages", 2).alias("conversion_rate_pct"),
    )
    return out.orderBy(F.col("conversion_rate_pct").desc_nulls_last(), "segment")


def sponsor_performance(sponsorship: DataFrame) -> DataFrame:
    """Per sponsor: activations, reach, engagement, rate, value and engagement rank."""
    per = sponsorship.groupBy("sponsor_id", "sponsor_name").agg(
        F.count_distinct("activation_name").alias("activations"),
        F.sum("impressions").alias("impressions"), F.sum("engagements").alias("engagements"),
        F.sum("estimated_value").alias("__value"),
    )
    out = per.select(
        "sponsor_id", "sponsor_name", F.col("activations").cast("long"), F.col("impressions").cast("long"),
        F.col("engagements").cast("long"),
        pct("engagements", "impressions", 3).alias("engagement_rate_pct"),
        round_money("__value", 0).alias("estimated_value"),
        F.rank().over(Window.orderBy(F.col("engagements").desc())).cast("long").alias("engagement_rank"),
    )
    return out.orderBy(F.col("engagements").desc(), "sponsor_id")


def activation_performance(sponsorship: DataFrame) -> DataFrame:
    """Per activation kind: sponsors using it, reach, engagement, rate, value and engagements per sponsor."""
    per = sponsorship.groupBy("activation_name").agg(
        F.count_distinct("sponsor_id").alias("sponsors_using"),
        F.sum("impressions").alias("impressions"), F.sum("engagements").alias("engagements"),
        F.sum("estimated_value").alias("__value"),
    )
    out = per.select(
        "activation_name", F.col("sponsors_using").cast("long"), F.col("impressions").cast("long"),
        F.col("engagements").cast("long"),
        pct("engagements", "impressions", 3).alias("engagement_rate_pct"),
        round_money("__value", 0).alias("estimated_value"),
        round_half_up(div("engagements", "sponsors_using"), 0).alias("engagements_per_sponsor"),
    )
    return out.orderBy(F.col("engagement_rate_pct").desc_nulls_last(), "activation_name")


def at_risk_fans(segments: DataFrame, fans: DataFrame) -> DataFrame:
    """Every At-Risk Fan with city, age group, value and engagement, highest spend first."""
    risk = segments.where(F.col("segment") == F.lit(C.SEGMENT_AT_RISK))
    joined = risk.join(fans.select("fan_id", "city", "age_group"), "fan_id")
    out = joined.select(
        "fan_id", "city", "age_group", "games_purchased",
        round_half_up("total_spend", 0).alias("total_spend"), "recency_days", "engagement_score", "rfm_score",
        F.col("total_spend").alias("__spend"),
    )
    return out.orderBy(F.col("__spend").desc(), "fan_id").drop("__spend")


def plan_upsell_candidates(segments: DataFrame, fans: DataFrame, deciles: int = 10) -> DataFrame:
    """Plan candidates with spend, price paid and spend decile (1 = top), highest spend first."""
    cand = segments.where(F.col("plan_candidate") == 1).join(
        fans.select("fan_id", "city", "age_group"), "fan_id"
    )
    ranked = global_rank(
        cand.select("fan_id", "total_spend"), [F.col("total_spend").desc(), F.col("fan_id")], name="__r",
        total="__n",
    ).select("fan_id", "__r", ntile_from_rank(F.col("__r"), F.col("__n"), deciles).alias("spend_decile"))
    out = cand.join(ranked, "fan_id").select(
        "fan_id", "city", "age_group", "segment", "games_purchased", "tickets_purchased",
        round_half_up("total_spend", 0).alias("total_spend"),
        round_half_up(div("total_spend", "tickets_purchased"), 2).alias("avg_price_paid"),
        "engagement_score", "spend_decile", "__r",
    )
    return out.orderBy("__r").drop("__r")


def _r(expr: str, k: int) -> str:
    return sql_round(expr, k)


_GAME_SUMMARY = f"""
    SELECT g.game_id, g.game_date, g.opponent, g.opponent_tier, g.weekday, g.day_type, g.game_type, g.capacity,
           CAST(s.sold AS BIGINT) AS tickets_sold, CAST(a.scanned AS BIGINT) AS tickets_scanned,
           CAST(round(s.rev, 2) AS DOUBLE) AS ticket_revenue,
           {_r(sql_div('s.rev', 's.sold'), 2)} AS avg_ticket_price,
           {_r(sql_div('s.sold', 'g.capacity'), 4)} AS sell_through,
           {_r(sql_div('a.scanned', 's.sold'), 4)} AS attendance_rate,
           {_r('1.0 - ' + sql_div('a.scanned', 's.sold'), 4)} AS no_show_rate,
           CAST(g.capacity - s.sold AS BIGINT) AS unsold_seats
    FROM clean_games g
    JOIN (SELECT game_id, sum(quantity) AS sold, sum(ticket_revenue) AS rev FROM clean_sales GROUP BY game_id) s
      USING (game_id)
    JOIN (SELECT game_id, sum(tickets_scanned) AS scanned FROM clean_attendance GROUP BY game_id) a USING (game_id)
"""

# CTEs continuing the clean tables prefix: gs (game summary) and gp (game performance, unordered).
GAME_PERFORMANCE_CTES = f"""
, gs AS ({_GAME_SUMMARY}),
gp AS (
    SELECT game_id, game_date, opponent, opponent_tier, weekday, day_type, game_type, tickets_sold, tickets_scanned,
           unsold_seats, {sql_round_ratio('CAST(round(sell_through * 10000) AS BIGINT)', '100', 1)} AS sell_through_pct,
           {sql_round_ratio('CAST(round(no_show_rate * 10000) AS BIGINT)', '100', 1)} AS no_show_pct, avg_ticket_price, ticket_revenue
    FROM gs
)
"""

# Reference SQL of the season analyses over the raw tables (see turnstile.operators.reference_tables).
REFERENCE_SQL = {
    "game_summary": _GAME_SUMMARY,
    "season_kpis": f"""
        , k AS (
            SELECT (SELECT count(*) FROM clean_games) AS home_games,
                   (SELECT sum(capacity) FROM clean_games) AS capacity,
                   (SELECT sum(quantity) FROM clean_sales) AS sold,
                   (SELECT sum(ticket_revenue) FROM clean_sales) AS revenue,
                   (SELECT count(DISTINCT fan_id) FROM clean_sales) AS buyers,
                   (SELECT sum(tickets_scanned) FROM clean_attendance) AS scanned,
                   (SELECT sum(conversions) FROM campaigns) AS conversions,
                   (SELECT sum(impressions) FROM campaigns) AS impressions,
                   (SELECT sum(revenue_generated) FROM campaigns) AS campaign_revenue,
                   (SELECT sum(engagements) FROM sponsorship) AS engagements,
                   (SELECT sum(estimated_value) FROM sponsorship) AS partner_value
        )
        SELECT CAST(home_games AS BIGINT) AS home_games, CAST(sold AS BIGINT) AS tickets_sold,
               CAST(scanned AS BIGINT) AS tickets_scanned, CAST(round(revenue, 0) AS DOUBLE) AS ticket_revenue,
               {_r(sql_div('revenue', 'home_games'), 0)} AS revenue_per_game,
               {_r(sql_div('revenue', 'sold'), 2)} AS avg_ticket_price,
               {_r('100.0 * ' + sql_div('sold', 'capacity'), 1)} AS sell_through_pct,
               {_r('100.0 * ' + sql_div('scanned', 'sold'), 1)} AS attendance_rate_pct,
               {_r('100.0 * (1.0 - ' + sql_div('scanned', 'sold') + ')', 1)} AS no_show_pct,
               CAST(buyers AS BIGINT) AS unique_buyers,
               {_r(sql_div('revenue', 'buyers'), 0)} AS avg_spend_per_fan,
               {_r('100.0 * ' + sql_div('conversions', 'impressions'), 2)} AS campaign_conversion_pct,
               CAST(round(campaign_revenue, 0) AS DOUBLE) AS campaign_revenue,
               CAST(engagements AS BIGINT) AS sponsor_engagements,
               CAST(round(partner_value, 0) AS DOUBLE) AS partner_value
        FROM k
    """,
    "game_performance": f"""
, gs AS ({_GAME_SUMMARY})
        SELECT game_id, game_date, opponent, opponent_tier, weekday, game_type, tickets_sold, tickets_scanned,
               unsold_seats, {sql_round_ratio('CAST(round(sell_through * 10000) AS BIGINT)', '100', 1)} AS sell_through_pct,
               {sql_round_ratio('CAST(round(no_show_rate * 10000) AS BIGINT)', '100', 1)} AS no_show_pct, avg_ticket_price, ticket_revenue,
               CAST(rank() OVER (ORDER BY ticket_revenue DESC) AS BIGINT) AS revenue_rank,
               {sql_round_ratio('(count(*) OVER () * CAST(round(sell_through * 10000) AS BIGINT) - sum(CAST(round(sell_through * 10000) AS BIGINT)) OVER ())', '(count(*) OVER () * 100)', 1)}
                   AS sell_through_vs_avg_pts
        FROM gs ORDER BY game_date, game_id
    """,
    "opponent_and_weekday": f"""
, gs AS ({_GAME_SUMMARY})
        SELECT opponent_tier, day_type, CAST(count(*) AS BIGINT) AS games,
               {sql_round_ratio('sum(CAST(round(sell_through * 10000) AS BIGINT))', 'count(*) * 100', 1)} AS avg_sell_through_pct,
               {sql_round_ratio('sum(CAST(round(no_show_rate * 10000) AS BIGINT))', 'count(*) * 100', 1)} AS avg_no_show_pct,
               {sql_round_ratio('sum(CAST(round(avg_ticket_price * 100) AS BIGINT))', 'count(*) * 100', 2)} AS avg_ticket_price,
               {sql_round_ratio('sum(CAST(round(ticket_revenue * 100) AS BIGINT))', 'count(*) * 100', 0)} AS avg_ticket_revenue,
               {sql_round_ratio('sum(unsold_seats)', 'count(*)', 0)} AS avg_unsold_seats
        FROM gs GROUP BY opponent_tier, day_type
        ORDER BY CASE opponent_tier WHEN 'Marquee' THEN 1 WHEN 'Standard' THEN 2 ELSE 3 END, opponent_tier, day_type
    """,
    "campaign_performance": f"""
        SELECT campaign_id, campaign_name, campaign_type, channel, target_segment, CAST(cost AS DOUBLE) AS cost,
               impressions, clicks, conversions,
               {_r('100.0 * ' + sql_div('clicks', 'impressions'), 1)} AS response_rate_pct,
               {_r('100.0 * ' + sql_div('conversions', 'impressions'), 2)} AS conversion_rate_pct,
               CAST(round(revenue_generated, 0) AS DOUBLE) AS revenue_generated,
               {_r(sql_div('cost', 'conversions'), 2)} AS cost_per_conversion,
               {_r(sql_div('revenue_generated - cost', 'cost'), 2)} AS roi,
               CAST(rank() OVER (ORDER BY {sql_div('revenue_generated - cost', 'cost')} DESC NULLS LAST) AS BIGINT)
                   AS roi_rank
        FROM campaigns
        ORDER BY roi DESC NULLS LAST, campaign_id
    """,
    "campaign_type_performance": f"""
        SELECT campaign_type, CAST(count(*) AS BIGINT) AS campaigns, CAST(sum(impressions) AS BIGINT) AS impressions,
               CAST(sum(conversions) AS BIGINT) AS conversions,
               {_r('100.0 * ' + sql_div('sum(conversions)', 'sum(impressions)'), 2)} AS conversion_rate_pct,
               CAST(round(sum(cost), 0) AS DOUBLE) AS cost,
               CAST(round(sum(revenue_generated), 0) AS DOUBLE) AS revenue_generated,
               {_r(sql_div('sum(revenue_generated) - sum(cost)', 'sum(cost)'), 2)} AS roi
        FROM campaigns GROUP BY campaign_type ORDER BY roi DESC NULLS LAST, campaign_type
    """,
    "sponsor_performance": f"""
        SELECT sponsor_id, sponsor_name, CAST(count(DISTINCT activation_name) AS BIGINT) AS activations,
               CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(engagements) AS BIGINT) AS engagements,
               {_r('100.0 * ' + sql_div('sum(engagements)', 'sum(impressions)'), 3)} AS engagement_rate_pct,
               CAST(round(sum(estimated_value), 0) AS DOUBLE) AS estimated_value,
               CAST(rank() OVER (ORDER BY sum(engagements) DESC) AS BIGINT) AS engagement_rank
        FROM sponsorship GROUP BY sponsor_id, sponsor_name ORDER BY engagements DESC, sponsor_id
    """,
    "activation_performance": f"""
        SELECT activation_name, CAST(count(DISTINCT sponsor_id) AS BIGINT) AS sponsors_using,
               CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(engagements) AS BIGINT) AS engagements,
               {_r('100.0 * ' + sql_div('sum(engagements)', 'sum(impressions)'), 3)} AS engagement_rate_pct,
               CAST(round(sum(estimated_value), 0) AS DOUBLE) AS estimated_value,
               {_r(sql_div('sum(engagements)', 'count(DISTINCT sponsor_id)'), 0)} AS engagements_per_sponsor
        FROM sponsorship GROUP BY activation_name ORDER BY engagement_rate_pct DESC NULLS LAST, activation_name
    """,
}

# Analyses over the segment table: they follow the clean tables prefix and the segment CTEs.
SEGMENT_REFERENCE_SQL = {
    "segment_value": f"""
        SELECT segment, CAST(count(*) AS BIGINT) AS fans,
               CAST(round(sum(CAST(total_spend AS DECIMAL(20, 2))), 0) AS DOUBLE) AS total_revenue,
               {_r('100.0 * CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) AS DOUBLE) / sum(CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) AS DOUBLE)) OVER ()', 1)} AS pct_of_revenue,
               {_r('CAST(avg(CAST(total_spend AS DECIMAL(20, 2))) AS DOUBLE)', 0)} AS avg_spend_per_fan,
               {_r('avg(games_purchased)', 1)} AS avg_games,
               {_r('100.0 * ' + sql_div('sum(tickets_scanned)', 'sum(tickets_purchased)'), 1)} AS attendance_rate_pct,
               {_r('avg(engagement_score)', 0)} AS avg_engagement_score,
               {_r('avg(rfm_score)', 1)} AS avg_rfm_score
        FROM segments GROUP BY segment ORDER BY sum(CAST(total_spend AS DECIMAL(20, 2))) DESC, segment
    """,
    "repeat_and_retention": f"""
        SELECT CAST(count(*) AS BIGINT) AS non_member_buyers,
               CAST(count(*) FILTER (WHERE games_purchased >= 2) AS BIGINT) AS repeat_buyers,
               {_r('100.0 * ' + sql_div('count(*) FILTER (WHERE games_purchased >= 2)', 'count(*)'), 1)} AS repeat_purchase_rate_pct,
               CAST(coalesce(sum(bought_first_half), 0) AS BIGINT) AS first_half_buyers,
               CAST(count(*) FILTER (WHERE bought_first_half = 1 AND bought_second_half = 1) AS BIGINT) AS retained,
               {_r('100.0 * ' + sql_div('count(*) FILTER (WHERE bought_first_half = 1 AND bought_second_half = 1)', 'sum(bought_first_half)'), 1)} AS retention_rate_pct
        FROM segments WHERE games_purchased > 0 AND segment <> 'Season Ticket Member'
    """,
    "conversion_by_segment": f"""
        SELECT s.segment, CAST(count(*) AS BIGINT) AS messages,
               {_r('100.0 * ' + sql_div('sum(r.clicked)', 'count(*)'), 1)} AS response_rate_pct,
               CAST(sum(r.converted) AS BIGINT) AS conversions,
               {_r('100.0 * ' + sql_div('sum(r.converted)', 'count(*)'), 2)} AS conversion_rate_pct
        FROM campaign_responses r JOIN segments s USING (fan_id)
        GROUP BY s.segment ORDER BY conversion_rate_pct DESC NULLS LAST, s.segment
    """,
    "at_risk_fans": f"""
        SELECT s.fan_id, f.city, f.age_group, s.games_purchased, {_r('s.total_spend', 0)} AS total_spend,
               s.recency_days, s.engagement_score, s.rfm_score
        FROM segments s JOIN clean_fans f USING (fan_id)
        WHERE s.segment = 'At-Risk Fan' ORDER BY s.total_spend DESC, s.fan_id
    """,
    "plan_upsell_candidates": f"""
        SELECT s.fan_id, f.city, f.age_group, s.segment, s.games_purchased, s.tickets_purchased,
               {_r('s.total_spend', 0)} AS total_spend,
               {_r(sql_div('s.total_spend', 's.tickets_purchased'), 2)} AS avg_price_paid, s.engagement_score,
               CAST(ntile(10) OVER (ORDER BY s.total_spend DESC, s.fan_id) AS BIGINT) AS spend_decile
        FROM segments s JOIN clean_fans f USING (fan_id)
        WHERE s.plan_candidate = 1 ORDER BY s.total_spend DESC, s.fan_id
    """,
}
