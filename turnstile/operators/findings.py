"""Findings and opportunity sizing, drawn from the ordered analyses and the segment table.

All inputs other than the segment table are small (one row per game, campaign, sponsor or segment), so whole-table
windows over them are fine; operators over the segment table only aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile import config as C
from turnstile.config import DEFAULT_RULES, OWNED_CHANNELS, WEEKEND_DAYS, Rules
from turnstile.functions.numeric import div, exact_mean
from turnstile.operators.analyses import tier_order


def _dec(c: str, scale: int = 1) -> Column:
    return F.col(c).cast(f"decimal(20,{scale})")


def _day_type(weekday: Column) -> Column:
    return F.when(weekday.isin(list(WEEKEND_DAYS)), "Weekend").otherwise("Weekday")


def soft_games(performance: DataFrame, margin_pts: float = DEFAULT_RULES.soft_game_margin_pts) -> DataFrame:
    """Games with sell-through more than ``margin_pts`` below the unweighted mean of the 1-dp percentages."""
    mean = F.avg(_dec("sell_through_pct")).over(Window.partitionBy())
    flagged = performance.withColumn("__mean", mean)
    out = flagged.where(_dec("sell_through_pct") < F.col("__mean") - F.lit(margin_pts)).select(
        "game_id", "game_date", "opponent", "opponent_tier", _day_type(F.col("weekday")).alias("day_type"),
        "sell_through_pct", "unsold_seats", "tickets_sold", "ticket_revenue",
    )
    return out.orderBy("sell_through_pct", "game_date", "game_id")


def soft_game_opportunity(performance: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue from selling a share of the soft games' unsold seats at a discount."""
    soft = soft_games(performance, rules.soft_game_margin_pts).select(
        "game_id", F.lit(1).alias("__soft"), F.col("day_type").alias("__dt")
    )
    marked = performance.join(soft, "game_id", "left")
    is_soft = F.col("__soft") == 1
    agg = marked.agg(
        F.count_if(is_soft).alias("soft_games"),
        F.coalesce(F.sum(F.when(is_soft, F.col("unsold_seats"))), F.lit(0)).alias("soft_unsold"),
        F.sum("unsold_seats").alias("__all_unsold"),
        F.count_if(is_soft & (F.col("__dt") == "Weekday")).alias("__weekday"),
        F.sum(F.when(is_soft, F.col("ticket_revenue").cast("decimal(20,2)"))).alias("__rev"),
        F.sum(F.when(is_soft, F.col("tickets_sold"))).alias("__sold"),
    )
    price = div("__rev", "__sold")
    return agg.select(
        F.col("soft_games").cast("long"), F.col("soft_unsold").cast("long"),
        F.when(F.col("soft_games") > 0, div("soft_unsold", "__all_unsold")).alias("unsold_share"),
        div("__weekday", "soft_games").alias("weekday_share"),
        price.alias("soft_price"),
        (F.lit(rules.soft_fill_rate) * F.col("soft_unsold") * price * F.lit(1.0 - rules.soft_discount)).alias("gain"),
    )


def demand_extremes(tier_day: DataFrame) -> DataFrame:
    """Best and worst tier and day type by average sell-through; ties go to the earlier row of the analysis."""
    pos = F.row_number().over(Window.orderBy(tier_order(F.col("opponent_tier")), "opponent_tier", "day_type"))
    ranked = tier_day.withColumn("__pos", pos)
    best = ranked.withColumn(
        "__r", F.row_number().over(Window.orderBy(F.col("avg_sell_through_pct").desc_nulls_last(), "__pos"))
    ).where("__r = 1").select(F.lit("best").alias("extreme"), "opponent_tier", "day_type", "avg_sell_through_pct")
    worst = ranked.withColumn(
        "__r", F.row_number().over(Window.orderBy(F.col("avg_sell_through_pct").asc_nulls_last(), "__pos"))
    ).where("__r = 1").select(F.lit("worst").alias("extreme"), "opponent_tier", "day_type", "avg_sell_through_pct")
    return best.unionByName(worst)


def no_show_by_day_type(performance: DataFrame) -> DataFrame:
    """Unweighted mean of per-game 1-dp no-show percentages by day type."""
    out = performance.groupBy(_day_type(F.col("weekday")).alias("day_type")).agg(
        F.count(F.lit(1)).cast("long").alias("games"),
        exact_mean("no_show_pct", 1).alias("avg_no_show_pct"),
    )
    return out.orderBy("day_type")


def winback_opportunity(segments: DataFrame, rate: float = DEFAULT_RULES.winback_rate) -> DataFrame:
    """At-risk count, spend and recovery value; first-time count; mean spend of repeat and first-time fans."""
    seg = F.col("segment")
    spend = F.col("total_spend").cast("decimal(20,2)")
    agg = segments.agg(
        F.count_if(seg == C.SEGMENT_AT_RISK).alias("at_risk_fans"),
        F.sum(F.when(seg == C.SEGMENT_AT_RISK, spend)).alias("__ar"),
        exact_mean(F.when(seg == C.SEGMENT_AT_RISK, spend), 2).alias("__ar_avg"),
        F.count_if(seg == C.SEGMENT_FIRST_TIME).alias("first_time_buyers"),
        exact_mean(F.when(seg == C.SEGMENT_REPEAT, spend), 2).alias("__rep_avg"),
        exact_mean(F.when(seg == C.SEGMENT_FIRST_TIME, spend), 2).alias("__ft_avg"),
    )
    at_risk_spend = F.coalesce(F.col("__ar"), F.lit(0)).cast("double")
    return agg.select(
        F.col("at_risk_fans").cast("long"), at_risk_spend.alias("at_risk_spend"),
        F.col("__ar_avg").cast("double").alias("at_risk_avg_spend"),
        (F.lit(rate) * at_risk_spend).alias("recovery"),
        F.col("first_time_buyers").cast("long"),
        F.col("__rep_avg").cast("double").alias("repeat_avg_spend"),
        F.col("__ft_avg").cast("double").alias("first_time_avg_spend"),
    )


def upsell_opportunity(segments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Plan candidates, seats per game, price per seat (ratios of sums) and the gain of a take-up."""
    agg = segments.where(F.col("plan_candidate") == 1).agg(
        F.count(F.lit(1)).alias("candidates"), F.sum("tickets_purchased").alias("__t"),
        F.sum("games_purchased").alias("__g"), F.sum(F.col("total_spend").cast("decimal(20,2)")).alias("__s"),
    )
    seats, price = div("__t", "__g"), div("__s", "__t")
    gain = F.lit(rules.upsell_take_up) * F.col("candidates") * F.lit(rules.upsell_extra_games) * seats * price
    return agg.select(
        F.col("candidates").cast("long"), seats.alias("seats"), price.alias("price"),
        F.when(F.col("candidates") > 0, gain).alias("gain"),
    )


def low_usage_members(segments: DataFrame, threshold: float = DEFAULT_RULES.low_usage_threshold) -> DataFrame:
    """Season ticket members whose stored attendance rate is strictly below ``threshold``."""
    return segments.where(
        (F.col("segment") == C.SEGMENT_MEMBER) & (F.col("attendance_rate") < F.lit(threshold))
    ).select("fan_id", "attendance_rate", "tickets_purchased", "tickets_scanned", "total_spend")


def tier_day_matrix(performance: DataFrame) -> DataFrame:
    """Mean 1-dp sell-through and no-show per tier, weekday and weekend games as columns."""
    dt = _day_type(F.col("weekday"))

    def mean(col: str, day: str) -> Column:
        return exact_mean(F.when(dt == day, F.col(col)), 1)

    out = performance.groupBy("opponent_tier").agg(
        mean("sell_through_pct", "Weekday").alias("weekday_sell_through"),
        mean("sell_through_pct", "Weekend").alias("weekend_sell_through"),
        mean("no_show_pct", "Weekday").alias("weekday_no_show"),
        mean("no_show_pct", "Weekend").alias("weekend_no_show"),
    )
    return out.orderBy(tier_order(F.col("opponent_tier")), "opponent_tier")


def owned_vs_paid_roi(campaigns: DataFrame, owned: tuple[str, ...] = OWNED_CHANNELS) -> DataFrame:
    """Pooled cost, revenue and ROI of owned channels against paid media, from stored totals."""
    group = F.when(F.col("channel").isin(list(owned)), "owned").otherwise("paid")
    agg = campaigns.groupBy(group.alias("group_name")).agg(
        F.count(F.lit(1)).cast("long").alias("campaigns"), F.sum("cost").alias("__c"),
        F.sum("revenue_generated").alias("__r"),
    )
    return agg.select(
        "group_name", "campaigns", F.col("__c").cast("double").alias("cost"),
        F.col("__r").cast("double").alias("revenue"), div(F.col("__r") - F.col("__c"), F.col("__c")).alias("roi"),
    ).orderBy("group_name")


def _positioned(df: DataFrame, order: list[Column]) -> DataFrame:
    w = Window.orderBy(*order)
    return df.withColumn("__pos", F.row_number().over(w)).withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy()))


def leaders(campaign_perf: DataFrame, type_perf: DataFrame, segment_conv: DataFrame, sponsor_perf: DataFrame,
            activation_perf: DataFrame) -> DataFrame:
    """Named leaders (role, name, value) from the first and last rows of the ordered analyses."""
    cp = _positioned(campaign_perf, [F.col("roi").desc_nulls_last(), F.col("campaign_id")])
    tp = _positioned(type_perf, [F.col("roi").desc_nulls_last(), F.col("campaign_type")])
    sc = _positioned(segment_conv, [F.col("conversion_rate_pct").desc_nulls_last(), F.col("segment")])
    ap = _positioned(activation_perf, [F.col("engagement_rate_pct").desc_nulls_last(), F.col("activation_name")])
    sp = _positioned(sponsor_perf, [F.col("engagements").desc(), F.col("sponsor_id")])

    def pick(df: DataFrame, role: str, cond: Column, name: str, value: str) -> DataFrame:
        return df.where(cond).select(
            F.lit(role).alias("role"), F.col(name).cast("string").alias("name"), F.col(value).cast("double").alias("value")
        )

    first, last = F.col("__pos") == 1, F.col("__pos") == F.col("__n")
    parts = [
        pick(cp, "best_campaign", first, "campaign_id", "roi"),
        pick(cp, "worst_campaign", last, "campaign_id", "roi"),
        pick(tp, "best_type", first, "campaign_type", "roi"),
        pick(sc, "top_segment_1", first, "segment", "conversion_rate_pct"),
        pick(sc, "top_segment_2", F.col("__pos") == 2, "segment", "conversion_rate_pct"),
        pick(ap, "best_activation", first, "activation_name", "engagement_rate_pct"),
        pick(ap, "worst_activation", last, "activation_name", "engagement_rate_pct"),
        pick(sp, "top_sponsor", first, "sponsor_id", "engagements"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weak_sponsors(sponsor_perf: DataFrame, k: int = DEFAULT_RULES.weak_sponsor_count) -> DataFrame:
    """The ``k`` sponsors with the fewest engagements, ties by sponsor_id."""
    return sponsor_perf.orderBy("engagements", "sponsor_id").limit(k).select("sponsor_id", "sponsor_name", "engagements")


def sponsor_outliers(sponsor_perf: DataFrame, divisor: float = DEFAULT_RULES.outlier_divisor) -> DataFrame:
    """Flags sponsors below one ``divisor``-th of the median sponsor's engagements (sponsors are few)."""
    med = sponsor_perf.agg(F.median("engagements").alias("__median"))
    return sponsor_perf.crossJoin(F.broadcast(med)).select(
        "sponsor_id", "sponsor_name", "engagements",
        (F.col("engagements") < F.col("__median") / F.lit(divisor)).alias("outlier"),
    ).orderBy("engagements", "sponsor_id")


def lowest_games(performance: DataFrame, k: int = DEFAULT_RULES.lowest_game_count) -> DataFrame:
    """The ``k`` games with the lowest sell-through, ties by date then id."""
    return performance.orderBy("sell_through_pct", "game_date", "game_id").limit(k).select(
        "game_id", "game_date", "opponent", "sell_through_pct", "unsold_seats", "no_show_pct"
    )


def active_segments(segment_totals: DataFrame, segment_conv: DataFrame) -> DataFrame:
    """Segments with revenue above 0 and segments with conversions above 0, in analysis order.

    Revenue is shown rounded, but segments are ordered by what they earned exactly.
    """
    rev = _positioned(
        segment_totals.where(F.col("total_revenue") > 0),
        [F.col("exact_revenue").desc(), F.col("segment")],
    ).select(F.lit("revenue").alias("list"), "segment", F.col("total_revenue").cast("double").alias("value"),
             F.col("__pos").cast("long").alias("position"))
    conv = _positioned(
        segment_conv.where(F.col("conversions") > 0),
        [F.col("conversion_rate_pct").desc_nulls_last(), F.col("segment")],
    ).select(F.lit("conversions").alias("list"), "segment", F.col("conversions").cast("double").alias("value"),
             F.col("__pos").cast("long").alias("position"))
    return rev.unionByName(conv)


# Reference SQL of findings over game performance (after the clean tables prefix and the game CTEs).
GAME_REFERENCE_SQL = {
    "soft_games": """
        SELECT game_id, game_date, opponent, opponent_tier, day_type, sell_through_pct, unsold_seats, tickets_sold,
               ticket_revenue
        FROM gp
        WHERE CAST(sell_through_pct AS DECIMAL(20, 1))
              < (SELECT CAST(sum(CAST(sell_through_pct AS DECIMAL(20, 1))) AS DOUBLE) / count(*) FROM gp) - 5
        ORDER BY sell_through_pct, game_date, game_id
    """,
    "lowest_games": """
        SELECT game_id, game_date, opponent, sell_through_pct, unsold_seats, no_show_pct
        FROM gp ORDER BY sell_through_pct, game_date, game_id LIMIT 5
    """,
    "no_show_by_day_type": """
        SELECT day_type, CAST(count(*) AS BIGINT) AS games,
               CAST(sum(CAST(no_show_pct AS DECIMAL(20, 1))) AS DOUBLE) / count(*) AS avg_no_show_pct
        FROM gp GROUP BY day_type ORDER BY day_type
    """,
    "tier_day_matrix": """
        SELECT opponent_tier,
               CAST(sum(CAST(sell_through_pct AS DECIMAL(20, 1))) FILTER (WHERE day_type = 'Weekday') AS DOUBLE)
                   / NULLIF(count(*) FILTER (WHERE day_type = 'Weekday'), 0) AS weekday_sell_through,
               CAST(sum(CAST(sell_through_pct AS DECIMAL(20, 1))) FILTER (WHERE day_type = 'Weekend') AS DOUBLE)
                   / NULLIF(count(*) FILTER (WHERE day_type = 'Weekend'), 0) AS weekend_sell_through,
               CAST(sum(CAST(no_show_pct AS DECIMAL(20, 1))) FILTER (WHERE day_type = 'Weekday') AS DOUBLE)
                   / NULLIF(count(*) FILTER (WHERE day_type = 'Weekday'), 0) AS weekday_no_show,
               CAST(sum(CAST(no_show_pct AS DECIMAL(20, 1))) FILTER (WHERE day_type = 'Weekend') AS DOUBLE)
                   / NULLIF(count(*) FILTER (WHERE day_type = 'Weekend'), 0) AS weekend_no_show
        FROM gp GROUP BY opponent_tier
    """,
    "soft_game_opportunity": """
        , soft AS (
            SELECT * FROM gp WHERE CAST(sell_through_pct AS DECIMAL(20, 1))
                < (SELECT CAST(sum(CAST(sell_through_pct AS DECIMAL(20, 1))) AS DOUBLE) / count(*) FROM gp) - 5
        ),
        agg AS (
            SELECT (SELECT count(*) FROM soft) AS n, (SELECT coalesce(sum(unsold_seats), 0) FROM soft) AS su,
                   (SELECT sum(unsold_seats) FROM gp) AS au,
                   (SELECT count(*) FROM soft WHERE day_type = 'Weekday') AS wd,
                   (SELECT CAST(sum(CAST(ticket_revenue AS DECIMAL(20, 2))) AS DOUBLE) FROM soft) AS rev,
                   (SELECT sum(tickets_sold) FROM soft) AS sold
        )
        SELECT CAST(n AS BIGINT) AS soft_games, CAST(su AS BIGINT) AS soft_unsold,
               CASE WHEN n > 0 THEN CAST(su AS DOUBLE) / NULLIF(au, 0) END AS unsold_share,
               CAST(wd AS DOUBLE) / NULLIF(n, 0) AS weekday_share, rev / NULLIF(sold, 0) AS soft_price,
               0.25 * su * (rev / NULLIF(sold, 0)) * (1 - 0.2) AS gain
        FROM agg
    """,
}

# Reference SQL of findings over campaigns and sponsorship (after the clean tables prefix).
REFERENCE_SQL = {
    "owned_vs_paid_roi": """
        SELECT CASE WHEN channel IN ('Email', 'SMS', 'Push') THEN 'owned' ELSE 'paid' END AS group_name,
               CAST(count(*) AS BIGINT) AS campaigns, CAST(sum(cost) AS DOUBLE) AS cost,
               CAST(sum(revenue_generated) AS DOUBLE) AS revenue,
               CAST(sum(revenue_generated) - sum(cost) AS DOUBLE) / NULLIF(CAST(sum(cost) AS DOUBLE), 0) AS roi
        FROM campaigns GROUP BY 1 ORDER BY 1
    """,
    "weak_sponsors": """
        SELECT sponsor_id, sponsor_name, CAST(sum(engagements) AS BIGINT) AS engagements
        FROM sponsorship GROUP BY sponsor_id, sponsor_name ORDER BY engagements, sponsor_id LIMIT 2
    """,
    "sponsor_outliers": """
        , sp AS (SELECT sponsor_id, sponsor_name, CAST(sum(engagements) AS BIGINT) AS engagements
                 FROM sponsorship GROUP BY sponsor_id, sponsor_name)
        SELECT sponsor_id, sponsor_name, engagements,
               engagements < (SELECT median(engagements) FROM sp) / 5 AS outlier
        FROM sp
    """,
}

# Reference SQL of findings over the segment table (after the clean tables prefix and the segment CTEs).
SEGMENT_REFERENCE_SQL = {
    "winback_opportunity": """
        SELECT CAST(count(*) FILTER (WHERE segment = 'At-Risk Fan') AS BIGINT) AS at_risk_fans,
               CAST(coalesce(sum(CAST(total_spend AS DECIMAL(20, 2))) FILTER (WHERE segment = 'At-Risk Fan'), 0)
                    AS DOUBLE) AS at_risk_spend,
               CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) FILTER (WHERE segment = 'At-Risk Fan') AS DOUBLE)
                   / NULLIF(count(*) FILTER (WHERE segment = 'At-Risk Fan'), 0) AS at_risk_avg_spend,
               0.15 * CAST(coalesce(sum(CAST(total_spend AS DECIMAL(20, 2))) FILTER (WHERE segment = 'At-Risk Fan'), 0)
                    AS DOUBLE) AS recovery,
               CAST(count(*) FILTER (WHERE segment = 'First-Time Buyer') AS BIGINT) AS first_time_buyers,
               CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) FILTER (WHERE segment = 'Repeat Attendee') AS DOUBLE)
                   / NULLIF(count(*) FILTER (WHERE segment = 'Repeat Attendee'), 0) AS repeat_avg_spend,
               CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) FILTER (WHERE segment = 'First-Time Buyer') AS DOUBLE)
                   / NULLIF(count(*) FILTER (WHERE segment = 'First-Time Buyer'), 0) AS first_time_avg_spend
        FROM segments
    """,
    "upsell_opportunity": """
        , agg AS (SELECT count(*) AS n, sum(tickets_purchased) AS t, sum(games_purchased) AS g,
                         CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) AS DOUBLE) AS s
                  FROM segments WHERE plan_candidate = 1)
        SELECT CAST(n AS BIGINT) AS candidates, CAST(t AS DOUBLE) / NULLIF(g, 0) AS seats,
               s / NULLIF(t, 0) AS price,
               CASE WHEN n > 0 THEN 0.1 * n * 3 * (CAST(t AS DOUBLE) / NULLIF(g, 0)) * (s / NULLIF(t, 0)) END AS gain
        FROM agg
    """,
    "low_usage_members": """
        SELECT fan_id, attendance_rate, tickets_purchased, tickets_scanned, total_spend FROM segments
        WHERE segment = 'Season Ticket Member' AND attendance_rate < 0.75
    """,
    "segment_profile": """
        SELECT segment, CAST(count(*) FILTER (WHERE games_purchased > 0) AS BIGINT) AS buyers,
               CASE WHEN sum(CAST(total_spend AS DECIMAL(20, 2))) > 0
                    THEN CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) AS DOUBLE) END AS revenue,
               CASE WHEN sum(CAST(total_spend AS DECIMAL(20, 2))) > 0
                    THEN CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) AS DOUBLE) END
                   / NULLIF(count(*) FILTER (WHERE games_purchased > 0), 0) AS avg_spend_per_buyer,
               avg(games_purchased) FILTER (WHERE games_purchased > 0) AS avg_games,
               avg(engagement_score) FILTER (WHERE games_purchased > 0) AS avg_engagement
        FROM segments GROUP BY segment ORDER BY revenue DESC NULLS LAST, segment
    """,
    "rfm_grid": """
        SELECT r_score, f_score, CAST(count(*) AS BIGINT) AS buyers FROM segments WHERE games_purchased > 0
        GROUP BY r_score, f_score ORDER BY r_score, f_score
    """,
    "season_half_flags": """
        SELECT s.fan_id, CAST(max(CASE WHEN h.half = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bought_first_half,
               CAST(max(CASE WHEN h.half = 2 THEN 1 ELSE 0 END) AS BIGINT) AS bought_second_half
        FROM clean_sales s LEFT JOIN halves h USING (game_id)
        WHERE s.ticket_type <> 'Season Ticket' GROUP BY s.fan_id
    """,
}

GAME_REFERENCE_SQL["demand_extremes"] = """
    , tiers AS (
        SELECT opponent_tier, day_type, {mean} AS avg_sell_through_pct,
               row_number() OVER (ORDER BY CASE opponent_tier WHEN 'Marquee' THEN 1 WHEN 'Standard' THEN 2 ELSE 3 END,
                                  opponent_tier, day_type) AS pos
        FROM gs GROUP BY opponent_tier, day_type
    )
    SELECT * FROM (SELECT 'best' AS extreme, opponent_tier, day_type, avg_sell_through_pct FROM tiers
                   ORDER BY avg_sell_through_pct DESC, pos LIMIT 1)
    UNION ALL
    SELECT * FROM (SELECT 'worst', opponent_tier, day_type, avg_sell_through_pct FROM tiers
                   ORDER BY avg_sell_through_pct, pos LIMIT 1)
"""


def _fill_extremes_sql() -> None:
    from turnstile.functions.numeric import sql_round

    mean = "100.0 * CAST(sum(CAST(sell_through AS DECIMAL(30, 4))) AS DOUBLE) / count(*)"
    GAME_REFERENCE_SQL["demand_extremes"] = GAME_REFERENCE_SQL["demand_extremes"].replace("{mean}", sql_round(mean, 1))


_fill_extremes_sql()
