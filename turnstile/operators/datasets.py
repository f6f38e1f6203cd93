"""The data behind each dashboard visual, evaluated with :func:`turnstile.operators.measures.measure_table`.

Selections are optional sets of values; an absent set selects everything. Results are unrounded fractions. The few
datasets that take rows instead of a model get theirs from ``model.selected``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.config import WEEKDAYS
from turnstile.operators.measures import SeasonModel, measure_table
from turnstile.operators.summaries import game_calendar


# What a viewer has selected: column -> chosen values. A column that doesn't reach a figure leaves it as it is.
Selections = Mapping[str, Sequence] | None


def _where(**sets: Sequence | None) -> dict:
    return {k: list(v) for k, v in sets.items() if v is not None}


def executive_cards(model: SeasonModel, where: Selections = None) -> DataFrame:
    out = measure_table(model, ["ticket_revenue", "attendance_rate", "avg_ticket_price", "sell_through",
                                "repeat_purchase_rate", "fan_retention_rate", "conversion_rate",
                                "sponsor_engagements"], where=where)
    return out.select("ticket_revenue", "attendance_rate", "avg_ticket_price", "sell_through",
                      "repeat_purchase_rate", F.col("fan_retention_rate").alias("retention_rate"),
                      "conversion_rate", "sponsor_engagements")


def ticketing_cards(model: SeasonModel, tiers: Sequence[str] | None = None, day_types: Sequence[str] | None = None,
                    months: Sequence[str] | None = None) -> DataFrame:
    where = _where(opponent_tier=tiers, day_type=day_types, month_label=months)
    out = measure_table(model, ["tickets_sold", "revenue_per_game", "sell_through", "no_show_rate", "unsold_seats"],
                        where=where)
    return out.select("tickets_sold", "revenue_per_game", "sell_through", "no_show_rate", "unsold_seats")


def sell_through_matrix(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Sell-through (ratio of sums) per tier, weekdays as columns, Monday first; null without a game."""
    cells = measure_table(model, ["tickets_sold", "capacity"], by=["opponent_tier", "weekday"], where=where)
    cells = cells.where(F.col("capacity").isNotNull()).withColumn(
        "st", F.try_divide(F.coalesce(F.col("tickets_sold"), F.lit(0)).cast("double"), F.col("capacity").cast("double"))
    )
    pivoted = cells.groupBy("opponent_tier").pivot("weekday", list(WEEKDAYS)).agg(F.first("st"))
    return pivoted.select("opponent_tier", *[F.col(d).alias(d.lower()) for d in WEEKDAYS]).orderBy("opponent_tier")


def no_show_by_tier(model: SeasonModel, where: Selections = None) -> DataFrame:
    out = measure_table(model, ["games_played", "tickets_sold", "tickets_scanned", "no_show_rate"],
                        by=["opponent_tier", "day_type"], where=where)
    return out.where(F.col("games_played") > 0).select(
        "opponent_tier", "day_type", "tickets_sold", "tickets_scanned", "no_show_rate"
    ).orderBy("opponent_tier", "day_type")


def revenue_by_ticket_type(sales: DataFrame) -> DataFrame:
    per = sales.groupBy("ticket_type").agg(F.sum("ticket_revenue").alias("__r"))
    total = per.agg(F.sum("__r").alias("__t"))
    return per.crossJoin(total).select(
        "ticket_type", F.col("__r").cast("double").alias("revenue"),
        F.try_divide(F.col("__r").cast("double"), F.col("__t").cast("double")).alias("share"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "ticket_type")


def games_needing_support(model: SeasonModel, where: Selections = None) -> DataFrame:
    out = measure_table(model, ["tickets_sold", "unsold_seats", "sell_through", "no_show_rate", "avg_ticket_price",
                                "capacity"], by=["game_id", "game_label", "opponent_tier", "weekday"], where=where)
    return out.where(F.col("capacity").isNotNull()).select(
        "game_id", "game_label", "opponent_tier", "weekday", "tickets_sold", "unsold_seats", "sell_through",
        F.when(F.col("tickets_sold") > 0, F.col("no_show_rate")).alias("no_show_rate"), "avg_ticket_price",
    ).orderBy("sell_through", "game_id")


def fan_cards(model: SeasonModel, cities: Sequence[str] | None = None,
              age_groups: Sequence[str] | None = None) -> DataFrame:
    # Buyers are counted among clean fans only, so the fan dimension is always applied.
    where = {"membership_status": None, **_where(city=cities, age_group=age_groups)}
    out = measure_table(model, ["unique_buyers", "avg_spend_per_fan", "high_value_fans", "at_risk_fans",
                                "first_time_buyers", "avg_games_per_fan"], where=where)
    # The measure is blank without spending; the card is blank only without buyers, who always have games.
    spend = F.coalesce("avg_spend_per_fan", F.when(F.col("avg_games_per_fan").isNotNull(), F.lit(0.0)))
    return out.select("unique_buyers", spend.alias("avg_spend_per_buyer"), "high_value_fans", "at_risk_fans",
                      "first_time_buyers")


def segment_profile(segments: DataFrame) -> DataFrame:
    buyer = F.col("games_purchased") > 0
    per = segments.groupBy("segment").agg(
        F.count_if(buyer).cast("long").alias("buyers"),
        F.sum(F.col("total_spend").cast("decimal(20,2)")).alias("__rev"),
        F.avg(F.when(buyer, F.col("games_purchased"))).alias("avg_games"),
        F.avg(F.when(buyer, F.col("engagement_score"))).alias("avg_engagement"),
    )
    revenue = F.when(F.col("__rev") > 0, F.col("__rev").cast("double"))
    out = per.select("segment", "buyers", revenue.alias("revenue"),
                     F.try_divide(revenue, F.col("buyers").cast("double")).alias("avg_spend_per_buyer"),
                     F.col("avg_games").cast("double"), F.col("avg_engagement").cast("double"))
    return out.orderBy(F.col("revenue").desc_nulls_last(), "segment")


def rfm_grid(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("games_purchased") > 0).groupBy("r_score", "f_score").agg(
        F.count(F.lit(1)).cast("long").alias("buyers")
    ).orderBy("r_score", "f_score")


def marketing_cards(model: SeasonModel, campaign_types: Sequence[str] | None = None,
                    channels: Sequence[str] | None = None, segments: Sequence[str] | None = None) -> DataFrame:
    where = _where(campaign_type=campaign_types, channel=channels, segment=segments)
    out = measure_table(model, ["messages_sent", "response_rate", "conversion_rate", "campaign_revenue",
                                "campaign_roi"], where=where)
    return out.select(F.col("messages_sent").alias("messages"), "response_rate", "conversion_rate",
                      "campaign_revenue", F.col("campaign_roi").alias("roi"))


def campaign_detail(model: SeasonModel, where: Selections = None) -> DataFrame:
    keys = ["campaign_name", "campaign_type", "channel", "target_segment"]
    out = measure_table(model, ["campaign_cost", "messages_sent", "response_rate", "conversion_rate",
                                "campaign_revenue", "cost_per_conversion", "campaign_roi"], by=keys, where=where)
    return out.where(F.col("campaign_cost").isNotNull()).select(
        *keys, F.col("campaign_cost").alias("cost"), F.col("messages_sent").alias("messages"), "response_rate",
        "conversion_rate", F.col("campaign_revenue").alias("revenue"), "cost_per_conversion",
        F.col("campaign_roi").alias("roi"),
    ).orderBy(F.col("roi").desc_nulls_last(), *keys)


def sponsor_cards(model: SeasonModel, sponsors: Sequence[str] | None = None,
                  tiers: Sequence[str] | None = None) -> DataFrame:
    where = _where(sponsor_name=sponsors, opponent_tier=tiers)
    out = measure_table(model, ["active_partners", "sponsor_impressions", "sponsor_engagements", "engagement_rate",
                                "estimated_partner_value"], where=where)
    return out.select("active_partners", F.col("sponsor_impressions").alias("impressions"),
                      F.col("sponsor_engagements").alias("engagements"), "engagement_rate",
                      F.col("estimated_partner_value").alias("estimated_value"))


def partner_activation_matrix(model: SeasonModel, where: Selections = None) -> DataFrame:
    out = measure_table(model, ["sponsor_impressions", "sponsor_engagements", "engagement_rate",
                                "estimated_partner_value"], by=["sponsor_name", "activation_name"], where=where)
    return out.select("sponsor_name", "activation_name", F.col("sponsor_impressions").alias("impressions"),
                      F.col("sponsor_engagements").alias("engagements"), "engagement_rate",
                      F.col("estimated_partner_value").alias("estimated_value")).orderBy(
        F.col("engagements").desc(), "sponsor_name", "activation_name")


def engagement_vs_attendance(model: SeasonModel, where: Selections = None) -> DataFrame:
    out = measure_table(model, ["games_played", "tickets_scanned", "sponsor_engagements"],
                        by=["game_id", "game_label", "opponent_tier"], where=where)
    return out.where(F.col("games_played") > 0).select(
        "game_id", "game_label", "opponent_tier", "tickets_scanned",
        F.col("sponsor_engagements").alias("engagements"),
    ).orderBy("game_id")


def slicer_values(games: DataFrame, fans: DataFrame, campaigns: DataFrame, sponsorship: DataFrame) -> DataFrame:
    """Distinct non-null values of every slicer with their display order."""
    cal = game_calendar(games)

    def plain(name: str, df: DataFrame, col: str) -> DataFrame:
        vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("value")).distinct()
        return vals.select(F.lit(name).alias("slicer"), "value", F.col("value").alias("__key"))

    parts = [
        plain("opponent_tier", games, "opponent_tier"),
        plain("day_type", games, "day_type"),
        cal.groupBy(F.col("month_label").alias("value")).agg(F.min("month_sort").alias("__m")).select(
            F.lit("month_label").alias("slicer"), "value", F.format_string("%08d", F.col("__m")).alias("__key")),
        plain("city", fans, "city"),
        plain("age_group", fans, "age_group"),
        plain("campaign_type", campaigns, "campaign_type"),
        plain("channel", campaigns, "channel"),
        plain("sponsor_name", sponsorship, "sponsor_name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    from pyspark.sql import Window
    w = Window.partitionBy("slicer").orderBy("__key", "value")
    return out.select("slicer", "value", F.row_number().over(w).cast("long").alias("sort_order"))


# Reference SQL of dashboard datasets over clean tables (after the clean tables prefix).
REFERENCE_SQL = {
    "revenue_by_ticket_type": """
        SELECT ticket_type, CAST(sum(ticket_revenue) AS DOUBLE) AS revenue,
               CAST(sum(ticket_revenue) AS DOUBLE) / CAST(sum(sum(ticket_revenue)) OVER () AS DOUBLE) AS share
        FROM clean_sales GROUP BY ticket_type ORDER BY revenue DESC NULLS LAST, ticket_type
    """,
    "sell_through_matrix": """
        , cell AS (
            SELECT g.opponent_tier, g.weekday, sum(g.capacity) AS cap,
                   sum(coalesce(s.q, 0)) AS sold
            FROM clean_games g LEFT JOIN (SELECT game_id, sum(quantity) AS q FROM clean_sales GROUP BY game_id) s
            USING (game_id) GROUP BY g.opponent_tier, g.weekday
        )
        SELECT opponent_tier,
               max(CASE WHEN weekday = 'Monday' THEN CAST(sold AS DOUBLE) / NULLIF(cap, 0) END) AS monday,
               max(CASE WHEN weekday = 'Tuesday' THEN CAST(sold AS DOUBLE) / NULLIF(cap, 0) END) AS tuesday,
               max(CASE WHEN weekday = 'Wednesday' THEN CAST(sold AS DOUBLE) / NULLIF(cap, 0) END) AS wednesday,
               max(CASE WHEN weekday = 'Thursday' THEN CAST(sold AS DOUBLE) / NULLIF(cap, 0) END) AS thursday,
               max(CASE WHEN weekday = 'Friday' THEN CAST(sold AS DOUBLE) / NULLIF(cap, 0) END) AS friday,
               max(CASE WHEN weekday = 'Saturday' THEN CAST(sold AS DOUBLE) / NULLIF(cap, 0) END) AS saturday,
               max(CASE WHEN weekday = 'Sunday' THEN CAST(sold AS DOUBLE) / NULLIF(cap, 0) END) AS sunday
        FROM cell GROUP BY opponent_tier ORDER BY opponent_tier
    """,
    "no_show_by_tier": """
        SELECT g.opponent_tier, g.day_type, CAST(sum(coalesce(s.q, 0)) AS BIGINT) AS tickets_sold,
               CAST(sum(coalesce(a.t, 0)) AS BIGINT) AS tickets_scanned,
               1.0 - CAST(sum(coalesce(a.t, 0)) AS DOUBLE) / NULLIF(sum(coalesce(s.q, 0)), 0) AS no_show_rate
        FROM clean_games g
        LEFT JOIN (SELECT game_id, sum(quantity) AS q FROM clean_sales GROUP BY game_id) s USING (game_id)
        LEFT JOIN (SELECT game_id, sum(tickets_scanned) AS t FROM clean_attendance GROUP BY game_id) a USING (game_id)
        GROUP BY g.opponent_tier, g.day_type ORDER BY g.opponent_tier, g.day_type
    """,
    "games_needing_support": """
        SELECT g.game_id, strftime(g.game_date, '%b %d') || ' ' || g.opponent AS game_label, g.opponent_tier, g.weekday,
               CAST(coalesce(s.q, 0) AS BIGINT) AS tickets_sold, CAST(g.capacity - coalesce(s.q, 0) AS BIGINT) AS unsold_seats,
               CAST(coalesce(s.q, 0) AS DOUBLE) / NULLIF(g.capacity, 0) AS sell_through,
               CASE WHEN s.q > 0 THEN 1.0 - CAST(coalesce(a.t, 0) AS DOUBLE) / s.q END AS no_show_rate,
               CAST(s.r AS DOUBLE) / NULLIF(s.q, 0) AS avg_ticket_price
        FROM clean_games g
        LEFT JOIN (SELECT game_id, sum(quantity) AS q, sum(ticket_revenue) AS r FROM clean_sales GROUP BY game_id) s
          USING (game_id)
        LEFT JOIN (SELECT game_id, sum(tickets_scanned) AS t FROM clean_attendance GROUP BY game_id) a USING (game_id)
        ORDER BY sell_through, g.game_id
    """,
    "ticketing_cards": """
        , sel AS (SELECT * FROM clean_games),
        k AS (SELECT (SELECT count(*) FROM sel) AS n, (SELECT sum(capacity) FROM sel) AS cap,
                     (SELECT sum(quantity) FROM clean_sales WHERE game_id IN (SELECT game_id FROM sel)) AS sold,
                     (SELECT sum(ticket_revenue) FROM clean_sales WHERE game_id IN (SELECT game_id FROM sel)) AS rev,
                     (SELECT sum(tickets_scanned) FROM clean_attendance WHERE game_id IN (SELECT game_id FROM sel)) AS sc)
        SELECT CAST(coalesce(sold, 0) AS BIGINT) AS tickets_sold, CAST(rev AS DOUBLE) / NULLIF(n, 0) AS revenue_per_game,
               CAST(coalesce(sold, 0) AS DOUBLE) / NULLIF(cap, 0) AS sell_through,
               1.0 - CAST(coalesce(sc, 0) AS DOUBLE) / NULLIF(sold, 0) AS no_show_rate,
               CAST(cap - coalesce(sold, 0) AS BIGINT) AS unsold_seats
        FROM k
    """,
    "campaign_detail": """
        SELECT c.campaign_name, c.campaign_type, c.channel, c.target_segment, CAST(sum(c.cost) AS DOUBLE) AS cost,
               CAST(coalesce(sum(r.n), 0) AS BIGINT) AS messages,
               CAST(sum(r.cl) AS DOUBLE) / NULLIF(sum(r.n), 0) AS response_rate,
               CAST(sum(r.cv) AS DOUBLE) / NULLIF(sum(r.n), 0) AS conversion_rate,
               CAST(sum(c.revenue_generated) AS DOUBLE) AS revenue,
               CAST(sum(c.cost) AS DOUBLE) / NULLIF(sum(c.conversions), 0) AS cost_per_conversion,
               CAST(sum(c.revenue_generated) - sum(c.cost) AS DOUBLE) / NULLIF(CAST(sum(c.cost) AS DOUBLE), 0) AS roi
        FROM campaigns c LEFT JOIN (SELECT campaign_id, count(*) AS n, sum(clicked) AS cl, sum(converted) AS cv
                                    FROM campaign_responses GROUP BY campaign_id) r USING (campaign_id)
        GROUP BY c.campaign_name, c.campaign_type, c.channel, c.target_segment
        ORDER BY roi DESC NULLS LAST, c.campaign_name, c.campaign_type, c.channel, c.target_segment
    """,
    "sponsor_cards": """
        SELECT CAST(count(DISTINCT sponsor_id) AS BIGINT) AS active_partners,
               CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(engagements) AS BIGINT) AS engagements,
               CAST(sum(engagements) AS DOUBLE) / NULLIF(sum(impressions), 0) AS engagement_rate,
               CAST(sum(estimated_value) AS DOUBLE) AS estimated_value
        FROM sponsorship
    """,
    "partner_activation_matrix": """
        SELECT sponsor_name, activation_name, CAST(sum(impressions) AS BIGINT) AS impressions,
               CAST(sum(engagements) AS BIGINT) AS engagements,
               CAST(sum(engagements) AS DOUBLE) / NULLIF(sum(impressions), 0) AS engagement_rate,
               CAST(sum(estimated_value) AS DOUBLE) AS estimated_value
        FROM sponsorship GROUP BY sponsor_name, activation_name
        ORDER BY engagements DESC, sponsor_name, activation_name
    """,
    "engagement_vs_attendance": """
        SELECT g.game_id, strftime(g.game_date, '%b %d') || ' ' || g.opponent AS game_label, g.opponent_tier,
               CAST(coalesce(a.t, 0) AS BIGINT) AS tickets_scanned, CAST(coalesce(p.e, 0) AS BIGINT) AS engagements
        FROM clean_games g
        LEFT JOIN (SELECT game_id, sum(tickets_scanned) AS t FROM clean_attendance GROUP BY game_id) a USING (game_id)
        LEFT JOIN (SELECT game_id, sum(engagements) AS e FROM sponsorship GROUP BY game_id) p USING (game_id)
        ORDER BY g.game_id
    """,
}

# Reference SQL of dashboard datasets that read the segment table (after the segment CTEs).
SEGMENT_REFERENCE_SQL = {
    "executive_cards": """
        SELECT CAST((SELECT sum(ticket_revenue) FROM clean_sales) AS DOUBLE) AS ticket_revenue,
               CAST((SELECT sum(tickets_scanned) FROM clean_attendance) AS DOUBLE)
                   / NULLIF((SELECT sum(quantity) FROM clean_sales), 0) AS attendance_rate,
               CAST((SELECT sum(ticket_revenue) FROM clean_sales) AS DOUBLE)
                   / NULLIF((SELECT sum(quantity) FROM clean_sales), 0) AS avg_ticket_price,
               CAST((SELECT sum(quantity) FROM clean_sales) AS DOUBLE)
                   / NULLIF((SELECT sum(capacity) FROM clean_games), 0) AS sell_through,
               CAST((SELECT count(*) FROM segments WHERE games_purchased >= 2 AND segment <> 'Season Ticket Member')
                    AS DOUBLE) / NULLIF((SELECT count(*) FROM segments
                                         WHERE games_purchased > 0 AND segment <> 'Season Ticket Member'), 0)
                   AS repeat_purchase_rate,
               CAST((SELECT count(*) FROM segments WHERE bought_first_half = 1 AND bought_second_half = 1) AS DOUBLE)
                   / NULLIF((SELECT count(*) FROM segments WHERE bought_first_half = 1), 0) AS retention_rate,
               CAST((SELECT sum(converted) FROM campaign_responses) AS DOUBLE)
                   / NULLIF((SELECT count(*) FROM campaign_responses), 0) AS conversion_rate,
               CAST((SELECT sum(engagements) FROM sponsorship) AS BIGINT) AS sponsor_engagements
    """,
    "fan_cards": """
        SELECT CAST((SELECT count(DISTINCT s.fan_id) FROM clean_sales s JOIN clean_fans f USING (fan_id)) AS BIGINT)
                   AS unique_buyers,
               CAST((SELECT sum(CAST(total_spend AS DECIMAL(20, 2))) FROM segments WHERE games_purchased > 0) AS DOUBLE)
                   / NULLIF((SELECT count(*) FROM segments WHERE games_purchased > 0), 0) AS avg_spend_per_buyer,
               CAST((SELECT count(*) FROM segments WHERE segment = 'High-Value Fan') AS BIGINT) AS high_value_fans,
               CAST((SELECT count(*) FROM segments WHERE segment = 'At-Risk Fan') AS BIGINT) AS at_risk_fans,
               CAST((SELECT count(*) FROM segments WHERE segment = 'First-Time Buyer') AS BIGINT) AS first_time_buyers
    """,
    "marketing_cards": """
        SELECT CAST((SELECT count(*) FROM campaign_responses) AS BIGINT) AS messages,
               CAST((SELECT sum(clicked) FROM campaign_responses) AS DOUBLE)
                   / NULLIF((SELECT count(*) FROM campaign_responses), 0) AS response_rate,
               CAST((SELECT sum(converted) FROM campaign_responses) AS DOUBLE)
                   / NULLIF((SELECT count(*) FROM campaign_responses), 0) AS conversion_rate,
               CAST((SELECT sum(revenue_generated) FROM campaigns) AS DOUBLE) AS campaign_revenue,
               CAST((SELECT sum(revenue_generated) - sum(cost) FROM campaigns) AS DOUBLE)
                   / NULLIF(CAST((SELECT sum(cost) FROM campaigns) AS DOUBLE), 0) AS roi
    """,
}


def _by(model: SeasonModel, where: Selections, measures: list[str], by: list[str], order, keep=None) -> DataFrame:
    out = measure_table(model, measures, by=by, where=where)
    if keep is not None:
        out = out.where(keep)
    return out.orderBy(*order)


def revenue_by_game(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Ticket revenue per game label, in date order."""
    return _by(model, where, ["ticket_revenue"], ["game_date", "game_id", "game_label"], ["game_date", "game_id"])


def revenue_by_segment(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Segment revenue (blank unless above zero), highest first."""
    return _by(model, where, ["segment_revenue"], ["segment"], [F.col("segment_revenue").desc_nulls_last(), "segment"])


def sold_vs_scanned(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Tickets scanned, no-show tickets and capacity per game label, in date order."""
    return _by(model, where, ["tickets_scanned", "no_show_tickets", "capacity"], ["game_date", "game_id", "game_label"],
               ["game_date", "game_id"])


def segment_size(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Buyers per segment, largest first."""
    return _by(model, where, ["buyers_in_segment"], ["segment"], [F.col("buyers_in_segment").desc(), "segment"])


def spend_vs_engagement(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Average engagement, spend per buyer and buyers per segment."""
    return _by(model, where, ["avg_engagement_score", "avg_spend_per_fan", "buyers_in_segment"], ["segment"], ["segment"])


def retention_targets(segments: DataFrame, fans: DataFrame) -> DataFrame:
    """At-risk fans with city, games, spend and recency, highest spend first."""
    risk = segments.where(F.col("segment") == "At-Risk Fan").join(fans.select("fan_id", "city"), "fan_id", "left")
    return risk.select("fan_id", "city", "games_purchased", "total_spend", "recency_days").orderBy(
        F.col("total_spend").desc(), "fan_id")


def conversion_by_campaign(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Message conversion rate per campaign name, highest first."""
    return _by(model, where, ["conversion_rate"], ["campaign_name"], [F.col("conversion_rate").desc_nulls_last(),
                                                                "campaign_name"])


def segment_conversion(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Message conversion rate per fan segment, highest first."""
    return _by(model, where, ["conversion_rate", "messages_sent"], ["segment"],
               [F.col("conversion_rate").desc_nulls_last(), "segment"], F.col("messages_sent") > 0)


def roi_by_campaign_type(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Campaign ROI of the pooled stored totals per type, highest first."""
    return _by(model, where, ["campaign_roi"], ["campaign_type"], [F.col("campaign_roi").desc_nulls_last(), "campaign_type"])


def revenue_by_campaign(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Stored campaign revenue per campaign name, highest first."""
    return _by(model, where, ["campaign_revenue"], ["campaign_name"], [F.col("campaign_revenue").desc_nulls_last(),
                                                                 "campaign_name"])


def engagements_by_partner(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Sponsor engagements per sponsor name, highest first."""
    return _by(model, where, ["sponsor_engagements"], ["sponsor_name"], [F.col("sponsor_engagements").desc(),
                                                                  "sponsor_name"])


def rate_by_activation(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Engagement rate per activation kind, highest first."""
    return _by(model, where, ["engagement_rate"], ["activation_name"], [F.col("engagement_rate").desc_nulls_last(),
                                                                 "activation_name"])


def activation_detail(model: SeasonModel, where: Selections = None) -> DataFrame:
    """Impressions, engagements, rate and value per sponsor name and activation, most engagements first."""
    return _by(model, where, ["sponsor_impressions", "sponsor_engagements", "engagement_rate", "estimated_partner_value"],
               ["sponsor_name", "activation_name"],
               [F.col("sponsor_engagements").desc(), "sponsor_name", "activation_name"])
