"""What campaigns and offers add: lift over fans left out, second games to offer, and gaps in sponsors' packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile import config as C
from turnstile.config import DEFAULT_RULES, Rules
from turnstile.functions.numeric import div
from turnstile.operators.campaigns import (
    AUDIENCE_CTES, audience_buyers, eligible_in_spell, purchase_spells, sponsorship_value,
)


def campaign_lift(campaigns: DataFrame, fans: DataFrame, sales: DataFrame, responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Buyers among a campaign's messaged fans against those among the eligible fans it left out.

    Only fans with a message are looked at one by one; the whole audience and its buyers come from counts per day.
    ``z_score`` is that of the difference between two shares.
    """
    spells = purchase_spells(fans, sales)
    sent = responses.select("campaign_id", "fan_id").distinct().join(
        campaigns.select("campaign_id", "target_segment", "send_date", "end_date"), "campaign_id")
    messaged = sent.join(spells.withColumnRenamed("fan_id", "__fan"), (F.col("fan_id") == F.col("__fan")) & eligible_in_spell(rules))
    counted = messaged.groupBy("campaign_id").agg(
        F.count("*").alias("messaged_fans"), F.count_if(F.col("until") <= F.col("end_date")).alias("messaged_buyers"))
    groups = audience_buyers(campaigns, spells, rules).join(campaigns.select("campaign_id", "cost"), "campaign_id").join(
        counted, "campaign_id", "left").fillna(0, ["messaged_fans", "messaged_buyers"])
    groups = groups.withColumns({"holdout_fans": F.col("eligible_fans") - F.col("messaged_fans"),
                                 "holdout_buyers": F.col("buyers") - F.col("messaged_buyers")})
    gain = div("messaged_buyers", "messaged_fans") - div("holdout_buyers", "holdout_fans")
    share = div(F.col("messaged_buyers") + F.col("holdout_buyers"), F.col("eligible_fans"))
    error = F.sqrt(share * (1 - share) * (div(F.lit(1), "messaged_fans") + div(F.lit(1), "holdout_fans")))
    added = F.col("messaged_fans") * F.col("gain")
    return groups.withColumn("gain", gain).select(
        "campaign_id", "messaged_fans", "messaged_buyers", "holdout_fans", "holdout_buyers", (100 * F.col("gain")).alias("lift_points"),
        added.alias("added_buyers"), F.when(F.col("gain") > 0, div("cost", added)).alias("cost_per_added_buyer"),
        F.when((share > 0) & (share < 1), div("gain", error)).alias("z_score"))


def open_seats_after(games: DataFrame, sales: DataFrame, days: int) -> DataFrame:
    """(visit, game_id, game_date, open_seats) of the games up to ``days`` after every game day, from sales up to that day."""
    visits = games.select(F.col("game_date").alias("visit")).distinct()
    ahead = visits.select("visit", F.explode(F.expr(f"sequence(date_add(visit, 1), date_add(visit, {days}))")).alias("game_date"))
    daily = sales.groupBy("game_id", "purchase_date").agg(F.sum("quantity").alias("sold"))
    early = (F.col("of") == F.col("game_id")) & (F.col("purchase_date") <= F.col("visit"))
    offered = ahead.join(games.select("game_id", "game_date", "capacity"), "game_date").join(daily.withColumnRenamed("game_id", "of"), early, "left")
    seats = F.first("capacity") - F.coalesce(F.sum("sold"), F.lit(0))
    return offered.groupBy("visit", "game_id", "game_date").agg(seats.alias("open_seats")).where("open_seats > 0")


def second_game_offers(fans: DataFrame, games: DataFrame, sales: DataFrame, attendance: DataFrame, days: int = 14) -> DataFrame:
    """The emptiest game soon after each non-member's first visit that the fan hadn't bought by then, and who came back.

    The games on offer are ranked once per day of visit; each fan takes the first one that is new to them.
    """
    when = games.select("game_id", "game_date")
    first = attendance.where("tickets_scanned > 0").select("fan_id", "game_id").distinct().join(when, "game_id").groupBy("fan_id").agg(
        F.min(F.struct("game_date", "game_id")).alias("first")).select(
        "fan_id", F.col("first.game_id").alias("first_game_id"), F.col("first.game_date").alias("visit"))
    visits = fans.where(F.col("membership_status") == C.NON_MEMBER).select("fan_id").join(first, "fan_id")
    bought = sales.select("fan_id", "game_id", "purchase_date").distinct().join(when, "game_id", "left").join(visits, "fan_id")
    since, ahead = F.datediff("purchase_date", "visit"), F.datediff("game_date", "visit")
    known = bought.groupBy("fan_id").agg(
        F.collect_set(F.when((since <= 0) & ahead.between(1, days), F.col("game_id"))).alias("had"),
        F.max((since.between(1, days) & (F.col("game_id") != F.col("first_game_id"))).cast("long")).alias("returned"))
    ranked = open_seats_after(games, sales, days).groupBy("visit").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("open_seats")).alias("order"), "game_date", "game_id", "open_seats"))).alias("offers"))
    had = F.coalesce("had", F.array().cast("array<string>"))
    offer = F.get(F.filter("offers", lambda o: ~F.array_contains(had, o["game_id"])), F.lit(0))
    return visits.join(known, "fan_id", "left").join(ranked, "visit", "left").withColumn("offer", offer).select(
        "fan_id", "first_game_id", F.col("offer.game_id").alias("offer_game_id"), F.col("offer.open_seats").alias("open_seats"),
        F.coalesce("returned", F.lit(0)).cast("long").alias("returned"))


def partner_package_gaps(sponsorship: DataFrame, rates: DataFrame) -> DataFrame:
    """What every sponsor could expect at its own games from each activation kind its package lacks, best first.

    An activation is worth what the sponsors that have it get from it on average at the same game.
    """
    valued = sponsorship.join(sponsorship_value(sponsorship, rates), "sponsorship_id")
    typical = valued.groupBy("game_id", "activation_name").agg(F.avg("engagements").alias("engagements"), F.avg("rate_value").alias("value"))
    own = sponsorship.groupBy("sponsor_id").agg(F.sum("engagements").alias("current_engagements"))
    has = sponsorship.select("sponsor_id", "activation_name").distinct()
    gaps = (sponsorship.select("sponsor_id", "game_id").distinct().join(typical, "game_id")
            .join(has, ["sponsor_id", "activation_name"], "left_anti").groupBy("sponsor_id", "activation_name")
            .agg(F.count("*").alias("games_found"), F.sum("engagements").alias("expected_engagements"), F.sum("value").alias("expected_value")))
    # Sums of means that are equal may differ in their last digits.
    best = Window.partitionBy("sponsor_id").orderBy(F.desc(F.round("expected_engagements", 6)), "activation_name")
    return gaps.join(own, "sponsor_id").select(
        "sponsor_id", "activation_name", "games_found", "expected_engagements", "expected_value", "current_engagements",
        F.row_number().over(best).cast("long").alias("addition_rank"))


REFERENCE_SQL = {
    "campaign_lift": AUDIENCE_CTES + """
        , asked AS (
            SELECT e.campaign_id, e.fan_id,
                   EXISTS (SELECT 1 FROM campaign_responses r WHERE r.campaign_id = e.campaign_id AND r.fan_id = e.fan_id) AS messaged,
                   EXISTS (SELECT 1 FROM sg s WHERE s.fan_id = e.fan_id AND s.purchase_date BETWEEN e.send_date AND e.end_date) AS bought
            FROM elig e),
        n AS (
            SELECT c.campaign_id, CAST(c.cost AS DOUBLE) AS cost, count(fan_id) FILTER (WHERE messaged) AS mf,
                   count(fan_id) FILTER (WHERE messaged AND bought) AS mb, count(fan_id) FILTER (WHERE NOT messaged) AS hf,
                   count(fan_id) FILTER (WHERE NOT messaged AND bought) AS hb
            FROM campaigns c LEFT JOIN asked USING (campaign_id) GROUP BY ALL),
        s AS (SELECT *, mb / nullif(mf, 0) - hb / nullif(hf, 0) AS gain, (mb + hb) / nullif(mf + hf, 0) AS p FROM n)
        SELECT campaign_id, mf, mb, hf, hb, 100 * gain, mf * gain, CASE WHEN gain > 0 THEN cost / (mf * gain) END,
               CASE WHEN p > 0 AND p < 1 THEN gain / sqrt(p * (1 - p) * (1 / nullif(mf, 0) + 1 / nullif(hf, 0))) END
        FROM s
    """,
    "second_game_offers": """
        , seen AS (
            SELECT a.fan_id, g.game_id, g.game_date, row_number() OVER (PARTITION BY a.fan_id ORDER BY g.game_date, g.game_id) AS n
            FROM clean_attendance a JOIN clean_games g USING (game_id) JOIN clean_fans f ON f.fan_id = a.fan_id
            WHERE tickets_scanned > 0 AND membership_status = 'Non-Member'),
        visits AS (SELECT fan_id, game_id AS first_game, game_date AS visit FROM seen WHERE n = 1),
        days AS (SELECT DISTINCT visit FROM visits),
        seats AS (
            SELECT d.visit, g.game_id, g.game_date, g.capacity - coalesce((
                       SELECT sum(quantity) FROM clean_sales s WHERE s.game_id = g.game_id AND s.purchase_date <= d.visit), 0) AS free
            FROM days d JOIN clean_games g ON g.game_date BETWEEN d.visit + 1 AND d.visit + 14),
        choices AS (
            SELECT v.fan_id, s.game_id, s.free, row_number() OVER (PARTITION BY v.fan_id ORDER BY s.free DESC, s.game_date, s.game_id) AS n
            FROM visits v JOIN seats s USING (visit)
            WHERE s.free > 0 AND NOT EXISTS (
                SELECT 1 FROM clean_sales b WHERE b.fan_id = v.fan_id AND b.game_id = s.game_id AND b.purchase_date <= v.visit))
        SELECT v.fan_id, v.first_game, c.game_id, CAST(c.free AS BIGINT), CAST(EXISTS (
                   SELECT 1 FROM clean_sales b WHERE b.fan_id = v.fan_id AND b.game_id <> v.first_game
                   AND b.purchase_date BETWEEN v.visit + 1 AND v.visit + 14) AS BIGINT)
        FROM visits v LEFT JOIN choices c ON c.fan_id = v.fan_id AND c.n = 1
    """,
    "partner_package_gaps": """
        , priced_rows AS (
            SELECT s.*, CAST(round(CAST(impressions AS DECIMAL(38, 0)) * cpm * 0.001 + engagements * 0.35, 2) AS DOUBLE) AS rate_value
            FROM sponsorship s LEFT JOIN activation_rates USING (activation_name)),
        lacking AS (
            SELECT DISTINCT a.sponsor_id, a.game_id, b.activation_name FROM sponsorship a JOIN sponsorship b USING (game_id)
            WHERE NOT EXISTS (SELECT 1 FROM sponsorship h WHERE h.sponsor_id = a.sponsor_id AND h.activation_name = b.activation_name)),
        means AS (
            SELECT l.sponsor_id, l.activation_name, l.game_id, avg(p.engagements) AS engagements, avg(p.rate_value) AS value
            FROM lacking l JOIN priced_rows p ON p.game_id = l.game_id AND p.activation_name = l.activation_name AND p.sponsor_id <> l.sponsor_id
            GROUP BY ALL),
        gaps AS (SELECT sponsor_id, activation_name, count(*) AS games, sum(engagements) AS engagements, sum(value) AS value FROM means GROUP BY ALL)
        SELECT sponsor_id, activation_name, games, engagements, value,
               (SELECT sum(engagements) FROM sponsorship o WHERE o.sponsor_id = g.sponsor_id),
               row_number() OVER (PARTITION BY sponsor_id ORDER BY round(engagements, 6) DESC, activation_name)
        FROM gaps g
    """,
}
