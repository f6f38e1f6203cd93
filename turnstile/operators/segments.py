"""RFM scoring, the high-value threshold and the fan segment table.

Ranks over buyers use :func:`turnstile.functions.ranking.global_rank`, so no step sorts all fans in one task. Each
ranking runs on a narrow (fan_id, key) projection, and only the few rows at which a score starts leave it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile import config as C
from turnstile.config import DEFAULT_RULES, Rules
from turnstile.functions.numeric import round_half_up
from turnstile.functions.numeric import sql_round
from turnstile.functions.ranking import band_score, global_rank, ranked_quantile
from turnstile.session import stored
from turnstile.operators.summaries import add_engagement, add_recency, fan_summary


def _sort_keys() -> dict[str, F.Column]:
    """What buyers are ranked by for each score, ascending: recency negated, fans without a known game last."""
    return {
        "r_score": F.coalesce(-F.col("recency_days").cast("double"), F.lit(float("inf"))),
        "f_score": F.col("games_purchased").cast("double"),
        "m_score": F.col("total_spend").cast("double"),
    }


def _stacked_ranks(profile: DataFrame) -> DataFrame:
    """One global sort for all three RFM rankings and the non-member spend ranking.

    Rows are (which, key, fan_id) with which = 1 recency, 2 games, 3 spend over buyers and 4 spend over non-member
    buyers. A single range-partitioned sort ranks them all; the numbers of buyers and of non-member buyers turn the
    global position into a 1-based rank within its ranking.
    """
    buyers = profile.where(F.col("games_purchased") > 0)
    keys = [*_sort_keys().values(), F.col("total_spend").cast("double")]
    stacked = reduce(DataFrame.unionByName, [
        (buyers if which <= 3 else buyers.where(F.col("membership_status") != F.lit(C.MEMBER))).select(
            F.lit(which).alias("which"), key.alias("key"), "fan_id")
        for which, key in enumerate(keys, 1)])
    ranked = global_rank(stacked, [F.col("which"), F.col("key"), F.col("fan_id")], name="__g")
    sizes = buyers.agg(F.count(F.lit(1)).alias("__buyers"),
                       F.count_if(F.col("membership_status") != F.lit(C.MEMBER)).alias("__non_members"))
    # One row, so the broadcast is bounded.
    return ranked.crossJoin(F.broadcast(sizes)).select(
        "which", "key", "fan_id", (F.col("__g") - (F.col("which") - F.lit(1)) * F.col("__buyers")).alias("rank"),
        F.when(F.col("which") <= 3, F.col("__buyers")).otherwise(F.col("__non_members")).alias("n"),
    )


def rfm_scores(summary: DataFrame, bands: int = 5, ranks: DataFrame | None = None) -> DataFrame:
    """r/f/m scores (1..bands) of buyers and their sum; non-buyers score 0.

    ``summary`` needs fan_id, membership_status, games_purchased, total_spend and recency_days. Buyers are ranked by
    recency descending, games ascending and spend ascending, ties always by fan_id ascending.
    """
    ranks = ranks if ranks is not None else _stacked_ranks(summary)
    return summary.crossJoin(F.broadcast(_band_starts(ranks, bands))).select("fan_id", *_score_columns(bands))


def _band_starts(ranks: DataFrame, bands: int) -> DataFrame:
    """One row with the key and the fan_id at which each score above 1 starts (null where no buyer has it).

    A fan's score follows from comparing the fan with these few starts, so ranks never have to be joined back.
    """
    score, before = (band_score(rank, F.col("n"), bands) for rank in (F.col("rank"), F.col("rank") - F.lit(1)))
    starts = ranks.where(F.col("which") <= 3).select("which", "key", "fan_id", score.alias("score"),
                                                    before.alias("before")).where("score > before")
    return starts.agg(*[
        F.max(F.when((F.col("which") == which) & (F.col("before") < band) & (F.col("score") >= band), F.col(c))).alias(
            f"__{name}_{band}_{c}")
        for which, name in enumerate(_sort_keys(), 1) for band in range(2, bands + 1) for c in ("key", "fan_id")])


def _score_columns(bands: int) -> list[F.Column]:
    """The scores and their sum, 0 for fans without a purchase; rows carry the columns of ``_band_starts``."""
    def reached(name: str, key: F.Column, band: int) -> F.Column:
        start, first = F.col(f"__{name}_{band}_key"), F.col(f"__{name}_{band}_fan_id")
        return F.coalesce((key > start) | ((key == start) & (F.col("fan_id") >= first)), F.lit(False)).cast("long")

    scores = {name: F.when(F.col("games_purchased") > 0, reduce(
        F.Column.__add__, [reached(name, key, band) for band in range(2, bands + 1)], F.lit(1).cast("long"))).otherwise(
        F.lit(0).cast("long")) for name, key in _sort_keys().items()}
    return [*[score.alias(c) for c, score in scores.items()], reduce(F.Column.__add__, scores.values()).alias("rfm_score")]


def non_member_buyer_spend(summary: DataFrame) -> DataFrame:
    return summary.where(
        (F.col("membership_status") != F.lit(C.MEMBER)) & (F.col("games_purchased") > 0)
    ).select("fan_id", "total_spend")


def high_value_threshold(summary: DataFrame, q: float = 0.8) -> DataFrame:
    """One row: non-member buyers (count) and the linearly interpolated ``q`` quantile of their spend.

    Spend takes as many distinct values as there are buyers, so the two neighbours of the quantile are found from a
    distributed global ranking rather than from one task holding every value.
    """
    spend = non_member_buyer_spend(summary)
    ranked = global_rank(spend, [F.col("total_spend"), F.col("fan_id")], name="rank", total="n")
    counted = spend.agg(F.count(F.lit(1)).cast("long").alias("buyers"))
    quant = ranked_quantile(ranked, "total_spend", "rank", "n", q).select(F.col("quantile").alias("threshold"))
    return counted.crossJoin(quant).select("buyers", F.col("threshold").cast("double"))


def assign_segment(rules: Rules = DEFAULT_RULES) -> F.Column:
    """The first matching segment rule (see the module docs of the segment table)."""
    member = F.col("membership_status") == F.lit(C.MEMBER)
    buyer = F.col("games_purchased") > 0
    lapsed = F.coalesce(F.col("recency_days") > rules.lapsed_days, F.lit(False))
    games = F.col("games_purchased")
    high_value = (~member) & buyer & (games >= rules.high_value_min_games) & F.coalesce(
        F.col("total_spend") >= F.col("threshold"), F.lit(False)
    )
    return (
        F.when(member, C.SEGMENT_MEMBER)
        .when(~buyer, C.SEGMENT_PROSPECT)
        .when((games >= 2) & lapsed, C.SEGMENT_AT_RISK)
        .when(high_value, C.SEGMENT_HIGH_VALUE)
        .when(games >= 2, C.SEGMENT_REPEAT)
        .when((games == 1) & ~lapsed, C.SEGMENT_FIRST_TIME)
        .otherwise(C.SEGMENT_LAPSED_ONE_TIME)
    )


SEGMENT_COLUMNS = (
    "fan_id", "segment", "plan_candidate", "games_purchased", "games_attended", "tickets_purchased",
    "tickets_scanned", "attendance_rate", "total_spend", "recency_days", "r_score", "f_score", "m_score",
    "rfm_score", "messages_received", "messages_opened", "campaign_conversions", "engagement_score",
    "bought_first_half", "bought_second_half",
)


def fan_profile(clean) -> DataFrame:
    """fan_summary plus recency and engagement, with the season-half flags, for every clean fan."""
    summary = fan_summary(
        clean.fans, clean.games, clean.ticket_sales, clean.attendance, clean.campaign_responses, with_halves=True
    )
    return add_engagement(add_recency(summary, clean.games))


def fan_segments(clean, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The twenty-column segment table, one row per clean fan.

    The per-fan profile feeds the rankings, the threshold and the final projection, so it is stored once
    instead of being recomputed from the facts several times.
    """
    return segments_from_profile(stored(fan_profile(clean)), rules)


def segments_from_profile(profile: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score and segment a materialised per-fan profile (the output of :func:`fan_profile`)."""
    ranks = _stacked_ranks(profile)
    starts = _band_starts(ranks, rules.score_bands)
    threshold = ranked_quantile(ranks.where(F.col("which") == 4), "key", "rank", "n", rules.high_value_quantile)
    member = F.col("membership_status") == F.lit(C.MEMBER)
    # One row each, so the broadcasts are bounded and the profile is neither moved nor sorted.
    out = profile.crossJoin(F.broadcast(starts)).crossJoin(F.broadcast(threshold.withColumnRenamed("quantile", "threshold")))
    return out.select(
        "fan_id",
        assign_segment(rules).alias("segment"),
        ((~member) & (F.col("games_purchased") >= rules.plan_min_games)).cast("long").alias("plan_candidate"),
        "games_purchased", "games_attended", "tickets_purchased", "tickets_scanned",
        round_half_up("attendance_rate", 4).alias("attendance_rate"),
        "total_spend", "recency_days", *_score_columns(rules.score_bands),
        "messages_received", "messages_opened", "campaign_conversions", "engagement_score",
        "bought_first_half", "bought_second_half",
    )


def _band(rank: str) -> str:
    return f"CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * ({rank} - 1) + n - 2) // (n - 1)) END"


# Reference SQL: CTEs continuing the clean tables prefix, ending in `segments` (one row per clean fan).
SEGMENTS_CTES = f"""
, fan_game AS (
    SELECT fan_id, game_id, sum(quantity) AS t, sum(ticket_revenue) AS sp,
           max(CASE WHEN ticket_type <> 'Season Ticket' THEN 1 ELSE 0 END) AS ns
    FROM clean_sales GROUP BY fan_id, game_id
),
numbered AS (
    SELECT game_id, game_date, row_number() OVER (ORDER BY game_date, game_id) AS num, count(*) OVER () AS n
    FROM clean_games
),
halves AS (SELECT game_id, game_date, CASE WHEN num <= n // 2 THEN 1 ELSE 2 END AS half FROM numbered),
bought AS (
    SELECT fg.fan_id, count(*) AS games, sum(t) AS tickets, sum(sp) AS spend, max(h.game_date) AS last_date,
           max(CASE WHEN ns = 1 AND half = 1 THEN 1 ELSE 0 END) AS h1,
           max(CASE WHEN ns = 1 AND half = 2 THEN 1 ELSE 0 END) AS h2
    FROM fan_game fg LEFT JOIN halves h USING (game_id) GROUP BY fg.fan_id
),
scans AS (SELECT fan_id, sum(scanned_flag) AS att, sum(tickets_scanned) AS sc FROM clean_attendance GROUP BY fan_id),
msgs AS (
    SELECT fan_id, count(*) AS rec, sum(opened) AS op, sum(converted) AS conv FROM campaign_responses GROUP BY fan_id
),
profile AS (
    SELECT f.fan_id, f.membership_status,
           CAST(coalesce(b.games, 0) AS BIGINT) AS games_purchased,
           CAST(coalesce(b.tickets, 0) AS BIGINT) AS tickets_purchased,
           CAST(coalesce(b.spend, 0) AS DOUBLE) AS total_spend, b.last_date AS last_game_date,
           CAST(coalesce(s.att, 0) AS BIGINT) AS games_attended, CAST(coalesce(s.sc, 0) AS BIGINT) AS tickets_scanned,
           CAST(coalesce(m.rec, 0) AS BIGINT) AS messages_received,
           CAST(coalesce(m.op, 0) AS BIGINT) AS messages_opened,
           CAST(coalesce(m.conv, 0) AS BIGINT) AS campaign_conversions,
           CAST(coalesce(b.h1, 0) AS BIGINT) AS bought_first_half,
           CAST(coalesce(b.h2, 0) AS BIGINT) AS bought_second_half,
           CAST(date_diff('day', b.last_date, (SELECT max(game_date) FROM clean_games)) AS BIGINT) AS recency_days
    FROM clean_fans f LEFT JOIN bought b USING (fan_id) LEFT JOIN scans s USING (fan_id)
    LEFT JOIN msgs m USING (fan_id)
),
scored AS (
    SELECT *,
           CASE WHEN games_purchased > 0 THEN CAST(round_even(100.0 * (0.6 * coalesce(att_rate, 0.0) + 0.4 * open_rate), 0)
                AS BIGINT) ELSE 0 END AS engagement_score
    FROM (SELECT *, CASE WHEN games_purchased > 0 THEN tickets_scanned / NULLIF(tickets_purchased, 0) END AS att_rate,
                 coalesce(messages_opened / NULLIF(messages_received, 0), 0.0) AS open_rate
          FROM profile)
),
ranks AS (
    SELECT fan_id,
           row_number() OVER (ORDER BY recency_days DESC NULLS LAST, fan_id) AS rr,
           row_number() OVER (ORDER BY games_purchased, fan_id) AS fr,
           row_number() OVER (ORDER BY total_spend, fan_id) AS mr,
           count(*) OVER () AS n
    FROM scored WHERE games_purchased > 0
),
rfm AS (
    SELECT fan_id, CAST({_band('rr')} AS BIGINT) AS r_score, CAST({_band('fr')} AS BIGINT) AS f_score,
           CAST({_band('mr')} AS BIGINT) AS m_score
    FROM ranks
),
threshold AS (
    SELECT quantile_cont(total_spend, 0.8) AS thr, count(*) AS buyers FROM scored
    WHERE membership_status <> 'Season Ticket Member' AND games_purchased > 0
),
segments AS (
    SELECT s.fan_id,
           CASE WHEN s.membership_status = 'Season Ticket Member' THEN 'Season Ticket Member'
                WHEN s.games_purchased = 0 THEN 'Prospect'
                WHEN s.games_purchased >= 2 AND coalesce(s.recency_days > 60, false) THEN 'At-Risk Fan'
                WHEN s.membership_status <> 'Season Ticket Member' AND s.games_purchased >= 4
                     AND s.total_spend >= (SELECT thr FROM threshold) THEN 'High-Value Fan'
                WHEN s.games_purchased >= 2 THEN 'Repeat Attendee'
                WHEN s.games_purchased = 1 AND NOT coalesce(s.recency_days > 60, false) THEN 'First-Time Buyer'
                ELSE 'Lapsed One-Time Buyer' END AS segment,
           CAST(CASE WHEN s.membership_status <> 'Season Ticket Member' AND s.games_purchased >= 5 THEN 1 ELSE 0 END
                AS BIGINT) AS plan_candidate,
           s.games_purchased, s.games_attended, s.tickets_purchased, s.tickets_scanned,
           {sql_round('s.att_rate', 4)} AS attendance_rate, s.total_spend, s.recency_days,
           coalesce(r.r_score, 0) AS r_score, coalesce(r.f_score, 0) AS f_score, coalesce(r.m_score, 0) AS m_score,
           coalesce(r.r_score, 0) + coalesce(r.f_score, 0) + coalesce(r.m_score, 0) AS rfm_score,
           s.messages_received, s.messages_opened, s.campaign_conversions, s.engagement_score,
           s.bought_first_half, s.bought_second_half
    FROM scored s LEFT JOIN rfm r USING (fan_id)
)
"""

REFERENCE_SQL = {
    "build_fan_segments": "SELECT * FROM segments",
    "high_value_threshold": "SELECT CAST(buyers AS BIGINT) AS buyers, CAST(thr AS DOUBLE) AS threshold FROM threshold",
    "rfm_scores": """
        SELECT fan_id, r_score, f_score, m_score, rfm_score FROM segments
    """,
    "fan_summary": """
        SELECT fan_id, membership_status, games_purchased, tickets_purchased, total_spend, last_game_date,
               games_attended, tickets_scanned, messages_received, messages_opened, campaign_conversions
        FROM profile
    """,
    "fan_recency": "SELECT fan_id, recency_days FROM profile",
    "engagement_scores": "SELECT fan_id, att_rate AS attendance_rate, open_rate, engagement_score FROM scored",
}
