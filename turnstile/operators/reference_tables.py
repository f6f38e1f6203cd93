"""SQL statement of the cleaned season tables, used as the common prefix of reference queries.

Reference queries restate a job's result in plain SQL over the raw tables (registered as views under their
names) so that tests can compare the Spark job with an independent evaluation. This prefix defines the clean
tables as CTEs: clean_fans, clean_games, clean_sales and clean_attendance.
"""

from __future__ import annotations

from turnstile.functions.numeric import sql_round_ratio

# Unicode white space, as matched by the cleaning rules.
WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]"


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def sql_title_city(expr: str) -> str:
    chars = f"string_split({sql_strip(expr)}, '')"
    cased = (
        f"list_aggregate(list_transform({chars}, lambda c, i: CASE WHEN i = 1 OR NOT "
        f"regexp_matches({chars}[i - 1], '^\\pL$') THEN upper(c) ELSE lower(c) END), 'string_agg', '')"
    )
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE regexp_replace(coalesce({cased}, ''), '\\bOf\\b', 'of', 'g') END"


def sql_channel(expr: str) -> str:
    squeezed = f"regexp_replace({sql_strip(expr)}, '{WS}+', ' ', 'g')"
    return (
        f"CASE WHEN lower({squeezed}) = 'mobile app' THEN 'Mobile App' "
        f"WHEN lower({squeezed}) IN ('web', 'website') THEN 'Website' ELSE {squeezed} END"
    )


def sql_median(expr: str) -> str:
    """Median as the middle value or the mean of the two middle values."""
    lst = f"list_sort(list({expr}))"
    n = f"len({lst})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL WHEN {n} % 2 = 1 THEN {lst}[({n} + 1) // 2] "
        f"ELSE ({lst}[{n} // 2] + {lst}[{n} // 2 + 1]) / 2.0 END"
    )


CLEAN_TABLES_SQL = f"""
WITH
clean_fans AS (
    SELECT fan_id, age_group, {sql_title_city('city')} AS city, acquisition_channel, membership_status, join_date,
           updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY fan_id ORDER BY updated_at NULLS LAST) AS rn FROM fans)
    WHERE rn = 1
),
clean_games AS (
    SELECT game_id, opponent, game_date, weekday,
           CASE WHEN weekday IN ('Friday', 'Saturday', 'Sunday') THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           game_type, home_away, opponent_tier, capacity
    FROM games
),
dedup_sales AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at NULLS LAST) AS rn
          FROM ticket_sales)
    WHERE rn = 1
),
valid_sales AS (
    SELECT * REPLACE ({sql_channel('purchase_channel')} AS purchase_channel,
                      CASE WHEN campaign_id IS NULL OR regexp_full_match(campaign_id, '{WS}*') THEN NULL
                           ELSE campaign_id END AS campaign_id)
    FROM dedup_sales
    WHERE NOT coalesce(quantity <= 0, false)
),
priced AS (
    SELECT game_id, seat_section, ticket_type, CAST(ticket_revenue AS DOUBLE) / quantity AS unit
    FROM valid_sales WHERE ticket_revenue IS NOT NULL AND quantity IS NOT NULL
),
median_group AS (
    SELECT game_id, seat_section, ticket_type, {sql_median('unit')} AS m1 FROM priced GROUP BY ALL
),
median_section AS (SELECT seat_section, {sql_median('unit')} AS m2 FROM priced GROUP BY ALL),
imputed AS (
    SELECT v.transaction_id, {sql_round_ratio('CAST(round(v.quantity * coalesce(g.m1, s.m2) * 10000000) AS BIGINT)', '10000000', 2)} AS ticket_revenue
    FROM valid_sales v
    LEFT JOIN median_group g USING (game_id, seat_section, ticket_type)
    LEFT JOIN median_section s USING (seat_section)
    WHERE v.ticket_revenue IS NULL
),
clean_sales AS (
    SELECT v.* REPLACE (coalesce(v.ticket_revenue, CAST(i.ticket_revenue AS DECIMAL(18, 2))) AS ticket_revenue)
    FROM valid_sales v LEFT JOIN imputed i USING (transaction_id)
),
clean_attendance AS (
    SELECT * FROM attendance WHERE transaction_id IN (SELECT transaction_id FROM valid_sales)
)
"""
