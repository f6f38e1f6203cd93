"""Schedule, inventory and pricing operators, plus fan age bands, first-seen dates and sequence ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile import config as C
from turnstile.config import AGE_BANDS, DEFAULT_RULES, WEEKEND_DAYS, Rules
from turnstile.functions.numeric import round_half_up, sql_round
from turnstile.functions.ranking import global_rank


def age_band(age: Column, low: int = 18, high: int = 80) -> Column:
    """The age group of a raw age after clamping it to ``low..high``; null stays null."""
    clamped = F.least(F.greatest(age, F.lit(low)), F.lit(high))
    expr = None
    for label, upper in AGE_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        else:
            expr = F.when(clamped <= upper, F.lit(label)) if expr is None else expr.when(clamped <= upper, F.lit(label))
    return F.when(age.isNull(), F.lit(None).cast("string")).otherwise(expr)


def age_bands(df: DataFrame, age_col: str = "age", out_col: str = "age_group") -> DataFrame:
    return df.withColumn(out_col, age_band(F.col(age_col)))


def first_seen(fans: DataFrame, sales: DataFrame) -> DataFrame:
    """Per clean fan: first purchase date, join date and the earlier of the two (nulls ignored)."""
    first = sales.groupBy("fan_id").agg(F.min("purchase_date").alias("first_purchase"))
    j = fans.select("fan_id", "join_date").join(first, "fan_id", "left")
    return j.select("fan_id", "first_purchase", "join_date", F.least("first_purchase", "join_date").alias("first_seen"))


def open_inventory(games: DataFrame, sales: DataFrame) -> DataFrame:
    """Per game: capacity, seats held by season tickets and seats left for single sale."""
    season = sales.where(F.col("ticket_type") == F.lit(C.SEASON_TICKET)).groupBy("game_id").agg(
        F.sum("quantity").alias("season_seats")
    )
    j = games.select("game_id", "capacity").join(season, "game_id", "left")
    seats = F.coalesce(F.col("season_seats"), F.lit(0)).cast("long")
    return j.select("game_id", "capacity", seats.alias("season_seats"), (F.col("capacity") - seats).alias("open_seats"))


def fill_to_capacity(games: DataFrame, sales: DataFrame) -> DataFrame:
    """Per game, the leading non-season purchases (by date, then id) whose running quantity fits the open seats.

    Each game's sales are bounded by its venue, so the running sum is a window per game.
    """
    requests = sales.where((F.col("ticket_type") != F.lit(C.SEASON_TICKET)) & F.col("quantity").isNotNull())
    w = Window.partitionBy("game_id").orderBy("purchase_date", "transaction_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = requests.select(
        "transaction_id", "game_id", F.sum("quantity").over(w).cast("long").alias("running_quantity")
    )
    limits = open_inventory(games, sales).select("game_id", "open_seats")
    return running.join(limits, "game_id").where(F.col("running_quantity") <= F.col("open_seats")).select(
        "transaction_id", "game_id", "running_quantity"
    )


def price_tickets(sales: DataFrame, games: DataFrame, rate_card: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """List unit price and expected revenue per sale from section price, opponent tier and day factors."""
    tiers = F.create_map(*[F.lit(x) for pair in rules.tier_factors.items() for x in pair])
    g = games.select(
        "game_id",
        F.coalesce(F.try_element_at(tiers, F.col("opponent_tier")), F.lit(1.0)).alias("__tier"),
        F.when(F.col("weekday").isin(list(WEEKEND_DAYS)), F.lit(rules.weekend_price_factor))
        .otherwise(F.lit(rules.weekday_price_factor)).alias("__day"),
    )
    j = sales.join(g, "game_id", "left").join(rate_card, "seat_section", "left")
    base = F.col("base_price").cast("double")
    ttype = F.col("ticket_type")
    listed = base * F.col("__tier") * F.col("__day")
    unit = (
        F.when(ttype == F.lit(C.SEASON_TICKET), base * F.lit(rules.member_price_factor))
        .when(ttype == F.lit(C.GROUP), listed * F.lit(rules.group_price_factor))
        .otherwise(listed)
    )
    known = F.col("base_price").isNotNull() & F.col("__tier").isNotNull()
    unit = F.when(known, unit)
    return j.select(
        "transaction_id", unit.alias("unit_price"),
        round_half_up(F.col("quantity").cast("double") * unit, 2).alias("expected_revenue"),
        F.col("ticket_revenue").cast("double").alias("ticket_revenue"),
    )


def enrich_schedule(games: DataFrame, opponents: DataFrame) -> DataFrame:
    """Weekday name and number (Monday = 0) from the date, and the opponent tier by exact name."""
    tiers = opponents.select("opponent", F.col("opponent_tier").alias("__tier"))
    j = games.join(tiers, "opponent", "left")
    weekday = F.date_format("game_date", "EEEE")
    consistent = F.coalesce((weekday == F.col("weekday")) & (F.col("__tier") == F.col("opponent_tier")), F.lit(False))
    return j.select(
        "game_id", weekday.alias("weekday"), F.weekday("game_date").cast("long").alias("weekday_number"),
        F.col("__tier").alias("opponent_tier"), consistent.alias("consistent"),
    )


def scan_totals(games: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per game: scanned tickets and scanned transactions over clean attendance; zero when none."""
    per = attendance.groupBy("game_id").agg(
        F.sum("tickets_scanned").alias("t"), F.count_if(F.col("tickets_scanned") > 0).alias("s")
    )
    j = games.select("game_id").join(per, "game_id", "left")
    return j.select(
        "game_id", F.coalesce("t", F.lit(0)).cast("long").alias("tickets_scanned"),
        F.coalesce("s", F.lit(0)).cast("long").alias("scanned_transactions"),
    )


def sequence_ids(sales: DataFrame, order: tuple[str, ...] = ("purchase_date", "game_id", "fan_id", "transaction_id"),
                 prefix: str = "S", width: int = 10) -> DataFrame:
    """Gap-free sequence numbers in the given order, and ids padded to ``width`` digits; longer numbers stay whole."""
    ranked = global_rank(sales.select(*order), [F.col(c) for c in order], name="seq")
    return ranked.select(
        "transaction_id", "seq", F.format_string(f"{prefix}%0{width}d", "seq").alias("seq_id")
    )


# Reference SQL of the schedule, inventory and pricing queries (after the clean tables prefix).
REFERENCE_SQL = {
    "first_seen": """
        SELECT f.fan_id, m.fp AS first_purchase, f.join_date,
               CASE WHEN m.fp IS NULL THEN f.join_date WHEN f.join_date IS NULL THEN m.fp
                    ELSE least(m.fp, f.join_date) END AS first_seen
        FROM clean_fans f LEFT JOIN (SELECT fan_id, min(purchase_date) AS fp FROM clean_sales GROUP BY fan_id) m
        USING (fan_id)
    """,
    "open_inventory": """
        SELECT g.game_id, g.capacity, CAST(coalesce(s.q, 0) AS BIGINT) AS season_seats,
               CAST(g.capacity - coalesce(s.q, 0) AS BIGINT) AS open_seats
        FROM clean_games g LEFT JOIN (SELECT game_id, sum(quantity) AS q FROM clean_sales
                                      WHERE ticket_type = 'Season Ticket' GROUP BY game_id) s USING (game_id)
    """,
    "fill_to_capacity": """
        , req AS (
            SELECT transaction_id, game_id,
                   sum(quantity) OVER (PARTITION BY game_id ORDER BY purchase_date, transaction_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_quantity
            FROM clean_sales WHERE ticket_type <> 'Season Ticket' AND quantity IS NOT NULL
        ),
        lim AS (SELECT g.game_id, g.capacity - coalesce(sum(s.quantity), 0) AS open_seats
                FROM clean_games g LEFT JOIN clean_sales s ON s.game_id = g.game_id AND s.ticket_type = 'Season Ticket'
                GROUP BY g.game_id, g.capacity)
        SELECT r.transaction_id, r.game_id, CAST(r.running_quantity AS BIGINT) AS running_quantity
        FROM req r JOIN lim l USING (game_id) WHERE r.running_quantity <= l.open_seats
    """,
    "scan_totals": """
        SELECT g.game_id, CAST(coalesce(a.t, 0) AS BIGINT) AS tickets_scanned,
               CAST(coalesce(a.s, 0) AS BIGINT) AS scanned_transactions
        FROM clean_games g LEFT JOIN (SELECT game_id, sum(tickets_scanned) AS t,
                                             count(*) FILTER (WHERE tickets_scanned > 0) AS s
                                      FROM clean_attendance GROUP BY game_id) a USING (game_id)
    """,
    "sequence_ids": """
        SELECT transaction_id, seq, 'S' || lpad(CAST(seq AS VARCHAR), 10, '0') AS seq_id FROM (
            SELECT transaction_id,
                   CAST(row_number() OVER (ORDER BY purchase_date, game_id, fan_id, transaction_id) AS BIGINT) AS seq
            FROM valid_sales)
    """,
    "enrich_schedule": """
        SELECT g.game_id, dayname(g.game_date) AS weekday, CAST(isodow(g.game_date) - 1 AS BIGINT) AS weekday_number,
               o.opponent_tier,
               coalesce(dayname(g.game_date) = g.weekday AND o.opponent_tier = g.opponent_tier, false) AS consistent
        FROM games g LEFT JOIN opponents o USING (opponent)
    """,
    "game_calendar": """
        SELECT game_id, strftime(game_date, '%b %d') || ' ' || opponent AS game_label,
               strftime(game_date, '%b %Y') AS month_label,
               CAST(year(game_date) * 100 + month(game_date) AS BIGINT) AS month_sort,
               CAST(isodow(game_date) AS BIGINT) AS weekday_sort
        FROM games
    """,
    "price_tickets": f"""
        , priced_sales AS (
            SELECT s.transaction_id, s.quantity, CAST(s.ticket_revenue AS DOUBLE) AS ticket_revenue,
                   CASE WHEN p.base_price IS NULL OR g.game_id IS NULL THEN NULL
                        WHEN s.ticket_type = 'Season Ticket' THEN CAST(p.base_price AS DOUBLE) * 0.8
                        ELSE CAST(p.base_price AS DOUBLE)
                             * CASE g.opponent_tier WHEN 'Marquee' THEN 1.45 WHEN 'Standard' THEN 1.0
                                                    WHEN 'Value' THEN 0.8 ELSE 1.0 END
                             * CASE WHEN g.weekday IN ('Friday', 'Saturday', 'Sunday') THEN 1.08 ELSE 0.96 END
                             * CASE WHEN s.ticket_type = 'Group' THEN 0.85 ELSE 1.0 END END AS unit_price
            FROM clean_sales s LEFT JOIN clean_games g USING (game_id)
            LEFT JOIN section_prices p USING (seat_section)
        )
        SELECT transaction_id, unit_price, {sql_round('quantity * unit_price', 2)} AS expected_revenue,
               ticket_revenue
        FROM priced_sales
    """,
}
