"""Cleaning operators: deduplication, label normalisation, invalid rows, revenue imputation and orphan scans.

Sales are cleaned in a fixed order: keep the first received row per transaction, drop zero or negative quantities
(a null quantity stays, so the constraint check can report it), canonicalise the channel label, turn blank campaign
ids into null and impute missing revenue. Attendance is then matched against the cleaned sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.numeric import MONEY, round_ratio, scaled_units
from turnstile.functions.ranking import exact_quantile
from turnstile.functions.text import blank_to_null, canonical_channel, standardize_city
from turnstile.config import WEEKEND_DAYS
from turnstile.session import stored
from turnstile.sources.readers import Tables

INVALID_QUANTITY_REASON = "Zero or negative quantity"

# What sums by game, fan, section and ticket type read of a sale, with the columns that imputing its revenue needs.
SUMMED_COLUMNS = ("transaction_id", "fan_id", "game_id", "ticket_type", "seat_section", "quantity", "ticket_revenue")

# What sums by game and fan read of a scan.
SCANNED_COLUMNS = ("fan_id", "game_id", "tickets_scanned", "scanned_flag")

# What audiences and their purchases read of a sale.
PURCHASE_COLUMNS = ("transaction_id", "fan_id", "ticket_type", "purchase_date")


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first in ``order``. Spark plans the ``row_number() = 1`` filter as a group limit, so
    each map task already keeps a single row per key before the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedupe_fans(fans: DataFrame) -> DataFrame:
    """The earliest received profile per fan_id; rows equal in fan_id and updated_at are copies."""
    return keep_first(fans, "fan_id", [F.col("updated_at").asc_nulls_last()])


def dedupe_sales(sales: DataFrame) -> DataFrame:
    """The earliest ingested row per transaction_id; all columns unchanged."""
    return keep_first(sales, "transaction_id", [F.col("ingested_at").asc_nulls_last()])


def standardize_cities(fans: DataFrame) -> DataFrame:
    """fan_id, the given city and its standard form, one row per input row."""
    return fans.select("fan_id", F.col("city").alias("city_raw"), standardize_city(F.col("city")).alias("city"))


def add_day_type(games: DataFrame, weekend: Sequence[str] = WEEKEND_DAYS) -> DataFrame:
    """Games with day_type: Weekend for the listed day names (Friday included), else Weekday."""
    day_type = F.when(F.col("weekday").isin(list(weekend)), "Weekend").otherwise("Weekday")
    return games.select(
        "game_id", "opponent", "game_date", "weekday", day_type.alias("day_type"), "game_type", "home_away",
        "opponent_tier", "capacity",
    )


def is_invalid_quantity(quantity: Column) -> Column:
    """Zero or negative; a null quantity is not invalid here."""
    return F.coalesce(quantity <= 0, F.lit(False))


def invalid_quantity_rows(sales: DataFrame) -> DataFrame:
    """The rows removed for a zero or negative quantity, with the reason."""
    return sales.where(is_invalid_quantity(F.col("quantity"))).select(
        "transaction_id", "quantity", F.lit(INVALID_QUANTITY_REASON).alias("reason")
    )


def drop_invalid_quantity(sales: DataFrame) -> DataFrame:
    return sales.where(~is_invalid_quantity(F.col("quantity")))


def channel_mapping(sales: DataFrame) -> DataFrame:
    """Each distinct raw purchase_channel with its standard label and the number of rows using it."""
    return sales.groupBy(F.col("purchase_channel").alias("raw_channel")).agg(
        F.count(F.lit(1)).alias("sales")
    ).select("raw_channel", canonical_channel(F.col("raw_channel")).alias("channel"), "sales")


def normalise_sales_labels(sales: DataFrame) -> DataFrame:
    """Standard channel labels and null for blank campaign ids."""
    return sales.withColumns(
        {
            "purchase_channel": canonical_channel(F.col("purchase_channel")),
            "campaign_id": blank_to_null(F.col("campaign_id")),
        }
    )


_LEVEL1 = ("game_id", "seat_section", "ticket_type")


def revenue_medians(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Median unit price per (game, section, ticket type) and per section, for the groups that need one.

    Only groups that contain a sale with missing revenue are considered, and of the sections only those with such a sale
    whose own group has no price. There is at most one group per game, section and ticket type, so the groups are sent
    to the sales instead of moving these.
    """
    has_price = F.col("ticket_revenue").isNotNull() & F.col("quantity").isNotNull()
    groups = sales.groupBy(*_LEVEL1).agg(
        F.count_if(F.col("ticket_revenue").isNull()).alias("missing"), F.count_if(has_price).alias("priced")
    ).where("missing > 0")
    comparable = (F.col("priced") > 0) & F.col("game_id").isNotNull() & F.col("ticket_type").isNotNull()
    priced = sales.where(has_price).select(
        *_LEVEL1,
        (F.col("ticket_revenue").cast("double") / F.col("quantity").cast("double")).alias("unit_price"),
    )
    level1 = priced.join(F.broadcast(groups.where(comparable).select(*_LEVEL1)), list(_LEVEL1), "left_semi").select(
        F.lit(1).alias("lvl"), "game_id", "seat_section", "ticket_type", "unit_price"
    )
    sections = groups.where(~comparable).select("seat_section").distinct()
    level2 = priced.join(F.broadcast(sections), "seat_section", "left_semi").select(
        F.lit(2).alias("lvl"), F.lit("").alias("game_id"), "seat_section", F.lit("").alias("ticket_type"),
        "unit_price",
    )
    medians = exact_quantile(
        level1.unionByName(level2), "unit_price", 0.5, by=["lvl", *_LEVEL1], name="median_unit_price"
    )
    by_group = medians.where(F.col("lvl") == 1).select(*_LEVEL1, F.col("median_unit_price").alias("__m1"))
    by_section = medians.where(F.col("lvl") == 2).select("seat_section", F.col("median_unit_price").alias("__m2"))
    return by_group, by_section


def imputed_revenue(sales: DataFrame) -> DataFrame:
    """transaction_id and the imputed ticket_revenue (double, cents) of every sale with missing revenue."""
    by_group, by_section = revenue_medians(sales)
    missing = sales.where(F.col("ticket_revenue").isNull()).select("transaction_id", "quantity", *_LEVEL1)
    filled = missing.join(by_group, list(_LEVEL1), "left").join(by_section, "seat_section", "left")
    unit = F.coalesce(F.col("__m1"), F.col("__m2"))
    # Prices are quotients of cents and small quantities, so a product within 1e-7 of half a cent is exactly half a
    # cent; counting in whole 1e-7 units before rounding keeps the error of the doubles out.
    revenue = scaled_units(F.col("quantity").cast("double") * unit, 7)
    return filled.select("transaction_id", round_ratio(revenue, F.lit(10**7), 2).alias("ticket_revenue"))


def impute_revenue(sales: DataFrame, fills: DataFrame | None = None) -> DataFrame:
    """Sales with missing revenue filled from ``fills`` (by default median unit prices); other rows untouched."""
    fills = imputed_revenue(sales) if fills is None else fills
    present = sales.where(F.col("ticket_revenue").isNotNull())
    missing = sales.where(F.col("ticket_revenue").isNull()).drop("ticket_revenue")
    filled = missing.join(fills.select("transaction_id", F.col("ticket_revenue").cast(MONEY)), "transaction_id", "left")
    return present.unionByName(filled.select(*sales.columns))


def orphan_attendance(attendance: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Attendance rows whose transaction_id is not a clean sale."""
    return attendance.join(clean_sales.select("transaction_id"), "transaction_id", "left_anti").select(
        *attendance.columns
    )


def drop_orphan_attendance(attendance: DataFrame, clean_sales: DataFrame) -> DataFrame:
    return attendance.join(clean_sales.select("transaction_id"), "transaction_id", "left_semi")


class CleanTables:
    """The clean season tables, derived lazily from the raw ones.

    Each table is built on first use, so a job that never needs imputed revenue never computes medians. Fans and
    sales feed many branches of most queries, so they are computed once and stored; of sales, only ``sales_columns``
    (by default all). Of imputed revenue, only the filled rows are stored. Jobs that read clean sales once or twice
    pass ``materialise=False``: their few columns go straight from the scan to the sum.
    """

    def __init__(self, raw: Tables, materialise: bool = True, sales_columns: Sequence[str] | None = None):
        self.raw = raw
        self.materialise = materialise
        self.sales_columns = sales_columns

    def _freeze(self, df: DataFrame) -> DataFrame:
        return stored(df) if self.materialise else df

    @cached_property
    def fans(self) -> DataFrame:
        fans = dedupe_fans(self.raw.fans)
        return self._freeze(fans.withColumn("city", standardize_city(F.col("city"))))

    @cached_property
    def games(self) -> DataFrame:
        return add_day_type(self.raw.games)

    @cached_property
    def sales_deduped(self) -> DataFrame:
        return dedupe_sales(self.raw.ticket_sales)

    @cached_property
    def sales_unimputed(self) -> DataFrame:
        """Deduplicated, valid-quantity sales with standard labels; revenue as given (nulls kept)."""
        sales = normalise_sales_labels(drop_invalid_quantity(self.sales_deduped))
        return self._freeze(sales.select(*self.sales_columns) if self.sales_columns else sales)

    @cached_property
    def ticket_sales(self) -> DataFrame:
        return impute_revenue(self.sales_unimputed, self._freeze(imputed_revenue(self.sales_unimputed)))

    @cached_property
    def attendance(self) -> DataFrame:
        return drop_orphan_attendance(self.raw.attendance, self.sales_unimputed)

    @property
    def campaigns(self) -> DataFrame:
        return self.raw.campaigns

    @property
    def campaign_responses(self) -> DataFrame:
        return self.raw.campaign_responses

    @property
    def sponsorship(self) -> DataFrame:
        return self.raw.sponsorship

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_tables(self) -> Tables:
        return Tables({name: self[name] for name in ("fans", "games", "ticket_sales", "attendance", "campaigns",
                                                      "campaign_responses", "sponsorship")})


def clean_all(raw: Tables) -> CleanTables:
    return CleanTables(raw)


def row_count_audit(raw: Tables, clean: CleanTables) -> DataFrame:
    """Raw and clean row counts of the seven tables (deduplicated fans, valid sales, matched attendance)."""
    counts = []
    for name in ("fans", "games", "ticket_sales", "attendance", "campaigns", "campaign_responses", "sponsorship"):
        raw_rows = raw[name].agg(F.count(F.lit(1)).alias("raw_rows"))
        target = clean.sales_unimputed if name == "ticket_sales" else clean[name]
        clean_rows = target.agg(F.count(F.lit(1)).alias("clean_rows"))
        counts.append(raw_rows.crossJoin(clean_rows).select(F.lit(name).alias("table_name"), "raw_rows", "clean_rows"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def cleaning_log(raw: Tables, clean: CleanTables | None = None) -> DataFrame:
    """Seven rows of (table_name, issue, rows, action), each counted on the input of its cleaning step."""
    clean = clean or CleanTables(raw)
    fans_raw = raw.fans.agg(
        (F.count(F.lit(1)) - F.count_distinct("fan_id")).alias("dup"),
    )
    deduped_fans = dedupe_fans(raw.fans)
    fans_city = deduped_fans.agg(
        F.count_if(F.col("city").isNotNull() & (standardize_city(F.col("city")) != F.col("city"))).alias("city")
    )
    sales_raw = raw.ticket_sales.agg((F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("dup"))
    valid = ~is_invalid_quantity(F.col("quantity"))
    sales_steps = clean.sales_deduped.agg(
        F.count_if(~valid).alias("bad_qty"),
        F.count_if(valid & (canonical_channel(F.col("purchase_channel")) != F.col("purchase_channel"))).alias("chan"),
        F.count_if(valid & F.col("ticket_revenue").isNull()).alias("no_rev"),
    )
    orphans = orphan_attendance(raw.attendance, clean.sales_unimputed).agg(F.count(F.lit(1)).alias("orphans"))
    counts = fans_raw.crossJoin(fans_city.withColumnRenamed("city", "city_fix")).crossJoin(
        sales_raw.withColumnRenamed("dup", "sale_dup")
    ).crossJoin(sales_steps).crossJoin(orphans)
    rows = [
        ("fans", "Duplicate fan_id rows", "dup", "Kept the first received profile per fan_id"),
        ("fans", "City labels in inconsistent case", "city_fix", "Trimmed and converted city to title case"),
        ("ticket_sales", "Duplicate transaction_id rows", "sale_dup", "Kept the first ingested row per transaction"),
        ("ticket_sales", INVALID_QUANTITY_REASON, "bad_qty", "Removed the sale"),
        ("ticket_sales", "Inconsistent purchase_channel labels", "chan", "Mapped spellings to standard labels"),
        ("ticket_sales", "Missing ticket_revenue", "no_rev", "Imputed from median unit price of comparable sales"),
        ("attendance", "Attendance row with no matching sale", "orphans", "Removed the scan"),
    ]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(t).alias("table_name"), F.lit(i).alias("issue"), F.col(c).cast("long").alias("rows"),
                         F.lit(a).alias("action"))
                for t, i, c, a in rows
            ]
        )
    )
    return counts.select(stacked.alias("r")).select("r.*")


# Reference SQL of the cleaning queries over the raw tables (see turnstile.operators.reference_tables).
REFERENCE_SQL = {
    "dedupe_fans": """
        SELECT fan_id, age_group, city, acquisition_channel, membership_status, join_date, updated_at
        FROM (SELECT *, row_number() OVER (PARTITION BY fan_id ORDER BY updated_at) AS rn FROM fans) WHERE rn = 1
    """,
    "dedupe_sales": "SELECT * FROM dedup_sales",
    "add_day_type": "SELECT * FROM clean_games",
    "drop_invalid_quantity": """
        SELECT transaction_id, quantity, 'Zero or negative quantity' AS reason FROM dedup_sales WHERE quantity <= 0
    """,
    "canonicalize_channel": """
        SELECT purchase_channel AS raw_channel, {channel} AS channel, count(*) AS sales
        FROM ticket_sales GROUP BY purchase_channel
    """,
    "impute_revenue": "SELECT transaction_id, ticket_revenue FROM imputed",
    "drop_orphan_attendance": """
        SELECT * FROM attendance WHERE transaction_id NOT IN (SELECT transaction_id FROM valid_sales)
    """,
    "standardize_city": "SELECT fan_id, city AS city_raw, {city} AS city FROM fans",
    "row_count_audit": """
        SELECT 'fans' AS table_name, (SELECT count(*) FROM fans) AS raw_rows, (SELECT count(*) FROM clean_fans) AS clean_rows
        UNION ALL SELECT 'games', (SELECT count(*) FROM games), (SELECT count(*) FROM games)
        UNION ALL SELECT 'ticket_sales', (SELECT count(*) FROM ticket_sales), (SELECT count(*) FROM valid_sales)
        UNION ALL SELECT 'attendance', (SELECT count(*) FROM attendance), (SELECT count(*) FROM clean_attendance)
        UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns), (SELECT count(*) FROM campaigns)
        UNION ALL SELECT 'campaign_responses', (SELECT count(*) FROM campaign_responses),
                         (SELECT count(*) FROM campaign_responses)
        UNION ALL SELECT 'sponsorship', (SELECT count(*) FROM sponsorship), (SELECT count(*) FROM sponsorship)
    """,
}


def _fill_reference_sql() -> None:
    from turnstile.operators.reference_tables import sql_channel, sql_title_city

    REFERENCE_SQL["canonicalize_channel"] = REFERENCE_SQL["canonicalize_channel"].replace(
        "{channel}", sql_channel("purchase_channel")
    )
    REFERENCE_SQL["standardize_city"] = REFERENCE_SQL["standardize_city"].replace("{city}", sql_title_city("city"))


_fill_reference_sql()

REFERENCE_SQL["cleaning_log"] = """
    , dedup_fans AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fan_id ORDER BY updated_at) AS rn
                                    FROM fans) WHERE rn = 1)
    SELECT 'fans' AS table_name, 'Duplicate fan_id rows' AS issue,
           CAST((SELECT count(*) - count(DISTINCT fan_id) FROM fans) AS BIGINT) AS rows,
           'Kept the first received profile per fan_id' AS action
    UNION ALL SELECT 'fans', 'City labels in inconsistent case',
           (SELECT count(*) FROM dedup_fans d JOIN clean_fans c USING (fan_id) WHERE d.city IS NOT NULL AND c.city <> d.city),
           'Trimmed and converted city to title case'
    UNION ALL SELECT 'ticket_sales', 'Duplicate transaction_id rows',
           (SELECT count(*) - count(DISTINCT transaction_id) FROM ticket_sales),
           'Kept the first ingested row per transaction'
    UNION ALL SELECT 'ticket_sales', 'Zero or negative quantity', (SELECT count(*) FROM dedup_sales WHERE quantity <= 0),
           'Removed the sale'
    UNION ALL SELECT 'ticket_sales', 'Inconsistent purchase_channel labels',
           (SELECT count(*) FROM valid_sales v JOIN dedup_sales d USING (transaction_id)
            WHERE v.purchase_channel <> d.purchase_channel), 'Mapped spellings to standard labels'
    UNION ALL SELECT 'ticket_sales', 'Missing ticket_revenue', (SELECT count(*) FROM valid_sales WHERE ticket_revenue IS NULL),
           'Imputed from median unit price of comparable sales'
    UNION ALL SELECT 'attendance', 'Attendance row with no matching sale',
           (SELECT count(*) FROM attendance WHERE transaction_id NOT IN (SELECT transaction_id FROM valid_sales)),
           'Removed the scan'
"""
