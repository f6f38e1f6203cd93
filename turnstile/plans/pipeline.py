"""End-to-end jobs: load and publish clean tables, run the season analyses, refresh the dashboard model.

Each job reads its inputs from paths it is given and writes under an output folder it is given. The load job
validates before it publishes: the cleaned tables are stored once, the sixteen checks run
against them, the reports are written, and only then are the clean tables and the segment table published. A failed
check raises with the name of every failed check after the reports are written.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.config import DEFAULT_RULES, Rules
from turnstile.operators import analyses as A
from turnstile.operators import datasets as D
from turnstile.operators import findings as FD
from turnstile.operators import quality as Q
from turnstile.operators.cleaning import CleanTables, cleaning_log
from turnstile.operators.measures import MEASURES, SeasonModel, measure_table
from turnstile.operators.segments import fan_segments
from turnstile.operators.summaries import game_summary
from turnstile.session import stored
from turnstile.sources.readers import Tables, read_raw
from turnstile.sources.schemas import CORE_TABLES

PUBLISHED = (*CORE_TABLES, "fan_segments")


class QualityCheckFailed(RuntimeError):
    def __init__(self, failed: list[str]):
        super().__init__("failed checks: " + ", ".join(failed))
        self.failed = failed


def clean_and_load(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw tables, clean and validate them, write the reports and publish eight tables.

    Returns (table_name, raw_rows, clean_rows), counted from the published tables.
    """
    raw = read_raw(spark, raw_dir, fmt=fmt)
    published, segments = materialised_clean(spark, raw)
    clean = CleanTables(raw)
    frozen = published._frozen
    report = Q.quality_report(published, segments).cache()
    reports = os.path.join(out_dir, "reports")
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(reports, "quality_report"))
    cleaning_log(raw, clean).coalesce(1).write.mode("overwrite").option("header", True).csv(
        os.path.join(reports, "cleaning_log")
    )
    failed = [r["check_name"] for r in report.where(F.col("result") != "PASS").select("check_name").collect()]
    report.unpersist()
    if failed:
        raise QualityCheckFailed(sorted(failed))
    tables = dict(frozen, fan_segments=segments)
    for name in PUBLISHED:
        tables[name].write.mode("overwrite").parquet(os.path.join(out_dir, "tables", name))
    counts = []
    for name in PUBLISHED:
        stored = spark.read.parquet(os.path.join(out_dir, "tables", name)).agg(F.count(F.lit(1)).alias("clean_rows"))
        source = (frozen["fans"] if name == "fan_segments" else raw[name]).agg(F.count(F.lit(1)).alias("raw_rows"))
        counts.append(source.crossJoin(stored).select(F.lit(name).alias("table_name"),
                                                      F.col("raw_rows").cast("long"), F.col("clean_rows").cast("long")))
    return reduce(DataFrame.unionByName, counts)


def materialised_clean(spark: SparkSession, raw: Tables, sales_columns: Sequence[str] | None = None,
                       attendance_columns: Sequence[str] | None = None) -> tuple[CleanTables, DataFrame]:
    """Clean tables with fans, sales and attendance stored, and the stored segment table.

    Of sales and attendance, only the given columns are stored (by default all).
    """
    clean = CleanTables(raw, sales_columns=sales_columns)
    attendance = clean.attendance
    frozen = {
        "fans": clean.fans,
        "games": clean.games,
        "ticket_sales": clean.ticket_sales,
        "attendance": stored(attendance.select(*attendance_columns) if attendance_columns else attendance),
        "campaigns": clean.campaigns,
        "campaign_responses": clean.campaign_responses,
        "sponsorship": clean.sponsorship,
    }
    published = _Frozen(raw, frozen)
    return published, stored(fan_segments(published))


class _Frozen(CleanTables):
    """Clean tables already materialised; attribute access returns the frozen frames."""

    def __init__(self, raw: Tables, frozen: dict[str, DataFrame]):
        super().__init__(raw)
        self._frozen = frozen

    def __getattribute__(self, name: str):
        frozen = object.__getattribute__(self, "_frozen") if name != "_frozen" else None
        if frozen is not None and name in frozen:
            return frozen[name]
        if name in ("sales_unimputed", "sales_deduped") and frozen is not None:
            return frozen["ticket_sales"]
        return object.__getattribute__(self, name)


def read_published(spark: SparkSession, clean_dir: str) -> CleanTables:
    """The published clean tables of a load job as a :class:`CleanTables`."""
    tables = {name: spark.read.parquet(os.path.join(clean_dir, "tables", name)) for name in CORE_TABLES}
    return _Frozen(Tables(tables), tables)


ANALYSES = (
    "season_kpis", "game_performance", "opponent_and_weekday", "segment_value", "repeat_and_retention",
    "campaign_performance", "campaign_type_performance", "conversion_by_segment", "sponsor_performance",
    "activation_performance", "at_risk_fans", "plan_upsell_candidates",
)


def season_analyses(clean: CleanTables, segments: DataFrame) -> dict[str, DataFrame]:
    """The twelve analyses over clean tables and the stored segment table, each from unrounded inputs."""
    # A row per game, stored because several analyses and findings start from it.
    gs = stored(game_summary(clean.games, clean.ticket_sales, clean.attendance))
    return {
        # One row, stored because the findings read it again.
        "season_kpis": stored(A.season_kpis(clean.games, clean.ticket_sales, clean.attendance, clean.campaigns,
                                            clean.sponsorship)),
        "game_performance": A.game_performance(gs),
        "opponent_and_weekday": A.opponent_and_weekday(gs),
        "segment_value": A.segment_value(segments),
        "repeat_and_retention": A.repeat_and_retention(segments),
        "campaign_performance": A.campaign_performance(clean.campaigns),
        "campaign_type_performance": A.campaign_type_performance(clean.campaigns),
        "conversion_by_segment": A.conversion_by_segment(clean.campaign_responses, segments),
        "sponsor_performance": A.sponsor_performance(clean.sponsorship),
        "activation_performance": A.activation_performance(clean.sponsorship),
        "at_risk_fans": A.at_risk_fans(segments, clean.fans),
        "plan_upsell_candidates": A.plan_upsell_candidates(segments, clean.fans),
    }


def key_numbers(results: dict[str, DataFrame], segments: DataFrame, campaigns: DataFrame,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row of named scalars and lists drawn from the analyses and the findings."""
    # The leaders below are read three times; only this of their analyses reads a table that grows with the fans.
    results = dict(results, conversion_by_segment=stored(results["conversion_by_segment"]))
    kpi = results["season_kpis"]
    perf = results["game_performance"]
    ret = results["repeat_and_retention"].select("repeat_purchase_rate_pct", "retention_rate_pct")
    extremes = FD.demand_extremes(results["opponent_and_weekday"])
    best = extremes.where("extreme = 'best'").select(
        F.concat_ws(" ", "opponent_tier", F.lower("day_type")).alias("best_tier_day"),
        F.col("avg_sell_through_pct").alias("best_tier_day_pct"))
    worst = extremes.where("extreme = 'worst'").select(
        F.concat_ws(" ", "opponent_tier", F.lower("day_type")).alias("worst_tier_day"),
        F.col("avg_sell_through_pct").alias("worst_tier_day_pct"))
    days = FD.no_show_by_day_type(perf).agg(
        F.max(F.when(F.col("day_type") == "Weekday", F.col("avg_no_show_pct"))).alias("weekday_no_show_pct"),
        F.max(F.when(F.col("day_type") == "Weekend", F.col("avg_no_show_pct"))).alias("weekend_no_show_pct"))
    soft = FD.soft_game_opportunity(perf, rules).select(
        "soft_games", F.col("soft_unsold").alias("soft_unsold_seats"),
        (F.col("unsold_share") * 100).alias("soft_unsold_share_pct"), F.col("gain").alias("soft_game_gain"))
    winback = FD.winback_opportunity(segments, rules.winback_rate).select(
        "at_risk_fans", F.col("at_risk_spend").alias("at_risk_revenue"), F.col("recovery").alias("at_risk_recover"),
        "first_time_buyers")
    upsell = FD.upsell_opportunity(segments, rules).select(
        F.col("candidates").alias("plan_candidates"), F.col("gain").alias("plan_gain"))
    member_share = results["segment_value"].agg(
        F.max(F.when(F.col("segment") == "Season Ticket Member", F.col("pct_of_revenue"))).alias(
            "member_revenue_share_pct"))
    roi = FD.owned_vs_paid_roi(campaigns)
    roi = roi.agg(F.max(F.when(F.col("group_name") == "owned", F.col("roi"))).alias("owned_roi"),
                  F.max(F.when(F.col("group_name") == "paid", F.col("roi"))).alias("paid_roi"))
    leaders = FD.leaders(results["campaign_performance"], results["campaign_type_performance"],
                         results["conversion_by_segment"], results["sponsor_performance"],
                         results["activation_performance"])
    lead = leaders.groupBy().pivot("role").agg(F.first(F.struct("name", "value")))
    weak = FD.weak_sponsors(results["sponsor_performance"], rules.weak_sponsor_count).agg(
        F.concat_ws(", ", F.collect_list("sponsor_name")).alias("weak_sponsors"))
    ends = leaders.where(F.col("role").isin("best_campaign", "worst_campaign")).join(
        results["campaign_performance"], F.col("name") == F.col("campaign_id")).agg(*[
            F.max(F.when(F.col("role") == f"{end}_campaign", F.col(c))).alias(f"{end}_campaign_{c}")
            for end in ("best", "worst") for c in ("conversion_rate_pct", "cost_per_conversion")])
    low = FD.low_usage_members(segments).agg(
        F.count("*").alias("low_usage_members"), F.sum(F.col("total_spend").cast("decimal(20,2)")).cast("double").alias("low_usage_revenue"))
    few = FD.weak_sponsors(results["sponsor_performance"], rules.weak_sponsor_count).agg(
        F.count("*").alias("weak_sponsor_count"), F.sum("engagements").cast("double").alias("weak_sponsor_engagements"))
    frames = [kpi, ret, best, worst, days, soft, winback, upsell, member_share, roi, lead, weak, ends, low, few]
    row = reduce(lambda a, b: a.crossJoin(b), frames)
    flat = []
    for c in row.columns:
        if dict(row.dtypes)[c].startswith("struct"):
            flat += [F.col(f"{c}.name").alias(f"{c}"), F.col(f"{c}.value").alias(f"{c}_value")]
        else:
            flat.append(F.col(c))
    return row.select(*flat)


def recommendations(numbers: DataFrame) -> DataFrame:
    """Insights and sized actions as rows of (kind, topic, audience, evidence, value), computed from key numbers."""
    n = F.col
    rows = [
        ("insight", "Demand", n("soft_games"),
         F.format_string("%d soft games hold %.0f%% of all unsold seats", n("soft_games"), n("soft_unsold_share_pct")),
         n("soft_game_gain")),
        ("insight", "No-shows", F.lit(None).cast("long"),
         F.format_string("%.1f%% of sold tickets were not scanned; weekday %.1f%%, weekend %.1f%%", n("no_show_pct"),
                         n("weekday_no_show_pct"), n("weekend_no_show_pct")), F.lit(None).cast("double")),
        ("insight", "Lapsed repeat buyers", n("at_risk_fans"),
         F.format_string("%d repeat buyers went quiet, holding %.0f of spend", n("at_risk_fans"), n("at_risk_revenue")),
         n("at_risk_revenue")),
        ("insight", "Frequent single-game buyers", n("plan_candidates"),
         F.format_string("%d non-members bought five or more games", n("plan_candidates")), n("plan_gain")),
        ("insight", "Channel return", F.lit(None).cast("long"),
         F.format_string("Owned channels returned %.1fx against %.1fx for paid media", n("owned_roi"), n("paid_roi")),
         n("owned_roi")),
        ("action", "Win back at-risk fans", n("at_risk_fans"),
         F.format_string("Recovering part of %.0f of at-risk spend", n("at_risk_revenue")), n("at_risk_recover")),
        ("action", "Fill soft games", n("soft_unsold_seats"),
         F.format_string("Discounted offers on %d weakest games", n("soft_games")), n("soft_game_gain")),
        ("action", "Upsell plans", n("plan_candidates"),
         F.format_string("Plan offers to %d frequent buyers", n("plan_candidates")), n("plan_gain")),
        ("action", "Shift budget to owned channels", F.lit(None).cast("long"),
         F.format_string("Owned %.1fx vs paid %.1fx return", n("owned_roi"), n("paid_roi")), n("owned_roi")),
        ("action", "Strengthen weak sponsor activations", n("weak_sponsor_count"),
         F.format_string("Lowest engagement: %s", n("weak_sponsors")), n("weak_sponsor_engagements")),
        ("action", "Reduce no-shows", n("low_usage_members"),
         F.format_string("Weekday no-shows %.1f%% vs weekend %.1f%%; %d members use few of their tickets", n("weekday_no_show_pct"),
                         n("weekend_no_show_pct"), n("low_usage_members")), n("low_usage_revenue")),
    ]
    structs = [F.struct(F.lit(k).alias("kind"), F.lit(t).alias("topic"), a.cast("long").alias("audience"),
                        e.alias("evidence"), v.cast("double").alias("value")) for k, t, a, e, v in rows]
    return numbers.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def run_analyses(spark: SparkSession, clean: CleanTables, segments: DataFrame, out_dir: str) -> DataFrame:
    """Write each analysis as one ordered CSV file with a header and the findings as JSON; (analysis, rows)."""
    results = season_analyses(clean, segments)
    counts = []
    for name in ANALYSES:
        path = os.path.join(out_dir, "analyses", name)
        results[name].coalesce(1).write.mode("overwrite").option("header", True).csv(path)
        counts.append(spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("analysis"), F.col("rows").cast("long")))
    numbers = stored(key_numbers(results, segments, clean.campaigns))
    numbers.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "findings", "key_numbers"))
    recommendations(numbers).coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "findings", "recommendations"))
    return reduce(DataFrame.unionByName, counts)


DASHBOARD = {
    "executive": {"executive_cards": D.executive_cards, "revenue_by_game": D.revenue_by_game,
                  "revenue_by_segment": D.revenue_by_segment},
    "ticketing": {"ticketing_cards": D.ticketing_cards, "sold_vs_scanned": D.sold_vs_scanned,
                  "sell_through_matrix": D.sell_through_matrix, "no_show_by_tier": D.no_show_by_tier,
                  "games_needing_support": D.games_needing_support},
    "fans": {"fan_cards": D.fan_cards, "segment_size": D.segment_size, "spend_vs_engagement": D.spend_vs_engagement},
    "marketing": {"marketing_cards": D.marketing_cards, "conversion_by_campaign": D.conversion_by_campaign,
                  "segment_conversion": D.segment_conversion, "roi_by_campaign_type": D.roi_by_campaign_type,
                  "revenue_by_campaign": D.revenue_by_campaign, "campaign_detail": D.campaign_detail},
    "sponsors": {"sponsor_cards": D.sponsor_cards, "engagements_by_partner": D.engagements_by_partner,
                 "rate_by_activation": D.rate_by_activation, "partner_activation_matrix": D.partner_activation_matrix,
                 "engagement_vs_attendance": D.engagement_vs_attendance, "activation_detail": D.activation_detail},
}


def dashboard_refresh(spark: SparkSession, clean: CleanTables, segments: DataFrame, out_dir: str) -> DataFrame:
    """Evaluate every visual's dataset and all measures by tier and day type; write each; (page, visual, rows)."""
    model = SeasonModel(clean, segments)
    model.store_totals()
    outputs = []
    for page, visuals in DASHBOARD.items():
        for name, build in visuals.items():
            outputs.append((page, name, build(model)))
    outputs += [
        ("ticketing", "revenue_by_ticket_type", D.revenue_by_ticket_type(clean.ticket_sales)),
        ("fans", "segment_profile", D.segment_profile(segments)),
        ("fans", "rfm_grid", D.rfm_grid(segments)),
        ("fans", "retention_targets", D.retention_targets(segments, clean.fans)),
        ("model", "measures_by_tier_and_day", measure_table(model, list(MEASURES), by=["opponent_tier", "day_type"])),
        ("model", "slicer_values", D.slicer_values(clean.games, clean.fans, clean.campaigns, clean.sponsorship)),
    ]
    counts = []
    for page, name, df in outputs:
        path = os.path.join(out_dir, "dashboard", page, name)
        df.write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(page).alias("page"), F.lit(name).alias("visual"), F.col("rows").cast("long")))
    return reduce(DataFrame.unionByName, counts)
