"""One function per named query: ``fn(spark, source_dir) -> DataFrame``.

Each reads the raw tables under ``source_dir`` (``<name>.parquet``), applies the cleaning of the load job where the
query works on clean tables, and returns the query's result. Nothing is collected; the caller decides the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import analyses as A
from turnstile.operators import campaigns as CP
from turnstile.operators import cleaning as CL
from turnstile.operators import datasets as D
from turnstile.operators import findings as FD
from turnstile.operators import forecasts as FC
from turnstile.operators import history as HI
from turnstile.operators import inventory as IN
from turnstile.operators import measures as M
from turnstile.operators import outreach as OU
from turnstile.operators import quality as Q
from turnstile.operators import segments as SG
from turnstile.operators import selections as SL
from turnstile.operators import summaries as SU
from turnstile.operators import approximate as AP
from turnstile.operators import profiles as PF
from turnstile.operators import propensity as PR
from turnstile.plans import pipeline as PL
from turnstile.plans.workspace import publish, run_folder
from turnstile.session import stored
from turnstile.sources import readers as R
from turnstile.streaming import feeds as ST
from turnstile.operators import feed_reports as FE


def clean_tables(spark: SparkSession, source_dir: str, **options) -> CL.CleanTables:
    return CL.CleanTables(R.read_raw(spark, source_dir), **options)


def _summed(spark: SparkSession, source_dir: str) -> CL.CleanTables:
    """Clean tables for sums over sales: only the columns that those read are stored."""
    return clean_tables(spark, source_dir, sales_columns=CL.SUMMED_COLUMNS)


def _streamed(spark: SparkSession, source_dir: str) -> CL.CleanTables:
    """Clean tables for a job that reads each only once or twice: nothing is stored."""
    return clean_tables(spark, source_dir, materialise=False)


def _segments(clean: CL.CleanTables) -> DataFrame:
    return SG.fan_segments(clean)


def _game_summary(clean: CL.CleanTables) -> DataFrame:
    return SU.game_summary(clean.games, clean.ticket_sales, clean.attendance)


# ---- cleaning -----------------------------------------------------------------------------------------------


def read_typed_raw_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.read_typed_raw_sales(spark, source_dir)


def dedupe_fans(spark: SparkSession, source_dir: str) -> DataFrame:
    return CL.dedupe_fans(R.read_table(spark, source_dir, "fans"))


def dedupe_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return CL.dedupe_sales(R.read_table(spark, source_dir, "ticket_sales"))


def standardize_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return CL.standardize_cities(R.read_table(spark, source_dir, "fans"))


def add_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return CL.add_day_type(R.read_table(spark, source_dir, "games"))


def drop_invalid_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return CL.invalid_quantity_rows(CL.dedupe_sales(R.read_table(spark, source_dir, "ticket_sales")))


def canonicalize_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return CL.channel_mapping(R.read_table(spark, source_dir, "ticket_sales"))


def impute_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_tables(spark, source_dir)
    return CL.imputed_revenue(CL.drop_invalid_quantity(clean.sales_deduped))


def drop_orphan_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = _streamed(spark, source_dir)
    return CL.orphan_attendance(clean.raw.attendance, clean.sales_unimputed)


def cleaning_log(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = _streamed(spark, source_dir)
    return CL.cleaning_log(clean.raw, clean)


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = _streamed(spark, source_dir)
    return CL.row_count_audit(clean.raw, clean)


# ---- summaries and segments ---------------------------------------------------------------------------------


def game_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _game_summary(_summed(spark, source_dir))


def fan_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _summed(spark, source_dir)
    return SU.fan_summary(c.fans, c.games, c.ticket_sales, c.attendance, c.campaign_responses)


def fan_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    summary = SU.fan_summary(c.fans, c.games, c.sales_unimputed, c.attendance, c.campaign_responses)
    return SU.add_recency(summary, c.games).select("fan_id", "recency_days")


def engagement_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    summary = SU.fan_summary(c.fans, c.games, c.sales_unimputed, c.attendance, c.campaign_responses)
    return SU.add_engagement(summary).select("fan_id", "attendance_rate", "open_rate", "engagement_score")


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _summed(spark, source_dir)
    summary = SU.fan_summary(c.fans, c.games, c.ticket_sales, c.attendance, c.campaign_responses)
    return SG.rfm_scores(stored(SU.add_recency(summary, c.games)))


def high_value_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _summed(spark, source_dir)
    summary = SU.fan_summary(c.fans, c.games, c.ticket_sales, c.attendance, c.campaign_responses)
    return SG.high_value_threshold(summary)


def season_half_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return SU.season_half_flags(c.sales_unimputed, c.games)


def game_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return SU.game_calendar(R.read_table(spark, source_dir, "games"))


def build_fan_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the segment table as ``fan_segments``; raises unless it has exactly one row per clean fan."""
    clean = _summed(spark, source_dir)
    segments = _segments(clean).checkpoint(eager=True)
    coverage = Q.check_segment_coverage(segments, clean.fans).first()
    if coverage["result"] != "PASS":
        raise PL.QualityCheckFailed(["check_segment_coverage"])
    return publish(segments, "fan_segments")


def segment_migration(spark: SparkSession, source_dir: str, days: int = 60) -> DataFrame:
    """How fans moved between segments in the last ``days`` days of the season."""
    clean, now = _loaded(spark, source_dir)
    before = HI.season_until(clean, HI.days_before_end(clean.games, days))
    return HI.segment_migration(SG.fan_segments(before), now)


# ---- the twelve analyses ------------------------------------------------------------------------------------


def season_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _summed(spark, source_dir)
    return A.season_kpis(c.games, c.ticket_sales, c.attendance, c.campaigns, c.sponsorship)


def game_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.game_performance(_game_summary(_summed(spark, source_dir)))


def opponent_and_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.opponent_and_weekday(_game_summary(_summed(spark, source_dir)))


def segment_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.segment_value(_segments(_summed(spark, source_dir)))


def repeat_and_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.repeat_and_retention(_segments(_summed(spark, source_dir)))


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.campaign_performance(R.read_table(spark, source_dir, "campaigns"))


def campaign_type_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.campaign_type_performance(R.read_table(spark, source_dir, "campaigns"))


def conversion_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _summed(spark, source_dir)
    return A.conversion_by_segment(c.campaign_responses, _segments(c))


def sponsor_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sponsor_performance(R.read_table(spark, source_dir, "sponsorship"))


def activation_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.activation_performance(R.read_table(spark, source_dir, "sponsorship"))


def at_risk_fans(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _summed(spark, source_dir)
    return A.at_risk_fans(_segments(c), c.fans)


def plan_upsell_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _summed(spark, source_dir)
    return A.plan_upsell_candidates(_segments(c), c.fans)


# ---- findings -----------------------------------------------------------------------------------------------


def _performance(clean: CL.CleanTables) -> DataFrame:
    return A.game_performance(_game_summary(clean))


def soft_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.soft_games(_performance(_summed(spark, source_dir)))


def soft_game_opportunity(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.soft_game_opportunity(_performance(_summed(spark, source_dir)))


def demand_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.demand_extremes(A.opponent_and_weekday(_game_summary(_summed(spark, source_dir))))


def no_show_by_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.no_show_by_day_type(_performance(_summed(spark, source_dir)))


def winback_opportunity(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.winback_opportunity(_segments(_summed(spark, source_dir)))


def upsell_opportunity(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.upsell_opportunity(_segments(_summed(spark, source_dir)))


def low_usage_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.low_usage_members(_segments(_summed(spark, source_dir)))


def tier_day_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.tier_day_matrix(_performance(_summed(spark, source_dir)))


def owned_vs_paid_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.owned_vs_paid_roi(R.read_table(spark, source_dir, "campaigns"))


def leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _summed(spark, source_dir)
    return FD.leaders(
        A.campaign_performance(c.campaigns), A.campaign_type_performance(c.campaigns),
        A.conversion_by_segment(c.campaign_responses, _segments(c)), A.sponsor_performance(c.sponsorship),
        A.activation_performance(c.sponsorship),
    )


def weak_sponsors(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.weak_sponsors(A.sponsor_performance(R.read_table(spark, source_dir, "sponsorship")))


def sponsor_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.sponsor_outliers(A.sponsor_performance(R.read_table(spark, source_dir, "sponsorship")))


def lowest_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.lowest_games(_performance(_summed(spark, source_dir)))


def active_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _summed(spark, source_dir)
    seg = _segments(c)
    return FD.active_segments(A.segment_totals(seg), A.conversion_by_segment(c.campaign_responses, seg))


# ---- campaigns ----------------------------------------------------------------------------------------------


def campaign_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir)
    return CP.campaign_audience(c.campaigns, c.fans, c.sales_unimputed)


def attribute_first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return CP.attribute_first_purchase(c.campaigns, c.fans, c.sales_unimputed)


def attribute_last_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return CP.attribute_last_touch(c.sales_unimputed, c.campaign_responses, c.campaigns)


def non_converters(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return CP.non_converters(c.campaigns, c.fans, c.sales_unimputed)


def sample_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir, sales_columns=CL.PURCHASE_COLUMNS)
    return CP.sample_audience(c.campaigns, c.fans, c.sales_unimputed)


def campaign_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir)
    return CP.campaign_rollup(c.campaigns, c.campaign_responses, c.ticket_sales)


def campaign_totals_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir)
    return CP.campaign_totals_reconciliation(c.campaigns, c.campaign_responses, c.ticket_sales)


def sponsorship_value(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = R.read_raw(spark, source_dir, ["sponsorship", "activation_rates"])
    return CP.sponsorship_value(raw.sponsorship, raw.activation_rates)


def campaign_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each campaign added over the eligible fans it left out."""
    c = clean_tables(spark, source_dir, sales_columns=CL.PURCHASE_COLUMNS)
    return OU.campaign_lift(c.campaigns, c.fans, c.sales_unimputed, c.campaign_responses)


def second_game_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """A second game to offer every non-member after the first visit, and who returned."""
    c = clean_tables(spark, source_dir)
    return OU.second_game_offers(c.fans, c.games, c.sales_unimputed, c.attendance)


def partner_package_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activation kinds that each sponsor's package lacks, with what they would bring."""
    raw = R.read_raw(spark, source_dir, ["sponsorship", "activation_rates"])
    return OU.partner_package_gaps(raw.sponsorship, raw.activation_rates)


# ---- schedule, inventory and pricing ------------------------------------------------------------------------


def first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return IN.first_seen(c.fans, c.sales_unimputed)


def open_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return IN.open_inventory(c.games, c.sales_unimputed)


def fill_to_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir)
    return IN.fill_to_capacity(c.games, c.sales_unimputed)


def price_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir)
    return IN.price_tickets(c.ticket_sales, c.games, c.raw.section_prices)


def enrich_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = R.read_raw(spark, source_dir, ["games", "opponents"])
    return IN.enrich_schedule(raw.games, raw.opponents)


def scan_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return IN.scan_totals(c.games, c.attendance)


def sequence_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return IN.sequence_ids(clean_tables(spark, source_dir).sales_unimputed)


def game_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected sell-through of every game 30, 14 and 7 days ahead; its errors are stored as ``game_demand_forecast_errors``."""
    c = clean_tables(spark, source_dir)
    forecast = publish(FC.game_demand_forecast(c.games, c.sales_unimputed), "game_demand_forecasts")
    publish(FC.forecast_errors(forecast, c.games, c.sales_unimputed), "game_demand_forecast_errors")
    return forecast.drop("usual_pct").select("game_id", "days_before", "sold_so_far", "forecast_pct", "needs_support")


def no_show_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that a sale's tickets go unused, for second-half games; its quality is stored as ``no_show_risk_quality``."""
    c = _summed(spark, source_dir)
    scored = publish(FC.no_show_risk(c.fans, c.games, c.sales_unimputed, c.attendance), "no_show_risks")
    publish(FC.risk_quality(scored), "no_show_risk_quality")
    return scored.drop("no_show")


# ---- checks -------------------------------------------------------------------------------------------------


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unique_keys(clean_tables(spark, source_dir))


def check_sale_references(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return Q.check_sale_references(c.sales_unimputed, c.fans, c.games)


def check_attendance_has_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return Q.check_attendance_has_sale(c.attendance, c.sales_unimputed)


def check_row_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return Q.check_row_parity(c.attendance, c.sales_unimputed)


def check_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return Q.check_capacity(c.sales_unimputed, c.games)


def check_scans(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return Q.check_scans(c.attendance, c.sales_unimputed)


def check_positive_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_positive_revenue(_summed(spark, source_dir).ticket_sales)


def check_campaign_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir)
    return Q.check_campaign_totals(c.campaigns, c.campaign_responses, c.ticket_sales)


def check_segment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _summed(spark, source_dir)
    return Q.check_segment_coverage(_segments(c), c.fans)


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_constraints(clean_tables(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    clean, segments = _loaded(spark, source_dir)
    return Q.quality_report(clean, segments)


# ---- dashboard ----------------------------------------------------------------------------------------------


def season_model(spark: SparkSession, source_dir: str) -> M.SeasonModel:
    """The dashboard model; each of its tables is built when a visual first needs it."""
    columns = (*CL.SUMMED_COLUMNS, "purchase_channel", "campaign_id")
    return M.SeasonModel(clean_tables(spark, source_dir, sales_columns=columns))


def measure_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 42 measures by opponent tier and day type (one reachable grouping for every fact)."""
    model = M.SeasonModel(*_loaded_sums(spark, source_dir))
    return M.measure_table(model, list(M.MEASURES), by=["opponent_tier", "day_type"])


def measure_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The measures that game slicers reach, by opponent tier and day type, with subtotals and a grand total."""
    return SL.measure_totals(clean_tables(spark, source_dir))


def dashboard_selections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every chart value for every slicer selection, stored as the table ``dashboard_selections``."""
    return publish(SL.dashboard_selections(*_loaded(spark, source_dir)), "dashboard_selections")


def executive_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.executive_cards(season_model(spark, source_dir))


def ticketing_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.ticketing_cards(season_model(spark, source_dir))


def sell_through_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.sell_through_matrix(season_model(spark, source_dir))


def no_show_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.no_show_by_tier(season_model(spark, source_dir))


def revenue_by_ticket_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.revenue_by_ticket_type(_summed(spark, source_dir).ticket_sales)


def games_needing_support(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.games_needing_support(season_model(spark, source_dir))


def fan_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.fan_cards(season_model(spark, source_dir))


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.segment_profile(_segments(_summed(spark, source_dir)))


def rfm_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.rfm_grid(_segments(_summed(spark, source_dir)))


def marketing_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.marketing_cards(season_model(spark, source_dir))


def campaign_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.campaign_detail(season_model(spark, source_dir))


def sponsor_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.sponsor_cards(season_model(spark, source_dir))


def partner_activation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.partner_activation_matrix(season_model(spark, source_dir))


def engagement_vs_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.engagement_vs_attendance(season_model(spark, source_dir))


def slicer_values(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _streamed(spark, source_dir)
    return D.slicer_values(c.games, c.fans, c.campaigns, c.sponsorship)


# ---- feeds --------------------------------------------------------------------------------------------------


def _feed(source_dir: str, name: str) -> str:
    """The table as a stream source: a single file or a folder of files named after the table."""
    return f"{source_dir.rstrip('/')}/{name}{{.parquet,}}"


def sales_stream_ingest(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Clean sales of the feed so far. With an ``output`` folder, a later run resumes there."""
    out = output or run_folder(spark, "sales_stream_ingest")
    ST.ingest_sales(spark, _feed(source_dir, "ticket_sales"), f"{out}/sales", f"{out}/checkpoints/sales")
    return ST.clean_sales_table(spark, f"{out}/sales")


def attendance_stream_ingest(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Admitted scans per game of the feed so far. With an ``output`` folder, a later run resumes there."""
    out = output or run_folder(spark, "attendance_stream_ingest")
    ST.ingest_sales(spark, _feed(source_dir, "ticket_sales"), f"{out}/sales", f"{out}/checkpoints/sales")
    ST.ingest_scans(spark, _feed(source_dir, "attendance"), f"{out}/sales", f"{out}/scans", f"{out}/checkpoints/scans")
    return ST.scans_by_game(spark, f"{out}/scans", f"{out}/sales")


def daily_sales_by_game(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Sales per game and purchase day of the feed so far. With an ``output`` folder, a later run resumes there."""
    out = output or run_folder(spark, "daily_sales_by_game")
    ST.ingest_sales(spark, _feed(source_dir, "ticket_sales"), f"{out}/sales", f"{out}/checkpoints/sales")
    return ST.daily_sales(ST.clean_sales_table(spark, f"{out}/sales"))


def hourly_gate_scans(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Scans per game and hour of the feed so far. With an ``output`` folder, a later run resumes there."""
    out = output or run_folder(spark, "hourly_gate_scans")
    ST.hourly_scans(spark, _feed(source_dir, "attendance"), f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result")


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.late_arrivals(R.read_table(spark, source_dir, "ticket_sales"))


# ---- end-to-end jobs ----------------------------------------------------------------------------------------


def clean_and_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return PL.clean_and_load(spark, source_dir, run_folder(spark, "clean_and_load"))


def _loaded(spark: SparkSession, source_dir: str) -> tuple[CL.CleanTables, DataFrame]:
    """Clean tables and the segment table, each materialised once for the many outputs built from them."""
    return PL.materialised_clean(spark, R.read_raw(spark, source_dir))


def _loaded_sums(spark: SparkSession, source_dir: str) -> tuple[CL.CleanTables, DataFrame]:
    """As ``_loaded``, for jobs that only sum sales and scans: only the columns that those read are stored."""
    return PL.materialised_clean(spark, R.read_raw(spark, source_dir), CL.SUMMED_COLUMNS, CL.SCANNED_COLUMNS)


def run_analyses(spark: SparkSession, source_dir: str) -> DataFrame:
    clean, segments = _loaded_sums(spark, source_dir)
    return PL.run_analyses(spark, clean, segments, run_folder(spark, "run_analyses"))


def key_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    c, seg = _loaded_sums(spark, source_dir)
    return PL.key_numbers(PL.season_analyses(c, seg), seg, c.campaigns)


def recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return PL.recommendations(key_numbers(spark, source_dir).checkpoint(eager=True))


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    clean, segments = _loaded_sums(spark, source_dir)
    return PL.dashboard_refresh(spark, clean, segments, run_folder(spark, "dashboard_refresh"))


def fan_profile_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """All fan records merged into an empty table, then replayed once: the replay changes nothing."""
    table = run_folder(spark, "fan_profile_upsert")
    records = R.read_table(spark, source_dir, "fans")
    PF.upsert_fans(spark, records, table, 0)
    return PF.upsert_fans(spark, records, table, 1)


def approx_unique_buyers_by_game(spark: SparkSession, source_dir: str) -> DataFrame:
    return AP.approx_unique_buyers(_streamed(spark, source_dir).sales_unimputed)


def approx_high_value_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _summed(spark, source_dir)
    summary = SU.fan_summary(c.fans, c.games, c.ticket_sales, c.attendance, c.campaign_responses)
    return AP.approx_high_value_threshold(summary)


def conversion_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir)
    return PR.conversion_propensity(c.fans, c.games, c.ticket_sales, c.attendance, c.campaigns, c.campaign_responses)


# ---- further dashboard visuals ------------------------------------------------------------------------------


def revenue_by_game(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.revenue_by_game(season_model(spark, source_dir))


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.revenue_by_segment(season_model(spark, source_dir))


def sold_vs_scanned(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.sold_vs_scanned(season_model(spark, source_dir))


def segment_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.segment_size(season_model(spark, source_dir))


def spend_vs_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.spend_vs_engagement(season_model(spark, source_dir))


def retention_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = _summed(spark, source_dir)
    return D.retention_targets(_segments(clean), clean.fans)


def conversion_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.conversion_by_campaign(season_model(spark, source_dir))


def segment_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.segment_conversion(season_model(spark, source_dir))


def roi_by_campaign_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.roi_by_campaign_type(season_model(spark, source_dir))


def revenue_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.revenue_by_campaign(season_model(spark, source_dir))


def engagements_by_partner(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.engagements_by_partner(season_model(spark, source_dir))


def rate_by_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.rate_by_activation(season_model(spark, source_dir))


def activation_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.activation_detail(season_model(spark, source_dir))
