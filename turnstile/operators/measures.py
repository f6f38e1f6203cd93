"""Dashboard measures evaluated over the season model, grouped and sliced by model columns.

The model has three dimensions (fans with their segment row, games with calendar columns, campaigns) and four facts
(sales, attendance, campaign messages, sponsorship). A selection on a dimension reaches only the facts linked to it,
and a grouping column that does not reach a fact leaves that fact's measures repeated across its values:

    fans / segments -> sales, attendance, messages
    games           -> sales, attendance, sponsorship
    campaigns       -> messages, sales

Each source table is filtered and aggregated on its own (never a join of two facts), the small per-table results
are joined on the grouping columns they share, and ratio measures are computed last from the summed parts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile import config as C
from turnstile.functions.numeric import div
from turnstile.operators.segments import fan_segments
from turnstile.operators.summaries import game_calendar
from turnstile.session import stored

# Columns each dimension offers for grouping and slicing.
FAN_COLUMNS = ("fan_id", "city", "age_group", "acquisition_channel", "membership_status")
SEGMENT_COLUMNS = ("segment", "r_score", "f_score", "m_score", "plan_candidate")
GAME_COLUMNS = ("game_id", "opponent", "opponent_tier", "weekday", "day_type", "game_type", "game_label",
                "month_label", "month_sort", "weekday_sort", "game_date")
CAMPAIGN_COLUMNS = ("campaign_id", "campaign_name", "campaign_type", "channel", "target_segment")
DIMENSION_KEYS = {"fan": "fan_id", "game": "game_id", "campaign": "campaign_id"}
FACT_COLUMNS = {
    "sales": ("ticket_type", "seat_section", "purchase_channel"),
    "attendance": (),
    "responses": (),
    "sponsorship": ("sponsor_id", "sponsor_name", "activation_name"),
    "games": (),
    "campaigns": (),
    "segments": (),
}
# Which dimensions reach each source table.
REACH = {
    "sales": ("fan", "game", "campaign"),
    "attendance": ("fan", "game"),
    "responses": ("fan", "campaign"),
    "sponsorship": ("game",),
    "games": ("game",),
    "campaigns": ("campaign",),
    "segments": ("fan",),
}


def _dimension_of(column: str) -> str | None:
    if column in FAN_COLUMNS or column in SEGMENT_COLUMNS:
        return "fan"
    if column in GAME_COLUMNS:
        return "game"
    if column in CAMPAIGN_COLUMNS:
        return "campaign"
    return None


def _reaches(table: str, column: str) -> bool:
    dim = _dimension_of(column)
    if dim is not None:
        return dim in REACH[table]
    return column in FACT_COLUMNS.get(table, ())


@dataclass(frozen=True)
class Base:
    table: str
    expr: Column


def _buyer() -> Column:
    return F.col("games_purchased") > 0


def _not_member() -> Column:
    return F.col("segment") != F.lit(C.SEGMENT_MEMBER)


def base_measures() -> dict[str, Base]:
    """Additive parts every measure is built from, keyed by name, with the table they aggregate."""
    seg = F.col("segment")
    return {
        "ticket_revenue": Base("sales", F.sum("ticket_revenue").cast("double")),
        "tickets_sold": Base("sales", F.sum("quantity")),
        "unique_buyers": Base("sales", F.count_distinct("fan_id")),
        "capacity": Base("games", F.sum("capacity")),
        "games_played": Base("games", F.count(F.lit(1))),
        "tickets_scanned": Base("attendance", F.sum("tickets_scanned")),
        "buyers_in_segment": Base("segments", F.count_if(_buyer())),
        "segment_spend": Base("segments", F.sum(F.col("total_spend").cast("decimal(20,2)")).cast("double")),
        "buyer_games_avg": Base("segments", F.avg(F.when(_buyer(), F.col("games_purchased")))),
        "buyer_engagement_avg": Base("segments", F.avg(F.when(_buyer(), F.col("engagement_score")))),
        "non_member_buyers": Base("segments", F.count_if(_buyer() & _not_member())),
        "repeat_buyers": Base("segments", F.count_if((F.col("games_purchased") >= 2) & _not_member())),
        "first_half_buyers": Base("segments", F.count_if(F.col("bought_first_half") == 1)),
        "retained_buyers": Base("segments", F.count_if((F.col("bought_first_half") == 1)
                                                       & (F.col("bought_second_half") == 1))),
        "high_value_fans": Base("segments", F.count_if(seg == C.SEGMENT_HIGH_VALUE)),
        "at_risk_fans": Base("segments", F.count_if(seg == C.SEGMENT_AT_RISK)),
        "first_time_buyers": Base("segments", F.count_if(seg == C.SEGMENT_FIRST_TIME)),
        "plan_candidates": Base("segments", F.count_if(F.col("plan_candidate") == 1)),
        "messages_sent": Base("responses", F.count(F.lit(1))),
        "clicks": Base("responses", F.sum("clicked")),
        "conversions": Base("responses", F.sum("converted")),
        "campaign_cost": Base("campaigns", F.sum("cost").cast("double")),
        "campaign_revenue": Base("campaigns", F.sum("revenue_generated").cast("double")),
        "stored_conversions": Base("campaigns", F.sum("conversions")),
        "sponsor_impressions": Base("sponsorship", F.sum("impressions")),
        "sponsor_engagements": Base("sponsorship", F.sum("engagements")),
        "estimated_partner_value": Base("sponsorship", F.sum("estimated_value").cast("double")),
        "active_partners": Base("sponsorship", F.count_distinct("sponsor_id")),
    }


def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


# The 42 dashboard measures: name -> (base parts needed, expression over those parts).
MEASURES: dict[str, tuple[tuple[str, ...], Column | None]] = {
    "ticket_revenue": (("ticket_revenue",), None),
    "tickets_sold": (("tickets_sold",), None),
    "avg_ticket_price": (("ticket_revenue", "tickets_sold"), None),
    "capacity": (("capacity",), None),
    "sell_through": (("tickets_sold", "capacity"), None),
    "unsold_seats": (("capacity", "tickets_sold"), None),
    "tickets_scanned": (("tickets_scanned",), None),
    "attendance_rate": (("tickets_scanned", "tickets_sold"), None),
    "no_show_rate": (("tickets_scanned", "tickets_sold"), None),
    "no_show_tickets": (("tickets_scanned", "tickets_sold"), None),
    "games_played": (("games_played",), None),
    "revenue_per_game": (("ticket_revenue", "games_played"), None),
    "unique_buyers": (("unique_buyers",), None),
    "buyers_in_segment": (("buyers_in_segment",), None),
    "segment_revenue": (("segment_spend",), None),
    "avg_spend_per_fan": (("segment_spend", "buyers_in_segment"), None),
    "avg_games_per_fan": (("buyer_games_avg",), None),
    "avg_engagement_score": (("buyer_engagement_avg",), None),
    "non_member_buyers": (("non_member_buyers",), None),
    "repeat_buyers": (("repeat_buyers",), None),
    "repeat_purchase_rate": (("repeat_buyers", "non_member_buyers"), None),
    "first_half_buyers": (("first_half_buyers",), None),
    "retained_buyers": (("retained_buyers",), None),
    "fan_retention_rate": (("retained_buyers", "first_half_buyers"), None),
    "high_value_fans": (("high_value_fans",), None),
    "at_risk_fans": (("at_risk_fans",), None),
    "first_time_buyers": (("first_time_buyers",), None),
    "plan_candidates": (("plan_candidates",), None),
    "messages_sent": (("messages_sent",), None),
    "clicks": (("clicks",), None),
    "conversions": (("conversions",), None),
    "response_rate": (("clicks", "messages_sent"), None),
    "conversion_rate": (("conversions", "messages_sent"), None),
    "campaign_cost": (("campaign_cost",), None),
    "campaign_revenue": (("campaign_revenue",), None),
    "cost_per_conversion": (("campaign_cost", "stored_conversions"), None),
    "campaign_roi": (("campaign_revenue", "campaign_cost"), None),
    "sponsor_impressions": (("sponsor_impressions",), None),
    "sponsor_engagements": (("sponsor_engagements",), None),
    "engagement_rate": (("sponsor_engagements", "sponsor_impressions"), None),
    "estimated_partner_value": (("estimated_partner_value",), None),
    "active_partners": (("active_partners",), None),
}


def measure_expr(name: str) -> Column:
    """The final expression of a measure over its summed parts (missing parts count as blank)."""
    c = F.col
    derived = {
        "avg_ticket_price": lambda: div("ticket_revenue", "tickets_sold"),
        "sell_through": lambda: div("tickets_sold", "capacity"),
        "unsold_seats": lambda: (_z("capacity") - _z("tickets_sold")).cast("long"),
        "attendance_rate": lambda: div("tickets_scanned", "tickets_sold"),
        "no_show_rate": lambda: F.lit(1.0) - div(_z("tickets_scanned"), "tickets_sold"),
        "no_show_tickets": lambda: (_z("tickets_sold") - _z("tickets_scanned")).cast("long"),
        "revenue_per_game": lambda: div("ticket_revenue", "games_played"),
        "segment_revenue": lambda: F.when(c("segment_spend") > 0, c("segment_spend")),
        "avg_spend_per_fan": lambda: div(F.when(c("segment_spend") > 0, c("segment_spend")), "buyers_in_segment"),
        "avg_games_per_fan": lambda: c("buyer_games_avg").cast("double"),
        "avg_engagement_score": lambda: c("buyer_engagement_avg").cast("double"),
        "repeat_purchase_rate": lambda: div("repeat_buyers", "non_member_buyers"),
        "fan_retention_rate": lambda: div("retained_buyers", "first_half_buyers"),
        "response_rate": lambda: div("clicks", "messages_sent"),
        "conversion_rate": lambda: div("conversions", "messages_sent"),
        "cost_per_conversion": lambda: div("campaign_cost", "stored_conversions"),
        "campaign_roi": lambda: div(c("campaign_revenue") - c("campaign_cost"), c("campaign_cost")),
        "engagement_rate": lambda: div("sponsor_engagements", "sponsor_impressions"),
    }
    if name in derived:
        return derived[name]()
    parts = MEASURES[name][0]
    expr = c(parts[0])
    if name in ("tickets_sold", "tickets_scanned", "capacity", "games_played", "unique_buyers", "messages_sent",
                "clicks", "conversions", "sponsor_impressions", "sponsor_engagements", "active_partners",
                "buyers_in_segment", "non_member_buyers", "repeat_buyers", "first_half_buyers", "retained_buyers",
                "high_value_fans", "at_risk_fans", "first_time_buyers", "plan_candidates"):
        expr = _z(parts[0]).cast("long")
    return expr


class SeasonModel:
    """The dashboard model over clean tables; every table is built on first use.

    A visual of sponsors or campaigns therefore reads no sales, and only visuals with segment figures or slicers
    build the segment table. Give ``segments`` where it is stored already.
    """

    def __init__(self, clean, segments: DataFrame | None = None):
        self.clean = clean
        self.totals: dict[str, DataFrame] = {}
        if segments is not None:
            self.segments = segments

    def store_totals(self) -> None:
        """Sum sales and scans per game and messages per campaign once, for the many visuals that need no more."""
        for table, dim in _TOTALLED.items():
            sums = [partial.alias(f"__p_{part}") for part, (partial, _) in _partials()[table].items() if partial is not None]
            self.totals[table] = stored(self.source(table).groupBy(DIMENSION_KEYS[dim]).agg(*sums))

    @cached_property
    def segments(self) -> DataFrame:
        return stored(fan_segments(self.clean))

    @cached_property
    def games(self) -> DataFrame:
        return self.clean.games.join(game_calendar(self.clean.games), "game_id").select(*GAME_COLUMNS, "capacity")

    def dimension(self, name: str, columns: Sequence[str]) -> DataFrame:
        """The members of a dimension: its key and ``columns``."""
        if name == "fan":
            members = self.clean.fans.select(*FAN_COLUMNS)
            if set(columns) & set(SEGMENT_COLUMNS):
                members = members.join(self.segments.select("fan_id", *SEGMENT_COLUMNS), "fan_id", "left")
        else:
            members = self.games if name == "game" else self.clean.campaigns
        key = DIMENSION_KEYS[name]
        return members.select(key, *[c for c in dict.fromkeys(columns) if c != key])

    def source(self, table: str) -> DataFrame:
        """The rows that measures of ``table`` aggregate."""
        if table in ("segments", "games"):
            return getattr(self, table)
        return getattr(self.clean, {"sales": "ticket_sales", "responses": "campaign_responses"}.get(table, table))

    def rows(self, table: str, columns: Sequence[str], totals: bool = False) -> DataFrame:
        """The table's rows (or stored totals) with the dimension columns it needs, joined along its links only."""
        df = self.totals[table] if totals else self.source(table)
        have = set(df.columns)
        for dim in REACH[table]:
            need = [c for c in columns if _dimension_of(c) == dim and c not in have]
            if need:
                df = df.join(self.dimension(dim, need), DIMENSION_KEYS[dim], "left")
                have |= set(need)
        return df

    def selected(self, table: str, where: Mapping[str, Sequence | None]) -> DataFrame:
        """The table's own columns of the rows that the selections ``where`` leave, as far as they reach it."""
        reaching = {c: values for c, values in where.items() if _reaches(table, c)}
        return _filtered(self.rows(table, list(reaching)), reaching).select(*self.source(table).columns)


def _filtered(rows: DataFrame, filters: Mapping[str, Sequence | None]) -> DataFrame:
    for c, values in filters.items():
        # None selects every member of the dimension: rows whose key matches no member drop out.
        rows = rows.where(F.col(c).isNotNull() if values is None else F.col(c).isin(list(values)))
    return rows


# Facts linked to fans, as (partial aggregate over fact rows, merge of the partials) per base part. Fan-sliced
# measures first aggregate the fact per fan (and the other keys), so the join with the large fan dimension sees one
# row per fan and key instead of every transaction, and the guest checkout account collapses map-side.
_FAN_LINKED = ("sales", "attendance", "responses")

# Facts that the model can keep as partial aggregates per member of one dimension.
_TOTALLED = {"sales": "game", "attendance": "game", "responses": "campaign"}


def _partials() -> dict:
    return {
        "sales": {
            "ticket_revenue": (F.sum("ticket_revenue"), lambda c: F.sum(c).cast("double")),
            "tickets_sold": (F.sum("quantity"), F.sum),
            "unique_buyers": (None, lambda c: F.count_distinct("fan_id")),
        },
        "attendance": {"tickets_scanned": (F.sum("tickets_scanned"), F.sum)},
        "responses": {
            "messages_sent": (F.count(F.lit(1)), F.sum),
            "clicks": (F.sum("clicked"), F.sum),
            "conversions": (F.sum("converted"), F.sum),
        },
    }


def _totals_suffice(table: str, parts: Sequence[str], columns: Sequence[str]) -> bool:
    """Whether all ``parts`` add up and all ``columns`` belong to the dimension that the totals are kept by."""
    return all(_partials()[table][p][0] is not None for p in parts) and all(
        _dimension_of(c) == _TOTALLED[table] for c in columns)


def _fan_sliced(model: SeasonModel, table: str, parts: Sequence[str], group: Sequence[str],
                filters: Mapping[str, Sequence | None], fan_cols: Sequence[str]) -> DataFrame:
    """Aggregate a fan-linked fact per fan first, then join the fan dimension and merge the partials."""
    other_group = [c for c in group if c not in fan_cols]
    other_filters = {c: v for c, v in filters.items() if c not in fan_cols}
    rows = _filtered(model.rows(table, list(other_group) + list(other_filters)), other_filters)
    spec = _partials()[table]
    partials = [spec[p][0].alias(f"__p_{p}") for p in parts if spec[p][0] is not None]
    per_fan = rows.groupBy("fan_id", *other_group).agg(*partials) if partials else \
        rows.select("fan_id", *other_group).distinct()
    fans = model.dimension("fan", fan_cols)
    joined = _filtered(per_fan.join(fans, "fan_id", "left"), {c: filters[c] for c in fan_cols if c in filters})
    merges = {p: spec[p][1](F.col(f"__p_{p}")) for p in parts}
    if "unique_buyers" in merges and not other_group:
        merges["unique_buyers"] = F.count("fan_id")  # a row per fan already
    return joined.groupBy(*group).agg(*[merged.alias(p) for p, merged in merges.items()])


def measure_table(model: SeasonModel, measures: Sequence[str], by: Sequence[str] = (),
                  where: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Evaluate ``measures`` grouped by ``by`` under the selections ``where`` (column -> allowed values).

    A selection of ``None`` keeps every member of that column's dimension but drops fact rows that match none.
    """
    where = {c: (None if v is None else list(v)) for c, v in (where or {}).items()}
    bases = base_measures()
    needed: dict[str, list[str]] = {}
    for m in measures:
        for part in MEASURES[m][0]:
            needed.setdefault(bases[part].table, [])
            if part not in needed[bases[part].table]:
                needed[bases[part].table].append(part)
    frames = []
    for table, parts in needed.items():
        group = [c for c in by if _reaches(table, c)]
        filters = {c: v for c, v in where.items() if _reaches(table, c)}
        fan_cols = [c for c in list(group) + list(filters)
                    if _dimension_of(c) == "fan" and c not in model.source(table).columns]
        if table in model.totals and _totals_suffice(table, parts, [*group, *filters]):
            rows = _filtered(model.rows(table, [*group, *filters], totals=True), filters)
            agg = rows.groupBy(*group).agg(*[_partials()[table][p][1](F.col(f"__p_{p}")).alias(p) for p in parts])
        elif fan_cols and table in _FAN_LINKED:
            agg = _fan_sliced(model, table, parts, group, filters, fan_cols)
        else:
            rows = _filtered(model.rows(table, list(group) + list(filters)), filters)
            agg = rows.groupBy(*group).agg(*[bases[p].expr.alias(p) for p in parts])
        frames.append((group, agg))
    # Every member of a grouped dimension gets a row, even where a fact has none (a tier without sales). The member
    # lists come first so that measures of tables the grouping does not reach repeat across all of them.
    for dim in ("game", "fan", "campaign"):
        cols = [c for c in by if _dimension_of(c) == dim]
        if cols:
            chosen = {c: values for c, values in where.items() if _dimension_of(c) == dim}
            members = _filtered(model.dimension(dim, [*cols, *chosen]), chosen)
            frames.insert(0, (cols, members.select(*cols).distinct()))

    def combine(acc: tuple[list[str], DataFrame], nxt: tuple[list[str], DataFrame]) -> tuple[list[str], DataFrame]:
        cols, df = acc
        group, agg = nxt
        shared = [c for c in group if c in cols]
        if shared:
            renamed = agg.select(*[F.col(c).alias(f"__r_{c}") if c in shared else F.col(c) for c in agg.columns])
            cond = [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in shared]
            joined = df.join(renamed, cond, "full_outer")
            keep = [F.coalesce(F.col(c), F.col(f"__r_{c}")).alias(c) for c in shared]
            rest = [c for c in df.columns if c not in shared] + [c for c in agg.columns if c not in shared]
            joined = joined.select(*keep, *rest)
        else:
            joined = df.crossJoin(agg)
        return cols + [c for c in group if c not in cols], joined

    _, result = reduce(combine, frames)
    return result.select(*by, *[measure_expr(m).alias(m) for m in measures])
