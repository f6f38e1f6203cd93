"""Every chart and table of the dashboard on a small season made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from turnstile.operators import datasets as D
from turnstile.operators.measures import SeasonModel

DAY = dt.date(2031, 10, 3)


@pytest.fixture(scope="module")
def season(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema).cache()

    clean = SimpleNamespace(
        games=table([("G1", "Opp A", DAY, "Friday", "Weekend", "Regular Season", "Home", "Marquee", 10),
                     ("G2", "Opp B", dt.date(2031, 11, 3), "Monday", "Weekday", "Regular Season", "Home", "Value", 20)],
                    "game_id string, opponent string, game_date date, weekday string, day_type string, "
                    "game_type string, home_away string, opponent_tier string, capacity long"),
        fans=table([("F1", "Alder", "25-34", "Web", "Non-Member"), ("F2", "Birch", "35-44", "Web", "Non-Member")],
                   "fan_id string, city string, age_group string, acquisition_channel string, membership_status string"),
        ticket_sales=table([("T1", "F1", "G1", "Single Game", "Lower", 2, 100.0, "C1"),
                            ("T2", "F1", "G2", "Group", "Lower", 4, 60.0, None),
                            ("T3", "F2", "G1", "Group", "Upper", 1, 40.0, None)],
                           "transaction_id string, fan_id string, game_id string, ticket_type string, "
                           "seat_section string, quantity long, ticket_revenue double, campaign_id string"),
        attendance=table([("A1", "T1", "F1", "G1", 1, 1), ("A2", "T2", "F1", "G2", 4, 1), ("A3", "T3", "F2", "G1", 1, 1)],
                         "attendance_id string, transaction_id string, fan_id string, game_id string, "
                         "tickets_scanned long, scanned_flag long"),
        campaigns=table([("C1", "Autumn", "Owned", "Email", "All", 10.0, 5, 40.0),
                         ("C2", "Winter", "Paid", "Social", "All", 20.0, 0, 10.0),
                         ("C3", "Spring", "Paid", "Email", "All", 20.0, 2, 50.0)],
                        "campaign_id string, campaign_name string, campaign_type string, channel string, "
                        "target_segment string, cost double, conversions long, revenue_generated double"),
        campaign_responses=table([("F1", "C1", 1, 1), ("F2", "C1", 1, 0), ("F1", "C2", 0, 0)],
                                 "fan_id string, campaign_id string, clicked long, converted long"),
        sponsorship=table([("G1", "S1", "Bank", "Booth", 100, 10, 5.0), ("G2", "S1", "Bank", "Booth", 100, 30, 5.0),
                           ("G1", "S2", "Cafe", "Screen", 50, 5, 2.0)],
                          "game_id string, sponsor_id string, sponsor_name string, activation_name string, "
                          "impressions long, engagements long, estimated_value double"))
    segments = table([("F1", "Repeat Attendee", 3, 3, 2, 0, 2, 160.0, 60, 1, 1, 31),
                      ("F2", "At-Risk Fan", 1, 1, 1, 0, 1, 40.0, 20, 1, 0, 90)],
                     "fan_id string, segment string, r_score long, f_score long, m_score long, plan_candidate long, "
                     "games_purchased long, total_spend double, engagement_score long, bought_first_half long, "
                     "bought_second_half long, recency_days long")
    return SeasonModel(clean, segments)


G1, G2 = (DAY, "G1", "Oct 03 Opp A"), (dt.date(2031, 11, 3), "G2", "Nov 03 Opp B")
WEEKEND = {"day_type": ["Weekend"]}


@pytest.mark.parametrize("build, where, expected", [
    (D.revenue_by_game, None, [(*G1, 140.0), (*G2, 60.0)]),
    (D.revenue_by_game, WEEKEND, [(*G1, 140.0)]),
    (D.revenue_by_game, {"ticket_type": ["Group"]}, [(*G1, 40.0), (*G2, 60.0)]),
    (D.sold_vs_scanned, None, [(*G1, 2, 1, 10), (*G2, 4, 0, 20)]),
    (D.sold_vs_scanned, {"opponent_tier": ["Value"]}, [(*G2, 4, 0, 20)]),
    (D.no_show_by_tier, WEEKEND, [("Marquee", "Weekend", 3, 2, pytest.approx(1 / 3))]),
    (D.games_needing_support, {"month_label": ["Nov 2031"]},
     [("G2", "Nov 03 Opp B", "Value", "Monday", 4, 16, 0.2, 0.0, 15.0)]),
    (D.sell_through_matrix, WEEKEND, [("Marquee", None, None, None, None, 0.3, None, None)]),
    (D.revenue_by_segment, None, [("Repeat Attendee", 160.0), ("At-Risk Fan", 40.0)]),
    (D.revenue_by_segment, {"city": ["Birch"]}, [("At-Risk Fan", 40.0)]),
    (D.segment_size, None, [("At-Risk Fan", 1), ("Repeat Attendee", 1)]),
    (D.segment_size, {"age_group": ["25-34"]}, [("Repeat Attendee", 1)]),
    (D.spend_vs_engagement, None, [("At-Risk Fan", 20.0, 40.0, 1), ("Repeat Attendee", 60.0, 160.0, 1)]),
    (D.conversion_by_campaign, None, [("Autumn", 0.5), ("Winter", 0.0), ("Spring", None)]),
    (D.conversion_by_campaign, {"segment": ["Repeat Attendee"]}, [("Autumn", 1.0), ("Winter", 0.0), ("Spring", None)]),
    (D.conversion_by_campaign, {"channel": ["Email"]}, [("Autumn", 0.5), ("Spring", None)]),
    (D.segment_conversion, None, [("Repeat Attendee", 0.5, 2), ("At-Risk Fan", 0.0, 1)]),
    (D.segment_conversion, {"campaign_type": ["Paid"]}, [("Repeat Attendee", 0.0, 1)]),
    (D.roi_by_campaign_type, None, [("Owned", 3.0), ("Paid", 0.5)]),
    (D.roi_by_campaign_type, {"channel": ["Email"]}, [("Owned", 3.0), ("Paid", 1.5)]),
    (D.revenue_by_campaign, None, [("Spring", 50.0), ("Autumn", 40.0), ("Winter", 10.0)]),
    (D.campaign_detail, {"channel": ["Social"]}, [("Winter", "Paid", "Social", "All", 20.0, 1, 0.0, 0.0, 10.0, None, -0.5)]),
    (D.engagements_by_partner, None, [("Bank", 40), ("Cafe", 5)]),
    (D.engagements_by_partner, WEEKEND, [("Bank", 10), ("Cafe", 5)]),
    (D.rate_by_activation, None, [("Booth", 0.2), ("Screen", 0.1)]),
    (D.rate_by_activation, {"sponsor_name": ["Cafe"]}, [("Screen", 0.1)]),
    (D.activation_detail, None, [("Bank", "Booth", 200, 40, 0.2, 10.0), ("Cafe", "Screen", 50, 5, 0.1, 2.0)]),
    (D.partner_activation_matrix, {"opponent_tier": ["Value"]}, [("Bank", "Booth", 100, 30, 0.3, 5.0)]),
    (D.engagement_vs_attendance, {"sponsor_name": ["Bank"]},
     [("G1", "Oct 03 Opp A", "Marquee", 2, 10), ("G2", "Nov 03 Opp B", "Value", 4, 30)]),
])
def test_visual_under_selection(season, build, where, expected):
    assert [tuple(r) for r in build(season, where).collect()] == expected


def test_visuals_over_selected_rows(season):
    sales = season.selected("sales", WEEKEND)
    assert [tuple(r) for r in D.revenue_by_ticket_type(sales).collect()] == [
        ("Single Game", 100.0, pytest.approx(5 / 7)), ("Group", 40.0, pytest.approx(2 / 7))]
    at_risk = D.retention_targets(season.selected("segments", {"city": ["Birch"]}), season.clean.fans)
    assert [tuple(r) for r in at_risk.collect()] == [("F2", "Birch", 1, 40.0, 90)]
    assert [tuple(r) for r in D.rfm_grid(season.selected("segments", {"age_group": ["25-34"]})).collect()] == [(3, 3, 1)]


def test_sponsor_and_campaign_visuals_read_neither_sales_nor_segments(season):
    clean = season.clean
    bare = SeasonModel(SimpleNamespace(games=clean.games, campaigns=clean.campaigns, sponsorship=clean.sponsorship))
    assert D.engagements_by_partner(bare).count() == 2
    assert D.roi_by_campaign_type(bare).count() == 2
