"""Many campaigns for many fans: results as by going through every pair, without forming the pairs."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from moved import most_rows_moved
from turnstile.operators.outreach import campaign_lift

START = dt.date(2031, 9, 1)
TARGETS = ("Prospects", "Past Buyers", "Lapsed Buyers", "Frequent Buyers")
#: Below the number of eligible pairs, far above fans and sales.
FEW = 4000


@pytest.fixture(scope="module")
def season(spark):
    draw = random.Random(5)
    campaigns = []
    for i in range(80):
        send = START + dt.timedelta(days=draw.randrange(60, 160))
        campaigns.append((f"C{i:02d}", TARGETS[i % 4], send, send + dt.timedelta(days=draw.randrange(30)), 100.0))
    fans = [(f"F{i:03d}", draw.choice(["Non-Member", "Member"])) for i in range(500)]
    buyers = [f for f, _ in fans[:400]] * 3 + ["F000"] * 300 + ["unknown"] * 5
    sales = [(f"T{i:04d}", f, draw.choice(["Single Game"] * 4 + ["Group"]), START + dt.timedelta(days=draw.randrange(200)))
             for i, f in enumerate(buyers)]
    messages = [(draw.choice(campaigns)[0], draw.choice(fans)[0]) for _ in range(900)]
    frames = (spark.createDataFrame(campaigns, "campaign_id string, target_segment string, send_date date, end_date date, cost double"),
              spark.createDataFrame(fans, "fan_id string, membership_status string"),
              spark.createDataFrame(sales, "transaction_id string, fan_id string, ticket_type string, purchase_date date"))
    bought = {f: sorted((d, t) for t, g, kind, d in sales if g == f and kind == "Single Game") for f, _ in fans}
    audience = {c[0]: {f for f, m in fans if _eligible(c[1], c[2], m, [d for d, _ in bought[f] if d < c[2]])} for c in campaigns}
    assert sum(map(len, audience.values())) > 2 * FEW
    return campaigns, frames, bought, audience, messages


def _eligible(target, send, membership, before):
    return {"Prospects": membership == "Non-Member" and not before, "Past Buyers": bool(before), "Frequent Buyers": len(before) >= 3,
            "Lapsed Buyers": bool(before) and (send - before[-1]).days > 45}[target]


def _buyers(campaign, fans, bought):
    return {f for f in fans if any(campaign[2] <= d <= campaign[3] for d, _ in bought[f])}


def test_lift(spark, season):
    campaigns, frames, bought, audience, messages = season
    rows, moved = most_rows_moved(campaign_lift(*frames, spark.createDataFrame(messages, "campaign_id string, fan_id string")))
    expected = set()
    for c in campaigns:
        messaged = {f for i, f in messages if i == c[0]} & audience[c[0]]
        left_out = audience[c[0]] - messaged
        expected.add((c[0], len(messaged), len(_buyers(c, messaged, bought)), len(left_out), len(_buyers(c, left_out, bought))))
    assert {tuple(r)[:5] for r in rows} == expected
    assert moved < FEW
