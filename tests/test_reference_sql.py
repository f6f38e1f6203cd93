"""Every job that plain SQL can state is compared with its reference SQL evaluated by DuckDB on the raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import rows_equal
from turnstile import jobs
from turnstile.reference_sql import reference_queries
from turnstile.sources.schemas import RAW_SCHEMAS

ORDERED = {"game_performance", "opponent_and_weekday", "campaign_performance", "campaign_type_performance",
           "sponsor_performance", "activation_performance", "segment_value", "conversion_by_segment",
           "at_risk_fans", "plan_upsell_candidates"}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    expected = _duck(folder).execute(reference_queries()[name]).fetchall()
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    ok, why = rows_equal(got, expected, ordered=name in ORDERED)
    assert ok, f"{name} on {scale}: {why}"
