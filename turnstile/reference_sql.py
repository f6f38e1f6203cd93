"""Reference SQL per query: the clean-table prefix plus each query's statement, ready for DuckDB.

The raw tables must be registered as views under their own names. Used by the tests to compare every job that
SQL can state with an independent evaluation.
"""

from __future__ import annotations

from turnstile.operators import (
    analyses, campaigns, cleaning, datasets, feed_reports, findings, history, inventory, outreach, quality, segments,
    selections,
)
from turnstile.operators.reference_tables import CLEAN_TABLES_SQL


def reference_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    plain = {**cleaning.REFERENCE_SQL, **analyses.REFERENCE_SQL, **campaigns.REFERENCE_SQL,
             **inventory.REFERENCE_SQL, **findings.REFERENCE_SQL, **feed_reports.REFERENCE_SQL,
             **quality.REFERENCE_SQL, **datasets.REFERENCE_SQL, **selections.REFERENCE_SQL, **history.REFERENCE_SQL,
             **outreach.REFERENCE_SQL}
    for name, body in plain.items():
        out[name] = CLEAN_TABLES_SQL + body
    for name, body in findings.GAME_REFERENCE_SQL.items():
        out[name] = CLEAN_TABLES_SQL + analyses.GAME_PERFORMANCE_CTES + body
    on_segments = {**segments.REFERENCE_SQL, **analyses.SEGMENT_REFERENCE_SQL, **findings.SEGMENT_REFERENCE_SQL,
                   **datasets.SEGMENT_REFERENCE_SQL, **selections.SEGMENT_REFERENCE_SQL}
    for name, body in on_segments.items():
        out[name] = CLEAN_TABLES_SQL + segments.SEGMENTS_CTES + body
    return out
