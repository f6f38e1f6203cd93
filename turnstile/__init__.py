"""Ticketing and fan analytics on Spark.

The package cleans and validates the raw tables of a ticketed live-events business (fans, games, ticket sales,
gate scans, campaigns, campaign messages and sponsor activations), scores and segments fans, answers the season
analyses, evaluates dashboard measures and sizes commercial opportunities. Every operator takes and returns
Spark DataFrames and is written so that Catalyst can prune, push down and plan it for cluster-scale input.

Layout:

* ``turnstile.sources``   - table schemas, typed readers and writers.
* ``turnstile.functions`` - column helpers: rounding, text normalisation, distributed ranking and quantiles.
* ``turnstile.operators`` - the business operators, grouped by subject.
* ``turnstile.plans``     - end-to-end jobs (clean and load, analyses, dashboard refresh, incremental refresh).
* ``turnstile.streaming`` - Structured Streaming ingestion of the sales and gate-scan feeds.
* ``turnstile.jobs``      - one ``(spark, source_dir)`` function per named query.
"""

__all__ = ["config"]
