"""Spark jobs and queries for an A-share daily and minute bar warehouse.

Landed vendor inputs (bar files, snapshot files, corporate-action records,
holiday lines, listings, ticks) are decoded into Parquet tables; daily basics and
backward-adjustment factors are derived with joins and windows; unadjusted,
forward-adjusted and backward-adjusted views are published for Spark SQL.
"""

__version__ = "0.1.0"
