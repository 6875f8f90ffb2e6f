"""Monitoring analytics for a fleet of database servers, built on Apache Spark.

Polls are converted to snapshots and then to restart-aware samples, which feed the rollups,
KPI reports, charts and alerts. `History` is the entry point for analysis; `Store` holds the tables
maintained by the jobs in `fleetpulse.jobs` and `fleetpulse.streaming`.
"""

from fleetpulse.catalog import Catalog
from fleetpulse.history import History, StoredHistory
from fleetpulse.session import build_session
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.store import Layout, Store

__all__ = [
    "Catalog",
    "History",
    "Inputs",
    "Layout",
    "Store",
    "StoredHistory",
    "build_session",
]
