"""The end-to-end daily pipeline."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from pitchledger.ingest.jobs import capture_snapshots
from pitchledger.plans.warehouse import LoadReport, rebuild_warehouse
from pitchledger.sources.catalog import Namespace


def daily_refresh(
    payloads: DataFrame,
    roster: DataFrame,
    root: str,
    namespace: Namespace,
    as_of: date | None = None,
    days: Collection[date | str] | None = None,
) -> LoadReport:
    """Ingest new payloads, or only those for `days`, then rebuild the warehouse from all snapshots under `root`."""
    return rebuild_warehouse(
        capture_snapshots(payloads, root, days=days), roster, namespace, as_of
    )
