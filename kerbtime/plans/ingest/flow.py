"""End-to-end pipeline from raw snapshots to the on-time performance mart."""

from collections.abc import Sequence

from kerbtime.plans.ingest.feeds import MonthIngestResult, get_feed_table, ingest_months
from kerbtime.plans.warehouse.mart import OtpMart
from kerbtime.sources.tables import Tables


def ingest_and_rebuild_mart(
    landing: str, lake: Tables, mart: OtpMart, months: Sequence[str]
) -> list[MonthIngestResult]:
    """Ingest trip updates for ``months``, rebuild the mart from the lake, and return the results.

    A month that fails to ingest adds no new data to the mart.
    """
    results = ingest_months(landing, lake, "trip_updates", months)
    mart.rebuild(get_feed_table(lake, "trip_updates").read())
    return results
