"""Registry of streaming jobs, keyed by name."""

from shoptrail.streaming import (
    abandoned_visits,
    browsing,
    csv_ingest,
    hourly_views,
    journeys,
    page_totals,
    purchase_links,
)
from shoptrail.streaming.runtime import Job

JOBS: dict[str, Job] = {
    "csv-ingest": csv_ingest.start,
    "browsing": browsing.start,
    "journeys": journeys.start,
    "page-totals": page_totals.start,
    "hourly-views": hourly_views.start,
    "purchase-links": purchase_links.start,
    "abandoned-visits": abandoned_visits.start,
}
# Compaction functions for the jobs with append-only tables.
COMPACTIONS = (
    browsing.compact,
    journeys.compact,
    hourly_views.compact,
    purchase_links.compact,
)
