"""Every query of the package by name, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clinicflow.plans import audits, exchange, finance, identities, insights, load, models, operations, reports, timelines
from clinicflow.streaming import ingest

QUERIES: dict[str, Callable[..., DataFrame]] = {
    fn.__name__: fn
    for fn in (*reports.REPORTS, *audits.AUDITS, *operations.OPERATIONS, *finance.FINANCE,
               *load.LOAD_JOBS, *models.MODELS, *insights.INSIGHTS, *timelines.TIMELINES, *exchange.EXCHANGE, *identities.IDENTITIES,
               ingest.appointment_stream_ingest, ingest.payment_stream_ingest,
               ingest.stream_daily_status_counts)
}
