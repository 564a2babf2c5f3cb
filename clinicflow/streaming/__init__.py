"""Streaming ingestion of the booking and reimbursement feeds."""

from clinicflow.streaming.ingest import (
    appointment_stream_ingest,
    daily_status_counts,
    ingest_appointments,
    ingest_payments,
    payment_stream_ingest,
    stream_daily_status_counts,
)

__all__ = [
    "appointment_stream_ingest", "daily_status_counts", "ingest_appointments",
    "ingest_payments", "payment_stream_ingest", "stream_daily_status_counts",
]
