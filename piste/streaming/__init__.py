"""Structured Streaming twins of the batch jobs.

Each job reads the activity tables as file streams and keeps its result
current as files arrive; once the streams are drained the result equals the
batch job's. Late data is always applied (no watermark), because bookings,
lines and returns arrive out of event-time order.
"""

from piste.streaming.jobs import (
    stream_event_log,
    stream_payments,
    stream_quarantine_lines,
    stream_stock_on_hand,
    stream_store_ratings,
)

__all__ = [
    "stream_event_log",
    "stream_payments",
    "stream_quarantine_lines",
    "stream_stock_on_hand",
    "stream_store_ratings",
]
