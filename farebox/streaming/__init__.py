"""Ride message topics: decoding, windowed ride metrics, the mirror stream and publishing.

Transforms accept batch and streaming DataFrames alike. Sinks write the Kafka
record shape (``key``, ``value``) either to a Kafka cluster or, where none is
configured, to a folder per topic with one sub-folder per micro-batch.
"""

from farebox.streaming.jobs import start_late_rides, start_metrics, start_mirror, start_quarantine, start_ride_facts
from farebox.streaming.rides import decode_rides, mirror_rows, read_topics, ride_metrics, ride_records

__all__ = [
    "decode_rides",
    "mirror_rows",
    "read_topics",
    "ride_metrics",
    "ride_records",
    "start_late_rides",
    "start_metrics",
    "start_mirror",
    "start_quarantine",
    "start_ride_facts",
]
