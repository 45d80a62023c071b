"""Readers for the telemetry exports, ingest and upsert jobs, and file sinks."""

from fleetwatch.sources.tables import read_fleet, read_table, read_telemetry

__all__ = ["read_table", "read_telemetry", "read_fleet"]
