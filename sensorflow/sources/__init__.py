"""Inputs: table reads, sensor-line ingest, typed records and topic records."""
