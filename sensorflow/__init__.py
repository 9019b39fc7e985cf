"""sensorflow: keyed sensor-stream analytics on Spark DataFrames.

Readings of temperature sensors arrive as raw text lines, as typed records or
as message-topic records.  The library parses them into one canonical frame
(``seq, id, timestamp, temperature``), then offers the analytics a stream job
over such data runs: routing, rolling per-sensor aggregates, time, session and
count windows, watermarks with late-data handling, jump and sustained-rise
alerts, word counts, data placement, and append or upsert outputs.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans it and it runs the same on a
laptop and on a cluster.  Arrival order is an explicit column (``seq``);
operators never depend on the physical order of rows.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
