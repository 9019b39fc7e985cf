"""Ingest of raw sensor lines (``id,epoch_seconds,temperature``).

Every sensor job starts here.  A line table (``seq, arrived_at, origin,
line``) is parsed once into typed columns plus a reject ``reason``; accepted
lines become canonical readings and rejected ones go to a quarantine table.
The parse is a pure Spark expression (see ``functions.readings``), so it runs
inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.fields import select_where
from sensorflow.functions.readings import with_parsed_line
from sensorflow.session import checkpoint_root

READING_COLUMNS = ["seq", "arrived_at", "origin", "id", "timestamp", "temperature"]
QUARANTINE_COLUMNS = ["seq", "origin", "line", "reason"]


def parse_lines(lines: DataFrame, line_col: str = "line", fail_on_bad: bool = False) -> DataFrame:
    """Add ``id, timestamp, temperature, reason`` parsed from ``line_col``.

    With ``fail_on_bad`` the job stops at the first line that does not parse,
    naming its ``seq`` and reason, instead of quarantining it.
    """
    parsed = with_parsed_line(lines, line_col)
    if fail_on_bad:
        where = F.col("seq").cast("string") if "seq" in lines.columns else F.lit("?")
        parsed = parsed.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("unparseable sensor line at seq "), where,
                                          F.lit(": "), F.col("reason"))).cast("string")),
        )
    return parsed


def accepted(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The accepted lines of ``parse_lines`` as readings."""
    cols = columns or [c for c in READING_COLUMNS if c in parsed.columns]
    return select_where(parsed, F.col("reason").isNull(), cols)


def rejected(parsed: DataFrame) -> DataFrame:
    """The rejected lines of ``parse_lines``: ``seq, origin, line, reason``."""
    return select_where(parsed, F.col("reason").isNotNull(), QUARANTINE_COLUMNS)


def line_readings(lines: DataFrame, fail_on_bad: bool = False) -> DataFrame:
    """Accepted readings of a line table: ``seq, arrived_at, origin, id, timestamp, temperature``."""
    return accepted(parse_lines(lines, fail_on_bad=fail_on_bad))


def write_ingest(lines: DataFrame, readings_path: str, quarantine_path: str,
                 fail_on_bad: bool = False, mode: str = "append") -> None:
    """Append accepted readings and quarantined lines from one scan of ``lines``.

    The parse result is checkpointed once to the session's checkpoint folder
    (shared storage on a cluster), and both tables are written from that copy,
    so the input is read and parsed a single time and a lost executor does not
    force a re-read of the source.
    """
    checkpoint_root(lines.sparkSession)
    parsed = parse_lines(lines, fail_on_bad=fail_on_bad).checkpoint(eager=True)
    accepted(parsed).write.mode(mode).parquet(readings_path)
    rejected(parsed).write.mode(mode).parquet(quarantine_path)
