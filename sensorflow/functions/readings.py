"""Validation rules that turn text fields into typed reading values.

A sensor line is ``id,epoch_seconds,temperature``.  The rules are strict on
purpose: Spark's casts are lenient (they trim blanks and accept ``inf`` and
``NaN``), so each field is first checked against the grammar below and only
then cast.

* timestamp: an optional sign, then ASCII digits only, within signed 64 bits;
* temperature: surrounding characters up to U+0020 removed, then an optional
  sign, digits with an optional fraction (or a fraction alone), an optional
  exponent, and a finite value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.fields import field, java_split

TIMESTAMP_PATTERN = r"\A[+-]?[0-9]+\z"
TEMPERATURE_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
CONTROL_TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# Reasons a line is rejected, in the order the checks run.
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"
NULL_VALUE = "null_value"
REJECT_REASONS = (MISSING_FIELD, BAD_TIMESTAMP, BAD_TEMPERATURE)


def parse_timestamp(text: Column) -> Column:
    """Epoch seconds as BIGINT, or null when the text breaks the grammar."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("bigint"))


def trim_control(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020.

    The regular expression runs only when an end character needs removing;
    a UTF-8 string whose first and last bytes are above 0x20 is returned as is.
    """
    clean_ends = (F.substring(text, 1, 1) > F.lit(" ")) & (F.substring(text, -1, 1) > F.lit(" "))
    return F.when(clean_ends, text).otherwise(F.regexp_replace(text, CONTROL_TRIM_PATTERN, ""))


def parse_temperature(text: Column) -> Column:
    """Temperature as a finite DOUBLE, or null when the text breaks the grammar."""
    trimmed = trim_control(text)
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(TEMPERATURE_PATTERN) & is_finite(value), value)


def is_finite(value: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def with_parsed_line(df: DataFrame, line_col: str = "line", fields_col: str | None = None) -> DataFrame:
    """Add ``id, timestamp, temperature, reason`` parsed from ``line_col``.

    The steps are separate projections (split, then field checks, then the
    verdict) so that each is evaluated once per row; Catalyst does not merge
    projections when that would repeat an expensive expression.  With
    ``fields_col`` the split fields are kept in that column.
    """
    fcol = fields_col or "_fields"
    step1 = df.withColumn(fcol, java_split(F.col(line_col), ","))
    step2 = (step1.withColumn("_ts", parse_timestamp(field(F.col(fcol), 1)))
             .withColumn("_trimmed", trim_control(field(F.col(fcol), 2))))
    step3 = step2.withColumn("_temp", F.when(F.col("_trimmed").rlike(TEMPERATURE_PATTERN),
                                             F.col("_trimmed").try_cast("double")))
    reason = (F.when(F.size(F.col(fcol)) < 3, F.lit(MISSING_FIELD))
              .when(F.col("_ts").isNull(), F.lit(BAD_TIMESTAMP))
              .when(~is_finite(F.col("_temp")), F.lit(BAD_TEMPERATURE)))
    step4 = step3.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    out = step4.select(
        *[c for c in df.columns if c not in ("id", "timestamp", "temperature", "reason")],
        *([fcol] if fields_col else []),
        F.when(ok, field(F.col(fcol), 0)).alias("id"),
        F.when(ok, F.col("_ts")).alias("timestamp"),
        F.when(ok, F.col("_temp")).alias("temperature"),
        "reason",
    )
    return out


def valid_reading(id_col: str = "id", ts_col: str = "timestamp",
                  temp_col: str = "temperature") -> Column:
    """Predicate for a usable typed reading: id and timestamp set, finite temperature."""
    return F.col(id_col).isNotNull() & F.col(ts_col).isNotNull() & is_finite(F.col(temp_col))
