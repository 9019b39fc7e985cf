"""Field splitting with the semantics of Java's ``String.split``.

Sensor lines and text lines are cut at every occurrence of a one-character
separator.  Unlike Spark's ``split``, Java's drops *trailing* empty fields
(but keeps leading and inner ones), returns the input itself for an empty
string, and returns nothing for a string made only of separators.  These
expressions reproduce that exactly and stay inside Spark's code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_split(text: Column, sep: str) -> Column:
    """Split ``text`` at every ``sep`` character, dropping trailing empty fields.

    ``""`` gives ``[""]``; a string of separators only gives ``[]``.
    ``\\z`` anchors at the true end of the string (``$`` would also match before
    a final line terminator and eat separators that precede a ``\\r``).
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    esc = re.escape(sep)
    stripped = F.regexp_replace(text, f"{esc}+\\z", "")
    return (
        # Fast path: nothing trailing to drop (no regular expression needed).
        F.when(~text.endswith(sep) & (text != F.lit("")), F.split(text, esc, -1))
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def field(fields: Column, index: int) -> Column:
    """0-based field access that yields null past the end (no ANSI error)."""
    return F.get(fields, index)


def select_where(df, condition: Column, columns: list[str]):
    """Rows of ``df`` meeting ``condition``, projected to ``columns``, as a generator.

    Equivalent to ``df.filter(condition).select(*columns)``, but expressed as
    the explosion of a zero-or-one element array.  Catalyst pushes filters
    through projections by inlining the projected expressions, which would
    re-run an expensive parse inside the filter; filters on generated columns
    stay above the generator, so each derived value is computed once.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    row = F.struct(*[F.col(c) for c in columns])
    row_type = df.select(row.alias("r")).schema["r"].dataType
    picked = F.when(condition, F.array(row)).otherwise(F.array().cast(T.ArrayType(row_type)))
    return df.select(F.explode(picked).alias("_row")).select("_row.*")
