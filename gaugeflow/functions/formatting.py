"""Render readings as the project's headerless CSV text.

Fields are joined by single commas with nothing quoted, escaped or trimmed, so
a sensor holding a comma or a quote is written verbatim. Numbers follow the
JVM's ``Double.toString`` form, which is what Spark's cast to string produces:
``14.0``, ``-0.25``, ``1.0E7``, ``1.5E-4``, ``NaN``, ``Infinity``, ``-0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(value: Column) -> Column:
    """A double as text: plain for 0.001 <= |x| < 10^7 (and zero), else d.dddE<exp>."""
    return value.cast("double").cast("string")


def csv_line(*fields: Column) -> Column:
    """Join already-rendered fields with commas; a null field becomes empty."""
    return F.concat_ws(",", *[F.coalesce(f.cast("string"), F.lit("")) for f in fields])


def reading_line(ts: Column, sensor: Column, value: Column) -> Column:
    """``ts,sensor,value`` with the timestamp as a plain integer."""
    return csv_line(ts.cast("long").cast("string"), sensor, number_text(value))
