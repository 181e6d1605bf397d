"""Column expressions that parse ``ts,sensor,value`` text lines into readings.

The rule, applied to the pieces of a line between commas (quotes are ordinary
characters, extra pieces are ignored):

- at least 3 pieces;
- piece 1, stripped of surrounding spaces, tabs and CR, is an optional sign and
  decimal digits that fit a long: the timestamp in epoch seconds;
- piece 2, exactly as written (untrimmed, case and quotes kept), is the sensor;
- piece 3, so stripped, is a decimal number (optional sign, digits with an
  optional fraction where one side of the point may be empty, optional
  exponent) or one of ``NaN``, ``Infinity``, ``-Infinity``: the value.

A line that breaks the rule gets the first reason that applies: ``empty``,
``too_few_fields``, ``bad_ts``, ``bad_value``. All of it is built-in Spark SQL,
so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around the timestamp and value fields, and around a line
# when deciding whether it is empty.
STRIP_CHARS = " \t\r"

# Accepted spellings of the two numeric fields.
TS_PATTERN = r"^[+-]?[0-9]+$"
VALUE_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)$"

# Quarantine reasons, in the order they are tested.
REASONS = ("empty", "too_few_fields", "bad_ts", "bad_value")


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(STRIP_CHARS))


def fields(line: Column) -> Column:
    """The pieces of ``line`` between commas, trailing empty pieces included."""
    return F.split(line, ",", -1)


def ts_text(line: Column) -> Column:
    return _strip(F.get(fields(line), 0))


def sensor_text(line: Column) -> Column:
    return F.get(fields(line), 1)


def value_text(line: Column) -> Column:
    return _strip(F.get(fields(line), 2))


def parsed_ts(line: Column) -> Column:
    """The timestamp as a long, or null when piece 1 is not a long."""
    text = ts_text(line)
    return F.when(text.rlike(TS_PATTERN), text.try_cast("bigint"))


def parsed_value(line: Column) -> Column:
    """The value as a double, or null when piece 3 is not a number."""
    text = value_text(line)
    return F.when(text.rlike(VALUE_PATTERN), text.try_cast("double"))


def reason(line: Column) -> Column:
    """Why ``line`` is malformed, or null when it is well-formed."""
    return (
        F.when(_strip(line) == F.lit(""), F.lit("empty"))
        .when(F.size(fields(line)) < 3, F.lit("too_few_fields"))
        .when(parsed_ts(line).isNull(), F.lit("bad_ts"))
        .when(parsed_value(line).isNull(), F.lit("bad_value"))
    )


def parse_columns(line: Column) -> dict[str, Column]:
    """Named expressions for the parsed reading and the malformation reason."""
    return {
        "ts": parsed_ts(line),
        "sensor": sensor_text(line),
        "value": parsed_value(line),
        "reason": reason(line),
    }
