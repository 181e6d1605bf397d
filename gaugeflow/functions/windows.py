"""Window-bound expressions over integer epoch seconds.

Windows are epoch-aligned and half-open, ``[start, start + size)``. Division
floors toward minus infinity (``pmod``), so negative timestamps land in the
right window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tumbling_start(ts: Column, size: int) -> Column:
    """Start of the ``size``-second tumbling window holding ``ts``."""
    return ts - F.pmod(ts, F.lit(size))


def tumbling_end(ts: Column, size: int) -> Column:
    """End (exclusive) of the ``size``-second tumbling window holding ``ts``."""
    return tumbling_start(ts, size) + F.lit(size)


def sliding_starts(ts: Column, size: int, slide: int) -> Column:
    """Starts of every window ``[s, s + size)`` with ``s`` a multiple of ``slide`` holding ``ts``."""
    if size <= 0 or slide <= 0:
        raise ValueError("window size and slide must be positive")
    low = ts - F.lit(size)
    first = low - F.pmod(low, F.lit(slide)) + F.lit(slide)
    last = ts - F.pmod(ts, F.lit(slide))
    return F.sequence(first, last, F.lit(slide).cast("long"))


def event_time(ts: Column) -> Column:
    """Event time of a reading: its ``ts`` field read as epoch seconds, as a timestamp."""
    return F.timestamp_seconds(ts)
