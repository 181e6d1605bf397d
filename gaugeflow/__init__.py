"""gaugeflow: keyed sensor-reading analytics on Spark, for tables and streams.

Readings are ``(ts, sensor, value)`` records that arrive in a known order
(``seq``). The library parses landed text lines into readings, filters and fans
them out, keeps running per-sensor aggregates in arrival order, and aggregates
over count windows, watermarked event-time windows and processing-time sliding
windows. Every operator is a plain ``DataFrame -> DataFrame`` function built on
Spark SQL expressions, so Catalyst plans and distributes the work.

Subpackages:

- ``functions``: column expressions (line parsing, number formatting, window bounds).
- ``operators``: DataFrame operators (running scans, windows, watermarks, approximations).
- ``sources``: table, text and landing-folder readers and the text/CSV writers.
- ``plans``: the named batch queries and the command-line jobs over whole tables.
- ``streaming``: Structured Streaming versions of the jobs, with checkpoints.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Functions of this package that run in Spark's Python workers (pandas UDFs,
# user folds, stream state) travel with the task, so workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
