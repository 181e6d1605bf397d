"""DuckDB SQL stating what the batch queries return, one file per query.

Each file is named for what it computes and reads the project tables as views
named ``readings``, ``sensor_lines``, ``landing_files`` and ``fault_labels``.
The test suite runs them on DuckDB and compares with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def read_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
