"""Compare a Spark result with a DuckDB result as multisets of rows.

Rows travel through Arrow on both sides, so a null stays distinct from NaN.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pyarrow as pa

TABLES = ("readings", "sensor_lines", "landing_files", "fault_labels")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def rows_of(result) -> list[dict]:
    """Rows of a Spark DataFrame, a DuckDB result or an Arrow table, as dicts."""
    if isinstance(result, pa.Table):
        table = result
    elif hasattr(result, "toArrow"):
        table = result.toArrow()
    else:
        table = result.to_arrow_table()
    if isinstance(table, pa.RecordBatchReader):
        table = table.read_all()
    return table.to_pylist()


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b, rel: float) -> bool:
    a, b = _plain(a), _plain(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(got, want, keys: list[str], rel: float = 1e-9) -> None:
    """Same keys, each once; same values per key (floats within ``rel``; null is not NaN)."""
    got_rows, want_rows = rows_of(got), rows_of(want)
    assert len(got_rows) == len(want_rows), f"row counts differ: {len(got_rows)} != {len(want_rows)}"
    index = {}
    for r in got_rows:
        k = tuple(_plain(r[c]) for c in keys)
        assert k not in index, f"result key repeats: {k}"
        index[k] = r
    bad = []
    for w in want_rows:
        k = tuple(_plain(w[c]) for c in keys)
        g = index.get(k)
        if g is None:
            bad.append(("missing key", k))
        else:
            for c in g:
                if c not in keys and not _same(w[c], g[c], rel):
                    bad.append((c, k, w[c], g[c]))
        if len(bad) > 5:
            break
    assert not bad, f"rows differ: {bad}"
