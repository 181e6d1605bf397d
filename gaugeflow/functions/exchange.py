"""Exact doubles and integers between Spark and Python functions.

Arrow hands a null double to pandas as NaN and turns a NaN coming back into
null, and it turns integers beside a null into floats. Python functions here see
Python semantics instead: a null is None, NaN stays NaN and integers stay exact. Inputs carry a null mask that restores None; double
outputs travel as exact text (``repr``, ``NaN``, ``Infinity``) and are cast
back, which round-trips every double.

Functions of single rows need no pandas: Arrow's own values keep nulls, NaN and
integers apart (``python_values``, ``arrow_batch``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DOUBLE_TYPES = (T.DoubleType, T.FloatType)
_INTEGER_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def double_names(schema: T.StructType) -> list[str]:
    """Names of the double and float fields of ``schema``."""
    return [f.name for f in schema.fields if isinstance(f.dataType, _DOUBLE_TYPES)]


def masked_columns(schema: T.StructType) -> tuple[list[Column], list[str]]:
    """All columns, with ``__null_<c>`` for every number column ``c``; returns the number columns' names too.

    Null integers travel as 0, so that Arrow doesn't make floats of the others.
    """
    integers = {f.name for f in schema.fields if isinstance(f.dataType, _INTEGER_TYPES)}
    numbers = [f.name for f in schema.fields if f.name in integers or isinstance(f.dataType, _DOUBLE_TYPES)]
    kept = [F.coalesce(F.col(c), F.lit(0).cast(schema[c].dataType)).alias(c) if c in integers else F.col(c) for c in schema.names]
    return [*kept, *[F.col(c).isNull().alias(f"__null_{c}") for c in numbers]], numbers


def with_null_masks(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with the columns of ``masked_columns``, and the masked names."""
    columns, numbers = masked_columns(df.schema)
    return df.select(*columns), numbers


def python_nulls(pdf: pd.DataFrame, numbers: Sequence[str]) -> pd.DataFrame:
    """Restore None in masked columns. Integers without a null keep their type."""
    for c in numbers:
        mask = pdf.pop(f"__null_{c}").astype(bool)
        if mask.any() or pdf[c].dtype.kind == "f":
            pdf[c] = pdf[c].astype(object).where(~mask, None)
    return pdf


def double_text(v: Any) -> str | None:
    """Exact text of a double, or None for a missing value."""
    if v is None or v is pd.NA:
        return None
    x = float(v)
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    return repr(x)


def transport_schema(schema: T.StructType) -> T.StructType:
    """``schema`` with double fields carried as strings."""
    return T.StructType(
        [T.StructField(f.name, T.StringType(), True) if isinstance(f.dataType, _DOUBLE_TYPES) else f for f in schema.fields]
    )


def encode_doubles(pdf: pd.DataFrame, doubles: Sequence[str]) -> pd.DataFrame:
    """Replace double columns by their exact text."""
    for c in doubles:
        pdf[c] = pdf[c].astype(object).map(double_text)
    return pdf


def decode_doubles(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text-carried double fields back to their types."""
    return df.select(
        *[
            F.col(f.name).cast(f.dataType).alias(f.name) if isinstance(f.dataType, _DOUBLE_TYPES) else F.col(f.name)
            for f in schema.fields
        ]
    )


def as_schema(schema: str | T.StructType) -> T.StructType:
    return T.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def python_values(column: pa.Array) -> list:
    """The values of a column for Python functions; timestamps are pandas ones, in the session's time zone."""
    if pa.types.is_timestamp(column.type):
        local = pc.local_timestamp(column) if column.type.tz else column
        return [None if v is pd.NaT else v for v in local.to_pandas()]
    return column.to_pylist()


def _arrow_column(values: Sequence[Any], kind: pa.DataType) -> pa.Array:
    if pa.types.is_floating(kind):
        return pa.array([None if v is None or v is pd.NA else float(v) for v in values], kind)
    if pa.types.is_timestamp(kind) and kind.tz:
        return pc.assume_timezone(pa.array(values, pa.timestamp(kind.unit), from_pandas=True), kind.tz)
    return pa.array(values, kind, from_pandas=True)


def arrow_batch(rows: Sequence[Sequence[Any]], schema: pa.Schema) -> pa.RecordBatch:
    """Rows that Python functions returned, as a batch of ``schema``."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([_arrow_column(values, field.type) for values, field in zip(columns, schema)], schema=schema)


def group_starts(keys: Sequence[pa.Array], last: Sequence[pa.Scalar] | None) -> np.ndarray:
    """Positions of the rows whose keys differ from those of the row before; ``last`` has the keys before the first row."""
    new = np.zeros(len(keys[0]), bool)
    new[0] = last is None or any(not column[0].equals(value) for column, value in zip(keys, last))
    for column in keys:
        after, before = column[1:], column[:-1]
        differs = pc.fill_null(pc.not_equal(after, before), False)
        new[1:] |= pc.or_(differs, pc.xor(after.is_null(), before.is_null())).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)
