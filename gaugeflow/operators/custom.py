"""User-supplied transforms, predicates, folds and aggregates.

Prefer Column expressions: ``map_columns`` and ``filter_rows`` with a Column
stay inside Spark's generated code. Opaque Python runs through Arrow batches
(``mapInPandas``, ``applyInPandas``, pandas UDFs), never row by row over the
JVM boundary.

Folds (``reduce_rows``) and user aggregates (``aggregate_rows``) keep arrival
order and never hand an unbounded group to one Python call: groups with more
rows than a block are folded per block of arrival order, and the block
partials are folded again in block order. This equals a single left fold in
arrival order whenever the reduce function (or the aggregate's merge) is
associative; it need not be commutative. All the project's reducers (running
sum, count-window sum, least-value reading) are associative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeflow.functions.exchange import (
    arrow_batch,
    group_starts,
    python_values,
    as_schema as _as_schema,
    decode_doubles as _decode_doubles,
    double_names as _double_names,
    encode_doubles as _encode_doubles,
    python_nulls as _python_nulls,
    transport_schema as _transport_schema,
    with_null_masks as _with_null_masks,
    masked_columns,
)
from gaugeflow.functions.windows import tumbling_start
from gaugeflow.operators.blocks import BLOCK, split_large_keys

Row = tuple
ReduceFn = Callable[[Row, Row], Row]


def map_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """One-to-one transform written as Column expressions (the fast path)."""
    return df.withColumns(columns)


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType) -> DataFrame:
    """One-to-one Python transform over Arrow batches; ``fn`` keeps the row count."""

    out_schema = _as_schema(schema)
    masked, doubles = _with_null_masks(df)
    out_doubles = _double_names(out_schema)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(_python_nulls(batch, doubles))
            if len(out) != len(batch):
                raise ValueError("a map function must return one row per input row")
            yield _encode_doubles(out[out_schema.names].copy(), out_doubles)

    return _decode_doubles(masked.mapInPandas(apply, _transport_schema(out_schema)), out_schema)


def filter_rows(df: DataFrame, predicate: Column | Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Rows for which ``predicate`` holds: a Column, or a Python function of a batch."""
    if isinstance(predicate, Column):
        return df.where(predicate)
    columns, numbers = masked_columns(df.schema)
    names = [*df.columns, *[f"__null_{c}" for c in numbers]]

    @F.pandas_udf(T.BooleanType())
    def keep(*cols: pd.Series) -> pd.Series:
        batch = _python_nulls(pd.concat(cols, axis=1, keys=names), numbers)
        return predicate(batch).fillna(False).astype(bool)

    return df.where(keep(*columns))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType) -> DataFrame:
    """One-to-many Python transform over Arrow batches; ``fn`` returns any number of rows."""

    out_schema = _as_schema(schema)
    masked, doubles = _with_null_masks(df)
    out_doubles = _double_names(out_schema)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(_python_nulls(batch, doubles))
            yield _encode_doubles(out[out_schema.names].copy(), out_doubles)

    return _decode_doubles(masked.mapInPandas(apply, _transport_schema(out_schema)), out_schema)


# ---------------------------------------------------------------- folds


def _field_schema(df: DataFrame, fields: Sequence[str], prefix: str = "") -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [T.StructField(f"{prefix}{f}", by_name[f].dataType, True) for f in fields]


def _values_out(df: DataFrame, groups: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Groups, then the folded fields under their own names (a field equal to a group is shown once)."""
    return df.select(*groups, *[F.col(f"_v_{f}").alias(f) for f in fields if f not in groups])


def _scan_sorted(
    data: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    schema: T.StructType,
    start: Callable[[tuple, tuple], Any],
    step: Callable[[Any, tuple], Any],
    finish: Callable[[tuple, Any], list | None],
    per_row: Callable[[Any, tuple], list | None] | None = None,
    dealt: bool = False,
) -> DataFrame:
    """Walk each group's rows in ``order`` with per-group Python state.

    Rows are hash-partitioned by ``groups`` (unless they are ``dealt`` so that
    each group is in one partition) and sorted within partitions, so one
    ``mapInArrow`` pass visits every group's rows contiguously; the state of the
    current group carries across Arrow batches. ``start(key, row)`` opens a group
    with its first row, ``step(state, row)`` folds a row, ``finish(key, state)``
    may emit the group's row, ``per_row(state, row)`` may emit a row after each
    step. Nulls arrive as None, NaN as NaN.
    """
    groups, order, fields = list(groups), list(order), list(fields)
    rows = data.select(*dict.fromkeys([*groups, *order, *fields]))
    placed = rows if dealt else rows.repartition(*[F.col(g) for g in groups])
    out_types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, key, state, out = None, None, None, []

        def fold(state: Any, rows: list[tuple]) -> Any:
            for row in rows:
                state = step(state, row)
                if per_row is not None and (emitted := per_row(state, row)) is not None:
                    out.append(emitted)
            return state

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch.column(g) for g in groups]
            firsts = group_starts(keys, last)
            last = [column[-1] for column in keys]
            rows = list(zip(*[python_values(batch.column(f)) for f in fields]))
            ends = [*firsts.tolist(), len(rows)]
            state = fold(state, rows[: ends[0]])
            opened = zip(*[python_values(column.take(firsts)) for column in keys])
            for first, end, new in zip(ends, ends[1:], opened):
                if key is not None and (done := finish(key, state)) is not None:
                    out.append(done)
                key, state = new, start(new, rows[first])
                if per_row is not None and (emitted := per_row(state, rows[first])) is not None:
                    out.append(emitted)
                if end > first + 1:
                    state = fold(state, rows[first + 1 : end])
            if len(out) >= 10_000:
                yield arrow_batch(out, out_types)
                out.clear()
        if key is not None and (done := finish(key, state)) is not None:
            out.append(done)
        yield arrow_batch(out, out_types)

    return placed.sortWithinPartitions(*groups, *order).mapInArrow(run, schema)


def reduce_rows(
    df: DataFrame,
    fn: ReduceFn,
    mode: str = "running",
    keys: Sequence[str] = ("sensor",),
    order: str = "seq",
    fields: Sequence[str] = ("ts", "sensor", "value"),
    n: int = 3,
    window: int = 3,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Fold ``fn`` over each key's rows in ``order``; ``fn(acc, row)`` returns the new acc.

    Rows and accumulators are tuples of ``fields``. Modes:

    - ``running``: every row gets the fold of its key's rows up to it
      (output: ``order`` plus ``fields``); long histories are folded in
      blocks, so ``fn`` must be associative in this mode;
    - ``count``: one row per complete group of ``n`` consecutive rows
      (output: keys, ``group_no`` plus ``fields``);
    - ``time``: one row per tumbling window of ``window`` seconds of ``ts``
      (output: keys, ``window_start`` plus ``fields``).
    """
    keys = list(keys)
    out_fields = _field_schema(df, fields, prefix="_v_")
    if mode == "time":
        data = df.withColumn("window_start", tumbling_start(F.col("ts"), window).cast("long"))
        return _fold_groups(data, fn, [*keys, "window_start"], order, fields, out_fields)
    if mode == "count":
        from gaugeflow.operators.count_windows import with_groups

        grouped = with_groups(df, n, keys=tuple(keys), order=(order,), rows_per_block=rows_per_block).drop("pos")
        return _fold_groups(grouped, fn, [*keys, "group_no"], order, fields, out_fields, complete=n)
    if mode == "running":
        data = split_large_keys(df, keys, F.col(order), rows_per_block)
        if data is None:
            return _fold_whole_keys(df, fn, keys, order, fields, out_fields)
        return _running_fold(data, fn, keys, order, fields, out_fields)
    raise ValueError(f"unknown fold mode {mode!r}")


def fold_in_order(
    df: DataFrame, fn: ReduceFn, earlier: DataFrame | None = None, key: str = "sensor", order: str = "seq",
    fields: Sequence[str] = ("ts", "sensor", "value"),
) -> DataFrame:
    """``order`` and the result of folding ``fn`` over each key's rows up to that one, for any ``fn``.

    ``earlier`` holds the result that each key starts from. As each result
    needs the one before, a key's rows are read by one task, as a stream.
    """
    rows = df.select(order, *fields, F.lit(True).alias("_new"))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(F.lit(None).cast(df.schema[order].dataType).alias(order), *fields, F.lit(False).alias("_new")))
    schema = T.StructType([*_field_schema(df, [order]), *_field_schema(df, fields)])
    return _scan_sorted(
        rows, [key], ["_new", order], ["_new", order, *fields], schema,
        start=lambda k, row: row[2:],
        step=lambda result, row: fn(result, row[2:]),
        finish=lambda k, result: None,
        per_row=lambda result, row: [row[1], *result] if row[0] else None,
    )


def _fold_groups(data, fn, groups, order, fields, out_fields, complete: int | None = None) -> DataFrame:
    """Fold each group's rows in one pass in ``order``, so ``fn`` needn't be associative."""
    schema = T.StructType([*_field_schema(data, groups), T.StructField("_n", T.LongType()), *out_fields])
    folded = _scan_sorted(
        data, groups, [order], fields, schema,
        start=lambda k, row: (row, 1),
        step=lambda st, row: (fn(st[0], row), st[1] + 1),
        finish=lambda k, st: [*k, st[1], *st[0]],
    )
    if complete is not None:
        folded = folded.where(F.col("_n") == F.lit(complete))
    return _values_out(folded, groups, fields)


def _fold_whole_keys(data, fn, keys, order, fields, out_fields) -> DataFrame:
    """The fold up to each row, for keys that one task can read."""
    folded = _scan_sorted(
        data, keys, [order], [order, *fields], T.StructType([*_field_schema(data, [order]), *out_fields]),
        start=lambda k, row: row[1:],
        step=lambda acc, row: fn(acc, row[1:]),
        finish=lambda k, acc: None,
        per_row=lambda acc, row: [row[0], *acc],
    )
    return _values_out(folded, [order], fields)


def _running_fold(data, fn, keys, order, fields, out_fields) -> DataFrame:
    """Block totals, an exclusive prefix of them per key, then a seeded scan per block."""
    key_fields = _field_schema(data, keys)
    order_field = _field_schema(data, [order])[0]
    names = [f.name for f in out_fields]
    total_schema = T.StructType([*key_fields, T.StructField(BLOCK, T.LongType()), *out_fields])
    totals = _scan_sorted(
        data, [*keys, BLOCK], [order], fields, total_schema,
        start=lambda k, row: row,
        step=fn,
        finish=lambda k, acc: [*k, *acc],
    )
    carry_schema = T.StructType(
        [
            *key_fields,
            T.StructField(BLOCK, T.LongType()),
            T.StructField("_has_carry", T.BooleanType()),
            *[T.StructField(f"_c_{f.name}", f.dataType, True) for f in out_fields],
        ]
    )
    carry = _carry_scan(totals, fn, keys, names, carry_schema)
    seeded = data.join(carry, on=[*keys, BLOCK], how="left")
    result_schema = T.StructType([order_field, *out_fields])
    carry_names = [f"_c_{n}" for n in names]
    k_fields = [order, *fields, "_has_carry", *carry_names]

    def start(k, row):
        o, rec, has, init = row[0], row[1 : 1 + len(fields)], row[1 + len(fields)], row[2 + len(fields) :]
        acc = fn(tuple(init), rec) if has else rec
        return (o, acc)

    def step(state, row):
        o, rec = row[0], row[1 : 1 + len(fields)]
        return (o, fn(state[1], rec))

    folded = _scan_sorted(
        seeded, [*keys, BLOCK], [order], k_fields, result_schema,
        start=start, step=step, finish=lambda k, st: None,
        per_row=lambda st, row: [st[0], *st[1]],
    )
    return _values_out(folded, [order], fields)


def _carry_scan(totals, fn, keys, names, carry_schema) -> DataFrame:
    """Per key, the fold of all earlier blocks' totals, one row per block."""
    width = len(keys)

    def start(k, row):
        return {"key": k, "before": None, "block": row[0], "last": row[1:]}

    def step(state, row):
        before = state["last"] if state["before"] is None else fn(state["before"], state["last"])
        return {"key": state["key"], "before": before, "block": row[0], "last": row[1:]}

    def per_row(state, row):
        before = state["before"]
        return [*state["key"][:width], state["block"], before is not None, *(before if before is not None else [None] * len(names))]

    return _scan_sorted(
        totals, keys, [BLOCK], [BLOCK, *names], carry_schema,
        start=start, step=step, finish=lambda k, st: None, per_row=per_row,
    )


# ---------------------------------------------------------------- aggregates


@dataclass(frozen=True)
class UserAggregate:
    """An aggregate with its own accumulator: create, add, merge and result.

    ``acc_schema`` names the accumulator's fields (a tuple in that order);
    ``result_schema`` the output's. ``add(acc, row)`` receives rows as tuples of
    the aggregated ``fields``.
    """

    create: Callable[[], tuple]
    add: Callable[[tuple, tuple], tuple]
    merge: Callable[[tuple, tuple], tuple]
    result: Callable[[tuple], tuple]
    acc_schema: T.StructType
    result_schema: T.StructType


def aggregate_rows(
    df: DataFrame,
    agg: UserAggregate,
    groups: Sequence[str | Column],
    order: str = "seq",
    fields: Sequence[str] = ("ts", "sensor", "value"),
    rows_per_block: int | None = None,
    rows_per_group: int | None = None,
    dealt: bool = False,
) -> DataFrame:
    """Apply ``agg`` per group (Columns may be window expressions), rows added in ``order``.

    A group builds an accumulator with ``create`` and ``add``; ``result`` gives
    the output row. Groups with more rows than a block build one for each block
    and combine them with ``merge`` in block order. Output: the group columns (Column groups named ``_g<i>``)
    plus ``result_schema``.

    ``rows_per_group`` is a bound on a group's rows, where one is known, which
    saves counting them. Rows that are ``dealt`` so that each group is in one
    partition aren't shuffled again, unless groups are cut into blocks.
    """
    named = []
    data = df
    for i, g in enumerate(groups):
        if isinstance(g, Column):
            name = f"_g{i}"
            data = data.withColumn(name, g)
            named.append(name)
        else:
            named.append(g)
    key_fields = _field_schema(data, named)
    out_schema = T.StructType([*key_fields, *agg.result_schema.fields])
    split = split_large_keys(data, named, F.col(order), rows_per_block, rows_per_key=rows_per_group)
    if split is None:
        return _scan_sorted(
            data, named, [order], fields, out_schema,
            start=lambda k, row: agg.add(agg.create(), row),
            step=agg.add,
            finish=lambda k, acc: [*k, *agg.result(acc)],
            dealt=dealt,
        )
    acc_names = agg.acc_schema.names
    partial_schema = T.StructType([*key_fields, T.StructField(BLOCK, T.LongType()), *agg.acc_schema.fields])
    partials = _scan_sorted(
        split, [*named, BLOCK], [order], fields, partial_schema,
        start=lambda k, row: agg.add(agg.create(), row),
        step=agg.add,
        finish=lambda k, acc: [*k, *acc],
    )
    return _scan_sorted(
        partials, named, [BLOCK], acc_names, out_schema,
        start=lambda k, row: row,
        step=agg.merge,
        finish=lambda k, acc: [*k, *agg.result(acc)],
    )
