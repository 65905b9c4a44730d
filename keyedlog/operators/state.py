"""Ordered per-key folds with user state, in batch and on streams.

``stateful_map`` runs user logic over each key's records in order, keeping
a state per key: ``fn(state, rows) -> (state, out_rows)``, where ``rows`` is
a pandas DataFrame of consecutive records of one key sorted by ``order_by``
and ``state`` is a tuple (None for a new key).

- In batch, rows are hash-partitioned by key and sorted within partitions,
  then one ``mapInPandas`` pass walks them in Arrow batches, carrying only
  the current key's state.  Memory per task is one batch plus one state; a
  key's records are never gathered into one group.  A hot key is still one
  task's sequential work, so associative folds (counts, sums, maxima) should
  use :mod:`keyedlog.operators.scans`, which splits hot keys.
- A log that arrives in parts is folded part by part: each call goes on from
  the ``earlier`` states and, with ``keep_states``, returns the new ones.  This
  is the form for streams with many keys, inside ``foreachBatch``.
- On a stream it is ``transformWithStateInPandas`` in append mode, so several
  folds can follow each other in one query.  The state is kept in the
  checkpoint and survives restarts; records older than the last applied order
  value are left to ``fn`` to skip.  Every key of a micro-batch costs several
  exchanges with the state store, so it suits streams with few keys.

Records with a null key share a state, like those of any other key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from keyedlog.operators import scans

StateFn = Callable[[tuple | None, pd.DataFrame], tuple[tuple | None, pd.DataFrame | None]]

#: The only state store that keeps state of this kind.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_START, _KNOWN, _IS_STATE = "_start_of_key", "_known", "_is_state"


def _batch_walker(fn: StateFn, out_cols: list[str], key_cols: list[str], state_cols: list[str],
                  whole: set[str], keep_states: bool):
    def states_of(ended: list[tuple]) -> pd.DataFrame:
        # objects, as a column of numbers with gaps would turn into floats
        kept = pd.DataFrame(ended, columns=[*key_cols, *state_cols], dtype=object)
        return kept.assign(**dict.fromkeys(out_cols), **{_IS_STATE: True})

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = state = None
        for b in batches:
            starts = b[_START].tolist()
            firsts = b[_START].notna().to_numpy().nonzero()[0].tolist()
            rows = b.drop(columns=_START)
            outs, ended = [], []
            for n, (start, stop) in enumerate(zip([0, *firsts], [*firsts, len(b)])):
                if n:
                    if state is not None:
                        ended.append((*key, *state))
                    begin = {c: int(v) if c in whole and v is not None else v for c, v in starts[start].items()}
                    key = [begin[c] for c in key_cols]
                    state = tuple(begin[c] for c in state_cols) if begin[_KNOWN] else None
                if stop > start:
                    state, out = fn(state, rows.iloc[start:stop].reset_index(drop=True))
                    if out is not None and len(out):
                        outs.append(out[out_cols])
            if outs:
                out = pd.concat(outs, ignore_index=True)
                yield out.assign(**dict.fromkeys([*key_cols, *state_cols]), **{_IS_STATE: False}) if keep_states else out
            if keep_states and ended:
                yield states_of(ended)
        if keep_states and state is not None:
            yield states_of([(*key, *state)])
    return walk


class _Fold(StatefulProcessor):
    def __init__(self, order_by: list[str], fn: StateFn, state_schema: T.StructType, out_cols: list[str]):
        self._order_by, self._fn, self._schema, self._out_cols = order_by, fn, state_schema, out_cols

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("state", self._schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self._order_by).reset_index(drop=True)
        state, out = self._fn(self._state.get() if self._state.exists() else None, batch)
        if state is not None:
            self._state.update(state)
        yield out[self._out_cols] if out is not None else pd.DataFrame(columns=self._out_cols)

    def close(self) -> None:
        pass


def stateful_map(df: DataFrame, key: Sequence[str], order_by: Sequence[str], fn: StateFn,
                 state_schema: str | T.StructType, output_schema: str | T.StructType,
                 partitions: int | None = None, earlier: DataFrame | None = None,
                 keep_states: bool = False) -> DataFrame:
    """Run ``fn`` over each key's records in ``order_by`` order with state.

    The schemas are struct types or DDL strings; ``fn`` returns the new state
    (a tuple matching ``state_schema``) and a pandas DataFrame with the
    ``output_schema`` columns, or None for no rows.

    In batch, keys start from their state in ``earlier``, a table of the key and
    state columns.  With ``keep_states`` the result has two columns, of which
    each record fills one: ``row``, a row of ``fn``, and ``state``, the last
    state of a key in the form of ``earlier``.
    """
    key, order_by = list(key), list(order_by)
    state_schema, output_schema = (T.StructType.fromDDL(s) if isinstance(s, str) else s
                                   for s in (state_schema, output_schema))
    out_cols = output_schema.names
    if df.isStreaming:
        if earlier is not None or keep_states:
            raise ValueError("a stream keeps its states itself; pass its micro-batches to carry them")
        df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        return df.groupBy(*key).transformWithStateInPandas(
            _Fold(order_by, fn, state_schema, out_cols), outputStructType=output_schema,
            outputMode="Append", timeMode="None")
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    columns, before = df.columns, F.lit(None).cast(state_schema)
    if earlier is not None:
        states = earlier.select(*key, F.struct(*state_schema.names).cast(state_schema).alias("_before"))
        df, before = scans.join_per_block(df, states, key), F.col("_before")
    carried = ([(f"_key_{k}", F.col(k), df.schema[k].dataType) for k in key]
               + [(f"_state_{f.name}", before[f.name], f.dataType) for f in state_schema])
    key_cols, state_cols = [c for c, _, _ in carried[:len(key)]], [c for c, _, _ in carried[len(key):]]
    # whole numbers travel as decimals, as pandas turns them into floats beside nulls
    whole = {c for c, _, kind in carried if isinstance(kind, T.IntegralType)}
    parts = [(v.cast("decimal(20,0)") if c in whole else v).alias(c) for c, v, _ in carried]
    # Spark marks where a key begins, so that keys are told apart as it does
    number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    start = F.when(number == 1, F.struct(*parts, before.isNotNull().alias(_KNOWN)))
    ordered = df.repartition(n, *[F.col(k) for k in key]).select(*columns, start.alias(_START))
    walker = _batch_walker(fn, out_cols, key_cols, state_cols, whole, keep_states)
    if not keep_states:
        return ordered.mapInPandas(walker, output_schema)
    both = T.StructType([*(T.StructField(f.name, f.dataType) for f in output_schema),
                         *(T.StructField(c, kind) for c, _, kind in carried),
                         T.StructField(_IS_STATE, T.BooleanType())])
    kept = F.struct(*[F.col(c).alias(name) for c, name in zip([*key_cols, *state_cols], [*key, *state_schema.names])])
    return ordered.mapInPandas(walker, both).select(F.when(~F.col(_IS_STATE), F.struct(*out_cols)).alias("row"),
                                                    F.when(F.col(_IS_STATE), kept).alias("state"))
