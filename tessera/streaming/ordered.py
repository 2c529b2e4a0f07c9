"""Keyed stream state that sees rows in order of event time.

Rows arrive late and in any split into micro-batches.  Here each key's rows wait
in its state until the watermark has passed them; no earlier row can come after
that.  They are then handed over in order, together with what the key has carried
along, so the result is that of one walk over the whole table.  A timer wakes a
key when waiting rows become due or what it carries expires, without a further
row.  State and timers survive a restart.

A key's state holds the rows of the watermark's delay and what is carried.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_STATE = "waiting binary, carried string"


@dataclass
class OrderedFold:
    """``step(key, rows, carried)`` takes due rows in order and returns finished
    output and what to carry on.  ``expires(carried)`` is the time in
    microseconds from which no row can join what is carried, and ``close(key,
    carried)`` its output then."""

    schema: str
    step: Callable[[tuple, pd.DataFrame, dict | None], tuple[pd.DataFrame, dict | None]]
    expires: Callable[[dict], int] | None = None
    close: Callable[[tuple, dict], pd.DataFrame] | None = None


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def fold_in_order(rows: DataFrame, keys: list[str], time: str, order: list[str], delay: str, fold: OrderedFold) -> DataFrame:
    """Apply ``fold`` to a stream.  ``time`` is a timestamp column, which the
    fold finds as microseconds in the column ``micros``; rows are in order of it,
    then of ``order``, nulls last.  Rows later than ``delay`` are dropped."""
    marked = rows.withColumn("micros", F.unix_micros(time)).withWatermark(time, delay)

    def advance(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, carried = [], None
        if state.exists:
            packed, text = state.get
            carried = json.loads(text)
            waiting = [pa.ipc.open_stream(packed).read_pandas()] if packed else []
        waiting += [f.drop(columns=time) for f in frames if len(f)]
        mark = state.getCurrentWatermarkMs() * 1000
        timers = []
        if waiting:
            held = pd.concat(waiting, ignore_index=True)
            due = held["micros"] <= mark
            if due.any():
                out, carried = fold.step(key, held[due].sort_values(["micros", *order], kind="stable", ignore_index=True), carried)
                yield out
            held = held[~due]
            timers += [int(held["micros"].min())] if len(held) else []
        else:
            held = pd.DataFrame()
        if carried and fold.expires:
            end = fold.expires(carried)
            if end <= mark:
                yield fold.close(key, carried)
                carried = None
            else:
                timers.append(end)
        if carried is None and not len(held):
            state.remove()
            return
        state.update((_packed(held) if len(held) else None, json.dumps(carried)))
        if timers:
            # A timer rings once the watermark is beyond it.
            state.setTimeoutTimestamp(-(-min(timers) // 1000) - 1)

    return marked.groupBy(*keys).applyInPandasWithState(advance, fold.schema, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
