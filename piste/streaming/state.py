"""State of the line quarantine, which must know every row of a line, run by ``applyInPandasWithState``.

One state entry holds a block of bookings with neighbouring numbers (see
``block_of``). Calling Python and loading state cost far more for each entry
than for each row, and lines of neighbouring bookings tend to arrive together.
An entry is bounded by the distinct rows of its bookings; a micro-batch costs in
proportion to the blocks it touches, and no job re-reads the stream's history.

State is kept as JSON text, with times as integer microseconds. The module is
pickled by value, so executors need nothing of this package installed.
"""

from __future__ import annotations

import json
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_OUTPUT = (
    "rental_id bigint, equipment_id bigint, quantity bigint, inserted_at timestamp_ntz, status string, copies bigint"
)
STATUS_STATE = "lines binary"

BLOCK_BITS = 9  # 512 bookings in a block, whose state loads faster than Python is called


def block_of(rental_id: str) -> Column:
    """The block whose state holds a booking."""
    return F.shiftright(rental_id, BLOCK_BITS)


def _texts(column: pd.Series) -> list[str]:
    """Whole numbers, or times as microseconds, as JSON text."""
    numbers = column.to_numpy("datetime64[us]").astype("int64") if column.dtype.kind == "M" else column
    return ["null" if missing else str(int(x)) for x, missing in zip(numbers.tolist(), column.isna().tolist())]


def _parsed(texts) -> list:
    """The values of many JSON texts, read in one go, which costs far less than one by one."""
    return json.loads(f"[{','.join(texts)}]")


def _statuses(rows: list) -> list:
    """Status and copies of each distinct row of one item in one booking: (row, status, copies)."""
    out = [(row, row[2], n) for row, n in rows if row[2] is not None]
    order = lambda r: (r[0][0] is not None, r[0][0] or 0, r[0][1])  # a line without a time comes first
    competing = sorted(((row, n) for row, n in rows if row[2] is None), key=order)
    for i, (row, n) in enumerate(competing):
        if i == 0:
            out.append((row, "accepted", 1))
            n -= 1
        if n:
            out.append((row, "duplicate_key", n))
    return out


def line_statuses(key, frames, state):
    """Merge a block's new lines and emit the status of every row of the bookings' items they touch.

    State holds, per booking and item, the distinct rows with their number of
    copies; the output gives each distinct row and status with its copies.
    """
    lines = json.loads(state.get[0]) if state.exists else {}
    touched = set()
    for frame in frames:
        rules = ["null" if missing else f'"{rule}"' for rule, missing in zip(frame["rule"], frame["rule"].isna())]
        columns = [_texts(frame[name]) for name in ("rental_id", "equipment_id", "inserted_at", "quantity")]
        for rental, item, time, quantity, rule in zip(*columns, rules):
            line, entry = f"[{rental}, {item}]", f"[{time}, {quantity}, {rule}]"
            counts = lines.setdefault(line, {})
            counts[entry] = counts.get(entry, 0) + 1
            touched.add(line)
    state.update((json.dumps(lines).encode(),))
    touched = sorted(touched)
    rows = iter(_parsed(entry for line in touched for entry in lines[line]))
    found = [_statuses([(next(rows), n) for n in lines[line].values()]) for line in touched]
    out = [(*ids, *status) for ids, statuses in zip(_parsed(touched), found) for status in statuses]
    yield pd.DataFrame(
        {
            "rental_id": pd.array([o[0] for o in out], dtype="Int64"),
            "equipment_id": pd.array([o[1] for o in out], dtype="Int64"),
            "quantity": pd.array([o[2][1] for o in out], dtype="Int64"),
            "inserted_at": np.array([o[2][0] for o in out], dtype="datetime64[us]"),
            "status": [o[3] for o in out],
            "copies": [o[4] for o in out],
        }
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
