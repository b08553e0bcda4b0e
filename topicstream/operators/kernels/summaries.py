"""Misra-Gries frequent-items summary, updated incrementally over Arrow batches."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SCHEMA = pa.schema([("item", pa.string()), ("count", pa.int64())])


def summarise(batches: Iterable[pa.Array], max_counters: int) -> pa.Table:
    """Return up to ``max_counters`` item counts, plus a null item holding the residual count.

    For ``n`` input items, each count is underestimated by at most ``n / (max_counters + 1)``.
    """
    summary = _SCHEMA.empty_table()
    total_count = 0
    for batch in batches:
        total_count += len(batch)
        batch_counts = pa.table(pc.value_counts(batch).flatten(), schema=_SCHEMA)
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "item", use_threads=False
        )
        summary = _prune_counters(grouped.aggregate([("count", "sum")]), max_counters)
    residual_count = total_count - int(summary["count"].to_numpy().sum())
    return pa.concat_tables(
        [summary, pa.table([[None], [residual_count]], schema=_SCHEMA)]
    )


def _prune_counters(merged: pa.Table, max_counters: int) -> pa.Table:
    counts = merged["count_sum"].to_numpy()
    if len(counts) > max_counters:
        counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
    return pa.table([merged["item"], counts], schema=_SCHEMA).filter(counts > 0)
