"""Memory use of a co-occurrence matrix tile scales with distinct pairs, not groups or products."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tests.support.compare import collect_tuples
from tests.support.frames import create_df
from topicstream.operators.cooccurrence import cooccurrence
from topicstream.operators.kernels.products import multiply_tile
from topicstream.session import changed_settings

TOPICS = pa.array([f"topic{number}" for number in range(200)])


def make_topic_groups(group_size: int, num_groups: int) -> pa.RecordBatch:
    """Build groups of consecutive topics, cycling through the starting topics."""
    topic_indices = (
        np.arange(num_groups)[:, None] + np.arange(group_size)
    ).ravel() % len(TOPICS)
    members = [TOPICS.take(topic_indices), np.ones(len(topic_indices))]
    cells = pa.StructArray.from_arrays(members, ["member", "value"])
    groups = pa.ListArray.from_arrays(
        group_size * np.arange(num_groups + 1, dtype=np.int32), cells
    )
    return pa.record_batch(
        {"left": groups, "right": groups, "copies": np.ones(num_groups, np.int32)}
    )


def measure_totals_and_peak_memory(batches) -> tuple[list[float], int]:
    tracemalloc.start()
    try:
        result = multiply_tile(batches, True, 0.0, None)
        return sorted(result["total"].to_pylist()), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_millions_of_products_are_summed_in_bounded_memory():
    totals, peak_bytes = measure_totals_and_peak_memory([make_topic_groups(10, 40_000)])
    assert totals == [200.0 * overlap for overlap in range(1, 10) for _ in TOPICS]
    assert peak_bytes < 48 << 20


def test_small_groups_are_streamed_in_bounded_memory():
    allocated_bytes = []

    def generate_batches():
        for _ in range(100):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield make_topic_groups(2, 10_000)

    totals, peak_bytes = measure_totals_and_peak_memory(generate_batches())
    assert totals == [5_000.0] * len(TOPICS)
    assert peak_bytes + max(allocated_bytes) - allocated_bytes[0] < 16 << 20


def test_cooccurrence_includes_members_first_seen_in_later_batches(spark):
    cells = [
        (group, f"m{(group + offset) % 20:02}")
        for group in range(60)
        for offset in (0, 1)
    ]
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_tuples(
            cooccurrence(create_df(spark, "g int, m string", cells), "g", "m")
        )
    expected_pairs = [
        ("m00", "m19"),
        *((f"m{n:02}", f"m{n + 1:02}") for n in range(19)),
    ]
    assert actual == sorted((*pair, 3) for pair in expected_pairs)
