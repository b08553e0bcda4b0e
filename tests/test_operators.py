"""Test skew-safe operators against pure Python references and check their physical plans."""

import math
import random
import re
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tests.support.compare import collect_dicts, collect_tuples
from tests.support.frames import capture_plans, create_df, get_physical_plan
from topicstream.operators.cooccurrence import TileLimits, cooccurrence
from topicstream.operators.frequent import frequent_items
from topicstream.operators.joins import (
    prepare_lookup,
    join_lookup,
    with_group_aggregates,
)
from topicstream.operators.neighbours import nearest_neighbours
from topicstream.operators.ranking import (
    number_rows,
    with_preceding_aggregate,
    top_per_group,
)
from topicstream.session import changed_settings

# Disable auto-broadcast and lower the AQE thresholds so a few kilobytes trigger skew join handling.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.shuffle.partitions": "16",
}


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(30_000, numPartitions=8).withColumn("key", key)
    with changed_settings(spark, LOW_THRESHOLD_CONF):
        with_size_df = with_group_aggregates(df, "key", size=count("*"))
        aggregated_df = with_size_df.groupBy("key").agg(F.max("id"), F.sum("size"))
        assert sorted(aggregated_df.collect())[:2] == [
            (0, 29_997, 10_000**2),
            (1, 1, 1),
        ]
        assert "skew=true" in get_physical_plan(aggregated_df)


@pytest.mark.parametrize(
    "settings", [{}, LOW_THRESHOLD_CONF], ids=["few groups", "many groups"]
)
def test_group_aggregates_are_null_unless_having_condition_is_met(spark, settings):
    df = create_df(spark, "key int", [(1,), (1,), (2,), (None,), (None,)])
    with changed_settings(spark, settings):
        with_size_df = with_group_aggregates(
            df, "key", having=col("size") > 1, size=count("*")
        )
        assert ("Broadcast" in get_physical_plan(with_size_df)) == (not settings)
        assert Counter(collect_tuples(with_size_df)) == {
            (1, 2): 2,
            (2, None): 1,
            (None, None): 2,
        }


def test_join_keys_of_different_types_match(spark):
    df = create_df(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = create_df(
        spark, "key bigint, value string", [(1, "one"), (None, "none")]
    )
    assert collect_tuples(join_lookup(df, lookup_df, "key", "left")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(35, "BroadcastHashJoin"), (34, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, max_bytes, join):
    lookup_df = prepare_lookup(
        create_df(spark, "id bigint, name string", [(1, "one"), (2, None)]), max_bytes
    )
    joined_df = join_lookup(spark.range(2), lookup_df, "id")
    assert collect_tuples(joined_df) == [(1, "one")]
    assert join in get_physical_plan(
        joined_df
    ) and "BuildLeft" not in get_physical_plan(joined_df)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    top_df = top_per_group(df, "group", [desc("id")], 2)
    assert collect_tuples(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]


def test_running_aggregates_and_row_numbers_span_range_partitions(spark):
    rng = random.Random(1)
    values = [rng.choice([None, rng.randrange(i + 1)]) for i in range(200)]
    df = create_df(spark, "position int, value int", enumerate(values))
    running_max_df = with_preceding_aggregate(
        df, ["position"], col("value"), F.max, "highest"
    )
    expected = accumulate(
        [None, *values], lambda acc, x: max({acc, x} - {None}, default=None)
    )
    assert collect_tuples(running_max_df) == list(zip(range(200), values, expected))
    numbered_df = number_rows(df, [desc("position")], "number")
    assert all(
        row["number"] == 200 - row["position"] for row in collect_dicts(numbered_df)
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


@pytest.mark.parametrize(
    "limits",
    [
        TileLimits(),
        TileLimits(min_members_per_tile=40, products_per_task=5_000),
        TileLimits(short_group=3),
    ],
    ids=["one tile", "split tiles", "short groups apart"],
)
@pytest.mark.parametrize("largest_group", [3, 200], ids=["sparse", "dense"])
def test_cooccurrence_matches_brute_force_pairwise_sum(spark, limits, largest_group):
    rng = random.Random(1)
    cells, expected = [], Counter()
    for group in range(600):
        size, copies = largest_group if group < 9 else rng.randint(1, 3), rng.randint(
            1, 3
        )
        values = {f"m{n}": rng.randint(1, 3) for n in rng.sample(range(200), size)}
        cells += [(group, member, value, copies) for member, value in values.items()]
        for first, second in combinations(sorted(values), 2):
            expected[first, second] += copies * values[first] * values[second]
    df = create_df(spark, "g int, m string, v int, c int", cells)
    pairs_df = cooccurrence(
        df, "g", "m", value="v", copies="c", min_total=6, limits=limits
    )
    assert collect_tuples(pairs_df) == sorted(
        (*pair, n) for pair, n in expected.items() if n >= 6
    )


def test_group_size_lookup_does_not_shuffle_small_groups(spark):
    df = spark.range(60_000).selectExpr("id div 3 AS g", "string(id % 100) AS m")
    limits = TileLimits(short_group=3)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        plans = capture_plans(lambda: cooccurrence(df, "g", "m", limits=limits))
    assert re.findall(r"(\w+Join) \[group#.*LeftOuter", plans) == ["BroadcastHashJoin"]


@pytest.mark.parametrize("short_group", [0, 2])
def test_cooccurrence_preserves_integer_member_type_and_order(spark, short_group):
    df = create_df(
        spark, "g int, m bigint", [(1, 9), (1, 10), (2, 9), (2, 10), (2, 100)]
    )
    pairs_df = cooccurrence(df, "g", "m", limits=TileLimits(short_group=short_group))
    assert collect_tuples(pairs_df) == [(9, 10, 2), (9, 100, 1), (10, 100, 1)]


@pytest.mark.parametrize(("cells", "tasks"), [(900, 9), (1_800, 18)])
def test_partition_count_scales_with_number_of_small_groups(spark, cells, tasks):
    df = spark.range(cells).selectExpr("id div 3 AS g", "id % 100 AS m")
    pairs_df = cooccurrence(
        df, "g", "m", limits=TileLimits(products_per_task=100, short_group=3)
    )
    assert re.search(
        rf"\(group#\w+, {tasks}\), REPARTITION_BY_NUM", get_physical_plan(pairs_df)
    )


def test_unsplit_tile_emits_only_top_pairs(spark):
    cells = [(1, f"m{value:02}", value) for value in range(1, 100)]
    pairs_df = cooccurrence(
        create_df(spark, "g int, m string, v int", cells), "g", "m", "v", best=1
    )
    assert collect_tuples(pairs_df) == [
        (f"m{value:02}", "m99", 99 * value) for value in range(1, 99)
    ]


def test_frequent_item_estimates_are_within_error_bounds(spark):
    rng = random.Random(1)
    items = [f"w{int(rng.paretovariate(0.4))}" for _ in range(20_000)]
    exact_counts = Counter(items)
    df = create_df(spark, "item string", [(item,) for item in [*items, None]])
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        actual = collect_tuples(
            frequent_items(df, "item", min_share=0.02, max_error=0.01)
        )
    assert {item for item, _, _ in actual} >= {
        item for item in exact_counts if exact_counts[item] >= 400
    }
    for item, estimate, total in actual:
        assert total == len(items)
        assert max(200, exact_counts[item] - 200) <= estimate <= exact_counts[item]


def test_nearest_neighbours_handles_many_duplicate_vectors(spark):
    rng = random.Random(1)
    vectors = [
        {"a": 1.0} if i % 3 == 0 else {f"f{i % 20}": 3.0, f"g{rng.randrange(3)}": 1.0}
        for i in range(600)
    ]
    df = create_df(
        spark,
        "id int, features array<string>, values array<double>, buckets array<string>",
        [(n, list(v), list(v.values()), list(v)[:1]) for n, v in enumerate(vectors)],
    )
    actual = collect_dicts(nearest_neighbours(df, count=3, block_size=50))
    assert Counter(row["id"] for row in actual) == dict.fromkeys(range(600), 3)
    for row in actual:
        vector, neighbour = vectors[row["id"]], vectors[row["neighbour"]]
        dot_product = sum(
            value * neighbour.get(feature, 0) for feature, value in vector.items()
        )
        cosine = (
            dot_product / math.hypot(*vector.values()) / math.hypot(*neighbour.values())
        )
        assert row["id"] != row["neighbour"]
        assert row["similarity"] == pytest.approx(cosine)
        assert cosine > 0.89
