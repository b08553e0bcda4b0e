"""Exact corpus-wide n-gram counts, joined back to the texts that contain the n-grams.

The counts grow with the corpus, so they cannot be collected or broadcast, and one row per n-gram
would shuffle many times the corpus size. Texts are therefore packed into blocks. Each block
pre-aggregates its n-grams and sends one batched request (packet) per shard. Each shard owns a hash
range and replies with the totals, so even the most frequent n-gram costs only one entry per block.

With millions of shards, each packet would hold a single n-gram, so the number of packets per block
is capped. Above the cap, packets go through relays: each relay aggregates one hash range for a
subset of the blocks and queries the shards on their behalf.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    zip_with,
)

from topicstream.functions.numbers import hash_bucket
from topicstream.llm.frames import document_columns
from topicstream.llm.kernels import blocks
from topicstream.sources.scratch import materialize_with_metrics

_SHARDS_PER_CORE = 4


@dataclass(frozen=True)
class CountingLimits:
    """Per-task size limits. They affect how the work is partitioned, never the result."""

    block_bytes: int = 4 << 20
    keys_per_shard: int = 1 << 20
    packets_per_block: int = 1 << 14


@dataclass(frozen=True)
class TokenBlocks:
    """A tokenised corpus, materialized with one row per block."""

    table: DataFrame
    limits: CountingLimits
    shards: int
    counted_texts: int
    counted_words: int

    @classmethod
    def of(
        cls, docs: DataFrame, is_counted: Column, limits: CountingLimits
    ) -> "TokenBlocks":
        """Tokenise ``docs`` and flag the rows where ``is_counted`` is true.

        The blocks are materialized so that a retried task produces the same count requests.
        """
        flagged = docs.select(
            *document_columns(), coalesce(is_counted, lit(False)).alias("counted")
        )
        encode = partial(blocks.encode_blocks, max_bytes=limits.block_bytes)
        encoded = flagged.mapInArrow(encode, blocks.BLOCK_SCHEMA)
        table, metrics = materialize_with_metrics(
            encoded.withColumn("block", monotonically_increasing_id()),
            tokens=_sum_over_texts(lambda counted, word_count: word_count + 1),
            texts=_sum_over_texts(lambda counted, word_count: counted.cast("bigint")),
            words=_sum_over_texts(
                lambda counted, word_count: word_count * counted.cast("bigint")
            ),
        )
        num_shards = max(
            math.ceil(metrics["tokens"] / limits.keys_per_shard),
            _SHARDS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(table, limits, num_shards, metrics["texts"], metrics["words"])

    def count(self, tally: blocks.KeyCounter) -> tuple[DataFrame, int]:
        """Return the materialized block replies and the number of keys with a positive total."""
        num_ranges = min(self.shards, self.limits.packets_per_block)
        make_requests = partial(blocks.make_requests, tally=tally, shards=num_ranges)
        requests = self.table.mapInArrow(make_requests, blocks.REQUEST_SCHEMA)
        if num_ranges == self.shards:
            replies = _answer_count_requests(requests)
        else:
            replies = _answer_requests_via_relays(
                requests, num_ranges, math.ceil(self.shards / num_ranges)
            )
        materialized_replies, metrics = materialize_with_metrics(
            replies, keys=F.sum("new_keys")
        )
        return materialized_replies, metrics["keys"] or 0

    def apply(
        self,
        replies: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run ``kernel`` on each block, cogrouped with its ``replies``."""
        cogrouped = self.table.groupBy("block").cogroup(replies.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_replies: kernel(block, block_replies), schema
        )


def _answer_count_requests(requests: DataFrame) -> DataFrame:
    by_shard = requests.groupBy("shard")
    return by_shard.applyInArrow(
        lambda group: blocks.answer_requests(group), blocks.REPLY_SCHEMA
    )


def _answer_requests_via_relays(
    requests: DataFrame, num_ranges: int, relays_per_range: int
) -> DataFrame:
    relay_id = hash_bucket(relays_per_range, "block", "shard") * num_ranges + col(
        "shard"
    )
    by_relay = requests.withColumn("relay", relay_id).groupBy("relay")
    forwarded = by_relay.applyInArrow(
        lambda group: blocks.relay_requests(group, num_ranges * relays_per_range),
        blocks.REQUEST_SCHEMA,
    )
    cogrouped = by_relay.cogroup(_answer_count_requests(forwarded).groupBy("block"))
    return cogrouped.applyInArrow(blocks.answer_requests, blocks.REPLY_SCHEMA)


def _sum_over_texts(value_fn: Callable[[Column, Column], Column]) -> Column:
    values = zip_with("counted", "word_counts", value_fn)
    block_total = aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
    return coalesce(F.sum(block_total), lit(0))
