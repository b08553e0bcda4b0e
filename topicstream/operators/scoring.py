"""Score texts against a sparse table of word weights per topic.

A common word has a weight for nearly every topic, so joining texts to the weights would produce
hundreds of rows per text only to drop all but a few. Instead, the weights are sent to the tasks
that hold the texts, which sum and rank locally. The strategy depends on the measured size:

1. Weights within the broadcast limits, in both bytes and words, are broadcast once.
2. Otherwise, only the weights of the most common words are broadcast. For small inputs, such as a
   streaming micro-batch, the remaining weights are looked up and shipped in the UDF closure.
   Neither side is shuffled or materialized.
3. If that lookup is too large, texts are hash-partitioned into blocks and joined to their weights.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_size,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    first,
    flatten,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from topicstream.functions.numbers import hash_bucket
from topicstream.operators.joins import join_lookup
from topicstream.operators.kernels.packing import pack, unpack
from topicstream.operators.kernels.scores import (
    WeightMatrix,
    build_matrix,
    combine_matrices,
    rank_block,
    rank_topics,
)
from topicstream.operators.lists import explode_words
from topicstream.sources.scratch import (
    MaterializationScope,
    materialize,
    materialize_with_metrics,
    estimate_row_bytes,
)

_RANKING_TYPE = (
    "struct<best: array<struct<subreddit: string, score: double, word_count: bigint>>, "
    "log_total: double>"
)
# Blocks are hash-partitioned across tasks, so several per core are needed to keep all cores busy.
_BLOCKS_PER_CORE = 3
_TOPIC_HASHES = 1 << 30
_BUCKET_BYTES = 4 << 20
# Fraction of the broadcast limit that a lookup may use on top of the preloaded common words.
_LOOKUP_SHARE = 1 / 8


@dataclass(frozen=True)
class ScoringLimits:
    """Per-process memory limits. They affect how work is partitioned, never the result.

    If ``preload`` is false, no weights are cached between calls and each call fetches its own.
    Every Python worker holds its own copy of a broadcast and scans its vocabulary for each batch,
    so weights with more than about ``broadcast_words`` words are never broadcast in full.
    """

    broadcast_bytes: int = 256 << 20
    common_words: int = 50_000
    words_per_block: int = 1_000_000
    weights_per_task: int = 4_000_000
    preload: bool = True
    broadcast_words: int = 250_000


class TopicScorer:
    """Scores texts against materialized ``weights``: rows of ``word``, ``subreddit`` and ``weight``.

    An optional per-topic ``word_count`` column is returned with each ranked topic.
    """

    def __init__(
        self, weights: DataFrame, limits: ScoringLimits = ScoringLimits()
    ) -> None:
        if "word_count" not in weights.columns:
            weights = weights.withColumn("word_count", lit(0))
        weights = weights.select("word", "subreddit", "weight", "word_count")
        self._scope = MaterializationScope()
        with self._scope.collecting():
            self.weights, metrics = materialize_with_metrics(
                weights,
                size=F.sum(estimate_row_bytes(weights)),
                words=approx_count_distinct("word"),
            )
            size = metrics["size"] or 0
            within_word_limit = metrics["words"] <= limits.broadcast_words
            if limits.preload and within_word_limit and size <= limits.broadcast_bytes:
                self._method = _BroadcastWeights(self.weights)
            else:
                self._method = _BucketedWeights(self.weights, size, limits)

    def rank(
        self, texts: DataFrame, count: int, decimals: int, with_total: bool = False
    ) -> DataFrame:
        """Add a ``ranking`` column to ``texts``, which must have a ``words`` array column.

        A topic is scored if it has a weight for any of the words. Its score is the sum of those
        weights, counted once per occurrence. ``ranking.best`` lists the top ``count`` topics by
        score rounded to ``decimals``, with ties broken by name. With ``with_total``,
        ``ranking.log_total`` is the log-sum-exp of the scores of all scored topics.
        """
        return self._method.rank(texts, count, decimals, with_total)

    def release(self) -> None:
        """Release the weights. DataFrames returned by :meth:`rank` can no longer be evaluated."""
        self._method.shared.destroy()
        self._scope.release()


class _BroadcastWeights:
    """Scoring strategy for weights within the broadcast limits: broadcast the full matrix."""

    def __init__(self, weights: DataFrame) -> None:
        matrix = build_matrix(_collect_packed(weights))
        self.shared = weights.sparkSession.sparkContext.broadcast(tuple(matrix))

    def rank(
        self, texts: DataFrame, count: int, decimals: int, with_total: bool
    ) -> DataFrame:
        broadcast = self.shared
        return _rank_map_side(
            texts, lambda _: WeightMatrix(*broadcast.value), count, decimals, with_total
        )


class _BucketedWeights:
    """Scoring strategy for weights of any size, bucketed by word so scans can skip most buckets.

    Nearly all texts need the words that occur in the most topics, so as many of those as fit the
    limit are still broadcast. The rest are fetched once per call or block, however often they are
    used. A block with too many weights for one task is sharded by topic.
    """

    def __init__(self, weights: DataFrame, size: int, limits: ScoringLimits) -> None:
        self._limits = limits
        self._bucket = hash_bucket(size // _BUCKET_BYTES + 1, "word")
        hash_cols = {
            "bucket": self._bucket,
            "topic_hash": hash_bucket(_TOPIC_HASHES, "subreddit"),
        }
        bucketed = weights.withColumns(hash_cols).repartitionByRange("bucket")
        self._weights = materialize(bucketed.sortWithinPartitions("bucket", "word"))
        word_stats = self._weights.groupBy("word").agg(
            F.count("*").alias("topics"),
            F.sum(estimate_row_bytes(self._weights)).alias("bytes"),
        )
        self._words, max_bytes = materialize_with_metrics(
            word_stats,
            word=F.max("bytes"),
            weight=F.max(ceil(col("bytes") / col("topics"))),
        )
        max_common_words = min(
            limits.broadcast_bytes // (max_bytes["word"] or 1), limits.common_words
        )
        ranked_words = self._words.orderBy(desc("topics"), "word").select("word")
        self._common = materialize(
            ranked_words.limit(max_common_words if limits.preload else 0)
        )
        lookup_bytes = limits.broadcast_bytes * (_LOOKUP_SHARE if limits.preload else 1)
        self._lookup_rows = int(lookup_bytes // (max_bytes["weight"] or 1))

        entries = _collect_packed(
            self._weights.join(F.broadcast(self._common), "word", "semi")
        )
        matrix = build_matrix(entries)
        topic_hashes = entries["topic_hash"].take(
            pc.index_in(matrix.topics, entries["subreddit"])
        )
        sc = weights.sparkSession.sparkContext
        self.shared = sc.broadcast((tuple(matrix), np.array(topic_hashes)))

    def rank(
        self, texts: DataFrame, count: int, decimals: int, with_total: bool
    ) -> DataFrame:
        broadcast = self.shared
        rare = self._look_up(texts)
        if rare is None:
            return self._rank_in_blocks(texts, count, decimals, with_total)

        def get_matrix(words: pa.Array) -> WeightMatrix:
            return combine_matrices(WeightMatrix(*broadcast.value[0]), rare, words)

        return _rank_map_side(texts, get_matrix, count, decimals, with_total)

    def _look_up(self, texts: DataFrame) -> WeightMatrix | None:
        """Return the weights of the rare words in ``texts``, or None if over the lookup limits."""
        max_words = min(self._lookup_rows, self._limits.words_per_block)
        rare_words = (
            explode_words(texts)
            .join(F.broadcast(self._common), "word", "anti")
            .distinct()
        )
        lookup_words = _collect_packed(
            rare_words.limit(max_words + 1).withColumn("bucket", self._bucket)
        )
        if len(lookup_words) > max_words:
            return None
        buckets = ", ".join(
            map(str, [-1, *pc.unique(lookup_words["bucket"]).to_pylist()])
        )
        join_keys = F.broadcast(
            texts.sparkSession.createDataFrame(lookup_words.select(["word"]))
        )
        entries = self._weights.where(f"bucket IN ({buckets})").join(
            join_keys, "word", "semi"
        )
        collected = _collect_packed(entries.limit(self._lookup_rows + 1))
        return build_matrix(collected) if len(collected) <= self._lookup_rows else None

    def _rank_in_blocks(
        self, texts: DataFrame, count: int, decimals: int, with_total: bool
    ) -> DataFrame:
        text_shards, weight_shards, has_split_blocks = self._shard_by_topic(
            self._deal_into_blocks(texts)
        )
        null_ranking = lit(None).cast(_RANKING_TYPE).alias("ranking")
        schema = text_shards.select(*texts.columns, "_text", null_ranking).schema
        broadcast = self.shared
        arrow_schema = to_arrow_schema(schema)

        def rank_shard(
            key: tuple[pa.Scalar, ...], block: pa.Table, rare: pa.Table
        ) -> pa.Table:
            _, shard_id, shard_count = (scalar.as_py() for scalar in key)
            common, topic_hashes = broadcast.value
            topic_mask = topic_hashes % shard_count == shard_id
            weight_args = (WeightMatrix(*common), build_matrix(rare), topic_mask)
            ranking = rank_block(
                *weight_args, block["words"], count, decimals, with_total
            )
            ranked = block.append_column("ranking", ranking)
            return ranked.select(arrow_schema.names).cast(arrow_schema)

        group_cols = ["_block", "_shard", "_shards"]
        weight_shards = weight_shards.drop("bucket", "topic_hash")
        cogrouped = text_shards.groupBy(*group_cols).cogroup(
            weight_shards.groupBy(*group_cols)
        )
        ranked = cogrouped.applyInArrow(rank_shard, schema)
        if has_split_blocks:
            passthrough_cols = (first(name).alias(name) for name in texts.columns)
            merged_ranking = _merge_rankings(count, decimals).alias("ranking")
            ranked = ranked.groupBy("_text").agg(*passthrough_cols, merged_ranking)
        return ranked.drop("_text")

    def _deal_into_blocks(self, texts: DataFrame) -> DataFrame:
        texts_with_id, metrics = materialize_with_metrics(
            texts.withColumn("_text", monotonically_increasing_id()),
            words=F.sum(zeroifnull(array_size("words")) + 1),
        )
        block_count = max(
            math.ceil((metrics["words"] or 0) / self._limits.words_per_block),
            texts.sparkSession.sparkContext.defaultParallelism * _BLOCKS_PER_CORE,
        )
        return texts_with_id.withColumn("_block", hash_bucket(block_count, "_text"))

    def _shard_by_topic(
        self, text_blocks: DataFrame
    ) -> tuple[DataFrame, DataFrame, bool]:
        """Return the sharded texts and rare weights, and whether any block has multiple shards."""
        block_words = materialize(explode_words(text_blocks, "_block").distinct())
        shard_count = ceil(F.sum("topics") / self._limits.weights_per_task).alias(
            "_shards"
        )
        # Force a sort-merge join: Spark uses compressed size and would broadcast millions of words.
        shard_counts, metrics = materialize_with_metrics(
            join_lookup(block_words, self._words.hint("merge"), "word")
            .groupBy("_block")
            .agg(shard_count),
            split_blocks=count_if(col("_shards") > 1),
        )
        rare_words = join_lookup(
            join_lookup(block_words, self._common, "word", "anti"),
            shard_counts,
            "_block",
        )
        weight_shards = join_lookup(
            self._weights.hint("merge"), rare_words, "word"
        ).withColumn("_shard", col("topic_hash") % col("_shards"))
        text_shards = (
            join_lookup(text_blocks, shard_counts, "_block", "left")
            .fillna({"_shards": 1})
            .withColumn("_shard", explode(sequence(lit(0), col("_shards") - 1)))
        )
        return text_shards, weight_shards, metrics["split_blocks"] > 0


def _collect_packed(df: DataFrame) -> pa.Table:
    """Collect a bounded ``df`` to the driver, packing it per task so repeated values are sent once."""
    packed_chunks = df.mapInArrow(pack, "piece binary").toArrow()
    return unpack(packed_chunks["piece"], to_arrow_schema(df.schema))


def _rank_map_side(
    texts: DataFrame,
    get_matrix: Callable[[pa.Array], WeightMatrix],
    count: int,
    decimals: int,
    with_total: bool,
) -> DataFrame:
    @arrow_udf(_RANKING_TYPE)
    def compute_ranking(words: pa.Array) -> pa.Array:
        return rank_topics(get_matrix(words), words, count, decimals, with_total)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in downstream filters.
    return texts.withColumn("ranking", compute_ranking.asNondeterministic()("words"))


def _merge_rankings(count: int, decimals: int) -> Column:
    """Return an aggregate expression that merges a text's rankings from disjoint topic shards."""

    def with_sort_key(topic: Column) -> Column:
        return struct(-rint(topic["score"] * 10.0**decimals), topic.alias("topic"))

    candidates = transform(flatten(collect_list("ranking.best")), with_sort_key)
    max_log_total = F.max("ranking.log_total")
    log_totals = collect_list("ranking.log_total")
    scaled_total = aggregate(
        log_totals, lit(0.0), lambda acc, x: acc + exp(x - max_log_total)
    )
    return struct(
        F.slice(sort_array(candidates), 1, count)["topic"].alias("best"),
        nanvl(max_log_total + log(scaled_total), max_log_total).alias("log_total"),
    )
