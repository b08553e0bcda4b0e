"""Mixes sources to target weights using Sainte-Laguë apportionment of fixed-size blocks.

Each source's documents are concatenated in a seeded order into a circular word sequence, which is
read in blocks. Each shard's blocks are allocated to the sources with the highest quotients, so
every shard has the target mix. A source fills its quotas sequentially from a seeded start block,
wrapping around if it is upsampled, so no word is repeated until all have been used.
"""

import random
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from topicstream.llm.apportionment import allocate_capped_shares, sainte_lague
from topicstream.llm.bisection import binary_search_floor
from topicstream.llm.frames import document_key
from topicstream.operators.joins import join_lookup
from topicstream.operators.ranking import with_preceding_aggregate
from topicstream.sources.scratch import materialize

# Returns one weight per source. Sources are passed in code point order, nulls last.
SourceWeightFn = Callable[[Sequence[str | None]], Sequence[float]]

# Limits the plan (one quota per source and shard), which is built on the driver and broadcast.
MAX_QUOTAS = 1_000_000
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PLAN_SCHEMA = (
    "source string, source_size bigint, target double, quotas array<bigint>, origin bigint, "
    "bounds array<bigint>"
)


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a data mix, by source and by document."""

    # One row per source: ``source_size``, ``target`` and per-shard ``quotas`` in blocks.
    sources: DataFrame
    # One row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    # ``pieces`` (the word ranges assigned to each shard) and ``taken`` (their total length).
    documents: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs`` according to the plan, preserving all columns.

        A source's first and last documents may be partially sampled, so copy counts are rounded.
        """
        copy_counts = self.documents.filter(col("size") > 0).groupBy("key")
        copy_counts = copy_counts.agg(
            F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")
        )
        keyed_docs = docs.select(
            document_key("source").alias("key"), struct("*").alias("row")
        )
        replicated_row = explode(array_repeat("row", "copies")).alias("row")
        return (
            join_lookup(keyed_docs, copy_counts, "key")
            .select(replicated_row)
            .select("row.*")
        )


@dataclass(frozen=True)
class Mixer:
    """Samples ``budget`` times the corpus word count, capped at ``max_epochs`` per source."""

    weigh: SourceWeightFn
    budget: float = 1.0
    max_epochs: int = 1
    shards: int = 1
    block_words: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.max_epochs, self.shards, self.block_words) < 1 or self.budget < 0:
            raise ValueError(
                "epochs, shards and blocks must be positive, the budget not negative"
            )

    def mix(self, docs: DataFrame) -> Mix:
        """Build a sampling plan for ``docs``, which must have ``doc_id``, ``text`` and ``source``.

        Each source's sampled word count is within about one block of its target. Words are split
        on ASCII whitespace. Null or blank texts have size 0 and are never sampled. Long texts are
        split across shards. Null is a valid source, and null or duplicate ids get no special
        handling. The result is deterministic for the same rows and seed. Other columns are ignored.
        """
        doc_sizes = materialize(
            docs.select(
                "doc_id",
                col("source").cast("string"),
                zeroifnull(regexp_count("text", lit(_WORD_PATTERN)))
                .cast("bigint")
                .alias("size"),
                document_key("source").alias("key"),
                monotonically_increasing_id().alias("serial"),
            )
        )
        plan_table = pa.Table.from_pylist(
            list(self._plan(self._source_sizes(doc_sizes)))
        )
        plan = docs.sparkSession.createDataFrame(
            plan_table if len(plan_table) else [], _PLAN_SCHEMA
        )
        sort_keys = [
            asc_nulls_last("source"),
            xxhash64(lit(self.seed), "key"),
            "key",
            "serial",
        ]
        doc_offsets = with_preceding_aggregate(
            doc_sizes, sort_keys, col("size"), F.sum, "words_before"
        )
        epoch_offsets = [_word_offset(epoch) for epoch in range(-1, self.max_epochs)]
        documents = (
            doc_offsets.join(
                broadcast(plan), doc_offsets["source"].eqNullSafe(plan["source"])
            )
            .drop(plan["source"])
            .withColumn("taken", sum(map(self._taken, epoch_offsets)))
            .withColumn(
                "pieces", flatten(transform(array(*epoch_offsets), self._pieces))
            )
            .select(
                "doc_id",
                "source",
                "size",
                "source_size",
                "target",
                "taken",
                "pieces",
                "key",
            )
        )
        return Mix(plan.select("source", "source_size", "target", "quotas"), documents)

    def _source_sizes(self, doc_sizes: DataFrame) -> dict[str | None, int]:
        max_sources = MAX_QUOTAS // self.shards
        totals = doc_sizes.groupBy("source").sum("size")
        sizes = totals.orderBy(asc_nulls_last("source")).take(max_sources + 1)
        if len(sizes) > max_sources:
            raise ValueError(
                f"{self.shards} shards allow at most {max_sources} sources"
            )
        return dict(sizes)

    def _plan(self, sizes: dict[str | None, int]) -> Iterator[dict]:
        """Yield each source's shard quotas and the word ranges that fill them.

        Shard ``s`` reads word offsets ``bounds[s]`` to ``bounds[s + 1]``, relative to ``origin``.
        """
        weights = [Fraction(weight) for weight in self.weigh(list(sizes))]
        if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
            raise ValueError("every source needs a weight that is not negative")
        caps = [Fraction(size * self.max_epochs) for size in sizes.values()]
        targets = allocate_capped_shares(
            Fraction(self.budget) * sum(sizes.values()), weights, caps
        )
        total_blocks = round(sum(targets) / self.block_words)
        cumulative_quotas = [
            sainte_lague(targets, total_blocks * n // self.shards)
            for n in range(self.shards + 1)
        ]
        source_offset = 0
        for (source, size), target, block_offsets in zip(
            sizes.items(), targets, zip(*cumulative_quotas)
        ):
            source_blocks = max(size // self.block_words, 1)
            start_block = random.Random(f"{self.seed}:{source!r}").randrange(
                source_blocks
            )
            yield {
                "source": source,
                "source_size": size,
                "target": float(target),
                "quotas": [
                    end - start for start, end in zip(block_offsets, block_offsets[1:])
                ],
                "origin": source_offset + start_block * self.block_words,
                "bounds": [
                    min(n * self.block_words, size * self.max_epochs)
                    for n in block_offsets
                ],
            }
            source_offset += size

    def _taken(self, doc_offset: Column) -> Column:
        """Count the words sampled across all shards from the document at ``doc_offset``."""
        start, end = (
            _shard_start_offset(lit(shard), doc_offset) for shard in (0, self.shards)
        )
        return end - start

    def _pieces(self, doc_offset: Column) -> Column:
        """Return a document's sampled word ranges by shard, checking only shards it may overlap."""

        def find_shard(word_offset: Column) -> Column:
            index = binary_search_floor(col("bounds"), word_offset, self.shards + 1)
            return least(index, lit(self.shards - 1))

        def build_shard_span(shard: Column) -> Column:
            start = _shard_start_offset(shard, doc_offset)
            end = _shard_start_offset(shard + 1, doc_offset)
            return struct(shard.alias("shard"), start.alias("start"), end.alias("end"))

        spans = transform(
            sequence(find_shard(doc_offset), find_shard(doc_offset + col("size"))),
            build_shard_span,
        )
        return F.filter(spans, lambda span: span["start"] < span["end"])


def _word_offset(epoch: int) -> Column:
    """Return a document's word offset from its source's ``origin`` in the given ``epoch``."""
    epoch_size = greatest("source_size", lit(1))
    return (
        pmod(zeroifnull("words_before") - col("origin"), epoch_size)
        + epoch * epoch_size
    )


def _shard_start_offset(shard: Column, doc_offset: Column) -> Column:
    """Return the start of ``shard`` relative to ``doc_offset``, clamped to the document."""
    return least(greatest(get("bounds", shard) - doc_offset, lit(0)), "size")
