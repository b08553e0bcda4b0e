"""Detects benchmark contamination in training documents using winnowing fingerprints.

Each window of words is fingerprinted by the minimum hash of its k-grams. Equal windows have the
same fingerprint, so no shared span of a window's length is missed. Documents and benchmark items
are joined on fingerprint, and each candidate is verified by comparing the full windows around it.

A fixed-size bitmap filters out nearly all document fingerprints before the join, so the corpus is
read once and never shuffled. A larger benchmark only makes the filter less selective.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from topicstream.llm.frames import (
    Workspace,
    document_key,
    document_columns,
    exclude_documents,
)
from topicstream.llm.kernels import winnowing
from topicstream.operators.joins import prepare_lookup, join_lookup
from topicstream.sources.scratch import materialize, materialize_with_metrics


class _SearchResult(NamedTuple):
    # The ``key``, ``doc_id`` and ``n_words`` of every input row.
    documents: DataFrame
    # The ``key``, ``window``, ``start`` and ``length`` of each window found in a benchmark item.
    matches: DataFrame
    # Distinct (``window``, ``item_id``) pairs.
    item_windows: DataFrame


@dataclass(frozen=True)
class Decontaminator:
    """Matches benchmark items on ``window_words`` consecutive words, or in full if shorter.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared by 64-bit hash after
    ASCII lowercasing. ``gram_words`` and ``sieve_bytes`` affect performance only, not the result.
    """

    window_words: int = 10
    gram_words: int = 6
    sieve_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words, self.sieve_bytes // 8) < 1:
            raise ValueError(
                "windows and k-grams need a word, and the sieve eight bytes"
            )

    def overlap(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Compute the overlap of each row of ``docs`` with ``benchmark`` (``item_id``, ``text``).

        Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words in matching windows), their
        ``spans`` (zero-based, end-exclusive) and the sorted ``item_ids``.

        Null text is treated as empty in both inputs, and long texts are not truncated. Null and
        duplicate document ids are preserved. Item ids are deduplicated. An item with a null id
        still matches but is omitted from ``item_ids``. An empty benchmark produces no matches.
        Other columns are ignored.
        """
        workspace = Workspace(docs.sparkSession)
        with workspace.working():
            search = self._search(docs, benchmark)
            coverage = materialize(_aggregate_coverage(search.matches))
        # Join on each document's distinct windows, so repeated windows do not multiply rows.
        matched_windows = coverage.select("key", explode("windows").alias("window"))
        items = (
            join_lookup(matched_windows, search.item_windows, "window")
            .groupBy("key")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        hit_positions = coalesce("hit", array())
        result = join_lookup(
            search.documents, coverage.join(items, "key"), "key", "left"
        ).select(
            "doc_id",
            "n_words",
            size(hit_positions).cast("bigint").alias("n_hit"),
            _consecutive_spans(hit_positions).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        return workspace.finish(result)

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` with no benchmark match, preserving all columns."""
        workspace = Workspace(docs.sparkSession)
        with workspace.working():
            matches = self._search(docs, benchmark).matches
        return exclude_documents(
            docs, workspace.finish(matches.select("key").distinct())
        )

    def _search(self, docs: DataFrame, benchmark: DataFrame) -> _SearchResult:
        items, lengths = self._winnow_items(benchmark)
        lookup = prepare_lookup(items.select("fingerprint", "length").distinct())
        item_windows = prepare_lookup(
            _expand_to_windows(items).select("window", "item_id").distinct()
        )
        documents = self._winnow_documents(docs, lengths, lookup)
        fingerprints = documents.select("key", inline("fingerprints"))
        candidates = join_lookup(
            fingerprints, lookup, ["fingerprint", "length"], "left_semi"
        )
        matches = join_lookup(
            _expand_to_windows(candidates), item_windows, "window", "left_semi"
        )
        return _SearchResult(documents, matches, item_windows)

    def _winnow_items(self, benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
        """Return one row per benchmark item fingerprint, and the distinct window lengths."""
        kernel = partial(
            winnowing.winnow_items, window=self.window_words, gram=self.gram_words
        )
        items, metrics = materialize_with_metrics(
            _winnow(benchmark, col("item_id"), kernel),
            lengths=collect_set(least("n_words", lit(self.window_words))),
        )
        fingerprints = items.select(col("id").alias("item_id"), inline("fingerprints"))
        return fingerprints, sorted(set(metrics["lengths"]) - {0})

    def _winnow_documents(
        self, docs: DataFrame, lengths: list[int], lookup: DataFrame
    ) -> DataFrame:
        bitmap_bc = docs.sparkSession.sparkContext.broadcast(
            _build_bitmap(lookup, self.sieve_bytes // 8)
        )
        kernel = partial(
            winnowing.winnow_documents,
            lengths=lengths,
            gram=self.gram_words,
            sieve=bitmap_bc,
        )
        id_col = struct(
            document_columns()[0].alias("doc_id"), document_key().alias("key")
        )
        fingerprinted = _winnow(docs, id_col, kernel)
        return materialize(fingerprinted.select("id.*", "n_words", "fingerprints"))


def _winnow(texts: DataFrame, id_col: Column, kernel) -> DataFrame:
    kernel_input = texts.select(id_col.alias("id"), col("text").cast("string"))
    id_type = kernel_input.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_words bigint, fingerprints {winnowing.FINGERPRINTS_TYPE}"
    return kernel_input.mapInArrow(kernel, schema)


def _build_bitmap(fingerprints: DataFrame, n_slots: int) -> np.ndarray:
    """Build a bitmap of ``n_slots`` 64-bit words, setting one bit per ``fingerprint``."""
    slot_bits = (
        fingerprints.groupBy(
            pmod(shiftright("fingerprint", 6), lit(n_slots)).alias("slot")
        )
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_slots, dtype=np.int64)
    bitmap[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return bitmap


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into a row per ``window`` that selected it, updating ``start``."""
    length = col("length").cast("int")
    shifts = explode(sequence(lit(0), size("words") - length))
    return fingerprints.withColumn("shift", shifts).withColumns(
        {
            "window": xxhash64(F.slice("words", col("shift") + 1, length)),
            "start": col("start") + col("shift"),
        }
    )


def _aggregate_coverage(matches: DataFrame) -> DataFrame:
    """Collect the matched word positions (``hit``) and distinct ``windows`` per document."""
    positions = sequence("start", col("start") + col("length") - 1)
    return matches.groupBy("key").agg(
        sort_array(array_distinct(flatten(collect_set(positions)))).alias("hit"),
        collect_set("window").alias("windows"),
    )


def _consecutive_spans(positions: Column) -> Column:
    """Collapse consecutive values in the ascending ``positions`` into end-exclusive spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )
