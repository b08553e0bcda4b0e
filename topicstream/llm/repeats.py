"""Deduplicates passages across documents using a sparse word-level suffix array.

1. In each window of ``min_words``, the k-gram with the smallest hash is the anchor. Only suffixes
   starting at an anchor are kept (about 1 in 16), and identical windows select the same anchor.
2. Suffixes whose first k words occur in another document are sorted.
3. Adjacent suffixes are compared, and their matches are extended left and right.
4. To handle skew, the suffixes of a very frequent k-gram are first split into parts. The first
   occurrences in each part are then aggregated, so no task holds them all and no match is lost.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
)

from topicstream.llm.frames import Workspace, document_columns
from topicstream.llm.kernels import suffixes
from topicstream.operators.joins import join_lookup
from topicstream.sources.scratch import materialize

_TEXT_KEY = ["owner", "version"]
_LAST_ID = (1 << 63) - 1
# An anchor's windows are stored as bits of a signed 64-bit mask.
_MAX_REACH = 61


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20, bucket_size: int = 256
) -> DataFrame:
    """Deduplicate passages of at least ``min_words`` across documents, keeping the first copy.

    Words are split on ASCII whitespace and compared by hash after lowercasing A to Z.
    ``anchor_words`` and ``bucket_size`` affect performance only. Returns, for each input row:

    - ``doc_id`` and ``n_words``;
    - ``repeated_words`` and ``repeated_spans``: content also found in another document;
    - ``removed_words`` and ``removed_spans``: content also found in a document with a smaller id;
    - ``text``, without the removed words and their trailing whitespace.

    Spans are zero-based word offsets with an exclusive end. Null text is treated as empty, and long
    texts are not truncated. Repeats within a document are kept. Rows with the same id count as one
    document, as do all rows with a null id, which sort last. Other columns are ignored.
    """
    reach = min_words - anchor_words
    if anchor_words < 1 or not 1 <= reach <= _MAX_REACH:
        raise ValueError(
            f"an anchor must be 1 to {_MAX_REACH} words shorter than a passage"
        )
    window_kwargs = {"window": min_words, "core": anchor_words}
    texts = docs.select(*document_columns()).withColumns(
        {"owner": coalesce("doc_id", lit(_LAST_ID)), "version": F.hash("text")}
    )
    workspace = Workspace(docs.sparkSession)
    with workspace.working():
        anchors = texts.mapInArrow(
            partial(suffixes.list_anchors, **window_kwargs), suffixes.ANCHOR_SCHEMA
        )
        shared_anchors = materialize(
            _find_shared_anchors(materialize(anchors), bucket_size)
        )
        matches = materialize(
            join_lookup(texts, shared_anchors, _TEXT_KEY)
            .mapInArrow(
                partial(suffixes.cut_suffixes, **window_kwargs), suffixes.SUFFIX_SCHEMA
            )
            .repartition("core", "part")
            .sortWithinPartitions("core", "part", "right")
            .mapInArrow(
                partial(suffixes.match_suffixes, reach=reach), suffixes.MATCH_SCHEMA
            )
        )
    matches_by_text = workspace.finish(
        _match_across_parts(matches)
        .groupBy(*_TEXT_KEY)
        .agg(collect_set(struct("position", "repeated", "later")).alias("matches"))
    )
    return join_lookup(texts, matches_by_text, _TEXT_KEY, "left").mapInArrow(
        partial(suffixes.remove_repeats, window=min_words), suffixes.RESULT_SCHEMA
    )


def _find_shared_anchors(anchors: DataFrame, bucket_size: int) -> DataFrame:
    """Return each text's anchors whose k-gram occurs in another text, with their part counts."""
    shared_kgrams = _filter_shared_across_texts(anchors, "core").select(
        "core", ceil(col("places") / bucket_size).alias("parts")
    )
    return (
        join_lookup(anchors, shared_kgrams, "core")
        .groupBy(*_TEXT_KEY)
        .agg(collect_set(struct("position", "parts")).alias("wanted"))
    )


def _match_across_parts(matches: DataFrame) -> DataFrame:
    """Union the matches within parts with those between the first windows of different parts."""
    unresolved = matches.filter(col("passage").isNotNull())
    cross_part_matches = join_lookup(
        unresolved, _filter_shared_across_texts(unresolved, "passage"), "passage"
    ).withColumn("later", when(col("first") < col("owner"), col("later")).otherwise(0))
    return matches.filter(col("passage").isNull()).unionByName(
        cross_part_matches.select(matches.columns)
    )


def _filter_shared_across_texts(occurrences: DataFrame, key: str) -> DataFrame:
    min_owner = F.min("owner").alias("first")
    max_owner = F.max("owner").alias("last")
    key_stats = occurrences.groupBy(key).agg(
        min_owner, max_owner, count("*").alias("places")
    )
    return key_stats.filter(col("first") < col("last"))
