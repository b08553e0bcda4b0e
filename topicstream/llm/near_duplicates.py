"""An exact Jaccard self-join on word shingles, using T-occurrence search over an inverted index.

1. Compute each shingle's document frequency and sort each set by ascending frequency.
2. Deduplicate identical sets into one node, so exact duplicates add no further cost.
3. Apply prefix filtering: similar sets share one of their rarest shingles. Group the nodes in each
   such posting list into a cell keyed by the smallest node id, so near-duplicates are shuffled once
   rather than once per shingle.
4. Partition cells into tiles of bounded size. Each task builds a tile's inverted index and searches
   it with DivideSkip.
5. Merge the resulting links into connected components.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from topicstream.llm.frames import Workspace, document_key
from topicstream.llm.kernels import overlap
from topicstream.llm.ngram_counts import CountingLimits, TokenBlocks
from topicstream.operators.graph.components import connected_components
from topicstream.operators.joins import prepare_lookup, join_lookup
from topicstream.sources.scratch import (
    gathered_into,
    materialize,
    materialize_with_metrics,
)

# Fixed weight added to each set's shingle count, to bound the pairs a task compares in a tile.
_SET_WEIGHT = 8000
# The count, cell, link and result tables use at most one or two bytes per corpus word.
_WORDS_PER_FILE = 1 << 24


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than ``shingle_words``
    forms a single shingle. Shingles are identified by 64-bit hashes. ``tile_weight`` (the shingle
    budget for one side of a tile) and ``crowded_cell`` tune partitioning without affecting results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_weight: int = 1 << 19
    crowded_cell: int = 16
    counting: CountingLimits = CountingLimits()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )

    def groups(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the connected component. ``count_links`` adds
        ``n_links``, the number of other rows linked to this one. This requires comparing every
        near-duplicate pair, which finding components alone does not.

        Null or blank texts have no shingles or links. Long texts are not truncated. Repeated rows
        count as duplicates of each other. Rows with a null id are linked normally but never supply
        the component id. Other columns are ignored.
        """
        workspace = Workspace(docs.sparkSession)
        with workspace.working():
            shingle_sets, num_files = self._ordered_sets(docs)
            nodes = materialize(_deduplicate_sets(shingle_sets))
        with workspace.working(), gathered_into(num_files):
            members = materialize(_cell_members(nodes))
            if count_links:
                links = self._search(members, nodes, col("by_head"))
            else:
                links = self._connect(members, nodes)
            labels = _label_nodes(nodes, links, count_links)
        result = join_lookup(shingle_sets, labels, "digest", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            *([zeroifnull("n_links").alias("n_links")] if count_links else []),
        )
        with gathered_into(num_files):
            return workspace.finish(result)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each group, preserving all columns.

        Rows are filtered by id, so those with a null id are retained. Rows with the same id and
        text are reduced to one.
        """
        is_canonical = bool_or(col("doc_id") == col("component_id"))
        groups = self.groups(docs)
        with gathered_into(len(groups.inputFiles())):
            id_stats, metrics = materialize_with_metrics(
                groups.groupBy("doc_id").agg(
                    is_canonical.alias("wins"), count("*").alias("rows")
                ),
                repeats=bool_or(col("rows") > 1),
            )
        duplicate_ids = prepare_lookup(id_stats.filter(~col("wins")).select("doc_id"))
        retained_docs = docs.join(
            duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
        )
        if not metrics["repeats"]:
            return retained_docs
        keyed_docs = retained_docs.select(
            document_key().alias("key"), struct("*").alias("row")
        )
        return keyed_docs.dropDuplicates(["key"]).select("row.*")

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _ordered_sets(self, docs: DataFrame) -> tuple[DataFrame, int]:
        """Return the materialized shingle sets and a file count for tables without full sets."""
        workspace = Workspace(docs.sparkSession)
        with workspace.working():
            corpus = TokenBlocks.of(docs, lit(True), self.counting)
            parallelism = docs.sparkSession.sparkContext.defaultParallelism
            num_files = max(
                parallelism, math.ceil(corpus.counted_words / _WORDS_PER_FILE)
            )
            with gathered_into(num_files):
                shingle_counts, _ = corpus.count(
                    partial(overlap.tally_shingles, words=self.shingle_words)
                )
        sort_shingles = partial(
            overlap.order_sets, words=self.shingle_words, threshold=self._fraction
        )
        shingle_sets = corpus.apply(shingle_counts, sort_shingles, overlap.SET_SCHEMA)
        return (
            workspace.finish(
                shingle_sets.withColumn("node", monotonically_increasing_id())
            ),
            num_files,
        )

    def _connect(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Find enough links to build the components without comparing all pairs in large cells.

        Members of a large cell are first compared with its hub, the node of highest ``typicality``.
        Those that match are already connected, so only pairs with an unmatched member remain.
        """
        hubs = (
            members.groupBy("cell")
            .agg(max_by("node", "typicality").alias("hub"), count("*").alias("members"))
            .filter(col("members") > self.crowded_cell)
        )
        large_cell_members = join_lookup(members, materialize(hubs), "cell")
        hub_links = self._search(large_cell_members, nodes, col("node") == col("hub"))
        connected_members = hub_links.select(
            "cell", "node", lit(True).alias("settled")
        ).distinct()
        flagged_members = members.join(connected_members, ["cell", "node"], "left")
        remaining_links = self._search(
            flagged_members, nodes, col("by_head"), col("settled").isNull()
        )
        return hub_links.unionByName(remaining_links)

    def _search(
        self, members: DataFrame, nodes: DataFrame, *predicates: Column
    ) -> DataFrame:
        """Find links within each cell where every predicate holds for at least one endpoint."""
        tiles = _partition_into_tiles(members, predicates, self.tile_weight)
        tiles_with_shingles = join_lookup(
            tiles, nodes.select("node", "n_shingles", "copies", "shingles"), "node"
        )
        threshold = self._fraction
        links = tiles_with_shingles.groupBy("cell", "low", "high").applyInArrow(
            lambda tile: overlap.link_tile(tile, threshold), overlap.LINK_SCHEMA
        )
        return materialize(links)


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set that could have links."""
    candidates = shingle_sets.filter(col("prefix_length") > 0)
    representatives = candidates.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
    )
    return representatives.join(candidates.drop("digest", "doc_id"), "node")


def _cell_members(nodes: DataFrame) -> DataFrame:
    """Assign nodes to cells by their prefix shingles.

    ``led`` lists the shingles that map a node to a cell, and ``by_head`` flags whether any is in
    the node's head (its first ``head_length`` shingles). Every link has a ``by_head`` endpoint, so
    texts that share a template but have only unique shingles in their heads are not compared.
    """
    prefix = F.slice("shingles", 1, col("prefix_length").cast("int"))
    postings = nodes.select(
        "node",
        "typicality",
        (col("n_shingles") + _SET_WEIGHT).alias("weight"),
        "head_length",
        posexplode(prefix).alias("place", "shingle"),
    )
    shingle_cells = (
        postings.groupBy("shingle")
        .agg(F.min("node").alias("cell"), count("*").alias("length"))
        .filter(col("length") > 1)
    )
    return (
        join_lookup(postings, shingle_cells.hint("merge"), "shingle")
        .groupBy("cell", "node", "typicality", "weight")
        .agg(
            collect_list("shingle").alias("led"),
            bool_or(col("place") < col("head_length")).alias("by_head"),
        )
    )


def _partition_into_tiles(
    members: DataFrame, predicates: Sequence[Column], tile_weight: int
) -> DataFrame:
    """Hash-partition each cell and pair every probe partition with all partitions in the cell.

    Probe members satisfy the cell's most selective predicate, measured by total weight. They are
    partitioned separately from the other members.
    """
    weights = array(
        *(F.sum(col("weight") * predicate.cast("int")) for predicate in predicates)
    )
    min_weight = array_min(weights)
    cells = members.groupBy("cell").agg(
        array_position(weights, min_weight).cast("int").alias("criterion"),
        ceil(min_weight / tile_weight).alias("open_parts"),
        ceil((F.sum("weight") - min_weight) / tile_weight).alias("closed_parts"),
    )
    is_probe = element_at(array(*predicates), col("criterion"))
    node_hash = xxhash64("node")
    num_probe_parts = col("open_parts")
    num_other_parts = col("closed_parts")
    partition_id = when(is_probe, pmod(node_hash, num_probe_parts)).otherwise(
        num_probe_parts + pmod(node_hash, num_other_parts)
    )
    num_paired_parts = when(is_probe, num_probe_parts + num_other_parts).otherwise(
        num_probe_parts
    )
    return (
        join_lookup(members, cells.filter(num_probe_parts > 0), "cell")
        .withColumn("part", partition_id)
        .withColumn("partner", explode(sequence(lit(0), num_paired_parts - 1)))
        .select(
            "cell",
            least("part", "partner").alias("low"),
            greatest("part", "partner").alias("high"),
            (col("part") <= col("partner")).alias("listed"),
            "node",
            "led",
        )
    )


def _label_nodes(nodes: DataFrame, links: DataFrame, count_links: bool) -> DataFrame:
    """Map each node's ``digest`` to its ``component_id``, plus ``n_links`` if requested."""
    edges = links.select(col("node").alias("first"), col("root").alias("second"))
    node_components = nodes.join(
        connected_components(edges), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    component_ids = node_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_nodes = join_lookup(node_components, component_ids, "component")
    if not count_links:
        return labelled_nodes.select("digest", "component_id")
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = zeroifnull("n_links") + col("copies") - 1
    return labelled_nodes.join(link_counts, "node", "left").select(
        "digest", "component_id", n_links.alias("n_links")
    )
