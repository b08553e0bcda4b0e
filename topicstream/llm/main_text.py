"""Extracts a web page's main text with shallow text features (Kohlschütter et al., 2010).

Each page is flattened into blocks. A decision tree classifies each block as content or boilerplate
using its markup context and the word count and link density of the block and its two neighbours.
"""

import csv
from importlib import resources

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, xxhash64

from topicstream.llm.decision_tree import Tree, fit_tree, predict
from topicstream.llm.kernels import html_blocks
from topicstream.llm.kernels.html_blocks import FEATURES, BLOCK_FEATURES

_TREE_DEPTH = 8


def extract_main_text(html: Column, tree: Tree) -> Column:
    """Return the ``html`` blocks that ``tree`` classifies as content, one per line in page order.

    Strips scripts, styles, comments and tags, decodes character references, and collapses
    whitespace within each block. Two consecutive line breaks end a block. Null pages and pages
    with no main content yield an empty string. Long or malformed pages are parsed in full. Each
    row is processed independently.
    """
    content_blocks = F.filter(
        extract_page_blocks(html), lambda block: predict(tree, block)
    )
    return array_join(content_blocks["text"], "\n")


def extract_page_blocks(html: Column) -> Column:
    """Split a page into an array of blocks, each with its ``text`` and ``FEATURES``."""
    fields = ", ".join(f"{name}: double" for name in FEATURES)
    split_pages_udf = arrow_udf(
        html_blocks.split_pages, f"array<struct<text: string, {fields}>>"
    )
    return split_pages_udf(html.cast("string"))


def train_tree(labelled_blocks: DataFrame, max_rows: int = 100_000) -> Tree:
    """Fit a tree to ``FEATURES`` and ``is_content`` on a hash sample of up to ``max_rows`` rows."""
    columns = [col(name).cast("double") for name in (*FEATURES, "is_content")]
    sample = (
        labelled_blocks.select(columns)
        .dropna()
        .orderBy(xxhash64(*FEATURES))
        .take(max_rows)
    )
    training_data = np.array(sample).reshape(-1, len(columns))
    return fit_tree(
        training_data[:, :-1], training_data[:, -1] > 0, FEATURES, _TREE_DEPTH
    )


def train_default_tree() -> Tree:
    """Fit a tree to ``labelled_blocks.csv``, a handwritten dataset of typical page layouts."""
    csv_path = resources.files(__package__) / "labelled_blocks.csv"
    rows = list(csv.DictReader(csv_path.read_text(encoding="utf-8").splitlines()))
    block_features = np.array(
        [[float(row[name]) for name in BLOCK_FEATURES] for row in rows]
    )
    features = html_blocks.add_neighbour_features(
        block_features, np.array([row["page"] for row in rows])
    )
    return fit_tree(
        features,
        np.array([row["is_content"] == "1" for row in rows]),
        FEATURES,
        _TREE_DEPTH,
    )
