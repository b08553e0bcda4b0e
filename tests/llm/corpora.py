"""Small synthetic corpora and reference text-processing helpers for computing expected results."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row id content block node score size shard slot spans counted owner position copies"
).split()


def prose(rng: random.Random, num_words: int, vocab_size: int = 3000) -> list[str]:
    """Generate words with highly skewed frequencies, including long and non-ASCII words."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return [_make_word(word_id) for word_id in word_ids]


def make_edge_case_docs(first_id: int) -> list[Doc]:
    """Build documents with null, empty, blank and very long texts, and null and duplicate IDs."""
    rng = random.Random(first_id)
    duplicate_text = " ".join(prose(rng, 70))
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "Émile ÉMILE émile 𝔘\u00a0x \x00 nul\x00",
        "x" * 70_000,
    ]
    texts.append(" ".join(prose(rng, 30_000)))
    docs = list(enumerate(texts, first_id))
    duplicate_id = first_id + len(docs)
    docs += [
        (duplicate_id, duplicate_text),
        (duplicate_id, duplicate_text),
        (duplicate_id, " ".join(prose(rng, 60))),
    ]
    return [
        *docs,
        (None, " ".join(prose(rng, 80))),
        (None, None),
        (-first_id, "negative id"),
    ]


def create_docs_df(
    spark: SparkSession, docs: list[tuple], schema: str = "doc_id bigint, text string"
):
    """Create a DataFrame of ``docs`` in a few partitions, adding columns with conflicting names."""
    df = spark.createDataFrame(docs, schema)
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMNS})


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list[tuple]:
    """Sort ``rows`` by ``repr`` so the comparison is null-safe."""
    return sorted(rows, key=repr)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize ``text`` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def sliding_windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    """Return every window of ``length`` consecutive words."""
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive ``positions`` into half-open ``[start, end)`` spans."""
    starts = sorted(p for p in positions if p - 1 not in positions)
    return list(zip(starts, sorted(p + 1 for p in positions if p + 1 not in positions)))


def _make_word(word_id: int) -> str:
    syllables = ("ta", "ne", "ri", "sol", "mu", "ké", "o", "tion", "ber", "a")
    return "".join(syllables[int(digit)] for digit in str(word_id))
