"""Test quota apportionment and check that source mixing fills the allocated word quotas."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    collect_tuples,
    words_of,
)
from topicstream.llm.apportionment import allocate_capped_shares, sainte_lague
from topicstream.llm.mixing import Mixer

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"Web": 3, "books": 1, "empty": 2, "tiny": 3, "é": 1, None: 2}


def weigh(sources):
    assert sources == [source for source in WEIGHTS if source in sources]
    return [WEIGHTS[source] for source in sources]


def make_docs_with_sources():
    rng = random.Random(9)
    sources = ["Web"] * 300 + ["books"] * 400 + ["tiny"] * 4 + ["é"] * 90 + [None] * 100
    docs = [(i, "w " * rng.randrange(150), source) for i, source in enumerate(sources)]
    return [
        *docs,
        (999, None, "empty"),
        *((*doc, "Web") for doc in make_edge_case_docs(1000)),
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=7).filter(any), st.integers(0, 80)
)
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda i: Fraction(votes[i], 2 * allocated[i] + 1),
            )
        ] += 1
    assert sainte_lague(list(map(Fraction, votes)), seats) == allocated


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_shares(Fraction(120), [3, 1, 2, 0], [10, 100, 60, 5]) == [
        10,
        50,
        60,
        0,
    ]
    assert allocate_capped_shares(Fraction(500), [1, 1], [10, 20]) == [10, 20]


def test_every_source_fills_its_quota_in_every_shard(spark):
    docs = make_docs_with_sources()
    mix = Mixer(weigh, budget=1.5, max_epochs=2, shards=5).mix(
        create_docs_df(spark, docs, SCHEMA)
    )
    rows = mix.documents.collect()
    plan = {row.source: row for row in mix.sources.collect()}
    doc_sizes = [(doc_id, source, len(words_of(text))) for doc_id, text, source in docs]
    assert sort_rows((row.doc_id, row.source, row.size) for row in rows) == sort_rows(
        doc_sizes
    )
    total_words = sum(size for *_, size in doc_sizes)
    assert sum(source.target for source in plan.values()) == pytest.approx(
        1.5 * total_words
    )
    assert (
        plan["tiny"].target == 2 * plan["tiny"].source_size
        and plan["empty"].target == 0
    )

    sampled_words = Counter()
    epoch_counts = {source: set() for source in plan}
    for row in rows:
        position_counts = Counter(
            pos for piece in row.pieces for pos in range(piece.start, piece.end)
        )
        assert position_counts.total() == row.taken and set(position_counts) <= set(
            range(row.size)
        )
        epoch_counts[row.source].update(position_counts[pos] for pos in range(row.size))
        for piece in row.pieces:
            sampled_words[row.source, piece.shard] += piece.end - piece.start
    for name, source in plan.items():
        assert epoch_counts[name] <= {0, 1} or epoch_counts[name] <= {1, 2}
        assert (
            abs(sum(sampled_words[name, shard] for shard in range(5)) - source.target)
            <= 64
        )
        for shard, quota in enumerate(source.quotas):
            assert (
                0
                <= 64 * quota - sampled_words[name, shard]
                <= (64 if shard == 4 else 0)
            )
            assert 64 * quota == pytest.approx(source.target / 5, abs=128)


def test_long_document_is_split_across_shards_with_nonzero_quota(spark):
    docs_df = create_docs_df(spark, [(1, "w " * 500, "books")], SCHEMA)
    mix = Mixer(weigh, shards=1000, block_words=10).mix(docs_df)
    quotas = mix.sources.first().quotas
    pieces = mix.documents.first().pieces
    assert sorted(piece.shard for piece in pieces) == [
        s for s in range(1000) if quotas[s]
    ]
    assert sorted(piece[1:] for piece in pieces) == [
        (n, n + 10) for n in range(0, 500, 10)
    ]


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = create_docs_df(spark, make_docs_with_sources(), SCHEMA)
    baseline, repartitioned, reseeded = (
        collect_tuples(
            Mixer(weigh, budget=0.5, seed=seed).mix(df).documents, "doc_id", "taken"
        )
        for seed, df in ((0, docs_df), (0, docs_df.repartition(9)), (1, docs_df))
    )
    assert baseline == repartitioned != reseeded


def test_apply_resamples_documents_and_preserves_columns(spark):
    rows = [(i, "ten words " * 5, "books" if i < 80 else None) for i in range(100)]
    docs_df = create_docs_df(spark, [*rows, (100, None, None)], SCHEMA)
    mixed_df = (
        Mixer(weigh, budget=0.6, max_epochs=2, block_words=10)
        .mix(docs_df)
        .apply(docs_df)
    )
    assert mixed_df.columns == docs_df.columns
    copy_counts = Counter(collect_tuples(mixed_df, "source", "doc_id"))
    copy_histogram = Counter(
        (source, count) for (source, _), count in copy_counts.items()
    )
    assert copy_histogram == {("books", 1): 20, (None, 2): 20}


def test_empty_input_produces_empty_mix(spark):
    docs_df = create_docs_df(spark, [], SCHEMA)
    assert Mixer(weigh).mix(docs_df).apply(docs_df).count() == 0
