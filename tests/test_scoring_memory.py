"""Python worker memory stays bounded during scoring, regardless of vocabulary or input size."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark import SparkContext

from tests.support.compare import collect_tuples
from tests.support.frames import create_df
from topicstream.operators.kernels import scores
from topicstream.operators.scoring import TopicScorer


def test_broadcast_size_does_not_grow_with_rare_words(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = SparkContext.broadcast

    def broadcast_and_record_size(context, value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(context, value)

    monkeypatch.setattr(SparkContext, "broadcast", broadcast_and_record_size)
    word_sets_df = create_df(
        spark, "words array<string>", [(["w0", "w399999", "w399989", "new"],)]
    )
    for vocab_size in (400_000, 800_000):
        weights_df = spark.range(vocab_size).selectExpr(
            "'w' || id AS word", "'t' || (id % 10) AS subreddit", "1D AS weight"
        )
        ranked_df = TopicScorer(weights_df).rank(word_sets_df, count=3, decimals=10)
        top_topics_df = ranked_df.select("ranking.best.subreddit", "ranking.best.score")
        assert collect_tuples(top_topics_df) == [(["t9", "t0"], [2.0, 1.0])]
    assert 0 < max(broadcast_sizes) < 2_000_000


def test_block_is_ranked_in_bounded_memory():
    def make_matrix(word, topic, weight):
        entry = {
            "word": [word],
            "subreddit": [topic],
            "weight": [weight],
            "word_count": [7],
        }
        return scores.build_matrix(pa.table(entry))

    weights = (
        make_matrix("often", "a", 1.0),
        make_matrix("seldom", "b", 2.0),
        np.array([True]),
    )
    texts = pa.chunked_array(
        [[["often"] * 99 + ["seldom"], None, ["seldom"]] * 1_000] * 10
    )
    tracemalloc.start()
    try:
        ranking = scores.rank_block(*weights, texts, 1, 10, False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    rows = ranking.to_pylist()
    top_topics = [
        [(topic["subreddit"], topic["score"]) for topic in row["best"]] for row in rows
    ]
    assert top_topics == [[("a", 99.0)], [], [("b", 2.0)]] * 10_000
    assert peak_bytes < 8_000_000
