"""Scores texts with a smoothed n-gram model represented as a weighted backoff automaton.

The model contains every training n-gram and stays distributed. Each block of texts receives only
the counts for its own n-grams, builds the reachable states and arcs, and scores its texts in a
single left-to-right pass.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from topicstream.llm.frames import Workspace
from topicstream.llm.kernels import automaton
from topicstream.llm.kernels.automaton import Smoothing
from topicstream.llm.ngram_counts import CountingLimits, TokenBlocks


def score_texts(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Train on the rows of ``docs`` where ``trains`` is true, then score every row.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-sequence
    (EOS) token. N-grams are identified by 64-bit hashes. Returns one row per input row with:

    - ``doc_id`` and ``trains``;
    - ``n_tokens`` and ``n_known``, the number of those tokens seen in training;
    - ``train_tokens``, the total token count of the training set;
    - ``base_score`` and ``score``, the log10 probability under the unigram and full models;
    - ``perplexity`` per token, derived from ``score``.

    Null or empty texts contain only EOS. Long texts get their own block and are not truncated. A
    null ``trains`` is treated as false, and null ids are preserved. Duplicate rows are counted and
    scored once per occurrence. All scores are 0 if the training set is empty. Other columns are
    ignored.
    """
    if order < 2:
        raise ValueError("order must be at least 2; base_score is the model of order 1")
    workspace = Workspace(docs.sparkSession)
    with workspace.working():
        corpus = TokenBlocks.of(docs, trains, limits)
        count_dfs, distinct_ngram_counts = [], []
        for length in range(1, order + 1):
            count_ngrams = partial(automaton.tally_ngrams, order=order, length=length)
            counts_df, num_distinct = corpus.count(count_ngrams)
            count_dfs.append(counts_df.withColumn("length", lit(length)))
            distinct_ngram_counts.append(num_distinct)
    num_train_tokens = corpus.counted_words + corpus.counted_texts
    # The start-of-sequence marker is counted as a context but is not part of the vocabulary.
    model = automaton.Model(
        order, smoothing, num_train_tokens, max(distinct_ngram_counts[0] - 1, 0)
    )
    scores = corpus.apply(
        reduce(DataFrame.unionByName, count_dfs),
        partial(automaton.score_block, model=model),
        automaton.SCORE_SCHEMA,
    )
    return workspace.finish(scores).withColumns(
        {
            "train_tokens": lit(num_train_tokens).cast("bigint"),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )
