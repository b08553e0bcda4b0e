"""Job that releases a batch run only if accuracy on the judged messages does not regress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from topicstream.analytics.judged import is_correct, get_judged_messages
from topicstream.config import Config
from topicstream.jobs.indexing import IndexRun, read_posts
from topicstream.model.classifier import Classifier, english_word_sets
from topicstream.model.index import unpack_index
from topicstream.model.terms import TopicTotals, count_terms
from topicstream.sources.dataset import Dataset
from topicstream.sources.scratch import materialize, temporary_tables
from topicstream.sources.store import Store
from topicstream.sources.tables import Table

CURRENT, CANDIDATE = "current", "candidate"


def decision_table(store: Store) -> Table:
    """Return the decision log: metrics and a ``chosen`` flag per release attempt and version."""
    return Table(
        store.folder / "decisions",
        "release string, store_version string, index_words bigint, qualifying_topics bigint, "
        "judged_count bigint, matched_count bigint, right_count bigint, sole_right_count bigint, "
        "chosen boolean",
    )


def run_release_job(spark: SparkSession, config: Config) -> DataFrame:
    """Index the dumps into a draft and release it unless it regresses on ``paths.judged``.

    Readers see the current store until the totals and index are released atomically. Returns the
    two decision rows, with ``in_use`` flagging the version that is now active.
    """
    config.paths.require("dumps", "store", "judged")
    store = config.store(spark)
    stop_words = config.text.stop_words
    draft = store.draft("release")
    decisions = decision_table(store)
    with temporary_tables():
        terms = count_terms(read_posts(spark, *config.paths.dumps), stop_words)
        IndexRun(terms, draft.writer, draft).write(store)
        dataset = Dataset(spark, config.paths.judged)
        judged = get_judged_messages(
            dataset.table("messages"), dataset.table("message_judgements")
        )
        decision = _compare_store_versions(
            store, english_word_sets(judged, stop_words), config
        )
        decisions.append(decision.withColumn("release", lit(draft.writer)))
    saved_decision = decisions.read().filter(col("release") == draft.writer)
    if saved_decision.filter("chosen").first().store_version == CANDIDATE:
        store.release(draft)
    active_version = CANDIDATE if store.index.has(draft) else CURRENT
    return saved_decision.withColumn(
        "in_use", col("store_version") == active_version
    ).drop("release", "chosen")


def _compare_store_versions(
    store: Store, judged: DataFrame, config: Config
) -> DataFrame:
    """Evaluate the current and candidate store versions on ``judged`` and return their metrics."""
    versions = {
        CURRENT: (store.totals.version(), store.index.version()),
        CANDIDATE: (store.totals.newest_version(), store.index.newest_version()),
    }
    correct = {name: col(name)["right"] for name in versions}
    no_regression = (count("*") > 0) & (
        count_if(correct[CANDIDATE]) >= count_if(correct[CURRENT])
    )
    outcomes = judged.select("words", "verdict")
    summaries = []
    for name, (totals_version, index_version) in versions.items():
        totals = store.totals.read(totals_version)
        index = store.index_texts(index_version)
        entries = unpack_index(index)
        classifier = Classifier(
            entries, TopicTotals.of(totals), config.labels, config.scoring
        )
        qualifying_topics = totals.filter(col("word_count") > classifier.min_words)
        outcome = struct("matched", is_correct().alias("right")).alias(name)
        outcomes = materialize(
            classifier.label(outcomes).select(*outcomes.columns, outcome)
        )
        summary = {
            "store_version": lit(name),
            "index_words": lit(index.count()),
            "qualifying_topics": lit(qualifying_topics.count()),
            "judged_count": count("*"),
            "matched_count": count_if(col(name)["matched"]),
            "right_count": count_if(correct[name]),
            "sole_right_count": count_if(
                correct[name] & (correct[CURRENT] != correct[CANDIDATE])
            ),
            "chosen": no_regression == (name == CANDIDATE),
        }
        summaries.append(struct(*(value.alias(key) for key, value in summary.items())))
        classifier.release()
    return outcomes.agg(array(*summaries).alias("rows")).select(inline("rows"))
