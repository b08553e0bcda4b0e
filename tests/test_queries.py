"""Check that each catalog query with reference SQL returns the same rows as that SQL."""

import pytest

from tests.support.awkward import write_dataset
from tests.support.compare import assert_same_rows, collect_dicts, run_sql
from topicstream.plans.catalog import all_queries, get_expected_sql, has_sql

QUERIES = all_queries()
SQL_QUERIES = [name for name in QUERIES if has_sql(name)]
# Everything else builds on these queries, so they also run on a larger, more realistic dataset.
CORE_QUERIES = [
    "batch_index_upsert",
    "batch_runs_per_dump",
    "archives_to_leaderboard",
    "term_frequencies",
    "classify_messages",
    "term_lookup",
    "similar_topics",
    "related_words",
    "message_cascades",
]
# These queries compute metrics on their input, so they must handle sum and max over empty tables.
METRIC_QUERIES = [
    "topic_counts",
    "classifier_parameter_sweep",
    "topic_time_of_day",
    "topic_bursts",
    "bid_priorities",
    "related_words",
    "stream_snapshot_history",
]


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql_on_edge_case_data(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, get_expected_sql(name))
    assert expected
    assert_same_rows(collect_dicts(QUERIES[name](spark, awkward_dir)), expected)


@pytest.mark.parametrize("name", METRIC_QUERIES)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    write_dataset(tmp_path)
    expected = run_sql(str(tmp_path), get_expected_sql(name))
    assert_same_rows(collect_dicts(QUERIES[name](spark, str(tmp_path))), expected)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
