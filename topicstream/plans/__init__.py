"""Predefined queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

They bind the library's jobs and reports to the tables of a :class:`~topicstream.sources.dataset.
Dataset`. Queries that write use their own copy in the shared checkpoint directory, so the dataset
is never modified. ``sql/`` holds the reference SQL for the exact (non-approximate) queries.
"""
