"""Topic trend analysis for short-message streams on Apache Spark.

Builds a word-to-topic index from forum posts. Short messages are classified against that
index, then counted, ranked and analysed by topic, in batch or streaming mode.
"""

__version__ = "0.1.0"
