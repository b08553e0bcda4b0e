"""Weakly supervised PII detection and redaction using only built-in Spark functions.

``rules`` defines the candidate patterns and how the labelers vote on them. ``candidates`` compiles
the rules into a column expression. ``model`` estimates labeler accuracy and trains the classifier.
"""
