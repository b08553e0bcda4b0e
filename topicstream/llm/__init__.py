"""Text corpus preparation for language model training.

Every operator takes and returns DataFrames. Document operators read the ``doc_id`` and ``text``
columns. ``queries`` applies each operator to the tables in a corpus folder. Nothing else in the
library depends on this package.
"""
