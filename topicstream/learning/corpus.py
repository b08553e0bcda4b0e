"""A tokenized, materialized corpus for models that make multiple passes over the data.

Feature hashing maps each word to one of a fixed number of buckets (``slots``). This bounds the
model size so that it can be collected and broadcast without dropping rare words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, transform

from topicstream.functions.numbers import hash_bucket
from topicstream.operators.kernels.bags import BagStepFn, sum_by_key
from topicstream.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class Corpus:
    """Materialized documents with distinct ``words`` and hashed ``slots``, plus the row count."""

    texts: DataFrame
    slots: int
    size: int

    @classmethod
    def of(cls, documents: DataFrame, num_slots: int) -> Corpus:
        """Build a corpus by hashing, materializing and counting ``documents``."""
        hashed = documents.withColumn(
            "slots", transform("words", lambda w: hash_bucket(num_slots, w))
        )
        materialized, metrics = materialize_with_metrics(hashed, size=count("*"))
        return cls(materialized, num_slots, **metrics)

    def sum_by_word(self, step_fn: BagStepFn, model: np.ndarray) -> DataFrame:
        """Sum the output of ``step_fn`` into a ``vector`` per ``word`` in one corpus pass."""
        return self._sum("words", step_fn, model).withColumnRenamed("key", "word")

    def sum_by_slot(self, step_fn: BagStepFn, model: np.ndarray) -> np.ndarray:
        """Like :meth:`sum_by_word`, but sum by slot and collect a matrix shaped like ``model``."""
        sums = self._sum("slots", step_fn, model).toArrow()
        matrix = np.zeros(model.shape)
        vectors = (
            sums["vector"].combine_chunks().flatten().to_numpy().reshape(-1, len(model))
        )
        matrix[:, sums["key"].to_numpy()] = vectors.T
        return matrix

    def _sum(self, key_col: str, step_fn: BagStepFn, model: np.ndarray) -> DataFrame:
        broadcast_model = self.texts.sparkSession.sparkContext.broadcast(
            model.astype(np.float32)
        )

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from sum_by_key(batch, key_col, step_fn, broadcast_model.value)

        key_type = self.texts.schema[key_col].dataType.elementType.simpleString()
        partial_sums = self.texts.select(*sorted({key_col, "slots"})).mapInArrow(
            sum_batches, f"key {key_type}, vector array<double>"
        )
        sum_exprs = ", ".join(f"sum(vector[{n}])" for n in range(len(model)))
        return partial_sums.groupBy("key").agg(
            expr(f"array({sum_exprs})").alias("vector")
        )
