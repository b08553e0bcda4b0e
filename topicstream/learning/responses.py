"""Predicts whether a message will get a response, using features available at creation time."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    cos,
    count_if,
    exp,
    greatest,
    length,
    lit,
    log1p,
    sin,
    struct,
    when,
)

from topicstream.functions.clock import HOURS_PER_DAY, hour_of_day
from topicstream.sources.archives import ENGLISH
from topicstream.sources.scratch import materialize_with_metrics

# L2 penalty in equivalent training examples, so regularisation weakens as the data grows.
_PENALTY_EXAMPLES = 10


def get_original_messages(messages: DataFrame) -> DataFrame:
    """Return each original message's first received record, with ``features`` and ``responded``."""
    features = _build_features().alias("features")
    record = struct("received_at", "record_id", "kind", "created_at", features)
    deduplicated = messages.groupBy("message_id").agg(F.min(record).alias("first"))
    originals = deduplicated.select("message_id", "first.*").filter(
        (col("kind") == "original") & col("created_at").isNotNull()
    )
    answered = messages.select("parent_id", lit(True)).toDF("message_id", "responded")
    return (
        originals.join(answered.distinct(), "message_id", "left")
        .fillna({"responded": False})
        .select("message_id", "created_at", "features", "responded")
    )


def predict_responses(originals: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a logistic regression before ``cutoff`` and predict ``probability`` from then on."""
    is_train = col("created_at") < lit(cutoff)
    label = col("responded").cast("double")
    originals, metrics = materialize_with_metrics(
        originals, count=count_if(is_train), rate=avg(when(is_train, label))
    )
    response_rate = metrics["rate"] or 0.0
    if response_rate in (0.0, 1.0):
        probability = lit(response_rate)
    else:
        train = originals.filter(is_train).select(array_to_vector("features"), label)
        regression = LogisticRegression(
            regParam=_PENALTY_EXAMPLES / metrics["count"], tol=1e-4
        )
        model = regression.fit(train.toDF("features", "label"))
        terms = (
            col("features")[i] * float(coef)
            for i, coef in enumerate(model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    test = originals.filter(~is_train)
    return test.select("message_id", "responded", probability.alias("probability"))


def _build_features() -> Column:
    log_followers = log1p(greatest("user_info.followers_count", lit(0)))
    hour_angle = hour_of_day("created_at") * (2 * math.pi / HOURS_PER_DAY)
    text = col("text")
    features = [
        log_followers,
        log_followers * log_followers,
        log1p(length(text)),
        log1p(array_size("hashtags")),
        text.contains("?"),
        text.contains("://"),
        col("lang") == ENGLISH,
        sin(hour_angle),
        cos(hour_angle),
    ]
    return array(*(coalesce(value.cast("double"), lit(0.0)) for value in features))
