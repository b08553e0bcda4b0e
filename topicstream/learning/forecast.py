"""Forecasts each topic's daily posts as weekly level times linear trend times weekday share.

Uses the full history with exponentially decaying weekly weights. Most topics have too few posts to
estimate their own trend or weekly seasonality, so both are shrunk towards the forum-wide estimates,
which are in turn shrunk towards a flat prior. The fit is closed-form: a few sums per topic.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from topicstream.functions.clock import DAYS_PER_WEEK, utc_date
from topicstream.sources.scratch import materialize_with_metrics

# Post counts at which a topic's own estimate has the same weight as the forum-wide prior.
_TREND_PRIOR_POSTS = 1_000
_WEEKDAY_PRIOR_POSTS = 300


class _History(NamedTuple):
    """Total weight of the observed weeks, and the weighted mean and variance of their indices."""

    weeks: float
    centre: float
    variance: float

    @classmethod
    def of(cls, week_indices: list[int], earliest_day: int, decay: float) -> "_History":
        """Summarise the observed weeks. The last has index -1, and the first may be partial."""
        weeks = np.array(sorted(week_indices) or [-1])
        weights = decay ** (weeks[-1] - weeks)
        weights[0] *= 1 - earliest_day % DAYS_PER_WEEK / DAYS_PER_WEEK
        mean_week = np.average(weeks, weights=weights)
        variance = np.average((weeks - mean_week) ** 2, weights=weights)
        return cls(float(weights.sum()), float(mean_week), float(variance))


def forecast_posts(
    posts: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    weekly_decay: float = 0.9,
) -> DataFrame:
    """Return ``forecast`` and ``actual_count`` per topic and day, starting at ``start_date``.

    The model is fitted on earlier posts. Weeks with no posts in any topic are treated as missing.
    """
    day = datediff(utc_date("created_at"), lit(start_date)).alias("day")
    daily_counts, metrics = materialize_with_metrics(
        posts.dropna(subset=["subreddit", "created_at"])
        .groupBy("subreddit", day)
        .count(),
        earliest=F.min("day"),
        weeks=collect_set(when(_week() < 0, _week())),
    )
    history = _History.of(metrics["weeks"], metrics["earliest"] or 0, weekly_decay)
    sums = _sums(
        F.pow(weekly_decay, max(metrics["weeks"], default=-1) - _week()), history
    )
    past = daily_counts.filter(col("day") < 0)
    days_ahead = explode(sequence(lit(0), lit(horizon_days - 1)))
    future = past.groupBy("subreddit").agg(*sums).withColumn("day", days_ahead)
    return future.join(daily_counts, ["subreddit", "day"], "left").select(
        "subreddit",
        date_add(lit(start_date), "day").alias("event_day"),
        zeroifnull("count").alias("actual_count"),
        _expected_posts(history, **past.agg(*sums).first().asDict()).alias("forecast"),
    )


def _week() -> Column:
    return floor(col("day") / DAYS_PER_WEEK)


def _sums(weight: Column, history: _History) -> list[Column]:
    def weighted_sum(value: Column) -> Column:
        return zeroifnull(F.sum(weight * col("count") * value))

    weekday = pmod("day", DAYS_PER_WEEK)
    by_weekday = (
        weighted_sum((weekday == n).cast("int")) for n in range(DAYS_PER_WEEK)
    )
    return [
        weighted_sum(lit(1)).alias("posts"),
        weighted_sum(_week() - history.centre).alias("moment"),
        array(*by_weekday).alias("by_weekday"),
    ]


def _expected_posts(
    history: _History, posts: float, moment: float, by_weekday: list[float]
) -> Column:
    """Build the forecast from the per-topic sum columns and the forum-wide sums passed in."""

    def shrink(value, weight, prior, prior_weight):
        return (value + prior * prior_weight) / (weight + prior_weight)

    forum_moment = shrink(moment, posts, 0.0, _TREND_PRIOR_POSTS)
    mean_moment = shrink(col("moment"), col("posts"), forum_moment, _TREND_PRIOR_POSTS)
    growth = mean_moment / history.variance if history.variance > 1e-9 else lit(0.0)
    trend = greatest(1 + growth * (_week() - history.centre), lit(0.0))

    weekday = pmod("day", DAYS_PER_WEEK)
    forum_shares = [
        shrink(n, posts, 1 / DAYS_PER_WEEK, _WEEKDAY_PRIOR_POSTS) for n in by_weekday
    ]
    weekday_posts = col("by_weekday")[weekday]
    prior_share = lit(forum_shares)[weekday]
    weekday_share = shrink(
        weekday_posts, col("posts"), prior_share, _WEEKDAY_PRIOR_POSTS
    )
    return col("posts") / history.weeks * trend * weekday_share
