"""Topic activity over time and trend detection. Days and hours are in UTC."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    try_divide,
    try_element_at,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)

from topicstream.functions.clock import (
    HOURS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    hour_of_day,
    hour_start,
    micros_between,
    utc_date,
)
from topicstream.functions.numbers import safe_ratio
from topicstream.functions.text import hashtag_set
from topicstream.model.leaderboard import leaderboard_order, count_by_topic
from topicstream.operators.joins import join_lookup
from topicstream.operators.lists import explode_words
from topicstream.operators.ranking import top_overall, top_per_group
from topicstream.sources.scratch import materialize, materialize_with_metrics

_LIFT_DECIMALS = 8
_LATENESS_THRESHOLDS = (
    10,
    60,
    600,
    SECONDS_PER_HOUR,
    SECONDS_PER_DAY,
    3 * SECONDS_PER_DAY,
)


def rank_daily_topics(matched: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top topics by message count, with their rank on the previous day.

    The previous rank is computed by counting, and only for the top topics, so no task has to sort
    all topics of a day.
    """
    daily_counts = materialize(count_by_topic(_with_event_day(matched), "event_day"))
    previous_day = daily_counts.select(
        date_add("event_day", 1).alias("event_day"),
        "subreddit",
        struct(-col("message_count"), "subreddit").alias("standing"),
    )
    top_topics = top_per_group(
        daily_counts, "event_day", leaderboard_order(), count
    ).join(previous_day, ["event_day", "subreddit"], "left")
    previous_sort_keys = previous_day.select(
        "event_day", col("standing").alias("rival")
    )
    previous_ranks = (
        join_lookup(previous_sort_keys, top_topics, "event_day")
        .filter(col("rival") <= col("standing"))
        .groupBy("event_day", "place")
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return top_topics.join(previous_ranks, ["event_day", "place"], "left").drop(
        "standing"
    )


def find_trending_topics(
    matched: DataFrame, count: int = 3, baseline_hours: int = 24
) -> DataFrame:
    """Return each hour's top topics by lift over their own trailing hourly mean."""
    scored = _with_lift(_count_by_hour(matched), baseline_hours)
    order = [F.round("lift", _LIFT_DECIMALS).desc(), "subreddit"]
    trending = top_per_group(scored, "hour_start", order, count)
    return trending.select(
        "hour_start", "place", "subreddit", "message_count", "baseline", "lift"
    )


def detect_bursts(
    matched: DataFrame,
    min_lift: float = 3.0,
    min_messages: int = 5,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find runs of consecutive hours in which a topic stays well above its trailing hourly mean.

    The baseline is frozen at its pre-burst value until the burst ends, so sustained activity does
    not inflate it. No bursts are detected in the first ``baseline_hours`` of the data.
    """
    start = unix_seconds("hour_start").alias("start")
    hourly_counts, metrics = materialize_with_metrics(
        _count_by_hour(matched), first=F.min(start)
    )
    candidates = _with_lift(hourly_counts, baseline_hours).filter(
        (
            start
            >= lit(metrics["first"]).cast("bigint") + baseline_hours * SECONDS_PER_HOUR
        )
        & (col("message_count") >= min_messages)
    )
    count_col = col("message_count")
    end = (start + SECONDS_PER_HOUR).alias("end")
    hours = collect_list(
        struct(start, end, "baseline", count_col, count_col.alias("peak"))
    )

    def merge_hour(acc: Column, hour: Column) -> Column:
        def meets_min_lift(baseline: Column) -> Column:
            return F.round(_lift(hour["peak"], baseline), _LIFT_DECIMALS) >= min_lift

        last_burst = try_element_at(acc, lit(-1))
        extended = (
            last_burst.withField("end", hour["end"])
            .withField(
                "message_count", last_burst["message_count"] + hour["message_count"]
            )
            .withField("peak", greatest(last_burst["peak"], hour["peak"]))
        )
        can_extend = (last_burst["end"] == hour["start"]) & meets_min_lift(
            last_burst["baseline"]
        )
        return (
            when(can_extend, array_append(F.slice(acc, 1, size(acc) - 1), extended))
            .when(meets_min_lift(hour["baseline"]), array_append(acc, hour))
            .otherwise(acc)
        )

    sorted_hours = sort_array(hours)
    bursts = aggregate(sorted_hours, F.slice(sorted_hours, 1, 0), merge_hour).alias(
        "runs"
    )
    return (
        candidates.groupBy("subreddit")
        .agg(bursts)
        .select("subreddit", inline("runs"))
        .select(
            "subreddit",
            timestamp_seconds("start").alias("burst_start"),
            timestamp_seconds("end").alias("burst_end"),
            "message_count",
            _lift(col("peak"), col("baseline")).alias("peak_lift"),
        )
    )


def filter_recent_messages(records: DataFrame, days: int) -> DataFrame:
    """Keep records of messages first received in the last ``days``, adding ``age`` in days."""
    day = unix_date(utc_date("received_at"))
    age = lit(records.agg(F.max(day)).first()[0]).cast("int") - day
    ages = records.groupBy("message_id").agg(F.max(age).alias("age"))
    return join_lookup(
        records.filter(age < days), ages.filter(col("age") < days), "message_id"
    )


def rank_topics_by_expected_impressions(
    matched: DataFrame, days: int, count: int = 20, smoothing: int = 10
) -> DataFrame:
    """Return the top topics by ``expected_impressions`` over the next ``days``.

    ``matched`` holds the output of :func:`filter_recent_messages` for twice as many days. A
    message's impressions equal its author's follower count. Impressions in the last ``days`` are
    scaled by the topic's ``growth`` in message count over the previous period. Redelivered messages
    are counted once.
    """
    is_recent = col("age") < days
    messages = matched.groupBy("subreddit", "message_id", "age").agg(
        zeroifnull(F.max("user_info.followers_count")).alias("followers")
    )
    counts = messages.groupBy("subreddit").agg(
        count_if(is_recent).alias("message_count"),
        count_if(~is_recent).alias("previous_count"),
        F.sum(when(is_recent, col("followers")).otherwise(0)).alias("impressions"),
    )
    growth = (col("message_count") + smoothing) / (col("previous_count") + smoothing)
    forecast = counts.withColumns(
        {"growth": growth, "expected_impressions": col("impressions") * growth}
    )
    top_topics = top_overall(
        forecast, [desc("expected_impressions"), "subreddit"], count
    )
    return top_topics.select("place", *forecast.columns)


def find_trending_words(
    word_sets: DataFrame, count: int = 20, smoothing: int = 10
) -> DataFrame:
    """Return each day's top words by day-over-day lift. ``smoothing`` dampens rare words."""
    tokens = explode_words(_with_event_day(word_sets), "event_day")
    lift = (col("record_count") + smoothing) / (col("previous_count") + smoothing)
    scored = (
        tokens.groupBy("event_day", "word")
        .agg(F.count("*").alias("record_count"))
        .withColumn(
            "previous_count", zeroifnull(_previous_day_value("record_count", "word"))
        )
        .withColumn("lift", lift)
    )
    order = [F.round("lift", _LIFT_DECIMALS).desc(), "word"]
    trending = top_per_group(scored, "event_day", order, count)
    return trending.select(
        "event_day", "place", "word", "record_count", "previous_count", "lift"
    )


def rank_hashtags(matched: DataFrame, count: int = 10) -> DataFrame:
    """Return each topic's top hashtags, with the topic's share of each hashtag's total count."""
    hashtags = matched.select(
        "subreddit", explode(hashtag_set("hashtags")).alias("hashtag")
    )
    counts = hashtags.groupBy("subreddit", "hashtag").agg(
        F.count("*").alias("record_count")
    )
    hashtag_total = F.sum("record_count").over(Window.partitionBy("hashtag"))
    shares = counts.withColumn("topic_share", col("record_count") / hashtag_total)
    top_hashtags = top_per_group(
        shares, "subreddit", [desc("record_count"), "hashtag"], count
    )
    return top_hashtags.select(
        "subreddit", "place", "hashtag", "record_count", "topic_share"
    )


def compute_hourly_distribution(matched: DataFrame) -> DataFrame:
    """Compute each topic's hour-of-day distribution and its lift over the overall distribution."""
    hourly = matched.dropna(subset="created_at").withColumn(
        "hour_of_day", hour_of_day("created_at")
    )
    counts, metrics = materialize_with_metrics(
        count_by_topic(hourly, "hour_of_day"), total=F.sum("message_count")
    )
    all_hours = explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    topic_totals = counts.groupBy("subreddit").agg(
        F.sum("message_count").alias("topic_total")
    )
    # At most 24 rows, so this is safe to broadcast.
    overall_shares = counts.groupBy("hour_of_day").agg(
        safe_ratio(F.sum("message_count"), metrics["total"] or 0).alias("usual_share")
    )
    hour_share = col("message_count") / col("topic_total")
    return (
        topic_totals.withColumn("hour_of_day", all_hours)
        .join(counts, ["subreddit", "hour_of_day"], "left")
        .fillna({"message_count": 0})
        .join(broadcast(overall_shares), "hour_of_day", "left")
        .withColumns(
            {"hour_share": hour_share, "lift": hour_share / col("usual_share")}
        )
        .select("subreddit", "hour_of_day", "message_count", "hour_share", "lift")
    )


def compare_shares(posts: DataFrame, matched: DataFrame) -> DataFrame:
    """Compare each topic's share of forum posts with its share of messages."""
    posts_by_topic = posts.dropna(subset="subreddit").groupBy("subreddit")
    joined = posts_by_topic.agg(F.count("*").alias("post_count")).join(
        count_by_topic(matched), "subreddit", "full"
    )
    counts, totals = materialize_with_metrics(
        joined.fillna(0), posts=F.sum("post_count"), messages=F.sum("message_count")
    )
    return (
        counts.withColumn("post_share", safe_ratio("post_count", totals["posts"] or 0))
        .withColumn(
            "message_share", safe_ratio("message_count", totals["messages"] or 0)
        )
        .withColumn("share_ratio", try_divide("message_share", "post_share"))
    )


def compute_late_arrival_rates(
    messages: DataFrame, thresholds: Sequence[int] = _LATENESS_THRESHOLDS
) -> DataFrame:
    """Compute the count and share of late records per receiver and delay threshold in seconds."""
    delay = micros_between("created_at", "received_at")
    count_exprs = (
        struct(
            lit(seconds).cast("bigint").alias("allowance_seconds"),
            F.count("*").alias("record_count"),
            count_if(delay > seconds * MICROS_PER_SECOND).alias("late_count"),
        )
        for seconds in thresholds
    )
    grouped = messages.dropna(subset="created_at").groupBy("receiver")
    counts = grouped.agg(array(*count_exprs).alias("sums")).select(
        "receiver", inline("sums")
    )
    return counts.withColumn("late_share", col("late_count") / col("record_count"))


def _count_by_hour(matched: DataFrame) -> DataFrame:
    hourly = matched.dropna(subset="created_at").withColumn(
        "hour_start", hour_start("created_at")
    )
    return count_by_topic(hourly, "hour_start")


def _with_lift(hourly_counts: DataFrame, baseline_hours: int) -> DataFrame:
    """Add ``baseline``, the topic's trailing hourly mean, and each hour's ``lift`` over it."""
    trailing_window = (
        Window.partitionBy("subreddit")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-baseline_hours * SECONDS_PER_HOUR, -1)
    )
    baseline = zeroifnull(F.sum("message_count").over(trailing_window)) / baseline_hours
    lift = _lift(col("message_count"), col("baseline"))
    return hourly_counts.withColumn("baseline", baseline).withColumn("lift", lift)


def _lift(message_count: Column, baseline: Column) -> Column:
    return (message_count + 1) / (baseline + 1)


def _with_event_day(messages: DataFrame) -> DataFrame:
    return messages.dropna(subset="created_at").withColumn(
        "event_day", utc_date("created_at")
    )


def _previous_day_value(value_col: str, key_col: str) -> Column:
    """Return ``value_col`` for the same key on the previous calendar day, or null if missing."""
    window = Window.partitionBy(key_col).orderBy("event_day")
    is_consecutive = datediff("event_day", lag("event_day").over(window)) == 1
    return when(is_consecutive, lag(value_col).over(window))
