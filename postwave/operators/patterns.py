"""Daily and weekly activity patterns: next-day forecasts and anomalous buckets.

Both work on the five-minute rollup: a bucket's *slot* is its position in the
UTC day (0..287).  Profiles are aggregates per (platform, slot) or (platform,
weekday), a few hundred rows each, joined back to the buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave import BUCKET_SECONDS
from postwave.functions.time import utc_date
from postwave.operators.rollup import KEYS

HALF_LIFE_DAYS = 28
SLOTS_PER_DAY = 86400 // BUCKET_SECONDS


def _with_slot(rollup: DataFrame) -> DataFrame:
    secs = F.unix_seconds("timestamp")
    return rollup.withColumns({
        "day": utc_date(F.col("timestamp")),
        "slot": (F.pmod(secs, F.lit(86400)) / BUCKET_SECONDS).cast("int"),
    })


def forecast_next_day(rollup: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Expected posts per platform and bucket for the day after the last day with posts.

    The forecast is the slot's mean over all days with posts (missing buckets count
    as zero) times the weekday factor: the mean daily posts on the target's weekday
    over those of all days.  Every day of the history counts, and a day that is
    ``half_life_days`` older than another weighs half as much.  One table with a row
    per platform, day and slot, which the rollup is, serves all of it.
    """
    r = _with_slot(rollup)
    daily = r.groupBy("social_media", "day").agg(F.sum("count").alias("posts"))
    newest = F.max("day").over(Window.partitionBy("social_media"))
    daily = daily.withColumn("target", F.date_add(newest, 1))
    daily = daily.withColumn("weight", F.pow(F.lit(0.5), F.datediff("target", "day") / half_life_days))
    same = F.when(F.dayofweek("day") == F.dayofweek("target"), F.col("weight"))
    levels = daily.groupBy("social_media", "target").agg(
        F.sum("weight").alias("days"), F.sum(F.col("weight") * F.col("posts")).alias("all"),
        F.try_divide(F.sum(same * F.col("posts")), F.sum(same)).alias("weekday_mean"))
    slots = (r.join(F.broadcast(daily.select("social_media", "day", "weight")), ["social_media", "day"])
             .groupBy("social_media", "slot").agg(F.sum(F.col("weight") * F.col("count")).alias("slot_posts")))
    grid = levels.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))))
    slot_mean = F.coalesce("slot_posts", F.lit(0.0)) / F.col("days")
    factor = F.coalesce(F.try_divide(F.col("weekday_mean"), F.col("all") / F.col("days")), F.lit(1.0))
    start = F.unix_date("target").cast("bigint") * 86400
    return grid.join(slots, ["social_media", "slot"], "left").select(
        "social_media",
        F.timestamp_seconds(start + F.col("slot") * BUCKET_SECONDS).alias("timestamp"),
        slot_mean.alias("slot_mean"),
        factor.alias("weekday_factor"),
        (slot_mean * factor).alias("forecast_posts"),
    )


def _of_others(value: str, by: list[str]) -> tuple[Column, Column]:
    """Mean and standard deviation of ``value`` over the other rows of the same ``by``."""
    group, x = Window.partitionBy(*by), F.col(value).cast("double")
    n, total, squares = (F.sum(y).over(group) - y for y in (F.lit(1.0), x, x * x))
    mean = F.try_divide(total, n)
    variance = F.try_divide(squares - total * mean, n - 1)
    return mean, F.sqrt(F.greatest(variance, F.lit(0.0)))


def anomalous_buckets(rollup: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Buckets whose posts, or posts per author, sit ``threshold`` deviations above normal.

    Normal posts are those of the same slot on all other days; normal posts per
    author those of the platform's other buckets of the day.  A bucket
    is never part of its own normal, else a burst would hide itself in a short
    history.  Deviations count as at least the root of the mean (and a tenth of it),
    so that a slot that hardly varies does not flag every extra post.  A burst of
    posts from few authors (a bot) shows as a high posts-per-author score.
    """
    r = _with_slot(rollup).withColumn("ppa", F.try_divide(F.col("count"), F.col("unique_count")))
    mean, deviation = _of_others("count", ["social_media", "slot"])
    ppa_mean, ppa_deviation = _of_others("ppa", ["social_media", "day"])
    scored = r.withColumns({"expected_count": mean, "_sd": deviation, "_ppa_mean": ppa_mean, "_ppa_sd": ppa_deviation})
    least = F.greatest(F.sqrt("expected_count"), F.col("expected_count") / 10)
    count_z = F.try_divide(F.col("count") - F.col("expected_count"), F.greatest("_sd", least))
    ppa_z = F.try_divide(F.col("ppa") - F.col("_ppa_mean"), F.greatest("_ppa_sd", F.col("_ppa_mean") / 10))
    scored = scored.withColumns({"count_z": count_z, "ppa_z": ppa_z})
    reason = (
        F.when(F.col("count_z") > threshold, F.lit("post_burst"))
        .when(F.col("ppa_z") > threshold, F.lit("author_concentration"))
    )
    return scored.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *KEYS, "count", "unique_count", "expected_count", "count_z",
        F.col("ppa").alias("posts_per_author"), "ppa_z", "reason",
    )
