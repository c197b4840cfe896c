"""Activity reports over normalised posts and quarantined records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions.time import floor_to_bucket, utc_date
from postwave.operators.rollup import KEYS, exact_rollup, posts_per_author

LATENESS_BANDS = [
    # name, lower bound (inclusive, seconds), upper bound (exclusive, seconds)
    ("early", None, 0),
    ("under_1m", 0, 60),
    ("under_1h", 60, 3600),
    ("under_1d", 3600, 86400),
    ("day_plus", 86400, None),
]


def hourly_rollup(posts: DataFrame) -> DataFrame:
    """Posts and exact distinct authors per platform and UTC hour of event time."""
    hourly = posts.withColumn("hour_start", floor_to_bucket(F.col("event_time"), 3600))
    return exact_rollup(hourly, ["social_media", "hour_start"])


def daily_activity(posts: DataFrame) -> DataFrame:
    """Posts, exact distinct authors and active buckets per platform and UTC day."""
    daily = posts.withColumn("day", utc_date(F.col("event_time")))
    keys = ["social_media", "day"]
    authors = exact_rollup(daily, keys, count="posts", unique="authors")
    buckets = (
        daily.select(*keys, "timestamp").distinct()
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("active_buckets"))
    )
    return authors.join(buckets, keys)


def platform_totals(posts: DataFrame) -> DataFrame:
    """Whole-history posts, distinct authors and event-time range per platform."""
    per_author = posts.groupBy("social_media", "user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return per_author.groupBy("social_media").agg(
        F.sum("posts").alias("posts"),
        F.count(F.lit(1)).alias("authors"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def author_summary(posts: DataFrame) -> DataFrame:
    """One row per platform author: posts, first/last event and active buckets."""
    return posts.groupBy("social_media", "user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct("timestamp").alias("buckets"),
    )


def lateness_micros(posts: DataFrame) -> DataFrame:
    return posts.withColumn(
        "lateness_us", F.unix_micros("arrival_ts") - F.unix_micros("event_time")
    )


def lateness_report(posts: DataFrame) -> DataFrame:
    """Posts and largest lateness (whole seconds, toward zero) per platform and lateness band."""
    late = F.col("lateness_us")
    band = None
    for name, lo, hi in LATENESS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (late >= lo * 1_000_000)
        if hi is not None:
            cond = cond & (late < hi * 1_000_000)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    out = lateness_micros(posts).withColumn("band", band).groupBy("social_media", "band").agg(
        F.count(F.lit(1)).alias("posts"), F.max("lateness_us").alias("_max_us")
    )
    return out.select(
        "social_media", "band", "posts",
        F.expr("_max_us div 1000000").cast("bigint").alias("max_seconds"),
    )


def rejects_by_reason_daily(rejects: DataFrame) -> DataFrame:
    """Quarantined records per UTC arrival day and reason."""
    return (
        rejects.withColumn("day", utc_date(F.col("arrival_ts")))
        .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("records"))
    )


def top_authors(posts: DataFrame, period: str = "day", k: int = 10) -> DataFrame:
    """The ``k`` most active non-null authors per platform and UTC day.

    Ties break on ``user_id`` in code-point order.  ``rank <= k`` lets Spark
    plan a partial per-group limit before the shuffle, so a busy day never
    moves more than ``k`` rows per map partition.
    """
    daily = posts.where(F.col("user_id").isNotNull()).withColumn(period, utc_date(F.col("event_time")))
    counts = posts_per_author(daily, ["social_media", period])
    w = Window.partitionBy("social_media", period).orderBy(F.desc("posts"), F.asc("user_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("social_media", period, F.col("rank").cast("int").alias("rank"), "user_id", "posts")


def new_authors(posts: DataFrame) -> DataFrame:
    """Distinct authors per platform bucket, split into first-seen and returning."""
    per_bucket = posts.groupBy(*KEYS, "user_id").agg(F.count(F.lit(1)).alias("posts"))
    first = per_bucket.groupBy("social_media", "user_id").agg(F.min("timestamp").alias("timestamp"))
    new = first.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("new_authors"))
    authors = per_bucket.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("authors"))
    out = authors.join(new, KEYS, "left").fillna(0, ["new_authors"])
    return out.select(
        *KEYS, "authors", "new_authors", (F.col("authors") - F.col("new_authors")).alias("returning")
    )


def redelivery_report(records: DataFrame) -> DataFrame:
    """Per UTC arrival day: table rows, distinct records, landing copies and producer resends.

    A resend is a record whose non-null text equals that of an earlier record
    (arrival time, then partition, then offset).  Texts are compared through
    their SHA-256 digest so no shuffle carries the message bodies.
    """
    slim = records.select(
        "kafka_partition", "kafka_offset", "arrival_ts",
        utc_date(F.col("arrival_ts")).alias("day"),
        F.unhex(F.sha2(F.col("value"), 256)).alias("digest"),
    )
    rows = slim.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    once = slim.dropDuplicates(["kafka_partition", "kafka_offset"])
    per_day = once.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.count("digest").alias("_with_value")
    )
    firsts = (
        once.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min(F.struct("arrival_ts", "kafka_partition", "kafka_offset")).alias("first"))
        .groupBy(utc_date(F.col("first.arrival_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    out = rows.join(per_day, "day").join(firsts, "day", "left").fillna(0, ["_firsts"])
    return out.select(
        "day", "rows", "records",
        (F.col("rows") - F.col("records")).alias("copies"),
        (F.col("_with_value") - F.col("_firsts")).alias("resent"),
    )
