"""Approximate answers for groups too large to count exactly in one place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.operators.reports import lateness_micros
from postwave.operators.rollup import KEYS, posts_per_author


def approx_distinct_authors(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Posts and HyperLogLog++ distinct authors per platform bucket.

    ``rsd`` is the relative standard deviation of the estimate (1% by
    default, so the 5% and 10% bounds sit at 5 and 10 standard deviations).
    The author is wrapped in a struct so that a NULL author is one more value
    (counting as one author); the estimate is capped at the exact post count.
    """
    out = posts.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("count"),
        F.approx_count_distinct(F.struct("user_id"), rsd).alias("_approx"),
    )
    return out.select(*KEYS, "count", F.least("_approx", "count").alias("approx_authors"))


def lateness_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of arrival lateness (seconds) per platform.

    ``percentile_approx`` merges per-partition sketches; the rank error is at
    most ``1/accuracy`` of the row count and each answer is an observed value.
    """
    late = lateness_micros(posts).withColumn("lateness", F.col("lateness_us") / F.lit(1_000_000.0))
    out = late.groupBy("social_media").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("lateness", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "social_media", "posts",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def heavy_hitters(posts: DataFrame, share: float = 0.01) -> DataFrame:
    """Authors holding at least ``share`` of a platform's posts with a non-null author.

    Counts come from one partially aggregated pass over (platform, author), so
    they are exact; the per-platform totals join back from a table with one
    row per platform.
    """
    counts = posts_per_author(posts.where(F.col("user_id").isNotNull()), ["social_media"])
    totals = counts.groupBy("social_media").agg(F.sum("posts").alias("_n"))
    out = counts.join(F.broadcast(totals), "social_media")
    out = out.where(F.col("posts") >= F.lit(share) * F.col("_n"))
    return out.select(
        "social_media", "user_id", F.col("posts").alias("approx_posts"),
        (F.col("posts") / F.col("_n")).alias("share"),
    )
