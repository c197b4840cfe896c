"""Counting posts and distinct authors per platform and bucket.

Distinct authors are always counted in two grouping steps: first one row per
(keys, author) with its posts, then one row per keys with ``sum(posts)`` and
``count(*)``.  Both steps aggregate partially on
the map side, so a very active author or a hot bucket never lands whole in one
task, and a NULL author is simply one more group (it counts as one author).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.functions.time import floor_micros, floor_to_bucket

KEYS = ["social_media", "timestamp"]

# Arrival batches of the live stream: epoch-aligned two-second windows.
ARRIVAL_WINDOW_SECONDS = 2


def posts_per_author(posts: DataFrame, keys=KEYS) -> DataFrame:
    """One row per (keys, user_id) with ``posts``; a NULL author is its own group."""
    return posts.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("posts"))


def exact_rollup(posts: DataFrame, keys=KEYS, count: str = "count",
                 unique: str = "unique_count") -> DataFrame:
    """Posts and exact distinct authors per ``keys``."""
    return posts_per_author(posts, keys).groupBy(*keys).agg(
        F.sum("posts").alias(count), F.count(F.lit(1)).alias(unique)
    )


def with_period(posts: DataFrame, name: str, seconds: int, source: str = "event_time") -> DataFrame:
    """Add ``name``: ``source`` floored to a period of ``seconds`` (from midnight UTC)."""
    return posts.withColumn(name, floor_to_bucket(F.col(source), seconds))


def arrival_window(arrival_ts: Column, seconds: float = ARRIVAL_WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned arrival window holding ``arrival_ts``."""
    return floor_micros(arrival_ts, seconds)


def batch_deltas(posts: DataFrame, seconds: float = ARRIVAL_WINDOW_SECONDS) -> DataFrame:
    """Per arrival window, platform and bucket: posts and distinct authors of that window."""
    keyed = posts.withColumn("window_start", arrival_window(F.col("arrival_ts"), seconds))
    return exact_rollup(keyed, ["window_start", *KEYS])


def sliding_batch_deltas(posts: DataFrame, length: str = "10 seconds",
                         slide: str = "2 seconds") -> DataFrame:
    """Like :func:`batch_deltas` over sliding arrival windows; a post counts in each window holding it."""
    keyed = posts.withColumn("window_start", F.window("arrival_ts", length, slide).start)
    return exact_rollup(keyed, ["window_start", *KEYS])


def additive_rollup(deltas: DataFrame, keys=KEYS) -> DataFrame:
    """Sum per-batch deltas: ``unique_count`` becomes the sum of per-batch distinct counts."""
    return deltas.groupBy(*keys).agg(
        F.sum("count").alias("count"), F.sum("unique_count").alias("unique_count")
    )


def distinct_inflation(posts: DataFrame, seconds: float = ARRIVAL_WINDOW_SECONDS) -> DataFrame:
    """Exact distinct authors next to the per-arrival-window sum the live rollup stores."""
    keyed = posts.withColumn("window_start", arrival_window(F.col("arrival_ts"), seconds))
    per_window = keyed.groupBy(*KEYS, "user_id", "window_start").agg(F.count(F.lit(1)).alias("posts"))
    per_author = per_window.groupBy(*KEYS, "user_id").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("windows")
    )
    out = per_author.groupBy(*KEYS).agg(
        F.sum("posts").alias("count"),
        F.count(F.lit(1)).alias("exact_unique"),
        F.sum("windows").alias("additive_unique"),
    )
    return out.withColumn(
        "inflation", F.col("additive_unique").cast("double") / F.col("exact_unique")
    )


def rollup_distinct_values(posts: DataFrame) -> DataFrame:
    """Rollup counting each distinct message text once, however often it was delivered.

    Texts are compared through their SHA-256 digest, so the shuffle carries 32
    bytes per post instead of the whole message.
    """
    digested = posts.withColumn("_digest", F.unhex(F.sha2(F.col("value"), 256)))
    per_author = digested.groupBy(*KEYS, "user_id").agg(F.count_distinct("_digest").alias("posts"))
    return per_author.groupBy(*KEYS).agg(
        F.sum("posts").alias("count"), F.count(F.lit(1)).alias("unique_count")
    )


def batched_rollup(posts: DataFrame) -> DataFrame:
    """Posts, per-batch additive and exact distinct authors per platform bucket.

    ``posts`` carries a ``batch_id``.  ``unique_additive`` counts distinct
    (batch, author) pairs, which is what a store summing per-batch distinct
    counts holds; ``unique_exact`` counts distinct authors.
    """
    per_batch = posts.groupBy(*KEYS, "user_id", "batch_id").agg(F.count(F.lit(1)).alias("posts"))
    per_author = per_batch.groupBy(*KEYS, "user_id").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("batches")
    )
    return per_author.groupBy(*KEYS).agg(
        F.sum("posts").alias("count"),
        F.sum("batches").alias("unique_additive"),
        F.count(F.lit(1)).alias("unique_exact"),
    )
