"""When posts arrive: stretches without any, and how fresh the answers to range requests were."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave import BUCKET_SECONDS, PLATFORMS
from postwave.functions.time import utc_date
from postwave.operators.query import parse_requests


def silent_periods(posts: DataFrame) -> DataFrame:
    """Every unbroken run of five-minute intervals in which none of a platform's posts arrived.

    Only the intervals with an arrival are listed, numbered and compared with the
    one before, so a long outage costs no more than a short one.  ``intervals`` is
    the run's length; ``all_silent`` counts those without a post of any platform.
    """
    interval = F.floor(F.unix_micros("arrival_ts") / (BUCKET_SECONDS * 1_000_000))
    seen = posts.select(interval.alias("interval"), "social_media").distinct()
    seen = seen.groupBy("interval").agg(F.collect_set("social_media").alias("present"))
    by_platform = Window.partitionBy("social_media").orderBy("interval")
    numbered = (seen.select("interval", "present", F.explode(F.array(*map(F.lit, PLATFORMS))).alias("social_media"))
                .withColumn("number", F.row_number().over(by_platform))
                .where(F.array_contains("present", F.col("social_media"))))
    runs = numbered.select("social_media", "interval", F.lag("interval").over(by_platform).alias("last"),
                           (F.col("number") - F.lag("number").over(by_platform) - 1).alias("others"))
    silent = F.col("interval") - F.col("last") - 1
    return runs.where(silent > 0).select(
        "social_media",
        F.timestamp_seconds((F.col("last") + 1) * BUCKET_SECONDS).alias("silent_from"),
        F.timestamp_seconds(F.col("interval") * BUCKET_SECONDS).alias("silent_until"),
        silent.alias("intervals"), (silent - F.col("others")).alias("all_silent"))


def answer_freshness(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Per request, the newest post that its answer could hold, and the delay from it to the request.

    Posts shrink to the first arrival of each platform and second of event time,
    whose number depends on the time covered and not on the posts.  A request then
    looks for the newest day in its range with an arrival before it, for the
    newest such bucket of that day, and for the newest such second of that bucket.
    The range may cut its first and last day, so these are looked at besides.
    """
    seconds = (posts.groupBy("social_media", "timestamp", "event_time").agg(F.min("arrival_ts").alias("arrived"))
               .withColumnRenamed("social_media", "platform"))
    buckets = seconds.groupBy("platform", "timestamp").agg(F.min("arrived").alias("arrived"))
    buckets = buckets.withColumn("day", utc_date(F.col("timestamp")))
    days = buckets.groupBy("platform", "day").agg(F.min("arrived").alias("arrived"))
    first, last = days.agg(F.min("day"), F.max("day")).first()

    parsed = parse_requests(requests).where("error IS NULL").join(requests.select("request_id", "received_at"), "request_id")
    asked = parsed.select("request_id", "platform", "received_at", "start_ts", "end_ts",
                          utc_date(F.col("start_ts")).alias("from"), utc_date(F.col("end_ts")).alias("to"))
    held = F.sequence(F.greatest("from", F.lit(first)), F.least("to", F.lit(last)))
    inside = (F.greatest("from", F.lit(first)) <= F.least("to", F.lit(last))) & (F.col("start_ts") <= F.col("end_ts"))
    reached = (asked.select("*", F.explode(F.when(inside, held)).alias("day")).join(days, ["platform", "day"])
               .where(F.col("arrived") <= F.col("received_at")))
    whole = (F.col("day") > F.col("from")) & (F.col("day") < F.col("to"))
    key = ["request_id", "platform", "received_at", "start_ts", "end_ts"]
    chosen = reached.groupBy(*key).agg(F.collect_set(F.when(~whole, F.col("day"))).alias("cut"),
                                       F.max(F.when(whole, F.col("day"))).alias("whole"))
    chosen = chosen.select(*key, F.explode(F.array_compact(F.array_append("cut", F.col("whole")))).alias("day"))
    bucket = (chosen.join(buckets, ["platform", "day"])
              .where(F.col("timestamp").between(F.col("start_ts"), F.col("end_ts")) & (F.col("arrived") <= F.col("received_at")))
              .groupBy("request_id", "platform", "received_at").agg(F.max("timestamp").alias("timestamp")))
    newest = (bucket.join(seconds, ["platform", "timestamp"]).where(F.col("arrived") <= F.col("received_at"))
              .groupBy("request_id").agg(F.max("event_time").alias("newest_post")))
    delay = (F.unix_micros("received_at") - F.unix_micros("newest_post")) / 1_000_000
    return requests.select("request_id", "received_at").join(newest, "request_id", "left").select(
        "request_id", "newest_post", delay.alias("delay_seconds"))
