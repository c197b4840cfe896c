"""What late arrivals do to counts: forecasts of final counts, and posts that answers lacked."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave import BUCKET_SECONDS
from postwave.operators.query import parse_requests

# Hours after a bucket's end between which late posts are told apart.
LATE_HOURS = [2 ** i for i in range(11)]

# Widths, in seconds, of the blocks of event time that a range is put together from.
BLOCKS = [1, 20, 300, 3600, 86400]


def nowcast_buckets(posts: DataFrame) -> DataFrame:
    """Estimate each bucket's final count from the posts that arrived before its end.

    ``seen`` posts had arrived then, ``final`` ever did.  For each span of
    ``LATE_HOURS``, earlier buckets whose span was over show by what factor counts
    grow in it; ``estimate`` is ``seen`` times all these factors.  Nothing that
    arrived after the bucket's end has a part in it.  Growth later than the last
    span (six weeks) is not foreseen.

    The window holds one row per bucket, so it grows with the time covered and not
    with the posts.
    """
    end = F.unix_seconds("timestamp") + BUCKET_SECONDS
    late = F.unix_micros("arrival_ts") - end * 1_000_000
    steps = [0, *LATE_HOURS]
    buckets = posts.groupBy("social_media", "timestamp").agg(
        *(F.count_if(late < h * 3_600_000_000).alias(f"within_{h}") for h in steps), F.count("*").alias("final"))
    ended = Window.partitionBy("social_media").orderBy(F.unix_seconds("timestamp"))
    growth = []
    for last, h in zip(steps, steps[1:]):
        over = ended.rangeBetween(Window.unboundedPreceding, -h * 3600)
        growth.append(F.coalesce(F.sum(f"within_{h}").over(over) / F.sum(f"within_{last}").over(over), F.lit(1.0)))
    return buckets.where("within_0 > 0").select(
        "social_media", "timestamp", F.col("within_0").alias("seen"),
        reduce(lambda a, b: a * b, growth, F.col("within_0").cast("double")).alias("estimate"), "final")


def _floor_to(x: Column, width: int) -> Column:
    return F.floor(x / width) * width


def _ceil_to(x: Column, width: int) -> Column:
    return F.ceil(x / width) * width


def _blocks(start: Column, end: Column) -> Column:
    """The fewest blocks that make up the seconds from ``start`` to before ``end``."""
    def run(width, a, b):
        none = F.array().cast("array<struct<width:int,block:bigint>>")
        numbers = F.sequence(F.floor(a / width), F.floor(b / width) - 1)
        return F.when(a < b, F.transform(numbers, lambda n: F.struct(F.lit(width).alias("width"), n.alias("block")))).otherwise(none)
    parts = []
    for width, wider in zip(BLOCKS, BLOCKS[1:]):
        up = F.least(_ceil_to(start, wider), end)
        down = F.greatest(_floor_to(end, wider), up)
        parts += [run(width, start, up), run(width, down, end)]
        start, end = up, down
    return F.concat(*parts, run(BLOCKS[-1], start, end))


def incomplete_answers(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Per range request, the posts its answer held, and those that had happened but arrived later.

    ``answered`` posts of the range had arrived when the request came; ``missing``
    ones had happened but arrived later, the last of them at ``complete_at``.  All
    but ``request_id`` is NULL for an invalid request.  ``posts`` is read several
    times, so pass a stored table.

    A range is put together from blocks of event time, from days down to seconds.
    Posts are counted per block and second of arrival, and a running sum over a
    block's arrivals tells how many precede each request.  So no request is
    compared with the posts of its range, only with those that arrived in its very
    second.
    """
    at = F.unix_seconds("event_time")
    timed = posts.select(F.col("social_media").alias("platform"), at.alias("at"), "arrival_ts",
                         F.unix_seconds("arrival_ts").alias("second"))
    first, last = timed.agg(F.coalesce(F.min("at"), F.lit(0)), F.coalesce(F.max("at"), F.lit(0))).first()

    parsed = parse_requests(requests).join(requests.select("request_id", "received_at"), "request_id")
    valid = parsed.where("error IS NULL").select(
        "request_id", "platform", "received_at", F.unix_seconds("received_at").alias("second"),
        F.greatest(_ceil_to(F.unix_seconds("start_ts"), BUCKET_SECONDS), F.lit(first)).alias("from"),
        F.least(_floor_to(F.unix_seconds("end_ts"), BUCKET_SECONDS) + BUCKET_SECONDS, F.lit(last + 1)).alias("to"))
    held = valid.where(F.col("from") < F.col("to"))
    now = F.greatest("from", F.least("to", F.col("second") + 1))
    parts = F.array(F.struct(F.col("from").alias("a"), now.alias("b"), F.lit(True).alias("happened")),
                    F.struct(now.alias("a"), F.col("to").alias("b"), F.lit(False).alias("happened")))
    asked = (held.select("request_id", "platform", "second", F.inline(parts))
             .select("request_id", "platform", "second", "happened", F.inline(_blocks(F.col("a"), F.col("b")))))

    key = ["platform", "width", "block"]
    widths = F.array(*(F.struct(F.lit(w).alias("width"), F.floor(F.col("at") / w).alias("block")) for w in BLOCKS))
    arrivals = (timed.select("platform", "second", "arrival_ts", F.inline(widths))
                .groupBy(*key, "second").agg(F.count("*").alias("posts"), F.max("arrival_ts").alias("latest"))
                .join(asked.select(*key).distinct(), key, "left_semi"))
    block = Window.partitionBy(*key)
    before = F.sum("posts").over(block.orderBy("second").rangeBetween(Window.unboundedPreceding, -1))
    counted = arrivals.unionByName(asked, allowMissingColumns=True).select(
        "request_id", "happened", F.coalesce(before, F.lit(0)).alias("before"),
        F.coalesce(F.sum("posts").over(block), F.lit(0)).alias("all"), F.max("latest").over(block).alias("latest"))
    sums = counted.where("request_id IS NOT NULL").groupBy("request_id").agg(
        F.sum("before").alias("before"), F.sum(F.when(F.col("happened"), F.col("all") - F.col("before"))).alias("after"),
        F.max(F.when(F.col("happened"), F.col("latest"))).alias("latest"))

    same_second = (held.join(timed, ["platform", "second"])
                   .where((F.col("at") >= F.col("from")) & (F.col("at") < F.col("to")) & (F.col("arrival_ts") <= F.col("received_at")))
                   .groupBy("request_id").agg(F.count("*").alias("just"), F.count_if(F.col("at") <= F.col("second")).alias("just_happened")))
    whole = (parsed.select("request_id", F.col("error").isNull().alias("valid"))
             .join(sums, "request_id", "left").join(same_second, "request_id", "left").na.fill(0)
             .select("request_id", F.when(F.col("valid"), F.col("before") + F.col("just")).alias("answered"),
                     F.when(F.col("valid"), F.col("after") - F.col("just_happened")).alias("missing"), "latest"))
    return whole.select("request_id", "answered", "missing",
                        F.try_divide("missing", F.col("answered") + F.col("missing")).alias("missing_share"),
                        F.when(F.col("missing") > 0, F.col("latest")).alias("complete_at"))
