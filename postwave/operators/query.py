"""Range queries over the stored rollup, and their JSON rendering.

A request names a platform and two minutes ``'YYYY-MM-DD HH:MM'`` (seconds
``:00``, UTC); the answer is that platform's stored buckets whose start lies in
``[start, end]``, both ends included.  Empty buckets are not filled in.
"""

import datetime
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave import PLATFORMS
from postwave.functions.json import is_one_json_value, json_field
from postwave.functions.once import computed_once
from postwave.functions.text import json_strip
from postwave.functions.time import parse_minute_utc, utc_date, utc_text

_MINUTE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}")

ERR_BODY = "Invalid request body"
ERR_TIME = "Incorrect datetime format"
ERR_PLATFORM = "Invalid social_media value"


def check_range_args(social_media, start, end):
    """Validate one request; returns (platform, start, end) as UTC datetimes or raises ValueError.

    Checks, first failure wins: each of start, end, social_media present;
    both bounds a real minute written ``YYYY-MM-DD HH:MM``; a known platform.
    """
    for name, val in (("start", start), ("end", end), ("social_media", social_media)):
        if val is None:
            raise ValueError(f"Missing field <{name}>")
    bounds = []
    for val in (start, end):
        if not isinstance(val, str) or not _MINUTE.fullmatch(val):
            raise ValueError(ERR_TIME)
        try:
            t = datetime.datetime.strptime(val, "%Y-%m-%d %H:%M")
        except ValueError:
            raise ValueError(ERR_TIME) from None
        bounds.append(t.replace(tzinfo=datetime.timezone.utc))
    if social_media not in PLATFORMS:
        raise ValueError(ERR_PLATFORM)
    return social_media, bounds[0], bounds[1]


def query_range(rollup: DataFrame, social_media, start, end) -> DataFrame:
    """Stored buckets of one platform with ``start <= timestamp <= end``.

    Typed literals keep the predicates on plain columns, so they reach the
    Parquet scan as pushed filters.
    """
    platform, lo, hi = check_range_args(social_media, start, end)
    return (
        rollup.where((F.col("social_media") == platform) & F.col("timestamp").between(lo, hi))
        .select("timestamp", "count", "unique_count")
    )


def triple(ts: Column, count: Column, unique: Column) -> Column:
    """``["YYYY-MM-DD HH:MM:SS", count, unique]`` as JSON text."""
    return F.format_string('["%s", %d, %d]', utc_text(ts), count, unique)


def export_series(rollup: DataFrame) -> DataFrame:
    """One JSON array of ``[bucket, posts, authors]`` triples per platform, by bucket.

    Triples are first joined per platform and UTC day (at most 288 each), and
    then the day strings per platform, so the final gather per platform moves
    one short string per day rather than one row per bucket.
    """
    days = rollup.select(
        "social_media", utc_date(F.col("timestamp")).alias("_day"),
        F.struct("timestamp", triple(F.col("timestamp"), F.col("count"), F.col("unique_count")).alias("t")).alias("_e"),
    )
    per_day = days.groupBy("social_media", "_day").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("_e")), lambda e: e["t"]), ", ").alias("_part")
    )
    per_platform = per_day.groupBy("social_media").agg(
        F.array_sort(F.collect_list(F.struct("_day", "_part"))).alias("_parts")
    )
    body = F.array_join(F.transform("_parts", lambda p: p["_part"]), ", ")
    return per_platform.select("social_media", F.concat(F.lit("["), body, F.lit("]")).alias("series"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Validate logged request bodies.

    Adds ``error`` (NULL when valid), ``platform``, ``start_ts`` and ``end_ts``.
    """
    text = json_strip(F.col("body"))
    requests = computed_once(requests.select(
        "request_id", F.when(is_one_json_value(text), F.try_parse_json(text)).alias("_v")
    ))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    fields = {k: json_field(v, f"$.{k}") for k in ("start", "end", "social_media")}
    as_text = {
        k: F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))
        for k, f in fields.items()
    }
    start_ts = parse_minute_utc(as_text["start"])
    end_ts = parse_minute_utc(as_text["end"])
    platform_ok = F.coalesce(as_text["social_media"].isin(*PLATFORMS), F.lit(False))
    error = (
        F.when(~is_object, F.lit(ERR_BODY))
        .when(fields["start"].isNull(), F.lit("Missing field <start>"))
        .when(fields["end"].isNull(), F.lit("Missing field <end>"))
        .when(fields["social_media"].isNull(), F.lit("Missing field <social_media>"))
        .when(start_ts.isNull() | end_ts.isNull(), F.lit(ERR_TIME))
        .when(~platform_ok, F.lit(ERR_PLATFORM))
    )
    return computed_once(requests.select(
        "request_id", error.alias("error"),
        as_text["social_media"].alias("platform"),
        start_ts.alias("start_ts"), end_ts.alias("end_ts"),
    ))


def answer_requests(requests: DataFrame, rollup: DataFrame) -> DataFrame:
    """Rows answering each logged request: stored buckets, or one row with the error.

    The range join is bucketed by UTC day: each valid request is expanded to
    the days its range touches, clamped to the first and last day the rollup
    holds (no bucket lies outside them), and equi-joined on (platform, day),
    so no request is compared with every bucket of its platform.  A valid
    request with no buckets gives one row with all but ``request_id`` NULL.
    """
    parsed = parse_requests(requests)
    valid = parsed.where(F.col("error").isNull())
    first_day, last_day = rollup.agg(
        F.min(utc_date(F.col("timestamp"))), F.max(utc_date(F.col("timestamp")))
    ).first()
    lo = F.greatest(utc_date(F.col("start_ts")), F.lit(first_day))
    hi = F.least(utc_date(F.col("end_ts")), F.lit(last_day))
    days = valid.where((F.col("start_ts") <= F.col("end_ts")) & F.lit(first_day is not None)).select(
        "request_id", "platform", "start_ts", "end_ts",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("_day"),
    )
    stored = rollup.select(
        F.col("social_media").alias("platform"), utc_date(F.col("timestamp")).alias("_day"),
        "timestamp", "count", "unique_count",
    )
    hits = days.join(stored, ["platform", "_day"]).where(
        F.col("timestamp").between(F.col("start_ts"), F.col("end_ts"))
    ).select("request_id", "timestamp", "count", "unique_count")
    empty = valid.select("request_id").join(hits.select("request_id").distinct(), "request_id", "left_anti")
    nulls = [F.lit(None).cast(t).alias(c) for c, t in
             (("timestamp", "timestamp"), ("count", "bigint"), ("unique_count", "bigint"))]
    errors = parsed.where(F.col("error").isNotNull()).select("request_id", "error", *nulls)
    return (
        hits.select("request_id", F.lit(None).cast("string").alias("error"), "timestamp", "count", "unique_count")
        .unionByName(empty.select("request_id", F.lit(None).cast("string").alias("error"), *nulls))
        .unionByName(errors)
    )


def render_answers(answers: DataFrame) -> DataFrame:
    """Per request: HTTP status and the document the endpoint returns."""
    entry = F.when(
        F.col("timestamp").isNotNull(),
        F.struct("timestamp", triple(F.col("timestamp"), F.col("count"), F.col("unique_count")).alias("t")),
    )
    out = answers.groupBy("request_id").agg(
        F.max("error").alias("error"), F.array_sort(F.collect_list(entry)).alias("_rows")
    )
    doc = F.concat(F.lit("["), F.array_join(F.transform("_rows", lambda e: e["t"]), ", "), F.lit("]"))
    return out.select(
        "request_id",
        F.when(F.col("error").isNull(), F.lit(200)).otherwise(F.lit(400)).cast("int").alias("status"),
        F.coalesce(F.col("error"), doc).alias("document"),
    )
