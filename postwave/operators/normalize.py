"""Decode raw post messages into normalised posts, or quarantine them.

A message is accepted when its value is one strict JSON object tagged with one
of the four platforms, its platform's time field parses and its author key
exists.  Everything else gets the first failing reason, in this order:
``invalid_json``, ``unknown_platform``, ``invalid_time``, ``missing_author``.
All of it is built-in expressions, so it runs inside whole-stage codegen and
identically in batch and streaming plans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave import BUCKET_SECONDS, PLATFORMS
from postwave.functions.json import json_field, json_text
from postwave.functions.once import computed_once
from postwave.functions.text import json_strip
from postwave.functions.time import (
    floor_to_bucket, in_known_years, instagram_number, iso_offset, iso_time, shift_to_utc, spaced_offset, spaced_time,
)

POST_COLUMNS = ["social_media", "event_time", "timestamp", "user_id"]

REASONS = ("invalid_json", "unknown_platform", "invalid_time", "missing_author")

# Where each platform keeps its author id.
AUTHOR_PATHS = {
    "twitter": "$.user_id",
    "facebook": "$.from.id",
    "instagram": "$.user.id",
    "youtube": "$.snippet.channelId",
}

# Where each platform keeps the text of a post.
TEXT_PATHS = {
    "twitter": "$.text",
    "facebook": "$.message",
    "instagram": "$.caption.text",
    "youtube": "$.snippet.title",
}


def _by_platform(tag: Column, branches: dict) -> Column:
    out = None
    for name, expr in branches.items():
        out = F.when(tag == name, expr) if out is None else out.when(tag == name, expr)
    return out


def _stage_parse(records: DataFrame, value: str) -> DataFrame:
    records = records.withColumn("_text", json_strip(F.col(value)))
    text = F.col("_text")
    parsed = F.try_parse_json(text)
    single = (
        (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)
    )
    return records.withColumn("_v", F.when(parsed.isNotNull() & F.coalesce(single, F.lit(False)), parsed))


def _stage_fields(df: DataFrame) -> DataFrame:
    v = F.col("_v")
    tag = json_text(v, "$.crawler_target.specific_resource_type")
    raw_time = F.when(tag == "twitter", json_field(v, "$.created_at")) \
        .when(tag == "youtube", json_field(v, "$.snippet.publishedAt")) \
        .when(tag.isin("facebook", "instagram"), json_field(v, "$.created_time"))
    author = _by_platform(tag, {p: json_field(v, path) for p, path in AUTHOR_PATHS.items()})
    df = df.withColumns({"_tag": tag, "_time": raw_time, "_author": author})
    return df.withColumn("_time_text", F.try_variant_get("_time", "$", "string"))


def _stage_clock(df: DataFrame, apply_offset: bool) -> DataFrame:
    tag, text_time = F.col("_tag"), F.col("_time_text")
    clock = _by_platform(tag, {
        "twitter": spaced_time(text_time),
        "facebook": iso_time(text_time, 5),
        "youtube": iso_time(text_time, 1),
    })
    cols = {"_clock": clock, "_epoch": F.when(tag == "instagram", instagram_number(F.col("_time"), text_time))}
    if apply_offset:
        cols["_offset"] = _by_platform(tag, {
            "twitter": spaced_offset(text_time),
            "facebook": iso_offset(text_time),
            "youtube": F.lit(0),
            "instagram": F.lit(0),
        })
    return df.withColumns(cols)


def _stage_post(df: DataFrame, apply_offset: bool, bucket_seconds: int) -> DataFrame:
    tag, a = F.col("_tag"), F.col("_author")
    event_time = F.when(tag == "instagram", F.timestamp_seconds(in_known_years(F.col("_epoch")))) \
        .otherwise(F.col("_clock"))
    if apply_offset:
        event_time = shift_to_utc(event_time, F.col("_offset"))
    user_id = F.when((tag == "youtube") & a.isNull(), F.lit("unknown")) \
        .otherwise(F.try_variant_get(a, "$", "string"))
    has_author = (tag == "youtube") | a.isNotNull()
    known = F.coalesce(tag.isin(*PLATFORMS), F.lit(False))
    df = df.withColumn("event_time", F.when(known, event_time))
    reason = (
        F.when(F.col("_v").isNull(), F.lit("invalid_json"))
        .when(~known, F.lit("unknown_platform"))
        .when(F.col("event_time").isNull(), F.lit("invalid_time"))
        .when(~has_author, F.lit("missing_author"))
    )
    return df.withColumns({
        "social_media": F.when(known, tag),
        "timestamp": floor_to_bucket(F.col("event_time"), bucket_seconds),
        "user_id": user_id,
        "reason": reason,
    })


def classify_posts(records: DataFrame, value: str = "value",
                   apply_offset: bool = False,
                   bucket_seconds: int = BUCKET_SECONDS, with_text: bool = False) -> DataFrame:
    """Add ``social_media, event_time, timestamp, user_id, reason`` to each record.

    ``reason`` is NULL for accepted records.  Input columns are kept; with
    ``with_text``, ``text`` is the post's text (NULL unless a string).  The
    work is split into staged projections (parse, pick fields, build the
    wall clock, convert) so each JSON parse happens once per record.
    """
    staged = _stage_fields(_stage_parse(records, value))
    staged = _stage_post(_stage_clock(staged, apply_offset), apply_offset, bucket_seconds)
    text = _by_platform(F.col("_tag"), {p: json_field(F.col("_v"), path) for p, path in TEXT_PATHS.items()})
    text = F.when(F.schema_of_variant(text) == "STRING", F.try_variant_get(text, "$", "string"))
    return computed_once(staged.select(*records.columns, *POST_COLUMNS, "reason", *([text.alias("text")] if with_text else [])))


def accepted_posts(classified: DataFrame, keep=("kafka_partition", "kafka_offset", "arrival_ts")) -> DataFrame:
    """Accepted records of a classified frame, narrowed to ``keep`` plus the post columns."""
    return classified.where(F.col("reason").isNull()).select(*keep, *POST_COLUMNS)


def rejected_records(classified: DataFrame,
                     keep=("kafka_partition", "kafka_offset", "arrival_ts", "value")) -> DataFrame:
    """Rejected records of a classified frame with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(*keep, "reason")


def once_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per topic record.

    Copies of a record share partition and offset and are identical rows, so
    a plain ``distinct`` removes them; it plans as a hash aggregate on the
    narrow columns, where keeping "any" row per key would need a sort.
    """
    return df.distinct()


def normalize_records(records: DataFrame, apply_offset: bool = False,
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Normalised posts, one per distinct record.

    Decoding is narrow; the de-duplication shuffle runs on the slim post
    columns only, never on the raw JSON text.
    """
    return once_per_record(
        accepted_posts(classify_posts(records, apply_offset=apply_offset,
                                      bucket_seconds=bucket_seconds))
    )


def reject_records(records: DataFrame) -> DataFrame:
    """Quarantined records, one per distinct record, with the first failing reason."""
    return once_per_record(rejected_records(classify_posts(records)))
