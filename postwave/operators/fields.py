"""Which fields the crawled JSON posts have, of which types, and since when."""

import hashlib
import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.operators.normalize import classify_posts
from postwave.sources.workspace import fresh_dir, written

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def value_types(document) -> frozenset:
    """Every ``(path, type)`` in a decoded JSON document, array elements sharing one path."""
    found, todo = set(), [("$", document)]
    while todo:
        path, value = todo.pop()
        found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", inner) for inner in value]
    return frozenset(found)


def _platform(document):
    target = document.get("crawler_target") if isinstance(document, dict) else None
    tag = target.get("specific_resource_type") if isinstance(target, dict) else None
    return _storable(tag) if isinstance(tag, str) else None


def _storable(text: str) -> str:
    return text.encode("utf-8", "replace").decode()      # JSON may escape half a surrogate pair


def _shapes(batches):
    for batch in batches:
        platforms, shapes, fields, known = [], [], [], {}
        for value in batch.column("value").to_pylist():
            document = json.loads(value, parse_int=float)
            types = value_types(document)
            new = types not in known
            if new:
                listed = sorted((_storable(path), kind) for path, kind in types)
                known[types] = hashlib.md5(json.dumps(listed).encode()).hexdigest()
            platforms.append(_platform(document))
            shapes.append(known[types])
            fields.append([{"path": path, "type": kind} for path, kind in listed] if new else None)
        columns = [batch.column(c) for c in ("kafka_partition", "kafka_offset", "arrival_ts")]
        listing = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(platforms, pa.string()), pa.array(shapes, pa.string()), pa.array(fields, listing)],
            ["kafka_partition", "kafka_offset", "arrival_ts", "social_media", "shape", "fields"])


def field_profile(records: DataFrame) -> DataFrame:
    """How many records of each platform hold a value of each path and type, and when first and last.

    Paths start at ``$``; ``.key`` leads into an object and ``[]`` into an array.
    ``share`` is of the platform's records that are valid JSON.

    Fields nest to any depth, which column expressions cannot follow, so Arrow
    batches are walked in Python.  Records are then known by their shape, the set
    of their paths and types: copies are dropped and records counted on these slim
    rows, and only the shapes that occur are spelled out again.
    """
    spark = records.sparkSession
    valid = classify_posts(records).where("reason IS NULL OR reason <> 'invalid_json'")
    schema = ("kafka_partition int, kafka_offset long, arrival_ts timestamp, social_media string, shape string, "
              "fields array<struct<path: string, type: string>>")
    shaped = valid.select("kafka_partition", "kafka_offset", "arrival_ts", "value").mapInArrow(_shapes, schema)
    shaped = written(spark, shaped, fresh_dir(spark, "record-shapes"))

    counts = shaped.drop("fields").distinct().groupBy("social_media", "shape").agg(
        F.count("*").alias("records"), F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen"))
    fields = shaped.where("fields IS NOT NULL").groupBy("shape").agg(F.any_value("fields").alias("fields"))
    profile = (counts.join(fields, "shape").select("*", F.inline("fields")).groupBy("social_media", "path", "type")
               .agg(F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
    totals = counts.groupBy(F.col("social_media").alias("platform")).agg(F.sum("records").alias("total"))
    return profile.join(totals, F.col("social_media").eqNullSafe(F.col("platform"))).select(
        "social_media", "path", "type", "records", (F.col("records") / F.col("total")).alias("share"), "first_seen", "last_seen")
