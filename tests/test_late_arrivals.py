"""Streams must keep records that arrive far out of order, and drop only true copies."""

import datetime
import json

import pytest

from postwave.functions.time import iso_time, spaced_time
from postwave.sources.stream import topic_file_stream
from postwave.sources.tables import POST_MESSAGES_SCHEMA
from postwave.streaming import jobs
from pyspark.sql import functions as F

UTC = datetime.timezone.utc


def records(first, hour):
    """Five made-up posts that arrive from ``hour`` o'clock on."""
    post = lambda i: json.dumps({"crawler_target": {"specific_resource_type": "twitter"}, "user_id": str(i),
                                 "created_at": "Sun Mar 01 06:30:00 +0000 2026"})
    return [("social-posts", 0, i, datetime.datetime(2026, 3, 1, hour, i, tzinfo=UTC), post(i))
            for i in range(first, first + 5)]


def stored_rollup(spark, out):
    return jobs.read_rollup(spark, out).first()["count"]


@pytest.mark.parametrize("start,count", [
    (jobs.land_topic, lambda spark, out: spark.read.parquet(out).count()),
    (jobs.ingest_rollup, stored_rollup),
    (jobs.ingest_exact, lambda spark, out: jobs.read_exact(spark, out).first()["count"]),
    (jobs.monitor_rejects, lambda spark, out: spark.read.parquet(out).agg(F.sum("records")).first()[0]),
])
def test_late_records_survive_a_restart(spark, tmp_path, start, count):
    topic, out, state = (f"{tmp_path}/{name}" for name in ("topic", "out", "state"))
    if start is jobs.ingest_rollup:
        empty = "social_media string, timestamp timestamp, count long, unique_count long, " \
                "created_at timestamp, updated_at timestamp"
        jobs.rollup_store_init(spark, spark.createDataFrame([], empty), out)
    noon, morning = records(0, 12), records(5, 9)
    for rows in (noon, morning + noon[:1]):
        spark.createDataFrame(rows, POST_MESSAGES_SCHEMA).write.mode("append").parquet(topic)
        jobs.run_available(start(topic_file_stream(spark, topic), out, state))
    assert count(spark, out) == 10


def test_times_must_have_their_platforms_form(spark):
    when = datetime.datetime(2026, 3, 1, 6, 30, 5)
    forms = [("2026-03-01T06:30:05Z", 1, when), ("2026-03-01T06:30:05", 1, None), ("2026-03-01T06:30:05+0000", 5, when),
             ("2026-03-01T06:30:05+0000x", 5, None), ("2026-3-01T06:30:05Z", 1, None), ("2026-02-30T06:30:05Z", 1, None),
             ("2026-03-01T6:30:05+0000", 5, None), ("Sun Mar 01 06:30:05 +0700 2026", None, when),
             ("Sun  Mar 1 06:30:05 x 2026 more", None, when), ("Sun mar 01 06:30:05 +0000 2026", None, None),
             ("Sun Mar 01 06:30:61 +0000 2026", None, None), ("Mar 01 06:30:05 +0000 2026", None, None)]
    df = spark.createDataFrame([(text, suffix) for text, suffix, _ in forms], "text string, suffix int")
    read = F.when(F.col("suffix") == 1, iso_time(F.col("text"), 1)).when(
        F.col("suffix") == 5, iso_time(F.col("text"), 5)).otherwise(spaced_time(F.col("text")))
    assert [r.t for r in df.select(read.cast("timestamp_ntz").alias("t")).collect()] == [want for *_, want in forms]
