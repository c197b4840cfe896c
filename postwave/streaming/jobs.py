"""Streaming jobs over the post topic.

All sinks are idempotent by micro-batch id: ``foreachBatch`` writes each batch
under ``batch_id=<id>`` with overwrite, so a batch Spark replays after a
failure replaces its own rows instead of adding them twice, and the file sink
keeps its own commit log.  Checkpoints live under the job's folder; starting
a job again on the same folder resumes from its checkpoint.
"""

import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.time import floor_to_bucket, utc_date
from postwave.operators.normalize import REASONS, accepted_posts, classify_posts, rejected_records
from postwave.operators.rollup import KEYS, arrival_window, batch_deltas
from postwave.operators.store import ROLLUP_COLUMNS, distinct_rows, merge_rollup, stamp_delta
from postwave.sources.tables import POST_TOPIC, RECORD_KEY, spread
from postwave.streaming.preview import first_rows_per_batch

# Without a trigger of its own, a job takes what the source holds and stops.
AVAILABLE_NOW = {"availableNow": True}

RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts"]


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _overwrite(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_dir(root, batch_id))


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders under ``root`` (with their ``batch_id``), or an empty frame before the first batch."""
    schema = f"{schema}, batch_id int"
    try:
        return spark.read.schema(schema).parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def records_once(stream: DataFrame) -> DataFrame:
    """Drop landing copies (same partition and offset), however late or out of order they arrive.

    There is no watermark, as it would also drop records that are only late (a
    lagging partition, a backfill).  The state therefore holds one small key per
    record; a long-running job should keep it in the RocksDB state store.
    """
    return stream.dropDuplicates(RECORD_KEY)


def run_available(query) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ landing

def land_topic(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
               topic: str = POST_TOPIC):
    """Land the topic as a raw table partitioned by arrival date, each record once.

    Values are kept byte for byte, nulls included; nothing is parsed.  The
    landed table keeps the topic column, so it can be read like the topic.
    """
    landed = records_once(stream).select(
        F.lit(topic).alias("topic"), *RECORD_COLUMNS, "value",
        utc_date(F.col("arrival_ts")).alias("arrival_date"),
    )
    return (
        landed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("arrival_date")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(out)
    )


# --------------------------------------------------- normalised posts stream

def normalized_posts_sink(out: str):
    """``foreachBatch`` writer of the posts table and the quarantine, copies removed within the batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_posts(spread(batch)).persist()
        try:
            _overwrite(accepted_posts(classified).distinct(), f"{out}/posts", batch_id)
            _overwrite(rejected_records(classified).distinct(), f"{out}/quarantine", batch_id)
        finally:
            classified.unpersist()
    return write


def stream_normalized(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Topic -> normalised posts table plus quarantine.

    Nothing is dropped for its age or its arrival order: the stream keeps no
    state, and copies of a record landing in different batches (identical
    rows) are removed when the tables are read.
    """
    return (
        stream.writeStream.foreachBatch(normalized_posts_sink(out))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def read_normalized(spark: SparkSession, out: str) -> DataFrame:
    cols = "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, social_media string, " \
           "event_time timestamp, timestamp timestamp, user_id string"
    return _read_batches(spark, f"{out}/posts", cols).drop("batch_id").distinct()


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    cols = "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string, reason string"
    return _read_batches(spark, f"{out}/quarantine", cols).drop("batch_id").distinct()


# ------------------------------------------------- additive rollup (live job)

WINDOW_SCHEMA = "window_start timestamp, social_media string, timestamp timestamp, user_id string, " \
                "posts bigint, written_at timestamp, stream_name string, day date"
DAY_SCHEMA = "social_media string, timestamp timestamp, count bigint, unique_count bigint, first_written_at timestamp, " \
             "written_at timestamp, last_batch int, stream_name string, day date"


def rollup_store_init(spark: SparkSession, stored: DataFrame, store: str) -> None:
    """Seed a rollup store with a stored rollup (identical copies once)."""
    distinct_rows(stored.select(*ROLLUP_COLUMNS)).write.mode("errorifexists").parquet(f"{store}/seed")


def _stream_dir(root: str, stream_name: str) -> str:
    return f"{root}/stream_name={quote(stream_name, safe='')}"


def ingest_sink(store: str, stream_name: str, preview: int = 0):
    """``foreachBatch`` writer of the live rollup.

    Skips empty batches and quarantines rejects.  Accepted posts are counted
    per two-second arrival window, platform, bucket and author, and written
    under the batch id.  Keeping the author level makes the result
    independent of how micro-batches cut the arrival windows: a window split
    over two micro-batches is merged exactly when the store is read.  Several
    streams may feed one store; each needs a name and a checkpoint of its own.
    With ``preview`` > 0 the first delta rows of each of the batch's arrival
    windows are written as well, so that one can watch what comes in.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        classified = classify_posts(spread(batch)).persist()
        try:
            _overwrite(rejected_records(classified), _stream_dir(f"{store}/quarantine", stream_name), batch_id)
            posts = accepted_posts(classified).withColumn(
                "window_start", arrival_window(F.col("arrival_ts")))
            per_author = posts.groupBy("window_start", *KEYS, "user_id").agg(
                F.count(F.lit(1)).alias("posts"))
            stamped = stamp_delta(per_author).select(
                "window_start", *KEYS, "user_id", "posts", "written_at",
                utc_date(F.col("window_start")).alias("day"))
            stamped.write.mode("overwrite").partitionBy("day").parquet(
                _batch_dir(_stream_dir(f"{store}/windows", stream_name), batch_id))
            if preview:
                first = first_rows_per_batch(window_deltas_by_window(per_author), preview)
                _overwrite(first, _stream_dir(f"{store}/previews", stream_name), batch_id)
        finally:
            classified.unpersist()
    return write


def ingest_rollup(stream: DataFrame, store: str, checkpoint: str, stream_name: str = "rollup-main",
                  trigger: dict | None = None, dedupe: bool = True,
                  preview: int = 0):
    """Start the live rollup into ``store``.

    ``dedupe`` drops landing copies of topic records; turn it off when the
    source is an already de-duplicated landed table replayed out of order.
    """
    source = records_once(stream) if dedupe else stream
    writer = (
        source.writeStream.foreachBatch(ingest_sink(store, stream_name, preview))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def window_deltas_by_window(windows: DataFrame) -> DataFrame:
    """Per arrival window, platform and bucket: posts and distinct authors."""
    per_author = windows.groupBy("window_start", *KEYS, "user_id").agg(F.sum("posts").alias("posts"))
    return per_author.groupBy("window_start", *KEYS).agg(
        F.sum("posts").alias("count"), F.count(F.lit(1)).alias("unique_count"))


def window_deltas(windows: DataFrame, *by: str) -> DataFrame:
    """Each stream's arrival-window deltas, summed per bucket (and ``by``), from author-level rows of any number of batches."""
    window = ["stream_name", "day", "window_start", *KEYS]
    per_author = windows.groupBy(*window, "user_id").agg(
        F.sum("posts").alias("posts"), F.min("written_at").alias("_first"),
        F.max("written_at").alias("_last"))
    per_window = per_author.groupBy(*window).agg(
        F.sum("posts").alias("count"), F.count(F.lit(1)).alias("unique_count"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    return per_window.groupBy(*by, *KEYS).agg(
        F.sum("count").alias("count"), F.sum("unique_count").alias("unique_count"),
        F.min("_first").alias("first_written_at"), F.max("_last").alias("written_at"))


def _windows_and_last_batches(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """Author-level rows, and the last batch of each stream that touched each arrival day."""
    windows = _read_batches(spark, f"{store}/windows", WINDOW_SCHEMA)
    return windows, windows.groupBy("stream_name", "day").agg(F.max("batch_id").alias("last_batch"))


STORED_SCHEMA = "social_media string, timestamp timestamp, count bigint, unique_count bigint, " \
                "created_at timestamp, updated_at timestamp"
PREVIEW_SCHEMA = "window_start timestamp, rank int, social_media string, timestamp timestamp, count bigint, unique_count bigint"


def read_previews(spark: SparkSession, store: str) -> DataFrame:
    """What each batch of each stream showed of its deltas."""
    return _read_batches(spark, f"{store}/previews", f"{PREVIEW_SCHEMA}, stream_name string")


def preview_sink(out: str, n: int):
    """``foreachBatch`` writer of the first ``n`` delta rows of each of the batch's arrival windows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        posts = accepted_posts(classify_posts(spread(batch))).distinct()
        _overwrite(first_rows_per_batch(batch_deltas(posts), n), out, batch_id)
    return write


def preview_stream(stream: DataFrame, out: str, checkpoint: str, n: int = 10, trigger: dict | None = None):
    """Write each batch's preview; exact if no arrival window is split over two batches."""
    return (
        stream.writeStream.foreachBatch(preview_sink(out, n))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def read_preview_stream(spark: SparkSession, out: str) -> DataFrame:
    """Previews of all batches."""
    return _read_batches(spark, out, PREVIEW_SCHEMA).drop("batch_id")


def arrival_days(spark: SparkSession, store: str) -> tuple[datetime.date | None, datetime.date | None]:
    """First and last arrival day in the store."""
    return tuple(_windows_and_last_batches(spark, store)[1].agg(F.min("day"), F.max("day")).first())


def compact_days(spark: SparkSession, store: str, first: datetime.date, last: datetime.date) -> None:
    """Sum up the arrival days from ``first`` to ``last``, so that reading them takes no author-level rows.

    Arrival windows never cross midnight, so a day's sum is exact.  If more
    records of a day arrive later, readers go back to its author-level rows
    until the day is compacted again.
    """
    windows, batches = _windows_and_last_batches(spark, store)
    deltas = window_deltas(windows.where(F.col("day").between(F.lit(first), F.lit(last))), "stream_name", "day")
    (deltas.join(batches, ["stream_name", "day"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("stream_name", "day").parquet(f"{store}/days"))


def read_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The store's current rollup: its seed, the compacted days and the arrival windows of all other days."""
    windows, batches = _windows_and_last_batches(spark, store)
    days = _read_batches(spark, f"{store}/days", DAY_SCHEMA)
    key = ["stream_name", "day", "last_batch"]
    current = days.join(batches, key, "left_semi")
    other = batches.join(days.select(*key).distinct(), key, "left_anti")
    deltas = window_deltas(windows.join(other, ["stream_name", "day"], "left_semi"))
    return merge_rollup(spark.read.schema(STORED_SCHEMA).parquet(f"{store}/seed"), deltas.unionByName(current.select(deltas.columns)))


# ------------------------------------------------ exact rollup (running totals)

AUTHOR_SCHEMA = "social_media string, timestamp timestamp, user_id string, posts bigint, day date"
DAYS_SCHEMA = "day date, version int"


def exact_sink(store: str):
    """``foreachBatch`` writer of exact running totals.

    The store keeps one merged table of (platform, bucket, author) post counts for
    each bucket day.  A batch adds its posts to the tables of the days it touches,
    writes them as their new versions, and lists every day's newest version.  So it
    reads no more than those days' tables, however many batches came before, and a
    batch that is run again starts from the versions it saw the first time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = classify_posts(spread(batch)).persist()
        try:
            _overwrite(rejected_records(classified), f"{store}/quarantine", batch_id)
            fresh = exact_rollup_input(accepted_posts(classified))
            versions = _versions(spark, store, batch_id - 1)
            touched = fresh.select("day").distinct()
            merged = (_author_days(spark, store, versions.join(touched, "day", "left_semi"))
                      .unionByName(fresh).groupBy("day", *KEYS, "user_id").agg(F.sum("posts").alias("posts")))
            merged.write.mode("overwrite").partitionBy("day").parquet(_batch_dir(f"{store}/authors", batch_id))
            touched = touched.select("day", F.lit(batch_id).cast("int").alias("version"))
            _overwrite(versions.join(touched, "day", "left_anti").unionByName(touched).coalesce(1),
                       f"{store}/versions", batch_id)
        finally:
            classified.unpersist()
    return write


def _versions(spark: SparkSession, store: str, batch_id: int | None = None) -> DataFrame:
    """Each day's newest version after ``batch_id`` (or the last batch): one row per bucket day."""
    listed = _read_batches(spark, f"{store}/versions", DAYS_SCHEMA)
    if batch_id is None:
        return listed.groupBy("day").agg(F.max("version").alias("version"))
    return listed.where(F.col("batch_id") == batch_id).drop("batch_id")


def _author_days(spark: SparkSession, store: str, versions: DataFrame) -> DataFrame:
    """Author counts of the given versions of days."""
    authors = _read_batches(spark, f"{store}/authors", AUTHOR_SCHEMA)
    return authors.join(F.broadcast(versions.withColumnRenamed("version", "batch_id")), ["day", "batch_id"]).drop("batch_id")


def exact_rollup_input(posts: DataFrame) -> DataFrame:
    """Per (platform, bucket, author): the batch's posts, with the bucket's UTC day."""
    return (
        posts.groupBy(*KEYS, "user_id").agg(F.count(F.lit(1)).alias("posts"))
        .withColumn("day", utc_date(F.col("timestamp")))
    )


def ingest_exact(stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Start the exact-distinct rollup; late posts of any age update their bucket."""
    return (
        records_once(stream).writeStream.foreachBatch(exact_sink(store))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def read_exact(spark: SparkSession, store: str) -> DataFrame:
    """Posts and distinct authors per (platform, bucket) after the last batch."""
    return _author_days(spark, store, _versions(spark, store)).groupBy(*KEYS).agg(
        F.sum("posts").alias("count"), F.count(F.lit(1)).alias("unique_count"))


# ------------------------------------------------------ quarantine monitor

def rejects_monitor_sink(out: str):
    """``foreachBatch`` writer of per-hour record and reject counts for the batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_posts(spread(batch))
        hourly = classified.withColumn("hour_start", floor_to_bucket(F.col("arrival_ts"), 3600))
        counts = hourly.groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("records"),
            *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        )
        _overwrite(counts, out, batch_id)
    return write


def monitor_rejects(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    return (
        records_once(stream).writeStream.foreachBatch(rejects_monitor_sink(out))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def read_rejects_monitor(spark: SparkSession, out: str) -> DataFrame:
    """Rejects per reason and arrival hour with their share of the hour's records."""
    schema = "hour_start timestamp, records bigint, " + ", ".join(f"{r} bigint" for r in REASONS)
    counts = _read_batches(spark, out, schema).groupBy("hour_start").agg(
        F.sum("records").alias("_all"), *[F.sum(r).alias(r) for r in REASONS]
    )
    stack = F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("records")) for r in REASONS
    ])).alias("_r")
    out = counts.select("hour_start", "_all", stack).select("_r.reason", "hour_start", "_r.records", "_all")
    return out.where(F.col("records") > 0).select(
        "reason", "hour_start", "records", (F.col("records") / F.col("_all")).alias("share")
    )


# ------------------------------------------------- event-time watermark rollup

TOTAL_SCHEMA = "social_media string, timestamp timestamp, count bigint, unique_count bigint"

def watermarked_rollup(stream: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes",
                       width: str = "5 minutes", trigger: dict | None = None):
    """Exact rollup that closes buckets at an event-time watermark.

    Posts for buckets the watermark has passed are dropped; each bucket is
    written once, when it closes (append mode, two chained aggregations).
    """
    posts = accepted_posts(classify_posts(stream))
    posts = posts.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(RECORD_KEY)
    per_author = posts.groupBy(F.window("event_time", width).alias("bucket"), "social_media", "user_id").agg(
        F.count(F.lit(1)).alias("posts")
    )
    rolled = per_author.groupBy("bucket", "social_media").agg(
        F.sum("posts").alias("count"), F.count(F.lit(1)).alias("unique_count")
    ).select("social_media", F.col("bucket.start").alias("timestamp"), "count", "unique_count")
    return (
        rolled.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start(out)
    )

