"""The stored rollup: merging deltas, compaction, audits and validation.

The rollup table is keyed by (social_media, timestamp) and holds ``count``,
``unique_count``, ``created_at`` and ``updated_at``.  Streams never update it in
place: each micro-batch writes its delta rows under its own batch id, and a
reader (or a compaction) adds them to the base.  Rewriting a batch id replaces
its rows, so a batch replayed after a failure is added once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave import BUCKET_SECONDS, PLATFORMS
from postwave.operators.rollup import KEYS

ROLLUP_COLUMNS = ["social_media", "timestamp", "count", "unique_count", "created_at", "updated_at"]
BATCH = ["stream_name", "batch_id"]


def distinct_rows(stored: DataFrame) -> DataFrame:
    """Collapse rows stored twice as identical copies."""
    return stored.distinct()


def stamp_delta(delta: DataFrame, written_at=None) -> DataFrame:
    """Give delta rows a write time (default: now) as ``written_at``."""
    ts = F.current_timestamp() if written_at is None else F.lit(written_at).cast("timestamp")
    return delta.withColumn("written_at", ts)


def merge_rollup(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add delta measures into the stored rollup by key.

    ``stored`` has the rollup columns; ``deltas`` has the key, ``count``,
    ``unique_count`` and ``written_at`` (and optionally ``first_written_at``
    when a delta row already sums several writes).  New keys take their
    first write as ``created_at``; ``updated_at`` is the latest of the stored
    stamp and the writes that touched the key.  A union and one aggregation:
    no join.
    """
    first = F.col("first_written_at") if "first_written_at" in deltas.columns else F.col("written_at")
    base = stored.select(
        *KEYS, "count", "unique_count", "created_at", "updated_at",
        F.lit(True).alias("_stored"),
    )
    adds = deltas.select(
        *KEYS, "count", "unique_count",
        F.lit(None).cast("timestamp").alias("created_at"),
        F.col("written_at").alias("updated_at"),
        F.lit(False).alias("_stored"),
        first.alias("_first_write"),
    )
    base = base.withColumn("_first_write", F.lit(None).cast("timestamp"))
    merged = base.unionByName(adds).groupBy(*KEYS).agg(
        F.sum("count").alias("count"),
        F.sum("unique_count").alias("unique_count"),
        F.max("created_at").alias("_created"),
        F.min("_first_write").alias("_first_write"),
        F.max("updated_at").alias("updated_at"),
        F.max("_stored").alias("_stored"),
    )
    return merged.select(
        *KEYS, "count", "unique_count",
        F.when(F.col("_stored"), F.col("_created")).otherwise(F.col("_first_write")).alias("created_at"),
        "updated_at",
    )


def first_attempts(deltas: DataFrame) -> DataFrame:
    """Rows of each batch's earliest write attempt (a batch written twice counts once)."""
    w = Window.partitionBy(*BATCH)
    return (
        deltas.withColumn("_first", F.min("written_at").over(w))
        .where(F.col("written_at") == F.col("_first")).drop("_first")
    )


def compact(stored: DataFrame, deltas: DataFrame, folded: DataFrame = None) -> DataFrame:
    """Fold new streamed deltas into the stored rollup.

    Identical stored copies count once; each batch counts once, with its
    earliest write attempt; batches listed in ``folded`` (``stream_name,
    batch_id``) are already inside ``stored`` and are skipped, so compacting
    again with the same deltas changes nothing.
    """
    if folded is not None:
        deltas = deltas.join(folded.select(*BATCH), BATCH, "left_anti")
    return merge_rollup(distinct_rows(stored), first_attempts(deltas))


def folded_batches(deltas: DataFrame) -> DataFrame:
    """The (stream_name, batch_id) pairs a compaction folded in."""
    return deltas.select(*BATCH).distinct()


def delta_batch_audit(deltas: DataFrame) -> DataFrame:
    """Per stream: batches, rewritten batches, first-attempt rows and posts, write span."""
    per_batch = deltas.groupBy("stream_name", "batch_id").agg(
        F.count_distinct("written_at").alias("_attempts"),
        F.min("written_at").alias("_first"),
        F.max("written_at").alias("_last"),
    )
    batches = per_batch.groupBy("stream_name").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(F.when(F.col("_attempts") > 1, 1).otherwise(0)).alias("rewritten"),
        F.min("_first").alias("first_write"),
        F.max("_last").alias("last_write"),
    )
    rows = first_attempts(deltas).groupBy("stream_name").agg(
        F.count(F.lit(1)).alias("delta_rows"), F.sum("count").alias("posts")
    )
    out = batches.join(rows, "stream_name", "left").fillna(0, ["delta_rows", "posts"])
    return out.select(
        "stream_name", "batches", F.col("rewritten").cast("bigint").alias("rewritten"),
        "delta_rows", "posts", "first_write", "last_write",
    )


def validate_rollup(stored: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every (key, rule) some stored row breaks, with the number of rows breaking it.

    One aggregation per key counts its rows and, per rule, the rows breaking
    it; it aggregates partially before the shuffle, so even a key stored
    millions of times is never gathered in one place.
    """
    row_rules = {
        "unknown_platform": ~F.coalesce(F.col("social_media").isin(*PLATFORMS), F.lit(False)),
        "unaligned_bucket": F.pmod(F.unix_micros("timestamp"), F.lit(bucket_seconds * 1_000_000)) != 0,
        "bad_counts": (F.col("count") < 1) | (F.col("unique_count") < 1)
        | (F.col("unique_count") > F.col("count")),
        "bad_stamps": F.col("updated_at") < F.col("created_at"),
    }
    per_key = stored.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("duplicate_key"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(rule) for rule, cond in row_rules.items()],
    ).withColumn("duplicate_key", F.when(F.col("duplicate_key") > 1, F.col("duplicate_key")).otherwise(0))
    rules = ["duplicate_key", *row_rules]
    broken = per_key.select(*KEYS, F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows")) for r in rules
    ])).alias("_b"))
    return broken.select(*KEYS, "_b.rule", "_b.rows").where(F.col("rows") > 0)


def reconcile(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stored rollup against a rebuild, key by key; counts compared, distincts reported."""
    s = distinct_rows(stored.select(*KEYS, "count", "unique_count")).select(
        *KEYS, F.col("count").alias("stored_count"), F.col("unique_count").alias("stored_unique")
    )
    r = rebuilt.select(
        *KEYS, F.col("count").alias("rebuilt_count"), F.col("unique_count").alias("rebuilt_unique")
    )
    out = s.join(r, KEYS, "full_outer")
    status = (
        F.when(F.col("rebuilt_count").isNull(), F.lit("only_stored"))
        .when(F.col("stored_count").isNull(), F.lit("only_rebuilt"))
        .when(F.col("stored_count") == F.col("rebuilt_count"), F.lit("match"))
        .otherwise(F.lit("count_differs"))
    )
    return out.select(
        *KEYS, "stored_count", "stored_unique", "rebuilt_count", "rebuilt_unique", status.alias("status")
    )


def repair(stored: DataFrame, true: DataFrame) -> DataFrame:
    """The stored rollup with the figures that the topic says are true, and what was done to each key.

    ``true`` has the key, ``count`` and ``unique_count``.  A key the topic has but the
    store lacks is ``added``, one whose figures differ is ``corrected``; both are
    stamped with the time of the repair.  All others are ``kept`` as they are, also
    those the topic no longer holds posts of, so a second repair changes nothing.
    """
    known = distinct_rows(stored.select(*ROLLUP_COLUMNS)).withColumn("_stored", F.lit(True))
    true = true.select(*KEYS, F.col("count").alias("_count"), F.col("unique_count").alias("_unique"))
    both = known.join(true, KEYS, "full_outer")
    differs = F.col("_count").isNotNull() & ((F.col("count") != F.col("_count")) | (F.col("unique_count") != F.col("_unique")))
    action = F.when(F.col("_stored").isNull(), "added").when(differs, "corrected").otherwise("kept")
    changed, now = F.col("action") != "kept", F.current_timestamp()
    return both.withColumn("action", action).select(
        *KEYS, F.when(changed, F.col("_count")).otherwise(F.col("count")).alias("count"),
        F.when(changed, F.col("_unique")).otherwise(F.col("unique_count")).alias("unique_count"),
        F.when(F.col("action") == "added", now).otherwise(F.col("created_at")).alias("created_at"),
        F.when(changed, now).otherwise(F.col("updated_at")).alias("updated_at"), "action")
