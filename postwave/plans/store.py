"""Jobs over the stored rollup, the streamed deltas and the logged range requests."""

from pyspark.sql import DataFrame, SparkSession

from postwave.operators import query, store
from postwave.plans.posts import posts
from postwave.operators.rollup import additive_rollup, batch_deltas, exact_rollup
from postwave.sources.tables import read_table
from postwave.sources.workspace import fresh_dir, write_table, written

# The range the query_range job answers: one platform, 00:00 to 06:00 on 10 March 2026.
RANGE_PLATFORM = "twitter"
RANGE_START = "2026-03-10 00:00"
RANGE_END = "2026-03-10 06:00"


MEASURES = ["social_media", "timestamp", "count", "unique_count"]


def stored_rollup(spark: SparkSession, folder: str, columns=MEASURES) -> DataFrame:
    """The stored rollup's ``columns`` with identical copies collapsed.

    Copies are identical rows, so de-duplicating after the projection is
    exact and lets the scan read only the needed columns.
    """
    return store.distinct_rows(read_table(spark, folder, "rollup_snapshot").select(*columns))


def query_range(spark: SparkSession, folder: str, social_media: str = RANGE_PLATFORM,
                start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """One platform's stored buckets between two minutes, both ends included.

    The platform and time predicates are applied before de-duplication, so
    they reach the Parquet scan.
    """
    raw = read_table(spark, folder, "rollup_snapshot")
    return store.distinct_rows(query.query_range(raw, social_media, start, end))


def export_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each platform's stored rollup as one JSON array of triples."""
    return query.export_series(stored_rollup(spark, folder))


def answer_range_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Rows answering each logged range request, or its error."""
    return query.answer_requests(read_table(spark, folder, "range_requests"), stored_rollup(spark, folder))


def export_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Status and JSON document of each logged range request."""
    return query.render_answers(answer_range_requests(spark, folder))


def compact_rollup_store(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the streamed deltas into the stored rollup as a new table, recording the folded batches."""
    deltas = read_table(spark, folder, "rollup_deltas")
    out = fresh_dir(spark, "rollup-compacted")
    compacted = store.compact(read_table(spark, folder, "rollup_snapshot"), deltas)
    result = written(spark, compacted.select(*store.ROLLUP_COLUMNS), f"{out}/rollup")
    write_table(store.folded_batches(deltas), f"{out}/folded_batches")
    return result


def delta_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream: batches, rewrites, first-attempt rows and posts, write span."""
    return store.delta_batch_audit(read_table(spark, folder, "rollup_deltas"))


def validate_rollup_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every breach of the stored rollup's rules."""
    return store.validate_rollup(read_table(spark, folder, "rollup_snapshot"))


def reconcile_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rollup against a rebuild from the topic, bucket by bucket."""
    rebuilt = exact_rollup(posts(spark, folder))
    return store.reconcile(read_table(spark, folder, "rollup_snapshot"), rebuilt)


def repair_rollup_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored rollup anew with lost or doubled writes put right from the topic."""
    true = additive_rollup(batch_deltas(posts(spark, folder)))
    repaired = store.repair(read_table(spark, folder, "rollup_snapshot"), true)
    return written(spark, repaired, fresh_dir(spark, "rollup-repaired"))


# DuckDB statements of the store jobs, over tables registered under their names.

# The stored rollup with every counted streamed delta added in.
COMPACTED_ROLLUP_SQL = """
WITH stored AS (SELECT DISTINCT * FROM rollup_snapshot),
firsts AS (SELECT stream_name, batch_id, min(written_at) AS w FROM rollup_deltas GROUP BY 1, 2),
counted AS (
  SELECT d.* FROM rollup_deltas d
  JOIN firsts f ON d.stream_name = f.stream_name AND d.batch_id = f.batch_id AND d.written_at = f.w),
added AS (
  SELECT social_media, "timestamp", sum("count") AS c, sum(unique_count) AS u,
         min(written_at) AS first_w, max(written_at) AS last_w
  FROM counted GROUP BY 1, 2)
SELECT coalesce(s.social_media, a.social_media) AS social_media,
       coalesce(s."timestamp", a."timestamp") AS "timestamp",
       coalesce(s."count", 0) + coalesce(a.c, 0) AS "count",
       coalesce(s.unique_count, 0) + coalesce(a.u, 0) AS unique_count,
       coalesce(s.created_at, a.first_w) AS created_at,
       CASE WHEN a.last_w IS NULL OR s.updated_at > a.last_w THEN s.updated_at ELSE a.last_w END AS updated_at
FROM stored s FULL OUTER JOIN added a
  ON s.social_media = a.social_media AND s."timestamp" = a."timestamp"
"""

# Per stream: batches, rewritten batches, first-attempt rows and posts, write span.
DELTA_AUDIT_SQL = """
WITH b AS (
  SELECT stream_name, batch_id, count(DISTINCT written_at) AS n,
         min(written_at) AS f, max(written_at) AS l
  FROM rollup_deltas GROUP BY 1, 2),
r AS (
  SELECT d.stream_name, count(*) AS delta_rows, sum(d."count") AS posts
  FROM rollup_deltas d JOIN b
    ON d.stream_name = b.stream_name AND d.batch_id = b.batch_id AND d.written_at = b.f
  GROUP BY 1)
SELECT b.stream_name, count(*) AS batches, sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS rewritten,
       any_value(r.delta_rows) AS delta_rows, any_value(r.posts) AS posts,
       min(f) AS first_write, max(l) AS last_write
FROM b JOIN r ON b.stream_name = r.stream_name
GROUP BY b.stream_name
"""

# Every (key, rule) a stored row breaks.
ROLLUP_BREACHES_SQL = """
WITH t AS (SELECT *, count(*) OVER (PARTITION BY social_media, "timestamp") AS copies FROM rollup_snapshot),
broken AS (
  SELECT social_media, "timestamp", 'duplicate_key' AS rule FROM t WHERE copies > 1
  UNION ALL
  SELECT social_media, "timestamp", 'unknown_platform' FROM t
  WHERE social_media IS NULL OR social_media NOT IN ('twitter', 'facebook', 'instagram', 'youtube')
  UNION ALL
  SELECT social_media, "timestamp", 'unaligned_bucket' FROM t WHERE epoch_us("timestamp") % 300000000 <> 0
  UNION ALL
  SELECT social_media, "timestamp", 'bad_counts' FROM t
  WHERE "count" < 1 OR unique_count < 1 OR unique_count > "count"
  UNION ALL
  SELECT social_media, "timestamp", 'bad_stamps' FROM t WHERE updated_at < created_at)
SELECT social_media, "timestamp", rule, count(*) AS "rows" FROM broken GROUP BY 1, 2, 3
"""

# Twitter buckets stored between 2026-03-10 00:00 and 06:00 UTC, both ends included.
RANGE_ROWS_SQL = """
SELECT "timestamp", "count", unique_count
FROM (SELECT DISTINCT * FROM rollup_snapshot)
WHERE social_media = 'twitter'
  AND "timestamp" BETWEEN TIMESTAMPTZ '2026-03-10 00:00:00+00' AND TIMESTAMPTZ '2026-03-10 06:00:00+00'
"""

# One JSON array of [bucket, posts, authors] triples per platform.
SERIES_SQL = """
SELECT social_media,
       '[' || string_agg('["' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') || '", '
                         || "count" || ', ' || unique_count || ']', ', ' ORDER BY "timestamp") || ']' AS series
FROM (SELECT DISTINCT * FROM rollup_snapshot)
GROUP BY social_media
"""
