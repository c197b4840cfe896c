"""Batch jobs over the post topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators import approx, arrivals, authors, fields, lateness, reports, rollup, texts
from postwave.operators.normalize import (
    POST_COLUMNS, accepted_posts, classify_posts, normalize_records, once_per_record, reject_records,
    rejected_records,
)
from postwave.sources.tables import read_table, read_topic, table_path
from postwave.sources.workspace import fresh_dir, write_table, written


def topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, table_path(folder, "post_messages"))


def posts(spark: SparkSession, folder: str, apply_offset: bool = False) -> DataFrame:
    """Normalised posts of the topic, one per distinct record."""
    return normalize_records(topic(spark, folder), apply_offset=apply_offset)


def posts_with_text(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts with their text; copies of a record are not removed."""
    return accepted_posts(classify_posts(topic(spark, folder), with_text=True), keep=("text",))


def normalize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Platform, event time, five-minute bucket and author of every accepted record."""
    return posts(spark, folder)


def reject_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the records that cannot be normalised, with the first failing reason."""
    path = fresh_dir(spark, "quarantine")
    return written(spark, reject_records(topic(spark, folder)), path)


def posts_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per platform, bucket and author."""
    return rollup.posts_per_author(posts(spark, folder))


def batch_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and distinct authors per two-second arrival window, platform and bucket."""
    return rollup.batch_deltas(posts(spark, folder))


def sliding_batch_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Deltas over ten-second arrival windows sliding every two seconds."""
    return rollup.sliding_batch_deltas(posts(spark, folder))


def rebuild_rollup_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: quarantine rejects and write the exact five-minute rollup as a new table.

    The topic is decoded once: one pass writes every distinct record split
    into accepted posts (narrow columns) and rejected records (with their
    text); the quarantine and the rollup are then built from that table.
    """
    out = fresh_dir(spark, "rollup-rebuild")
    classified = classify_posts(topic(spark, folder))
    rejected = F.col("reason").isNotNull()
    split = classified.select(
        "kafka_partition", "kafka_offset", "arrival_ts",
        F.when(rejected, F.col("value")).alias("value"),
        *POST_COLUMNS, "reason",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("status"),
    )
    write_table(once_per_record(split), f"{out}/records", partition_by=["status"])
    records = spark.read.schema(split.schema).parquet(f"{out}/records")
    write_table(
        records.where(F.col("status") == "rejected").select(
            "kafka_partition", "kafka_offset", "arrival_ts", "value", "reason"),
        f"{out}/quarantine",
    )
    accepted = records.where(F.col("status") == "accepted").select(*POST_COLUMNS)
    return written(spark, rollup.exact_rollup(accepted), f"{out}/rollup")


def rollup_hourly_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and exact distinct authors per platform and UTC hour."""
    return reports.hourly_rollup(posts(spark, folder))


def platform_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, exact distinct authors and active buckets per platform and UTC day."""
    return reports.daily_activity(posts(spark, folder))


def platform_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-history posts, authors and event-time range per platform."""
    return reports.platform_totals(posts(spark, folder))


def distinct_inflation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per bucket: exact distinct authors against the per-arrival-batch sum."""
    return rollup.distinct_inflation(posts(spark, folder))


def rollup_without_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute rollup counting each distinct message text once."""
    classified = classify_posts(topic(spark, folder))
    kept = accepted_posts(classified, keep=("value",))
    return rollup.rollup_distinct_values(kept)


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: rows, distinct records, landing copies and producer resends."""
    return reports.redelivery_report(topic(spark, folder))


# Per UTC arrival day: rows, distinct records, landing copies and resends, where
# a resend repeats the text of a record that arrived earlier (time, partition, offset).
REDELIVERY_SQL = """
WITH t AS (SELECT * FROM post_messages WHERE topic = 'social-posts'),
recs AS (
  SELECT kafka_partition, kafka_offset, min(arrival_ts) AS arrival_ts, min(value) AS value
  FROM t GROUP BY kafka_partition, kafka_offset
),
ranked AS (
  SELECT arrival_ts,
         CASE WHEN value IS NOT NULL
                   AND row_number() OVER (PARTITION BY value
                                          ORDER BY arrival_ts, kafka_partition, kafka_offset) > 1
              THEN 1 ELSE 0 END AS resend
  FROM recs
),
by_rows AS (SELECT CAST(arrival_ts AS DATE) AS day, count(*) AS "rows" FROM t GROUP BY 1),
by_records AS (
  SELECT CAST(arrival_ts AS DATE) AS day, count(*) AS records, sum(resend) AS resent
  FROM ranked GROUP BY 1
)
SELECT day, "rows", records, "rows" - records AS copies, CAST(resent AS BIGINT) AS resent
FROM by_rows JOIN by_records USING (day)
"""


def late_posts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and largest lateness per platform and lateness band."""
    return reports.lateness_report(posts(spark, folder))


def rejects_by_reason_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records per arrival day and reason."""
    classified = classify_posts(topic(spark, folder))
    keep = ("kafka_partition", "kafka_offset", "arrival_ts")
    return reports.rejects_by_reason_daily(once_per_record(rejected_records(classified, keep=keep)))


def top_authors_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most active authors per platform and day."""
    return reports.top_authors(posts(spark, folder))


def new_authors_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors per bucket split into first-seen and returning."""
    return reports.new_authors(posts(spark, folder))


def author_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, first and last post and active buckets per platform author."""
    return reports.author_summary(posts(spark, folder))


def rollup_apply_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rollup after converting stated UTC offsets to true UTC."""
    return rollup.exact_rollup(posts(spark, folder, apply_offset=True))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog distinct authors per platform bucket."""
    return approx.approx_distinct_authors(posts(spark, folder))


def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lateness median, p90 and p99 per platform."""
    return approx.lateness_quantiles(posts(spark, folder))


def approx_top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Authors with at least one percent of their platform's posts."""
    return approx.heavy_hitters(posts(spark, folder))



def forecast_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day posts per platform and bucket from daily and weekly patterns."""
    from postwave.operators.patterns import forecast_next_day
    return forecast_next_day(rollup.exact_rollup(posts(spark, folder)))


def anomalous_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Platform buckets far above their normal posts or posts per author."""
    from postwave.operators.patterns import anomalous_buckets as flag
    return flag(rollup.exact_rollup(posts(spark, folder)))


def silent_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which a platform's posts stopped arriving, and how far the others fell silent too."""
    return arrivals.silent_periods(posts(spark, folder))


def range_request_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from the newest post in each logged request's range to the request."""
    return arrivals.answer_freshness(read_table(spark, folder, "range_requests"), posts(spark, folder))


def author_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the authors first seen in a week, how many posted again in each later week."""
    return authors.weekly_retention(posts(spark, folder))


def suspected_bot_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Authors whose rhythm, hours and volume look like a machine's."""
    return authors.machine_like_authors(posts(spark, folder))


def coordinated_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Networks of authors who post the same text at nearly the same time."""
    return texts.coordinated_authors(posts_with_text(spark, folder))


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the ten words and hashtags whose number of authors rose most above the week before."""
    splits = read_table(spark, folder, "post_messages").rdd.getNumPartitions()
    return texts.trending_words(posts_with_text(spark, folder), tasks=8 * splits)


def nowcast_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Each bucket's final post count as foreseen at the moment it ended."""
    return lateness.nowcast_buckets(posts(spark, folder))


def incomplete_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that each logged request's answer lacked because they arrived late."""
    stored = written(spark, posts(spark, folder), fresh_dir(spark, "posts"))
    return lateness.incomplete_answers(read_table(spark, folder, "range_requests"), stored)


def topic_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the crawled JSON posts per platform, with their types, shares and dates."""
    return fields.field_profile(topic(spark, folder))
