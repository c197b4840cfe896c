"""Jobs over the chunk-feed and poll-feed captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.time import utc_date
from postwave.operators import feeds
from postwave.operators.normalize import accepted_posts, classify_posts
from postwave.operators.rollup import exact_rollup
from postwave.sources.tables import read_table
from postwave.sources.workspace import fresh_dir, write_table, written


def publish_valid_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Forward every chunk that is one complete JSON value, unchanged, as one message each."""
    kept = feeds.keep_valid_chunks(read_table(spark, folder, "feed_chunks"))
    out = fresh_dir(spark, "chunk-messages")
    return written(spark, kept.select("chunk_id", "feed_id", "value"), out)


def chunk_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks captured, kept and dropped per feed and hour."""
    return feeds.chunk_feed_health(read_table(spark, folder, "feed_chunks"))


def chunk_feed_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Kept chunks, normalised and rolled up with exact distinct authors."""
    kept = feeds.keep_valid_chunks(read_table(spark, folder, "feed_chunks"))
    return exact_rollup(accepted_posts(classify_posts(kept), keep=("chunk_id",)))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "poll_lines").select("feed_id", "poll_id", "line_no", "line", "polled_at")


def assemble_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll's body rebuilt from its captured lines."""
    return feeds.assemble_polls(_lines(spark, folder)).select("feed_id", "poll_id", "lines", "body")


# One row per poll: its non-empty lines in line order, counted, and joined with
# no separator after stripping each of Unicode white space.
POLL_BODIES_SQL = r"""
WITH l AS (SELECT DISTINCT feed_id, poll_id, line_no, line FROM poll_lines)
SELECT feed_id, poll_id,
       count(*) FILTER (WHERE line <> '') AS lines,
       coalesce(string_agg(
         regexp_replace(line,
           '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'
           || '|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g'),
         '' ORDER BY line_no) FILTER (WHERE line <> ''), '') AS body
FROM l
GROUP BY feed_id, poll_id
"""


def poll_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll's status (kept, replay, unrepairable) and the posts it yields."""
    return feeds.poll_status(_lines(spark, folder)).select("feed_id", "poll_id", "status", "posts")


def publish_polled_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One message per post of each kept poll; unrepairable polls are reported beside it."""
    out = fresh_dir(spark, "poll-messages")
    status = feeds.poll_status(_lines(spark, folder))
    write_table(status.where(F.col("status") == "unrepairable").select("feed_id", "poll_id", "body"),
                f"{out}/unrepairable")
    return written(spark, feeds.explode_polls(status), f"{out}/messages")


def poll_feed_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of the poll feed, normalised and rolled up with exact distinct authors."""
    messages = feeds.explode_polls(feeds.poll_status(_lines(spark, folder)))
    return exact_rollup(accepted_posts(classify_posts(messages), keep=("poll_id", "position")))


def incremental_replay_suppression(spark: SparkSession, folder: str) -> DataFrame:
    """The poll bridge run once per UTC day of polls, carrying each feed's last head between runs.

    Lines are first staged by the UTC day of their poll's first capture, so
    each run reads only its own day.  A run sees its polls plus the heads
    written by the run before, and writes its posts and the heads for the
    next run in one committed write of its own folder.  The output is the
    posts of every run.  The day list is a handful of dates; each run is a
    distributed job.
    """
    out = fresh_dir(spark, "poll-incremental")
    lines = _lines(spark, folder)
    poll_day = lines.groupBy("poll_id").agg(utc_date(F.min("polled_at")).alias("_day"))
    staged = written(spark, lines.join(poll_day, "poll_id"), f"{out}/by_day", partition_by=["_day"])
    days = sorted(r["_day"] for r in staged.select("_day").distinct().collect())
    if not days:
        return feeds.explode_polls(feeds.poll_status(lines))
    carried = None
    for i, day in enumerate(days):
        todays = staged.where(F.col("_day") == F.lit(day)).drop("_day")
        run = f"{out}/runs/run={i}"
        write_table(feeds.incremental_poll_run(feeds.assemble_polls(todays), carried), run, partition_by=["kind"])
        carried = spark.read.parquet(f"{run}/kind=head").select("feed_id", "head")
    runs = spark.read.parquet(f"{out}/runs").where(F.col("kind") == "post")
    return runs.select("feed_id", "poll_id", "position", "value")
