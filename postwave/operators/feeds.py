"""Clean-up of the two HTTP feeds before their posts reach the topic.

*Chunk feed*: each captured chunk should be one JSON post; chunks that are not
exactly one JSON value (split or concatenated posts, stray commas or brackets,
white space only) are dropped.

*Poll feed*: each poll is a pretty-printed JSON array cut off after the last
property line of a post.  Lines are joined into a body; a poll whose first
five non-empty lines equal those of the feed's previous poll is a replay and
dropped whole; otherwise ``}]`` closes the array (or the body is already a
complete array) and each element becomes one message.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions.json import is_json_array, is_one_json_value
from postwave.functions.text import PY_WS, json_strip
from postwave.functions.time import floor_to_bucket

HEAD_LINES = 5

# Polls are compared with their predecessor inside blocks of this many poll
# ids, so no single task has to order a whole feed's history.
POLL_BLOCK = 100_000


# ---------------------------------------------------------------- chunk feed

def chunk_is_kept(value) -> "F.Column":
    """True when the chunk, less surrounding JSON white space, is one strict JSON value."""
    return is_one_json_value(json_strip(value))


def keep_valid_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks that are exactly one JSON value, unchanged."""
    return chunks.where(chunk_is_kept(F.col("value")))


def chunk_feed_health(chunks: DataFrame) -> DataFrame:
    """Chunks captured, kept and dropped per feed and UTC hour of capture."""
    kept = F.when(chunk_is_kept(F.col("value")), 1).otherwise(0)
    out = (
        chunks.withColumn("hour_start", floor_to_bucket(F.col("received_at"), 3600))
        .withColumn("_kept", kept)
        .groupBy("feed_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("chunks"), F.sum("_kept").alias("kept"))
    )
    return out.withColumn("dropped", F.col("chunks") - F.col("kept"))


# ----------------------------------------------------------------- poll feed

def assemble_polls(lines: DataFrame) -> DataFrame:
    """One row per poll: non-empty lines in order, their count, body and head.

    ``body`` joins the lines, each stripped of surrounding white space, with no
    separator; ``head`` is the first five non-empty lines as received, padded
    with ``''``.  Repeated captures of the same (poll, line) collapse to one.
    A poll is one HTTP response, so its lines are gathered in one row.
    """
    entry = F.when(F.col("line") != "", F.struct("line_no", "line"))
    polls = lines.groupBy("feed_id", "poll_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(entry))).alias("_entries")
    )
    text = F.transform("_entries", lambda e: e["line"])
    polls = polls.select("feed_id", "poll_id", text.alias("_lines"))
    stripped = F.transform("_lines", lambda x: F.regexp_replace(x, rf"^{PY_WS}+|{PY_WS}+\z", ""))
    head = F.slice("_lines", 1, HEAD_LINES)
    pad = F.array_repeat(F.lit(""), F.lit(HEAD_LINES) - F.size(head))
    return polls.select(
        "feed_id", "poll_id",
        F.size("_lines").cast("bigint").alias("lines"),
        F.array_join(stripped, "").alias("body"),
        F.concat(head, pad).alias("head"),
    )


def previous_heads(polls: DataFrame, carried: DataFrame = None, block: int = POLL_BLOCK) -> DataFrame:
    """Add ``prev_head``: the head of the feed's previous poll (by poll_id).

    The previous poll is found with ``lag`` inside blocks of ``block`` poll
    ids; the first poll of a block takes the last head of the feed's previous
    non-empty block, found on a table with one row per block.  ``carried``
    (``feed_id, head``) gives each feed's head from before these polls, for
    incremental runs; without it the first poll's predecessor is five ``''``.
    """
    empty = F.array_repeat(F.lit(""), HEAD_LINES)
    blocked = polls.withColumn("_block", F.floor(F.col("poll_id") / F.lit(block)))
    in_block = Window.partitionBy("feed_id", "_block").orderBy("poll_id")
    blocked = blocked.withColumn("prev_head", F.lag("head").over(in_block))
    lasts = blocked.groupBy("feed_id", "_block").agg(F.max_by("head", "poll_id").alias("_last"))
    by_block = Window.partitionBy("feed_id").orderBy("_block")
    lasts = lasts.withColumn("_before", F.lag("_last").over(by_block))
    if carried is not None:
        lasts = lasts.join(carried.withColumnRenamed("head", "_carried"), "feed_id", "left")
        before = F.coalesce("_before", "_carried", empty)
    else:
        before = F.coalesce("_before", empty)
    lasts = lasts.select("feed_id", "_block", before.alias("_before"))
    out = blocked.join(lasts, ["feed_id", "_block"])
    return out.withColumn("prev_head", F.coalesce("prev_head", "_before")).drop("_block", "_before")


def repair_polls(polls: DataFrame) -> DataFrame:
    """Add ``status`` (kept / replay / unrepairable), the repaired ``array`` and ``posts``.

    A poll with at least six non-empty lines whose head equals the previous
    head is a replay.  Otherwise the array is ``body + '}]'`` when that is a
    valid JSON array, else the body itself when it is one.
    """
    closed = F.concat("body", F.lit("}]"))
    array = F.when(is_json_array(closed), closed).when(is_json_array(F.col("body")), F.col("body"))
    replay = (F.col("lines") >= HEAD_LINES + 1) & (F.col("head") == F.col("prev_head"))
    out = polls.withColumn("array", F.when(~replay, array))
    status = (
        F.when(replay, F.lit("replay"))
        .when(F.col("array").isNull(), F.lit("unrepairable"))
        .otherwise(F.lit("kept"))
    )
    posts = F.when(F.col("array").isNotNull(), F.json_array_length("array")).otherwise(0)
    return out.withColumn("status", status).withColumn("posts", posts.cast("bigint"))


def poll_status(lines: DataFrame, carried: DataFrame = None) -> DataFrame:
    """Assemble, compare with the previous poll and repair: one row per poll."""
    return repair_polls(previous_heads(assemble_polls(lines), carried))


def explode_polls(repaired: DataFrame) -> DataFrame:
    """One message per element of each kept poll's array, with its position from 0."""
    kept = repaired.where(F.col("status") == "kept")
    elements = F.try_variant_get(F.parse_json("array"), "$", "array<variant>")
    out = kept.select("feed_id", "poll_id", F.posexplode(elements).alias("position", "_element"))
    return out.select(
        "feed_id", "poll_id", F.col("position").cast("bigint").alias("position"),
        F.to_json("_element").alias("value"),
    )


def last_heads(polls_with_heads: DataFrame) -> DataFrame:
    """Each feed's latest head (by poll_id), to carry into the next incremental run."""
    return polls_with_heads.groupBy("feed_id").agg(F.max_by("head", "poll_id").alias("head"))


def incremental_poll_run(assembled: DataFrame, carried: DataFrame = None) -> DataFrame:
    """One incremental run of the poll bridge: its posts and the heads to carry, as one table.

    Rows with ``kind = 'post'`` are the run's messages; rows with ``kind =
    'head'`` give each feed's latest head after the run, feeds without polls
    in it keeping their ``carried`` head.  Writing both in one table commits
    them together, so a failed run leaves nothing behind and a rerun replaces
    both.  ``assembled`` is the run's polls from ``assemble_polls``.
    """
    posts = explode_polls(repair_polls(previous_heads(assembled, carried)))
    heads = last_heads(assembled.select("feed_id", "poll_id", "head"))
    if carried is not None:
        kept = carried.join(heads.select("feed_id"), "feed_id", "left_anti")
        heads = heads.unionByName(kept.select("feed_id", "head"))
    none = {"poll_id": "bigint", "position": "bigint", "value": "string", "head": "array<string>"}
    posts = posts.select(F.lit("post").alias("kind"), "feed_id", "poll_id", "position", "value",
                         F.lit(None).cast(none["head"]).alias("head"))
    heads = heads.select(F.lit("head").alias("kind"), "feed_id",
                         *(F.lit(None).cast(none[c]).alias(c) for c in ("poll_id", "position", "value")),
                         "head")
    return posts.unionByName(heads)
