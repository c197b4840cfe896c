"""What posts say: texts that many authors post at once, and words on the rise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions.text import py_split
from postwave.functions.time import utc_date
from postwave.operators.components import connected_components
from postwave.sources.workspace import fresh_dir, written

HOUR = 3600


def coordinated_authors(posts: DataFrame, least_words: int = 5) -> DataFrame:
    """Networks of authors who post the same text at most an hour apart.

    Case and white space of a text do not matter; texts of under ``least_words``
    words are too common to tell anything.  ``posts`` needs ``social_media, user_id,
    event_time, text``.  One row per linked author: its ``network`` (named after the
    first member), that network's number of ``authors``, and the number of
    ``texts`` that link this author to another.

    Posts shrink to one row per text, clock hour and author.  All authors of a
    text in one clock hour are linked, and those of the next hour are linked to
    them exactly if they are to one of its two latest authors.  So each row is
    compared with the two earliest and latest authors of its own and the adjoining
    hours, however many authors share the text.
    """
    spark = posts.sparkSession
    folder = fresh_dir(spark, "coordinated-authors")
    known = F.col("user_id").isNotNull() & ~((F.col("social_media") == "youtube") & (F.col("user_id") == "unknown"))
    words = posts.where(known).select(F.concat_ws(":", "social_media", "user_id").alias("author"),
                                      F.unix_seconds("event_time").alias("at"), py_split(F.lower("text")).alias("words"))
    seen = (words.where(F.size("words") >= least_words)
            .groupBy(F.md5(F.array_join("words", " ")).alias("text"), F.floor(F.col("at") / HOUR).alias("hour"), "author")
            .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    seen = written(spark, seen, f"{folder}/seen")

    def two(time: str, order) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("text", "hour").orderBy(order, "author"))
        return (seen.withColumn("rank", rank).where("rank <= 2")
                .select("text", "hour", F.col("author").alias("other"), F.col(time).alias("at")))
    earliest, latest = two("first", F.col("first")), two("last", F.col("last").desc())
    marks = (earliest.union(earliest.withColumn("hour", F.col("hour") - 1))
             .union(latest.withColumn("hour", F.col("hour") + 1)))
    near = F.col("at").between(F.col("first") - HOUR, F.col("last") + HOUR)
    links = seen.join(marks, ["text", "hour"]).where(near & (F.col("author") != F.col("other")))
    links = written(spark, links.select("author", "other", "text").distinct(), f"{folder}/links")

    members = connected_components(links.select(F.col("author").alias("a"), F.col("other").alias("b")))
    networks = members.groupBy("root").agg(F.min("node").alias("network"), F.count("*").alias("authors"))
    texts = links.groupBy(F.col("author").alias("node")).agg(F.count_distinct("text").alias("texts"))
    return members.join(networks, "root").join(texts, "node").select(
        F.substring_index("node", ":", 1).alias("social_media"),
        F.expr("substr(node, instr(node, ':') + 1)").alias("user_id"), "network", "authors", "texts")


def trending_words(posts: DataFrame, days_before: int = 7, top: int = 10, tasks: int = 8) -> DataFrame:
    """Per UTC day, the words whose number of authors rose most above any of the days before.

    A word is an unbroken run of letters, marks, digits and underscores with at
    least one letter, and a ``#`` or ``@`` directly before it belongs to it.  Case
    does not matter, and links are left out.  ``authors`` used the word that day;
    ``previous`` is the highest such number on the ``days_before`` days before.

    Posts move as they are, an author's day to one of ``tasks`` tasks, and only
    there fall into words; with more tasks for more posts, a task's memory stays
    the same.
    """
    plain = F.array_join(F.filter(py_split(F.col("text")), lambda piece: ~piece.contains("://")), " ")
    runs = F.regexp_extract_all(plain, F.lit(r"[#@]?[\p{L}\p{M}\p{Nd}_]++"), F.lit(0))
    words = F.array_distinct(F.transform(F.filter(runs, lambda run: run.rlike(r"\p{L}")), F.lower))
    day = utc_date(F.col("event_time"))
    author_day = ["day", "social_media", "user_id"]
    said = posts.select(day.alias("day"), "social_media", "user_id", words.alias("words")).where(F.size("words") > 0)
    uses = said.repartition(tasks, *author_day).select(*author_day, F.explode("words").alias("word")).distinct()
    daily = uses.groupBy("day", "word").agg(F.count("*").alias("authors"))
    before = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    daily = daily.withColumn("previous", F.coalesce(F.max("authors").over(before), F.lit(0).cast("long")))
    order = Window.partitionBy("day").orderBy((F.col("authors") - F.col("previous")).desc(), F.col("authors").desc(), "word")
    return (daily.where("authors > previous").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("day", "rank", "word", "authors", "previous"))
