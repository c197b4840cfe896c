"""How authors behave over time: weekly retention, and authors who post like machines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions.time import utc_date

AUTHOR = ["social_media", "user_id"]
NIGHT_HOURS = 6


def week_start(day: Column) -> Column:
    """Monday of the week of a date."""
    return F.date_sub(day, F.pmod(F.unix_date(day) + 3, F.lit(7)))


def weekly_retention(posts: DataFrame) -> DataFrame:
    """Of the authors first seen in a week, how many posted in each week after.

    One row per platform, ``cohort_week`` and ``weeks_later`` with a post:
    ``authors`` of the cohort, how many were ``active``, and their ``share``.  Posts
    shrink to one row per author and week first, so a busy author weighs no more
    than any other.
    """
    weeks = posts.select(*AUTHOR, week_start(utc_date(F.col("event_time"))).alias("week")).distinct()
    history = weeks.groupBy(*AUTHOR).agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    active = (history.select("social_media", "cohort_week", F.explode("weeks").alias("week"))
              .groupBy("social_media", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count("*").alias("active")))
    cohort = Window.partitionBy("social_media", "cohort_week")
    authors = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(cohort)
    return active.withColumn("authors", authors).select(
        "social_media", "cohort_week", "weeks_later", "authors", "active", (F.col("active") / F.col("authors")).alias("share"))


def machine_like_authors(posts: DataFrame, least_posts: int = 30, least_score: float = 0.5) -> DataFrame:
    """Authors whose posts look timed by a machine, with the measures that say so.

    Three signs, each from 0 to 1, are averaged into ``score``:

    - ``rhythm``: how alike the pauses between an author's posts of a day are (1:
      all the same; people post in bursts and score near 0);
    - ``night``: the share of posts in the author's quietest six hours of the day,
      against the quarter that posting around the clock gives (people sleep);
    - ``volume``: posts on an active day, from 0 at 20 to 1 at 200.

    Volume alone never suffices, so busy people are left out.  Authors with under
    ``least_posts`` posts show no pattern and are not judged; null authors and
    channels without an id are no single author.  Pauses are taken within a UTC
    day, so that no task needs all posts of a very active author.
    """
    known = F.col("user_id").isNotNull() & ~((F.col("social_media") == "youtube") & (F.col("user_id") == "unknown"))
    timed = posts.where(known).select(*AUTHOR, F.unix_seconds("event_time").alias("at"))
    timed = timed.withColumn("day", F.floor(F.col("at") / 86400)).distinct()     # resent posts repeat their time
    pause = F.col("at") - F.lag("at").over(Window.partitionBy(*AUTHOR, "day").orderBy("at"))
    hour = F.floor(F.pmod("at", F.lit(86400)) / 3600)
    daily = timed.withColumn("pause", pause).groupBy(*AUTHOR).agg(
        F.count("*").alias("posts"), F.approx_count_distinct("day", 0.01).alias("days"),
        F.percentile_approx("pause", [0.25, 0.5, 0.75], 1000).alias("p"),
        F.array(*(F.count_if(hour == h) for h in range(24))).alias("hours")).where(F.col("posts") >= least_posts)
    stretches = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.aggregate(
        F.sequence(h, h + NIGHT_HOURS - 1), F.lit(0).cast("long"), lambda total, i: total + F.col("hours")[F.pmod(i, F.lit(24))]))

    def unit(x: Column) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(x, F.lit(0.0))))
    spread = F.try_divide(F.col("p")[2] - F.col("p")[0], F.col("p")[1])
    per_day = F.col("posts") / F.col("days")
    measured = daily.select(
        *AUTHOR, "posts", per_day.alias("posts_per_day"), F.col("p")[1].alias("median_pause"),
        unit(1 - spread).alias("rhythm"), unit(F.array_min(stretches) / F.col("posts") * (24 / NIGHT_HOURS)).alias("night"),
        unit(F.log10(per_day / 20)).alias("volume"))
    score = (F.col("rhythm") + F.col("night") + F.col("volume")) / 3
    return measured.withColumn("score", score).where(
        (F.col("score") >= least_score) & (F.greatest("rhythm", "night") >= 0.5))
