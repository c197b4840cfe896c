"""Samples of bounded size for fitting models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, the same ones on every run, and never more than twice as many.

    Rows are picked by a hash of ``key``, so no sort or shuffle is needed.
    """
    total = df.select(key).count()
    picked = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(rows / max(total, rows) * (1 << 30))
    return df.where(picked).limit(2 * rows)


def sample_of_each(df: DataFrame, key: str, group: str, rows: int, least: int = 50) -> DataFrame:
    """About ``rows`` rows in which every value of ``group`` occurs, the same ones on every run.

    A value gets its share of ``rows``, but at least ``least`` rows (fewer if
    there are so many values that this would more than double the sample), or
    all it has.
    """
    counts = df.groupBy(group).count()
    kinds, total = counts.agg(F.count("*"), F.sum("count")).first()
    least = max(1, min(least, rows // max(kinds, 1)))
    quota = F.greatest(F.lit(least), F.ceil(F.col("count") * rows / max(total or 0, rows)))
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30))
    # First a cheap draw of somewhat more than is needed, so that few rows are shuffled and sorted.
    likely = (df.join(F.broadcast(counts.select(group, "count", quota.alias("quota"))), group)
              .withColumn("draw", draw).where(F.col("draw") * F.col("count") < (1.5 * F.col("quota") + 20) * (1 << 30)))
    rank = F.row_number().over(Window.partitionBy(group).orderBy("draw", key))
    return likely.withColumn("rank", rank).where("rank <= quota").select(df.columns)
