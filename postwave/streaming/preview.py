"""Previews of rollup deltas: the first rows of each arrival batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREVIEW_ROWS = 10


def first_rows_per_batch(deltas: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` delta rows per ``window_start``, ordered by platform then bucket, ranked from 1."""
    w = Window.partitionBy("window_start").orderBy("social_media", "timestamp")
    ranked = deltas.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "window_start", F.col("rank").cast("int").alias("rank"),
        "social_media", "timestamp", "count", "unique_count",
    )
