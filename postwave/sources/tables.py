"""Batch readers for landed tables.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory).  Readers declare the columns they need so that Spark
prunes the rest at the scan, and push the topic filter into it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_TOPIC = "social-posts"

POST_MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

RECORD_KEY = ["kafka_partition", "kafka_offset"]


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer splits than cores.

    Decoding JSON is CPU-bound; a small table stored as one row group would
    otherwise be decoded by one task.  Large inputs already have many more
    splits than cores and are left as they are (no shuffle).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df  # no RDD view of the plan (e.g. a remote session): leave the scan as it is
    if splits < cores:
        return df.repartition(cores)
    return df


def read_topic(spark: SparkSession, path: str, topic: str = POST_TOPIC) -> DataFrame:
    """Records of one topic from a landed topic table.

    Returns ``kafka_partition, kafka_offset, arrival_ts, value``.  Copies of a
    record (same partition and offset) are *not* removed here: callers drop
    them after projecting to the narrow columns they keep, which makes that
    shuffle cheap.
    """
    return spread(
        spark.read.schema(POST_MESSAGES_SCHEMA).parquet(path)
        .where(F.col("topic") == topic)
        .select("kafka_partition", "kafka_offset", "arrival_ts", "value")
    )
