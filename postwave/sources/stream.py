"""Streaming readers for the post topic.

In production the topic is read from Kafka; offline, a landed topic table (a
Parquet file or folder of files with the same columns) is read as a file
stream.  Either way the stream has ``kafka_partition, kafka_offset,
arrival_ts, value`` and only records of the post topic.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.sources.tables import POST_MESSAGES_SCHEMA, POST_TOPIC


LANDED_SCHEMA = T.StructType(POST_MESSAGES_SCHEMA.fields + [T.StructField("arrival_date", T.DateType())])


def _is_file(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(hpath)
    except Exception:
        return os.path.isfile(path)


def _as_glob(path: str) -> str:
    # The file source treats a plain file path as a base directory and
    # refuses it, so a single file is read through a glob matching only itself.
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def topic_file_stream(spark: SparkSession, path: str, topic: str = POST_TOPIC,
                      max_files_per_trigger: int = None) -> DataFrame:
    """Stream a topic table (one Parquet file, or a folder landed by arrival date) with a declared schema."""
    single = _is_file(spark, path)
    reader = spark.readStream.schema(POST_MESSAGES_SCHEMA if single else LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(_as_glob(path) if single else path)
        .where(F.col("topic") == topic)
        .select("kafka_partition", "kafka_offset", "arrival_ts", "value")
    )


def topic_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = POST_TOPIC,
                       starting_offsets: str = "latest", options: dict = None) -> DataFrame:
    """Stream the topic from Kafka (needs the Spark Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


MESSAGE_SCHEMA = "arrival_ts timestamp, value string, publisher string"


def publish(messages: DataFrame, topic: str, publisher: str) -> None:
    """Append ``arrival_ts, value`` rows to a topic kept as files, one unkeyed message each.

    A message is its value as it is; ``publisher`` only names the folder, so that
    several bridges can write to one topic.
    """
    messages.select("arrival_ts", "value").write.mode("append").parquet(f"{topic}/publisher={publisher}")


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send the same messages to a Kafka topic (needs the Spark Kafka connector on the classpath)."""
    (messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def published_stream(spark: SparkSession, topic: str, max_files_per_trigger: int = None) -> DataFrame:
    """Read a topic kept as files as a stream of the topic's usual columns; files have no partitions and offsets."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic).select(
        F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("bigint").alias("kafka_offset"),
        "arrival_ts", "value")


def write_in_arrival_order(records: DataFrame, out: str, ranges: int, files: int) -> None:
    """Write records as ``ranges`` ranges of equal arrival time, one after another, for a replay in that order.

    A file stream takes the oldest files first.  Each range has exactly ``files``
    files, so with as many per trigger each batch is a range, written and read by
    ``files`` tasks at once.  Every file also holds a row of nulls, which belongs to
    no topic, as Spark writes no file for an empty partition.  Ranges start at whole
    minutes and so split no arrival window; copies of a record share a range.
    """
    low, high = records.agg(F.min(F.unix_seconds("arrival_ts")), F.max(F.unix_seconds("arrival_ts"))).first()
    low = (low or 0) // 60 * 60
    width = ((high or 0) - low) // (60 * ranges) * 60 + 60
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in records.schema]
    fillers = records.sparkSession.range(files).select(*nulls, F.col("id").cast("int").alias("file"))
    numbered = records.withColumn("file", F.pmod(F.xxhash64(*records.columns), F.lit(files)).cast("int"))
    for start in range(low, low + ranges * width, width):
        first, end = (F.timestamp_seconds(F.lit(s)) for s in (start, start + width))
        inside = (F.col("arrival_ts") >= first) & (F.col("arrival_ts") < end)
        (numbered.where(inside).union(fillers).repartitionById(files, "file").drop("file")
         .write.mode("append").parquet(out))
