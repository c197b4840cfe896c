"""Where jobs write their tables, checkpoints and quarantine.

Everything goes under the shared folder named by the session setting
``spark.checkpoint.dir`` (on a cluster, a distributed file system path).  Each
run takes a fresh sub-folder, so a job never overwrites or removes anything it
did not create in the same run.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output; it must be configured on the session."""
    path = spark.conf.get(SETTING, None)
    if not path:
        raise RuntimeError(f"set {SETTING} to a folder every executor can reach")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from there."""
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)
