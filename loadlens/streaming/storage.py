"""Folder checks through Hadoop's FileSystem, so shared stores work as well as local disks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Every micro-batch is compared with what is stored already, so few large ones take less time than many small ones.
BATCH_BYTES = 8 << 30


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def has_folders(spark: SparkSession, path: str, prefix: str) -> bool:
    """Whether ``path`` holds at least one entry whose name starts with ``prefix``."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    return any(s.getPath().getName().startswith(prefix) for s in fs.listStatus(p))


def landed_files(spark: SparkSession, landing_dir: str, schema: T.StructType) -> DataFrame:
    """Stream of the rows of Parquet files landing in ``landing_dir`` or in folders below it, up to ``BATCH_BYTES`` at once."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
