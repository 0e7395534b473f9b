"""A job's working folder in storage that driver and executors share.

Intermediate tables are written there as Parquet, which cuts lineage and
survives lost executors. Operators that write files of their own format open
them through :func:`create` and :func:`read`, which take any URI that
``pyarrow.fs`` knows.
"""

from __future__ import annotations

import contextlib
import gc
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: By default Parquet looks at the size of a page or row group only after 100 rows. A row may hold a
#: megabyte, and a page is compressed as a whole in memory outside the heap, so this looks after each few.
LARGE_VALUES = {"parquet.page.size.row.check.min": "2", "parquet.block.size.row.check.min": "2"}


def shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a temporary one only where driver and executors are one process."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root if "://" in root or root.startswith("file:") else f"file://{os.path.abspath(root)}"
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    return f"file://{tempfile.mkdtemp(prefix='corpus-')}"


def expect_long_texts(spark: SparkSession, rows: int = 1_000, megabytes: int = 4) -> None:
    """Let Python workers get at most ``rows`` rows and about ``megabytes`` at once, which bounds their memory and the executor's."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{megabytes}m")
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > rows:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


_kept: dict[tuple, object] = {}


def kept(key: tuple, make: Callable[[], object]):
    """What ``make`` gives, kept by this worker process for later tasks that ask for the same ``key``.

    Workers outlive the operators that they work for, so the next operator's takes its place.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


class Workspace:
    """Tables and files of one run, in a new folder of their own."""

    def __init__(self, spark: SparkSession, job: str):
        expect_long_texts(spark)
        self.spark = spark
        self.path = f"{shared_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = self.folder(name)
        df.write.options(**LARGE_VALUES).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def lookup(self, df: DataFrame, name: str, rows: int = 1_000_000) -> DataFrame:
        """Write a narrow ``df`` for a join with a wide table; it is broadcast if it has ``rows`` rows at most."""
        saved = self.save(df, name)
        return F.broadcast(saved) if saved.count() <= rows else saved

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def drop(self, name: str) -> None:
        """Delete a table or folder that this run wrote and no longer needs."""
        self._delete(self.folder(name))

    def close(self) -> None:
        """Delete all that this run wrote, when nothing reads it any more."""
        self._delete(self.path)

    def release(self, *names: str) -> None:
        """Free the disk of finished steps: the tables ``names``, which this run wrote, and shuffle files.

        Spark deletes the files of a shuffle when the driver's JVM finds that nothing refers to it
        any more, which may take half an hour if nobody asks.
        """
        for name in names:
            self.drop(name)
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


@contextlib.contextmanager
def create(uri: str) -> Iterator:
    """A binary stream to a new file that appears under its name only when complete.

    A retried or speculative task writes the same content again and replaces it.
    """
    files, path = _located(uri)
    files.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex[:8]}.tmp"
    with files.open_output_stream(part) as out:
        yield out
    files.move(part, path)


def read(uri: str):
    """A seekable binary file."""
    files, path = _located(uri)
    return files.open_input_file(path)
