"""Files and tables in the folder that the driver and all executors share."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path for one run's files, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables that only this block reads; it is deleted at the block's end."""
    folder = new_folder(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


# Whether Spark deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder, or to one inside it, and read it back.

    This cuts the lineage, so that a lost executor costs no repeated work, and later
    readers scan only the columns they need. What was shuffled for the table is deleted
    once it is written, so that disks hold the shuffles of one step at a time.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else new_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


# Memory that a table may take when it is sent to every executor.
BROADCAST_BYTES = 32 << 20


def row_bytes(kind: T.DataType) -> float:
    """Memory of a value in a broadcast table; endless if its type has no fixed width."""
    if isinstance(kind, T.StructType):
        return 32 + sum(row_bytes(f.dataType) for f in kind)
    return 8 if isinstance(kind, (T.NumericType, T.BooleanType)) else math.inf


def small_side(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Store a table for joining, and broadcast it if it surely takes little memory.

    Other tables are left to Spark, which compares their files with its own threshold.
    """
    table = stored(df, name, folder)
    width = row_bytes(df.schema)
    fits = width < math.inf and table.count() * width <= BROADCAST_BYTES
    return F.broadcast(table) if fits else table


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder URI (local, HDFS, S3 or GCS) and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)
