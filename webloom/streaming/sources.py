"""Streaming reads of the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as a stream of new files.

    A folder is watched as a whole; a single file is watched through a file
    name filter on its folder, so the other tables beside it are not read.
    The schema is taken from the data once, as file streams require one.
    """
    path = os.path.join(root, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
