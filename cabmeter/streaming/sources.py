"""Parquet tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet folder (or a single Parquet file) as a streaming source.

    New files in the folder are picked up as they land; the checkpoint
    records which files were read, so nothing is read twice or skipped
    after a restart.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        reader = reader.option("pathGlobFilter", hadoop_path.getName())
        path = hadoop_path.getParent().toString()
    return reader.parquet(path)
