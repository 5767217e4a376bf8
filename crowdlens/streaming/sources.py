"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Input of one batch when a whole log is read at once.
LOG_BATCH = 1 << 30


def parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """A Parquet file stream over a folder, or over one file given by its path.

    A batch takes ``files_per_batch`` files or, if given, as many as fit into
    ``bytes_per_batch``, one at least.  Every batch has a fixed
    cost, so a log that may be in many small files is best read by size.

    The file source watches folders; a single-file table is watched through
    its parent folder with a filter on the file name.
    """
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)
