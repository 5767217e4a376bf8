"""Where the input tables live under a data root, and how to read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.sources.comments import read_comment_log

TEXT_SCHEMA = "path string, value string"
LINES_SCHEMA = "source_file string, line_no bigint, value string"
WRITES_SCHEMA = "key string, value string, written_at timestamp"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def comment_log(spark: SparkSession, root: str) -> DataFrame:
    return read_comment_log(spark, table_path(root, "comment_log"))


def comment_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(root, "comment_lines"))


def text_records(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(TEXT_SCHEMA).parquet(table_path(root, name))


def cluster_writes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(WRITES_SCHEMA).parquet(table_path(root, "cluster_writes"))


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "embeddings"))
