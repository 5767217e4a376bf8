"""Session helpers: shared work folders and lineage cuts.

Intermediate tables that must survive executor loss are written under the
folder the cluster names in ``spark.checkpoint.dir``.  The library never
picks a machine-local folder on its own; callers (tests, command-line
tools) set that option when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, as configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write intermediate tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique per call."""
    return f"{checkpoint_root(spark)}/crowdlens/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder.

    Used between iterations of the numerical jobs so that plans stay short
    and a lost executor does not force recomputation from the raw scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Applications that already have the package on their workers.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    Operators that run pandas kernels on executors call this.  In local mode
    started from the package's own folder the workers already import it;
    otherwise the package is zipped in memory, written to the shared
    checkpoint folder and added with ``addPyFile`` (the same as shipping it
    with ``--py-files``).
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    _SHIPPED.add(sc.applicationId)
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    if spark.conf.get("spark.master", "").startswith("local") and os.getcwd() == parent:
        return
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    target = f"{checkpoint_root(spark)}/crowdlens/py/{uuid.uuid4().hex}/crowdlens.zip"
    jpath = sc._jvm.org.apache.hadoop.fs.Path(target)
    out = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(jpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)


def scale_settings(
    input_bytes: int,
    executor_cores: int,
    target_partition_bytes: int = 256 << 20,
    shuffle_fraction: float = 0.25,
) -> dict[str, str]:
    """Spark settings sized for a given input volume.

    Reads are split at 256 MB; shuffles start with enough partitions that
    each holds about ``target_partition_bytes`` of the shuffled data (the
    cleaned-comment projection is roughly a quarter of the raw rows) and at
    least two per core, and adaptive execution then coalesces small ones,
    splits skewed join partitions and turns joins against measured-small
    sides into broadcasts.
    """
    shuffled = max(1, int(input_bytes * shuffle_fraction))
    partitions = max(2 * executor_cores, -(-shuffled // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    }
