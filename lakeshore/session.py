"""Session construction and shared work directories.

Jobs that materialize intermediate datasets (partitioned copies, versioned tables,
stream checkpoints) write them under the cluster's shared checkpoint directory,
``spark.checkpoint.dir``.  Every run takes a fresh, uniquely named sub-directory, so
nothing is ever overwritten or removed.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of shuffle partitions after AQE coalescing and of rebalanced
    # write tasks (about one 128 MiB file each).
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Stream state (first arrivals, windows, positions) off the JVM heap, with
    # incremental checkpoints, so large state neither slows GC nor rewrites itself.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeshore",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and the UI switched off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application, unless they find it
    on the PYTHONPATH anyway.  Jobs with Python functions need it there."""
    context, parent = spark.sparkContext, os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    on_path = any(p and os.path.abspath(p) == parent for p in os.environ.get("PYTHONPATH", "").split(os.pathsep))
    if on_path or any(f.endswith("/lakeshore.zip") for f in context.listFiles):
        return
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="lakeshore-code-"), "lakeshore"), "zip", parent, "lakeshore")
    context.addPyFile(archive)


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 128 << 20) -> int:
    """Initial shuffle partition count for an input size: about one partition per
    ``partition_bytes`` of input, so no reducer spills on the first shuffle; AQE
    coalesces the partitions later stages do not need."""
    return max(8, -(-input_bytes // partition_bytes))


def planned_bytes(df: DataFrame) -> int:
    """Spark's estimate of a table's size; for a plain scan, the bytes of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting a local one only in local mode.

    On a cluster the directory must be configured (``spark.checkpoint.dir``) and
    shared by all executors; a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="lakeshore-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique directory path under the shared checkpoint directory."""
    root = ensure_checkpoint_dir(spark)
    root = root.rstrip("/")
    return f"{root}/lakeshore/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under the shared checkpoint
    directory and read it back: a lineage cut that survives executor loss and,
    unlike ``checkpoint()``, computes the plan only once."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path (local mode only)."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop FileSystem API (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly below ``path``; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(jpath) if fs.exists(jpath) else []
    return sorted(f.getPath().toString() for f in found if f.isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Recursively list file paths under ``path`` (metadata only, no data is read)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    it = fs.listFiles(jpath, True)
    out = []
    while it.hasNext():
        p = it.next().getPath().toString()
        name = p.rsplit("/", 1)[-1]
        if name.startswith(("_", ".")):
            continue
        if p.endswith(suffix):
            out.append(p)
    return out


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small text file (manifests, markers) through the Hadoop FileSystem API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all; it must be new."""
    part = f"{path.rsplit('/', 1)[0]}/.{unique_name('part')}"
    write_text(spark, part, text)
    of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = of(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(of(path)) or not fs.rename(of(part), of(path)):
        raise FileExistsError(f"{path} was written by another job")


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
