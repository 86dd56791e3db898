"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "fathom",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and the settings the jobs rely on.

    On a cluster, leave ``master`` unset and let spark-submit choose; the checkpoint folder
    then comes from the cluster's ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return prepare(builder.getOrCreate())


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name a folder every executor can reach; only a local-mode session
    with no folder configured gets a fresh local one.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="fathom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


# Broadcast threshold for joins that adaptive execution plans from measured shuffle sizes.
ADAPTIVE_BROADCAST_BYTES = 10 * 1024 * 1024


def prepare(spark: SparkSession) -> SparkSession:
    """Make a session handed in from outside ready for the jobs.

    Sets the checkpoint folder, ships the package, and moves broadcast decisions to run
    time: tables written by earlier steps (sorted cell ids) compress so well that their file
    size badly understates their size in memory, so static planning never broadcasts by
    size; adaptive execution broadcasts a side only when its measured shuffle output is
    small, and explicit broadcasts are used only behind a checked row count.
    """
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1":
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(ADAPTIVE_BROADCAST_BYTES))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return spark


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def file_stamps(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, bytes, time of change) of every file under ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    found = []
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder, sorted; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if not f.getPath().getName().startswith(".")) \
        if fs.exists(p) else []


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def write_small(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears at ``path`` only when it is complete."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p.getParent())
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}-{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, p):
        raise FileExistsError(path)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, in place of the file there if there is one; readers see the old or the new one."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs, old = _fs_path(spark, source)
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context.rename(fs.makeQualified(old), fs.makeQualified(hadoop.Path(target)), options)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Path of a new folder under ``parent``, which is removed again when the block ends."""
    path = os.path.join(parent, f".staging-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        fs, p = _fs_path(spark, path)
        fs.delete(p, True)


def read_small(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str, sort_by: str | None = None, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once under the checkpoint folder and return the table read back.

    Used for tables that many later steps read (the grid, the scores): the written copy
    survives the loss of executors and cuts the lineage of everything built on it.
    ``sort_by`` clusters rows by that column so Parquet statistics prune later scans; ``compression``
    ``zstd`` takes less disk for long texts.
    """
    path = scratch_path(df.sparkSession, name)
    out = df.repartitionByRange(sort_by).sortWithinPartitions(sort_by) if sort_by else df
    out.write.mode("error").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Workers unpickle the Arrow UDFs and task functions, so they need the package; the
    zip is handed to Spark, which distributes it to every executor.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="fathom-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "fathom"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
