"""Where jobs keep what they write: a shared folder named by the session.

Jobs that write (appends, rebuilds, stream checkpoints) need a folder every
executor can reach. It is read from `spark.checkpoint.dir`. Only a local
session without one gets a private temporary folder, set as its checkpoint
folder; on a cluster an unset folder is an error, never a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that suit these jobs on a cluster: adaptive execution re-plans joins
# from measured sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    # The current-row stream keeps one state row per key: keep state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


class WorkspaceError(RuntimeError):
    """The session names no shared folder to write to."""


def workspace(spark: SparkSession) -> str:
    """The shared folder for this session's writes, from `spark.checkpoint.dir`."""
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="vintager-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set(CHECKPOINT_CONF, folder)
        return folder
    raise WorkspaceError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the workspace, for one run of a job."""
    return f"{workspace(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, for stages that run Python there.

    An installed package is already there. A package imported from a source
    checkout is zipped once per application, copied into the shared workspace
    and added with `addPyFile` from there, so every executor can fetch it.
    """
    import os
    import zipfile

    import vintager

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(vintager.__file__))
    if "site-packages" in pkg_dir or "dist-packages" in pkg_dir:
        _SHIPPED.add(app)
        return
    local_zip = os.path.join(tempfile.mkdtemp(prefix="vintager-pkg-"), "vintager.zip")
    with zipfile.ZipFile(local_zip, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    shared = f"{fresh_folder(spark, 'package')}/vintager.zip"
    hpath, fs = _fs(spark, shared)
    fs.copyFromLocalFile(False, True, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(local_zip), hpath)
    spark.sparkContext.addPyFile(shared)
    _SHIPPED.add(app)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file (used for table pointers); readers see the old text or the new, never a part."""
    fresh, fs = _fs(spark, f"{path}-{uuid.uuid4().hex[:12]}")
    out = fs.create(fresh, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    how = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(how, 1)
    options[0] = how.OVERWRITE
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(fresh), fs.makeQualified(_fs(spark, path)[0]), options)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
