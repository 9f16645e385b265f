"""Spark session and shared-folder helpers.

Iterative jobs save their state each round, and writing jobs need an output
root. Both live in the shared folder the cluster names in
``spark.checkpoint.dir``; ``sparkmine.work.dir`` overrides it. Paths go through
Hadoop's FileSystem API so that HDFS, S3 and local folders behave alike.
"""

from __future__ import annotations

import gc
import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "sparkmine.work.dir"


def build_session(app: str = "sparkmine", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state and outputs.

    Taken from ``sparkmine.work.dir``, else ``spark.checkpoint.dir``. A local
    session without either uses its warehouse folder; on a cluster a missing
    setting is an error, since a folder of one machine is not seen by the others.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint:
            root = checkpoint.rstrip("/") + "/sparkmine"
        elif re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_sparkmine"
        else:
            raise ValueError(f"set spark.checkpoint.dir or {WORK_DIR_CONF} to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` work: keep the session's folder or set one under the work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/_rdd_checkpoints")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the shared checkpoint folder, with its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that nothing refers to any more.

    It does so after a garbage collection of the driver's JVM, which may be half
    an hour away; a job that fits one model after another fills the disks first.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def file_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and modification time of every file under ``path``, by its own path."""
    fs, hpath = _fs(spark, path)
    files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
    found = {}
    while files is not None and files.hasNext():
        status = files.next()
        found[status.getPath().toString()] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short hash of all files under the paths, with their sizes and modification times.

    Resumable jobs key their state folder on it, so changed input starts a new
    state instead of resuming a stale one.
    """
    parts = []
    for path in paths:
        parts.append(path)
        parts += sorted(f"{file}:{version}" for file, version in file_versions(spark, path).items())
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def stable_dir(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A folder that the same job on the same input finds again after a stop.

    The library version is part of the key, so state saved by another version
    of the code is never resumed.
    """
    from sparkmine import __version__

    key = hashlib.sha1("|".join(map(str, (__version__, *key_parts))).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{job}/state-{key}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def _list_status(spark: SparkSession, path: str):
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return list(fs.listStatus(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is missing."""
    return sorted(s.getPath().getName() for s in _list_status(spark, path))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a file rather than a folder."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and not fs.getFileStatus(hpath).isDirectory()
