"""Committed versions of a stored table on a shared file system.

A stored table is a folder of snapshot versions ``v=<number>``. A new version
is first written to a hidden staging folder (Spark ignores names starting with
``_``) and then renamed into place, so readers only ever see complete
versions. Paths go through Hadoop's FileSystem API, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def has_children(spark: SparkSession, folder: str, prefix: str) -> bool:
    """Whether ``folder`` exists and holds an entry whose name starts with ``prefix``."""
    fs, root = filesystem(spark, folder)
    if not fs.exists(root):
        return False
    return any(s.getPath().getName().startswith(prefix) for s in fs.listStatus(root))


def list_versions(spark: SparkSession, table_path: str) -> list[int]:
    fs, root = filesystem(spark, table_path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            found.append(int(name[len(VERSION_PREFIX):]))
    return sorted(found)


def version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/{VERSION_PREFIX}{version:09d}"


def latest_version(spark: SparkSession, table_path: str) -> int | None:
    versions = list_versions(spark, table_path)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, table_path: str, version: int | None = None) -> DataFrame | None:
    """The given (default: latest) committed version, or None when there is none."""
    version = latest_version(spark, table_path) if version is None else version
    if version is None:
        return None
    return spark.read.parquet(version_path(table_path, version))


def commit_version(df: DataFrame, table_path: str, version: int) -> str:
    """Write ``df`` as ``version`` unless that version is already committed.

    Versions are write-once: callers rebuild a version only from the same
    inputs (a replayed micro-batch), so an existing one is kept as it is. The
    data lands in a unique staging folder first and is renamed into place only
    when completely written.
    """
    spark = df.sparkSession
    target = version_path(table_path, version)
    fs, dst = filesystem(spark, target)
    if fs.exists(dst):
        return target
    stage = f"{table_path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    df.write.parquet(stage)
    _, src = filesystem(spark, stage)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {stage} as {target}")
    return target


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, root = filesystem(spark, folder)
    if not fs.exists(root):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(root))


def rename_into(spark: SparkSession, source: str, target: str) -> bool:
    """Move a fully written folder into its final place; False if the target exists."""
    fs, dst = filesystem(spark, target)
    if fs.exists(dst):
        return False
    _, src = filesystem(spark, source)
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def committed(spark: SparkSession, store: str) -> list[str]:
    """Names of the parts of a store that are completely written."""
    return list_children(spark, f"{store.rstrip('/')}/_committed")


def mark_committed(spark: SparkSession, store: str, name: str) -> None:
    """Make a part of a store visible to readers, after all of its files are written.

    Creating one small file is atomic wherever a table may be kept, unlike the renaming of
    a folder, and it publishes any number of tables together."""
    fs, mark = filesystem(spark, f"{store.rstrip('/')}/_committed/{name}")
    fs.create(mark, False).close()
