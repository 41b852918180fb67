"""Table outputs that readers never see half written.

A *versioned table* is a folder of versions ``v=<version>``; each version is
written by one Spark job, whose commit writes ``_SUCCESS`` last. Replacing the
table means writing a new version; readers take the greatest version that has
``_SUCCESS``. A job stopped part way leaves an incomplete version that no
reader picks, and a rerun writes a fresh one, so nothing is appended twice.
Old versions are kept; pruning them is left to the storage's retention rules.

Snapshot folders are written under a hidden staging name and renamed into
place when complete, so their final names only ever hold complete data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under a folder ([] when it does not exist)."""
    fs, hpath, _ = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a folder written by a Spark job carries its ``_SUCCESS`` marker."""
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; ``FileExistsError`` when there is one."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.createNewFile(hpath):
        raise FileExistsError(path)


def remove_marker(spark: SparkSession, path: str) -> None:
    """Remove a file made by :func:`create_marker` in the same run."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, False)


def run_stamp() -> str:
    """The current time (UTC, which never goes back) as a yyyyMMdd_HHmmss run stamp."""
    return time.strftime("%Y%m%d_%H%M%S", time.gmtime())


def new_version() -> str:
    """A version name that sorts after earlier ones: the run stamp plus a random suffix."""
    return f"{run_stamp()}_{time.time_ns() % 10**9:09d}_{uuid.uuid4().hex[:6]}"


def write_version(
    df: DataFrame,
    root: str,
    version: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns the version folder."""
    folder = f"{root.rstrip('/')}/v={version or new_version()}"
    df.write.mode("overwrite").format(fmt).options(**(options or {})).save(folder)
    return folder


def current_version(spark: SparkSession, root: str) -> str:
    """The newest complete version folder of a versioned table; ``FileNotFoundError`` when none."""
    versions = sorted((n for n in list_names(spark, root) if n.startswith("v=")), reverse=True)
    for name in versions:
        folder = f"{root.rstrip('/')}/{name}"
        if is_complete(spark, folder):
            return folder
    raise FileNotFoundError(f"no complete version under {root}")


def version_before(spark: SparkSession, root: str, version: str) -> str | None:
    """The newest complete version folder older than ``version``, if any."""
    older = sorted((n for n in list_names(spark, root) if n.startswith("v=") and n[2:] < version), reverse=True)
    folders = (f"{root.rstrip('/')}/{n}" for n in older)
    return next((f for f in folders if is_complete(spark, f)), None)


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of a versioned table."""
    return spark.read.format(fmt).load(current_version(spark, root))


def write_folder_atomically(
    df: DataFrame, root: str, name: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> str:
    """Write ``df`` to ``root/name``, visible under that name only once complete.

    The rows go to a staging folder (``root/_staging-<id>-<name>``) created by
    this call, which is renamed to its final name after Spark's job commit.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex[:8]}-{name}"
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(staging)
    fs, src, jvm = _fs(spark, staging)
    dst = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    if fs.exists(dst):
        raise FileExistsError(f"{root}/{name} already exists")
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {root}/{name}")
    return f"{root}/{name}"
