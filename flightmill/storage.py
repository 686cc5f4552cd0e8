"""Helpers for paths and small control files on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from flightmill.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
HIDDEN_PREFIXES = ("_", ".")


def join_path(folder: str, *segments: str) -> str:
    """Join path ``segments`` onto ``folder``, which may be a URL."""
    return "/".join([folder.rstrip("/"), *segments])


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data that must survive executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local mode, where executors share the
    driver's disk, falls back to a temporary folder, which is deleted on application exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="flightmill-")
        fs, path = _get_filesystem_and_path(spark, folder)
        fs.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the shared folder; it is deleted on application exit."""
    folder = join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this application."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.delete(path, True)


def replace_folder(
    spark: SparkSession, staging_dir: str, target_dir: str, previous: str
) -> None:
    """Move ``staging_dir`` to ``target_dir``, first backing up any existing target to ``previous``."""
    fs, path = _get_filesystem_and_path(spark, target_dir)
    moves = [(target_dir, previous)] if fs.exists(path) else []
    for source, destination in (*moves, (staging_dir, target_dir)):
        (_, src_path), (_, dst_path) = _get_filesystem_and_path(
            spark, source
        ), _get_filesystem_and_path(spark, destination)
        if not (fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)):
            raise OSError(f"cannot move {source} to {destination}")


def glob_exists(spark: SparkSession, glob: str) -> bool:
    """Return whether a path or glob matches any file or folder."""
    fs, path = _get_filesystem_and_path(spark, glob)
    return bool(fs.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def get_path_depth(spark: SparkSession, folder: str) -> int:
    """Return the number of path components from the file system root to ``folder``."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.makeQualified(path).depth()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def find_first_file_name(spark: SparkSession, location: str) -> str | None:
    """Find the name of the first data file at or under a path or glob, without a full listing."""
    fs, path = _get_filesystem_and_path(spark, location)

    def find_file(status: JavaObject) -> str | None:
        if status.isFile():
            return status.getPath().getName()
        children = fs.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if not child.getPath().getName().startswith(HIDDEN_PREFIXES):
                if name := find_file(child):
                    return name
        return None

    return next(filter(None, map(find_file, fs.globStatus(path) or [])), None)


def read_control_file(spark: SparkSession, location: str) -> Any:
    """Read the JSON value written by :func:`create_control_file`."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_control_file(spark: SparkSession, location: str, content: Any) -> None:
    """Create a small JSON file atomically, so that readers never see a partial write."""
    fs, path = _get_filesystem_and_path(spark, location)
    _, temp_path = _get_filesystem_and_path(
        spark, join_path(location.rpartition("/")[0], f".{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"another writer has created {location}")


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
