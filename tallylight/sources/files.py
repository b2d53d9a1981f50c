"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI that is independent of the working directory."""
    fs, path = _locate(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _locate(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _locate(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    return sorted(name for name in names if not name.startswith("."))


def fingerprint(*scans: DataFrame) -> str:
    """Hash the input file paths of `scans`. The hash changes when a file is added or removed."""
    paths = sorted(path for scan in scans for path in scan.inputFiles())
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files that Spark has listed for `rows`, without reading any data."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    ]
    # Skip sources of unknown size, which Spark reports as Long.MaxValue.
    return sum(size for size in sizes if size < 2**63 - 1)


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _locate(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    fs, target_path = _locate(spark, f"{folder}/{name}")
    _, temp_path = _locate(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} was written by another job")


class TemporaryFolder:
    """A new, uniquely named folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/tallylight-{uuid.uuid4().hex}"
        self._fs, self._path = _locate(spark, self.location)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove_child(self, name: str) -> None:
        self._fs.delete(self._path.suffix(f"/{name}"), True)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
