"""Cluster-wide shared storage for checkpoints and small control files."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data, and use it as the checkpoint directory if none is set.

    Local sessions fall back to a temporary directory when none is configured.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="usagelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage so that it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet files to give the planner accurate size statistics.

    If the result is small, a join can broadcast it without first shuffling the other side.
    """
    spark = rows.sparkSession
    location = f"{folder or get_shared_dir(spark)}/rows-{generate_unique_name()}"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def written_down(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of ``materialize_measured`` and delete its temporary files on exit."""
    scratch_path = ScratchPath(rows.sparkSession, get_shared_dir(rows.sparkSession))
    try:
        yield materialize_measured(rows, scratch_path.location)
    finally:
        scratch_path.remove()


def generate_unique_name() -> str:
    """Generate a file name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, with the file system scheme and absolute path."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries directly under ``folder``, or an empty list if it is missing."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_file(
    spark: SparkSession, folder: str, suffix: str, content: bytes
) -> str:
    """Write a small file with a unique name and return its fully qualified path."""
    location = f"{folder}/{generate_unique_name()}{suffix}"
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return qualify_path(spark, location)


class ScratchPath:
    """A uniquely named file or directory under ``parent``.

    These are the only paths the library deletes. The name is generated internally and cannot be passed in, so
    a run can delete only what it created.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._name = generate_unique_name()

    @property
    def name(self) -> str:
        return self._name

    @property
    def location(self) -> str:
        return f"{self._parent}/{self._name}"

    def make_folder(self) -> None:
        file_system, path = _get_fs_and_path(self._spark, self.location)
        file_system.mkdirs(path)

    def write_text(self, text: str) -> None:
        """Write a small file atomically by writing to a temporary path and renaming it."""
        file_system, temp_path = _get_fs_and_path(
            self._spark, f"{self._parent}/_{self._name}"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(
            temp_path, _get_fs_and_path(self._spark, self.location)[1]
        ):
            raise OSError(f"Could not write {self.location}")

    def remove(self) -> None:
        file_system, path = _get_fs_and_path(self._spark, self.location)
        file_system.delete(path, True)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
