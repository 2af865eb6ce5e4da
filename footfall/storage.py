"""Utilities for managing folders and intermediate tables on the cluster's shared file system."""

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.files = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self.files.mkdirs(self.location)
        return self

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.files.exists(self.location)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self.files.globStatus((self / pattern).location) or []
        return sorted(status.getPath().getName() for status in statuses)

    def numbers(self, label: str) -> list[int]:
        """Return the sorted values of `n` from subfolders named `<label>=<n>`."""
        return sorted(int(name.partition("=")[2]) for name in self.names(f"{label}=*"))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self.files.open((self / name).location)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        with closing(self.files.create((self / name).location, False)) as stream:
            stream.write(content)


class ManagedFolder(Folder):
    """A newly created, uniquely named folder. Only managed folders can be moved or deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def publish_as(self, target: Folder) -> None:
        """Rename the folder to `target` so that its contents become visible atomically."""
        if target.exists() or not self.files.rename(self.location, target.location):
            raise OSError(f"cannot publish {self.path} as {target.path}")
        self.path, self.location = target.path, target.location

    def remove(self) -> None:
        """Delete the folder recursively."""
        self.files.delete(self.location, True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may go without one; it gets a folder for the life of the process.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="footfall-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def create_work_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a working folder for this application under the shared root."""
    app_dir = f"{get_shared_root(spark)}/footfall-{spark.sparkContext.applicationId}"
    return ManagedFolder(Folder(spark, app_dir), prefix)


class Scratch:
    """Context manager that tracks the tables written by `materialize` so they can be cleaned up.

    On exit, remaining tables are transferred to the enclosing scope. On error, all are deleted.
    """

    _innermost: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)

    def __enter__(self) -> "Scratch":
        self._folders: list[ManagedFolder] = []
        self._outer = self._innermost.set(self)
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self._innermost.reset(self._outer)
        if exc_type:
            self.keep_only()
        for folder in self._folders:
            self.track(folder)

    @classmethod
    def track(cls, folder: ManagedFolder) -> ManagedFolder:
        """Register a table's folder with the innermost active scope, if any."""
        if scratch := cls._innermost.get():
            scratch._folders.append(folder)
        return folder

    def keep_only(self, *dfs: DataFrame) -> None:
        """Delete every table in this scope that is not referenced by any of `dfs`."""
        referenced_folders = {
            file.split("/")[-2] for df in dfs for file in df.inputFiles()
        }
        for folder in list(self._folders):
            if folder.path.rpartition("/")[2] not in referenced_folders:
                folder.remove()
                self._folders.remove(folder)


def frees_intermediates[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to delete the intermediate tables that its result does not reference."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with Scratch() as scratch:
            result = build(*args, **kwargs)
            scratch.keep_only(result)
        return result

    return wrapper


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete all tables materialized within the block on exit."""
    with Scratch() as scratch:
        yield
        scratch.keep_only()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Truncate the lineage of `rows` by writing to shared storage, which survives executor loss.

    The table is read back with the `reader` session, which defaults to the session of `rows`.
    """
    folder = Scratch.track(create_work_folder(reader or rows.sparkSession, "table"))
    rows.write.mode("append").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize_measured(
    rows: DataFrame, reader: SparkSession | None = None, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_cols), reader), observation.get


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the block, within a `temporary_tables` scope."""
    with temporary_tables():
        yield materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
