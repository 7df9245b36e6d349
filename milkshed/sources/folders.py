"""Path and scratch directory utilities for the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def in_full(self) -> str:
        """Return the fully qualified path, which is independent of the session and working directory."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI, for use outside Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this directory that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus((self / pattern)._path) or []
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = SharedPath(self.spark, f"{self}.{make_unique_name('draft')}")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, target: "SharedPath") -> None:
        if target.exists():
            raise FileExistsError(
                f"{target} already exists; is another job writing there?"
            )
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        return OwnFolder(self, prefix)


class OwnFolder(SharedPath):
    """A uniquely named directory owned by this run. This is the only path type that supports deletion."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.name = make_unique_name(prefix)
        super().__init__(parent.spark, f"{parent}/{self.name}")

    def fill(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` to create the directory, deleting any partial output if it fails or is interrupted."""
        try:
            write_fn(str(self))
        except BaseException:
            self.remove()
            raise

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> OwnFolder:
    """A new folder under ``spark.checkpoint.dir``, which lasts until it is removed or the application ends."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return _get_app_scratch_dir(spark, checkpoint_dir).new_folder(prefix)


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Call ``create_scratch_dir`` and return the path as a string."""
    return str(create_scratch_dir(spark, prefix))


@cache
def _get_app_scratch_dir(spark: SparkSession, shared: str | None) -> OwnFolder:
    if not shared and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    scratch_dir = SharedPath(
        spark, shared or f"file://{tempfile.gettempdir()}"
    ).new_folder("milkshed")
    scratch_dir.remove_at_exit()
    return scratch_dir


def materialize(df: DataFrame, output_dir: OwnFolder | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, for results that are used more than once.

    The Parquet copy survives executor loss, freezes non-deterministic values, and gives Spark the size
    statistics it uses to decide whether to broadcast it.
    """
    path = str(output_dir or create_scratch_dir(df.sparkSession, "rows"))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_dir(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Overwrite the directory at ``path`` with the files that ``write_fn`` writes to the path it is given.

    New files are written to a sibling temporary directory and then swapped in, so a failed write leaves the
    target unchanged. The swap takes two renames; between them, ``resolve_current_dir`` already returns the new
    contents. The old contents are kept under a name starting with ``_replaced``, which Spark ignores.
    """
    parent, name = _split_path(spark, path)
    temp_dir = parent.new_folder(f"_draft-{name}")
    target_dir = parent / name
    ready_dir = parent / f"_ready-{name}"

    def promote_ready_dir() -> None:
        if target_dir.exists():
            target_dir.rename(parent / make_unique_name(f"_replaced-{name}"))
        ready_dir.rename(target_dir)

    temp_dir.fill(write_fn)
    if ready_dir.exists():
        promote_ready_dir()
    temp_dir.rename(ready_dir)
    promote_ready_dir()


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet using ``overwrite_dir``, and return it as read back."""
    overwrite_dir(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_current_dir(spark: SparkSession, path: str) -> str | None:
    """Locate the complete contents of ``path``, even after an interrupted ``overwrite_dir``; return None if missing."""
    parent, name = _split_path(spark, path)
    return next(
        (
            str(candidate)
            for candidate in (SharedPath(spark, path), parent / f"_ready-{name}")
            if candidate.exists()
        ),
        None,
    )


def _split_path(spark: SparkSession, path: str) -> tuple[SharedPath, str]:
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return SharedPath(spark, parent if separator else "."), name
