"""Directory utilities for any Spark-accessible file system, and shared scratch space for intermediate results."""

import tempfile
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from apronlog.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CLEANUP_DELAY_SETTING = "spark.apronlog.cleanUpAfterSeconds"


class Folder:
    """File system operations missing from the DataFrame API. None of them deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that Spark readers ignore."""
        if not self.exists():
            return []
        # Fetch all entries at once, since one JVM call per entry is slow for a long log.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def draft(self) -> "Folder":
        """Return a unique staging location inside the folder, hidden from readers."""
        return self / f"_draft-{uuid4().hex}"

    def move_to(self, target: "Folder") -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file."""
        staging_file = self.draft()
        stream = self._files.create(staging_file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_file.move_to(self / name)


class FolderTracker:
    """Tracks the folders that one table or service has created in the current run.

    If ``CLEANUP_DELAY_SETTING`` is set, each folder is deleted that many seconds after it is marked
    obsolete. Untracked folders are never deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._grace = spark.conf.get(CLEANUP_DELAY_SETTING, None)
        self._due: dict[str, float] = {}

    def add(self, path: str) -> None:
        if self._grace is not None:
            self._due[path] = float("inf")

    def outgrow(self, paths: Iterable[str]) -> None:
        """Mark ``paths`` as obsolete for new readers, and delete folders whose cleanup delay has elapsed."""
        now = time.monotonic()
        for path in self._due.keys() & set(paths):
            self._due[path] = min(self._due[path], now + float(self._grace))
        for path in [
            path for path, expires_at in self._due.items() if expires_at <= now
        ]:
            _delete_folder(Folder(self._spark, path))
            del self._due[path]


def _delete_folder(folder: Folder) -> None:
    folder._files.delete(folder._location, True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder configured by ``spark.checkpoint.dir``.

    The setting is optional only for local sessions, which fall back to a temporary folder.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir is None:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="apronlog-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/apronlog/{purpose}-{uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a folder at a ``new_scratch_path``, yield its path, and delete it on exit."""
    folder = Folder(spark, new_scratch_path(spark, purpose)).create()
    try:
        yield folder.path
    finally:
        _delete_folder(folder)
