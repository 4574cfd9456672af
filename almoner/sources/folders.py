"""Folder utilities built on the Hadoop FileSystem API, using Spark's Hadoop configuration."""

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)
_application_scratch: dict[str, str] = {}
_lock = threading.RLock()


class Folder:
    """A folder that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for use outside the JVM."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder. Intended for small folders."""
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def files(self, name: str = "") -> Iterator[tuple[str, int, int]]:
        """Recursively yield (relative path, size, mtime) per file, or nothing if the path is missing."""
        if not self._fs.exists(self._at(name)):
            return
        for entry in self._fs.listStatus(self._at(name)):
            relative_path = f"{name}/{entry.getPath().getName()}".lstrip("/")
            if entry.isDirectory():
                yield from self.files(relative_path)
            else:
                yield relative_path, entry.getLen(), entry.getModificationTime()

    def last_match(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write a new file, raising if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, raising if the destination already exists."""
        if self._fs.exists(self._at(new_name)):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = unique_name(label)
        super().__init__(spark, f"{parent}/{self.name}")
        self.make()

    def remove(self) -> None:
        self._fs.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._at(""))


def unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the names, sizes and modification times of all files at or under ``paths``."""
    files = [(path, sorted(Folder(spark, path).files())) for path in sorted(paths)]
    return hashlib.sha256(repr(files).encode()).hexdigest()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    context = spark.sparkContext
    with _lock:
        if context.getCheckpointDir() is None:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="almoner-"))
        return context.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output path: ``out_dir`` if given, otherwise a new path in the shared folder."""
    return (
        str(out_dir)
        if out_dir
        else f"{shared_folder(spark)}/{unique_name('almoner-output')}"
    )


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique path in the shared folder, deleted when the scope or application ends."""
    return f"{_scoped_scratch.get() or _application_folder(spark)}/{unique_name(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams do not accumulate it."""
    folder = ManagedFolder(spark, _application_folder(spark), "scope")
    token = _scoped_scratch.set(folder.path)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        folder.remove()


def _application_folder(spark: SparkSession) -> str:
    parent = shared_folder(spark)
    with _lock:
        if parent not in _application_scratch:
            folder = ManagedFolder(spark, parent, "almoner-scratch")
            folder.remove_at_exit()
            _application_scratch[parent] = folder.path
        return _application_scratch[parent]
