"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import copy
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

MAX_BYTES_PER_TRIGGER = 256 * 1024**3


def without_globbing(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a recursive file stream reader with micro-batch size limited by `spark.tillsift.bytesPerPiece`.

    Raises `maxFileAge` because by default Spark skips files over a week older than the newest one, such as a
    backlog moved into the source directory.
    """
    return spark.readStream.options(
        recursiveFileLookup="true",
        maxFileAge="36500d",
        maxBytesPerTrigger=spark.conf.get(
            "spark.tillsift.bytesPerPiece", str(MAX_BYTES_PER_TRIGGER)
        ),
    )


class Folder:
    """A directory on the session's default file system, or on the one specified by its URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child._path, child.path = self._path.suffix(f"/{name}"), f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those that Spark treats as hidden (prefixed with `_` or `.`)."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Count the entries whose names match the glob `pattern`."""
        return len(self._fs.listStatus(self._path, self._glob_filter(pattern)))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def move_into(self, target: "Folder") -> None:
        """Move the directory's entries into `target`, keeping its existing entries. Resumable if interrupted."""
        moves = (
            [(self / name, target / name) for name in self.names()]
            if target.exists()
            else [(self, target)]
        )
        for source, destination in moves:
            if not self._fs.rename(source._path, destination._path):
                raise OSError(f"could not move {source.path} to {destination.path}")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to the directory."""
        stream = self._fs.create(self._path.suffix(f"/{name}"), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON file to the directory."""
        self.write_bytes(name, json.dumps(content).encode())

    def read_note(self, name: str) -> Any:
        """Read a JSON file written by `write_note`, or return None if it is missing or partially written."""
        path = self._path.suffix(f"/{name}")
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def new_session_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child)
        return self._fs.makeQualified(child).toString()

    @contextmanager
    def new_work_folder(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named subdirectory that is deleted on success and kept for recovery on failure."""
        child = self._new_child(prefix)
        yield self._fs.makeQualified(child).toString()
        self._fs.delete(child, True)

    def _new_child(self, prefix: str) -> Any:
        child = self._path.suffix(f"/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(child)
        return child
