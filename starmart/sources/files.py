"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import SparkSession

# A file whose first line has not ended after this many bytes is rejected as not line-delimited.
LONGEST_FIRST_LINE = 2**24

_FIRST_LINE = re.compile(rb"(?:\xef\xbb\xbf)?(?: *[\r\n])*+([^\r\n]*)(\r\n|\r|\n|)")


class DataFile(NamedTuple):
    path: str
    size: int
    modified: int


def fingerprint(files: Iterable[DataFile]) -> str:
    """Return a short hash of file metadata that changes whenever a file is added, removed or rewritten."""
    return sha256(repr(sorted(files)).encode()).hexdigest()[:16]


def escape_pattern(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it does not exist."""
        statuses = self._system.globStatus(
            self._path(f"{escape_pattern(folder)}/{pattern}")
        )
        return sorted(status.getPath().getName() for status in statuses or ())

    def data_files(self, path: str) -> Iterator[DataFile]:
        """Recursively yield the files at or under ``path``, skipping those that Spark treats as hidden."""
        for status in self._system.listStatus(self._path(path)):
            child_path = status.getPath().toString()
            if child_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self.data_files(child_path)
            else:
                yield DataFile(
                    child_path, status.getLen(), status.getModificationTime()
                )

    def first_line(self, path: str) -> tuple[str, str]:
        """Return the first non-blank line of a plain or compressed UTF-8 file, and its line ending, if any."""
        hadoop_path = self._path(path)
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        codec = codec_factory.getCodec(hadoop_path)
        stream = self._system.open(hadoop_path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            buffer = b""
            while (line_match := _FIRST_LINE.match(buffer)).end() == len(buffer):
                if len(buffer) >= LONGEST_FIRST_LINE:
                    raise ValueError(
                        f"{path} has no line end in its first {len(buffer)} bytes"
                    )
                if not (chunk := bytes(stream.readNBytes(max(len(buffer), 1024)))):
                    break
                buffer += chunk
        finally:
            stream.close()
        return line_match[1].decode(errors="replace"), line_match[2].decode()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"Could not rename {source} to {target}; is another job writing there?"
            )
