"""Directory listing and marker file utilities for any file system Spark is configured to use."""

import re
import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

CODEC_FACTORY = "org.apache.hadoop.io.compress.CompressionCodecFactory"


class StoredFile(NamedTuple):
    path: str
    size: int
    modified_at: int


def join(base_path: str, *parts: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join([base_path.rstrip("/"), *parts])


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def create_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up files of any age. Spark's default cutoff is 7 days."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


class HadoopFileSystem:
    """Wrapper for the Hadoop FileSystem operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._entries(directory))

    def data_folders(self, directory: str) -> list[str]:
        """Return the sorted subdirectory names, excluding those Spark treats as hidden."""
        names = (
            s.getPath().getName() for s in self._entries(directory) if s.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def find(self, path: str) -> StoredFile | None:
        """Return the file at this exact path, or ``None``, without listing any directory."""
        fs, hadoop_path = self._resolve(path)
        if (
            not fs.exists(hadoop_path)
            or (status := fs.getFileStatus(hadoop_path)).isDirectory()
        ):
            return None
        return next(self._files_among([status]))

    def matching(self, pattern: str) -> list[StoredFile]:
        """Return files matching a glob, recursing into directories and skipping hidden children."""
        fs, hadoop_path = self._resolve(pattern)
        return sorted(self._files_among(fs.globStatus(hadoop_path) or []))

    def read_pieces(self, path: str, chunk_size: int = 4096) -> Iterator[bytes]:
        """Yield a file's content in chunks, decompressing it based on its extension."""
        fs, hadoop_path = self._resolve(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            content_stream = codec.createInputStream(stream) if codec else stream
            while chunk := content_stream.readNBytes(chunk_size):
                yield bytes(chunk)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        fs, hadoop_path = self._resolve(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.createNewFile(hadoop_path)

    def move(self, path: str, new_path: str) -> None:
        """Rename a file without overwriting. Raise ``OSError`` if the rename fails."""
        fs, source_path = self._resolve(path)
        if self.exists(new_path):
            raise FileExistsError(new_path)
        move_error = OSError(f"{path} can't be moved to {new_path}")
        try:
            is_moved = fs.rename(source_path, self._path_type(self.qualified(new_path)))
        except (Py4JJavaError, PySparkException) as error:
            raise move_error from error
        if not is_moved:
            raise move_error

    def make_folder(self, path: str) -> None:
        """Create a directory, raising ``FileExistsError`` if it already exists."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise FileExistsError(path)
        self._made.add(path)

    def make_temporary_folder(self, parent_dir: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = join(parent_dir, f"churnlake-{uuid.uuid4().hex}")
        self.make_folder(path)
        fs, hadoop_path = self._resolve(path)
        fs.deleteOnExit(hadoop_path)
        return path

    def remove_own_folder(self, path: str) -> None:
        """Delete a directory created by this instance. Other paths raise ``PermissionError``."""
        if path not in self._made:
            raise PermissionError(f"{path} was not created by this run")
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)
        self._made.remove(path)

    @cached_property
    def _codecs(self):
        return getattr(self._jvm, CODEC_FACTORY)(self._configuration)

    def _files_among(self, statuses) -> Iterator[StoredFile]:
        for status in statuses:
            path = status.getPath().toString()
            if status.isDirectory():
                visible = (
                    s
                    for s in self._entries(path)
                    if s.getPath().getName()[0] not in "_."
                )
                yield from self._files_among(visible)
            else:
                yield StoredFile(path, status.getLen(), status.getModificationTime())

    def _entries(self, directory: str):
        fs, hadoop_path = self._resolve(directory)
        return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []

    def _resolve(self, path: str):
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
