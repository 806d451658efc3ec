"""A versioned Parquet table that merges can replace while it is being read."""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnlake.sources.files import HadoopFileSystem, join

COMMIT_FILE = "_commit.json"


class Version(NamedTuple):
    folder: str
    schema: StructType
    notes: dict


class VersionedTable:
    """A single-writer table stored as numbered snapshots. The latest committed one is current.

    A version is committed once its commit file exists, so a job that fails mid-write leaves the
    previous version readable. The commit file also holds metadata (``notes``), such as which loads
    are included. Data and metadata are committed atomically, enabling exactly-once processing.

    A writer retains the last ``keep`` versions that it wrote and deletes its older ones. Versions
    written by other runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        self.path = path
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._keep = keep
        self._written: list[str] = []

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version_dir in map(self._folder, sorted(self._numbers(), reverse=True)):
            if self._files.exists(join(version_dir, COMMIT_FILE)):
                commit = json.loads(
                    self._files.read_text(join(version_dir, COMMIT_FILE))
                )
                yield Version(
                    version_dir, StructType.fromJson(commit["schema"]), commit["notes"]
                )

    def exists(self) -> bool:
        return self._current() is not None

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = version or self._current()
        if version is None:
            raise FileNotFoundError(f"{self.path} has no complete version")
        return self._spark.read.schema(version.schema).parquet(version.folder)

    def read_like(self, template_df: DataFrame) -> DataFrame:
        """Read the current version or, if there is none, an empty copy of ``template_df``."""
        return self.read() if self.exists() else template_df.limit(0)

    def notes(self) -> dict:
        """Return the current version's commit metadata."""
        version = self._current()
        return version.notes if version else {}

    def commit(self, rows: DataFrame, **notes) -> None:
        """Commit ``rows`` as a new version. They may be derived from the previous version."""
        version_number = max(self._numbers(), default=0) + 1
        version_dir = self._folder(version_number)
        self._files.make_folder(version_dir)
        rows.write.parquet(version_dir, mode="append", compression="snappy")
        commit = {"schema": rows.schema.jsonValue(), "notes": notes}
        self._files.create_text(join(version_dir, COMMIT_FILE), json.dumps(commit))
        self._written.append(version_dir)
        self.remove_own_versions(self._keep)

    def remove_own_versions(self, keep: int = 0) -> None:
        """Delete all but the last ``keep`` versions written by this instance."""
        while len(self._written) > keep:
            self._files.remove_own_folder(self._written.pop(0))

    def _current(self) -> Version | None:
        return next(self.history(), None)

    def _numbers(self) -> list[int]:
        names = self._files.names(self.path)
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)]

    def _folder(self, version_number: int) -> str:
        return join(self.path, f"v{version_number:08d}")
