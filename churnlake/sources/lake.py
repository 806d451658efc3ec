"""Data lake layers: Snappy Parquet tables partitioned by run date and registered in the catalog."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, collect_set, count, lit, xxhash64
from pyspark.sql.types import StructType

from churnlake.functions.text import base_name
from churnlake.session import (
    DEFAULT_SETTINGS,
    MAX_FILE_WRITERS_SETTING,
    create_scratch_dir,
)
from churnlake.sources import catalog
from churnlake.sources.files import HadoopFileSystem, join
from churnlake.tasks import small_reads

RUN_DATE_PARTITION_COLUMNS = ("fecha_rutina",)


def create_table_writer(rows: DataFrame, partitions: Sequence[str]) -> DataFrameWriter:
    """Create a partitioned Parquet writer that uses concurrent output writers to avoid a sort.

    By default Spark sorts each task's rows before writing, which can spill to disk. If the session
    does not set the maximum number of concurrent file writers, the library default is applied.
    """
    conf = rows.sparkSession.conf
    if conf.get(MAX_FILE_WRITERS_SETTING, None) is None:
        conf.set(MAX_FILE_WRITERS_SETTING, DEFAULT_SETTINGS[MAX_FILE_WRITERS_SETTING])
    return (
        rows.write.format("parquet")
        .option("compression", "snappy")
        .partitionBy(*partitions)
    )


def overwrite_partitions(
    rows: DataFrame, path: str, partitions: Sequence[str] = RUN_DATE_PARTITION_COLUMNS
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    There is no shuffle, so write parallelism matches read parallelism. Spark stages the new files
    and swaps them in on commit, so a job that fails before then leaves the table unchanged.
    """
    create_table_writer(rows, partitions).save(
        path, mode="overwrite", partitionOverwriteMode="dynamic"
    )


def rebalance_by_run_date(rows: DataFrame) -> DataFrame:
    """Rebalance rows by run date to avoid writing many small files.

    Spark still splits a skewed run date, whereas a plain repartition would send it to one task.
    """
    return rows.hint("rebalance", *RUN_DATE_PARTITION_COLUMNS)


@dataclass(frozen=True)
class Layer:
    """A base directory with one subdirectory per table, plus the tables' catalog database."""

    spark: SparkSession
    base: str
    database: str
    prefix: str = ""

    def path(self, name: str) -> str:
        return join(self.base, name)

    def table(self, name: str) -> str:
        """Return the quoted, qualified table name for use in SQL."""
        return catalog.qualified_name(self.database, self.prefix + name.strip())

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def read_run(
        self, name: str, run_date: date, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read one run date of a table, with partition and column pruning."""
        return self.read(name).where(col("fecha_rutina") == run_date).select(*columns)

    def run_versions(self, name: str) -> dict[date, str]:
        """Map each run date of a table to a version ID that changes when its files are rewritten.

        Every write generates new file names, so hashing the names is enough and no file is opened.
        """
        if not HadoopFileSystem(self.spark).exists(self.path(name)):
            return {}
        files_df = self.spark.read.load(self.path(name), "binaryFile")
        if "fecha_rutina" not in files_df.columns:
            return {}
        fingerprint = F.hex(bit_xor(xxhash64(base_name(col("path")))))
        fingerprints_df = files_df.groupBy("fecha_rutina").agg(fingerprint)
        return {day: f"{day}_{digest}" for day, digest in fingerprints_df.collect()}

    def write(
        self,
        name: str,
        rows: DataFrame,
        partitions: Sequence[str] = RUN_DATE_PARTITION_COLUMNS,
    ) -> int:
        """Write a load, register the table, and return the row count.

        Only the run dates present in ``rows`` are overwritten, so an empty load changes no data.
        Input splits are kept small because a task falls back to sorting when it writes to more
        partitions than the concurrent writer limit allows.
        """
        with small_reads(rows.sparkSession):
            row_count, written_dates = self._overwrite(name, rows, partitions)
        self.register(name, rows.schema, partitions, run_dates=written_dates)
        return row_count

    def replace_runs(
        self, name: str, rows: DataFrame, run_dates: Callable[[], Iterable[date]]
    ) -> int:
        """Overwrite run dates with a computed result, register the table, and return the row count.

        Unlike ``write``, this truncates any requested run date that has no rows in the result.
        ``run_dates`` is called after the write, so the dates can be collected in the same pass
        over the data.
        """
        row_count, written_dates = self._overwrite(
            name, rows, RUN_DATE_PARTITION_COLUMNS
        )
        empty_dates = set(run_dates()) - set(written_dates)
        for run_date in empty_dates:
            partition_path = join(self.path(name), f"fecha_rutina={run_date}")
            rows.drop("fecha_rutina").limit(0).write.parquet(
                partition_path, mode="overwrite"
            )
        self.register(name, rows.schema, run_dates=[*written_dates, *empty_dates])
        return row_count

    def replace_run(self, name: str, rows: DataFrame, run_date: date) -> int:
        """Assign ``run_date`` to every row and overwrite that partition via ``replace_runs``."""
        dated_df = rows.withColumn("fecha_rutina", lit(run_date))
        return self.replace_runs(name, dated_df, lambda: [run_date])

    def register(
        self,
        name: str,
        schema: StructType,
        partitions: Sequence[str] = RUN_DATE_PARTITION_COLUMNS,
        path: str | None = None,
        run_dates: Sequence[date | None] | None = None,
    ) -> None:
        """Register a table stored in this layer or at ``path``, creating the database if needed.

        Pass the ``run_dates`` that changed to avoid listing the table's other partitions.
        """
        self.create_database()
        table = self.table(name)
        location = path or self.path(name)
        catalog.register_table(
            self.spark, table, location, schema, partitions, run_dates
        )

    def create_database(self) -> None:
        """Create the database if needed, in a separate directory so dropping it deletes no data."""
        location = HadoopFileSystem(self.spark).qualified(
            join(self.base, ".databases", self.database)
        )
        catalog.create_database(self.spark, self.database, location)

    def journal(self, name: str, topic: str) -> "Journal":
        """Return a journal stored in the table's directory, so it is moved or deleted with it."""
        return Journal(self.spark, join(self.path(name), f".{topic}"))

    def _overwrite(
        self, name: str, rows: DataFrame, partitions: Sequence[str]
    ) -> tuple[int, list[date | None]]:
        """Write ``rows`` and return the row count and the distinct run dates written."""
        observation = Observation()
        run_date = col("fecha_rutina") if "fecha_rutina" in partitions else lit(None)
        counts = [count("*").alias("rows"), count(run_date).alias("dated")]
        run_dates = collect_set(run_date.cast("date")).alias("run_dates")
        overwrite_partitions(
            rows.observe(observation, *counts, run_dates), self.path(name), partitions
        )
        row_count, dated_count, dates = (
            observation.get[key] for key in ("rows", "dated", "run_dates")
        )
        return row_count, dates + [None] * (dated_count < row_count)


class Journal:
    """A durable, append-only set of names stored as marker files, such as completed loads."""

    def __init__(self, spark: SparkSession, directory: str):
        self._files = HadoopFileSystem(spark)
        self._folder = directory

    def entries(self) -> list[str]:
        return self._files.names(self._folder)

    def record(self, entries: Iterable[str]) -> None:
        for entry in entries:
            self._files.touch(join(self._folder, entry))


@dataclass(frozen=True)
class Lake:
    """The raw, typed and model layers under one root, with databases named ``<name>_rdv`` etc.

    Model table names always have the ``ddv_`` prefix. If ``prefixed`` is set, raw and typed table
    names also get their layer's prefix.
    """

    spark: SparkSession
    root: str
    name: str = "churnlake"
    prefixed: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake that lasts until the application exits."""
        return cls(spark, create_scratch_dir(spark), f"scratch_{uuid.uuid4().hex[:12]}")

    @property
    def raw(self) -> Layer:
        """The raw layer: uploaded values stored as unmodified strings."""
        return self._layer("rdv", self.prefixed)

    @property
    def typed(self) -> Layer:
        """The typed layer: rows with parsed dates and amounts, plus the customer-level view."""
        return self._layer("udv", self.prefixed)

    @property
    def model(self) -> Layer:
        """The model layer: the star schema used for reporting."""
        return self._layer("ddv", prefixed=True)

    @property
    def layers(self) -> tuple[Layer, Layer, Layer]:
        return self.raw, self.typed, self.model

    def stream_folder(self, name: str) -> str:
        """Return the directory for a streaming job's checkpoint and tables."""
        return join(self.root, "streams", name)

    def _layer(self, layer_name: str, prefixed: bool) -> Layer:
        prefix = f"{layer_name}_" if prefixed else ""
        return Layer(
            self.spark, join(self.root, layer_name), f"{self.name}_{layer_name}", prefix
        )
