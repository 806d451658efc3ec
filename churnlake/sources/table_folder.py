"""Read a directory of raw Parquet tables, such as an export or a lake's raw layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnlake.datasets import DATASETS
from churnlake.operators.conform import cast_columns_on_read
from churnlake.sources.files import HadoopFileSystem, create_file_stream_reader, join

# Tables with a fixed schema. Any other table's schema is inferred from its files.
SCHEMAS = {name: dataset.raw_schema for name, dataset in DATASETS.items()} | {
    "canal_categorias": "canal string, categoria string",
    "tipo_categorias": "tipo_transaccion string, categoria string",
    "upload_events": "event_id bigint, event_time timestamp_ntz, payload string",
    "landing_lines": "upload_id bigint, line_no bigint, line_text string",
    "landing_files": (
        "upload_id bigint, bucket_name string, object_key string, uploaded_at timestamp_ntz"
    ),
}


@dataclass(frozen=True)
class TableFolder:
    """Reads a directory's tables in place. Can be used instead of a lake's typed layer."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path to ``<name>.parquet`` if it exists, otherwise to ``<name>``."""
        parquet_path = join(self.folder, f"{name}.parquet")
        return (
            parquet_path
            if HadoopFileSystem(self.spark).exists(parquet_path)
            else join(self.folder, name)
        )

    def raw(self, name: str) -> DataFrame:
        """Read a table as stored, without casting."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read all loads of a dataset, casting columns to their declared types."""
        return cast_columns_on_read(self.raw(name), DATASETS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        path = self.path(name)
        if not HadoopFileSystem(self.spark).is_folder(path):
            # The streaming file source rejects a single-file path but accepts a matching glob.
            path = join(self.folder, f"{{{name}.parquet}}")
        return create_file_stream_reader(self.spark).schema(SCHEMAS[name]).parquet(path)
