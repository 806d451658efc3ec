"""Definitions of the two supported datasets. Every layer's schema is derived from these."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
AMOUNT = DecimalType(18, 2)


@dataclass(frozen=True, eq=False)
class Dataset:
    """A dataset's name and its columns in file order, mapped to their target data types."""

    name: str
    types: dict[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def file_schema(self) -> StructType:
        """The schema of an uploaded file, with every column as a string."""
        return StructType([StructField(column, TEXT) for column in self.types])

    @property
    def raw_schema(self) -> StructType:
        """The file schema plus ``fecha_rutina``, the run date added at ingestion."""
        return self.file_schema.add("fecha_rutina", DATE)

    @property
    def typed_schema(self) -> StructType:
        """The raw schema with date and amount columns in their target types."""
        fields = [
            StructField(column, data_type) for column, data_type in self.types.items()
        ]
        return StructType(fields).add("fecha_rutina", DATE)


TRANSACTIONS = Dataset(
    "clientes_transacciones",
    {
        "id_cliente": TEXT,
        "fecha_transaccion": DATE,
        "tipo_transaccion": TEXT,
        "monto": AMOUNT,
        "saldo_cuenta": AMOUNT,
        "canal": TEXT,
    },
)

CUSTOMERS = Dataset(
    "maestra_clientes",
    {
        "id_cliente": TEXT,
        "nombre_completo": TEXT,
        "fecha_nacimiento": DATE,
        "genero": TEXT,
        "ciudad": TEXT,
        "segmento_cliente": TEXT,
        "fecha_alta_cliente": DATE,
    },
)

DATASETS = {dataset.name: dataset for dataset in (TRANSACTIONS, CUSTOMERS)}


def get_dataset_for_table(table_name: str) -> Dataset:
    """Return the dataset for a table name, ignoring case and surrounding whitespace."""
    return _get_dataset(table_name.strip().lower(), given=table_name)


def get_dataset_for_file(file_name: str) -> Dataset:
    """Return the dataset for a file name, ignoring case, surrounding whitespace and directories."""
    return _get_dataset(parse_dataset_name(file_name), given=file_name)


def parse_dataset_name(file_name: str) -> str:
    """Extract the dataset name from a file name without validating it."""
    return file_name.strip().lower().rpartition("/")[2].removesuffix(".csv")


def _get_dataset(name: str, given: str) -> Dataset:
    if name not in DATASETS:
        raise ValueError(
            f"{given!r} names no dataset; expected one of {', '.join(DATASETS)}"
        )
    return DATASETS[name]
