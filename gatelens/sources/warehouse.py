"""Storage for a job's output tables."""

import re
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatelens.runtime import new_scratch_path, create_small_df
from gatelens.sources import files

CATALOG_PREFIX = "table:"

_CATALOG_NAME_PATTERN = re.compile(rf"{CATALOG_PREFIX}\w+(\.\w+){{0,2}}")
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_TABLE_FILE_PATTERN = re.compile(
    r"part-.*\.parquet|\w+=.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


def validate_table_name(name: str) -> str:
    """Validate and return a catalog or directory table name, rejecting path traversal and hidden file names."""
    if not (
        _TABLE_NAME_PATTERN.fullmatch(name) or _CATALOG_NAME_PATTERN.fullmatch(name)
    ):
        raise ValueError(
            f"{name!r} is no table name: use letters and digits, then also '_', '.' and '-'"
        )
    return name


@dataclass(frozen=True)
class Warehouse:
    """A directory with one Parquet subdirectory per table. ``replace`` and ``append`` return the reloaded table.

    ``read``, ``replace`` and ``append`` also accept ``table:NAME``, such as ``table:logs.stats``, for a table in the
    Spark catalog.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if not self.folder.strip():
            raise ValueError("the output folder must not be empty")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        """Return a table's directory path."""
        if _parse_catalog_table_name(name):
            raise ValueError(
                f"{name!r} is a catalog table, and this job needs a folder"
            )
        return f"{self.folder.rstrip('/')}/{validate_table_name(name)}"

    def read(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a table. If a schema is given, a missing table directory yields an empty DataFrame."""
        if catalog_table := _parse_catalog_table_name(name):
            return self.spark.table(catalog_table)
        return (
            self.spark.read.parquet(self.path(name))
            if schema is None
            else self._read(self.path(name), schema)
        )

    def replace(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Create or overwrite a table. Raise ``FileExistsError`` if its directory contains non-table files."""
        if catalog_table := _parse_catalog_table_name(name):
            df.write.saveAsTable(
                catalog_table, mode="overwrite", partitionBy=list(partition_by) or None
            )
            return self.read(name)
        path = self.path(name)
        if not all(
            _TABLE_FILE_PATTERN.fullmatch(filename)
            for filename in files.list_folder(self.spark, path)
        ):
            raise FileExistsError(f"{path} exists and is not a table")
        df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed."""
        if catalog_table := _parse_catalog_table_name(name):
            df.write.saveAsTable(catalog_table, mode="append")
        else:
            df.write.parquet(self.path(name), mode="append")
        return self.read(name, df.schema)

    def put_batch(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write a micro-batch to the partition ``batch=<id>``. A retry overwrites the previous attempt."""
        df.write.parquet(self.batch_path(name, batch_id), mode="overwrite")

    def read_batch(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """Read one batch partition without listing the others. Return an empty DataFrame if it does not exist."""
        return self._read(self.batch_path(name, batch_id), schema)

    def batch_path(self, name: str, batch_id: int) -> str:
        """Return a batch partition's directory path."""
        return f"{self.path(name)}/batch={batch_id}"

    def _read(self, path: str, schema: str | StructType) -> DataFrame:
        if not files.exists(self.spark, path):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)


def _parse_catalog_table_name(name: str) -> str | None:
    return (
        name.removeprefix(CATALOG_PREFIX)
        if _CATALOG_NAME_PATTERN.fullmatch(name)
        else None
    )
