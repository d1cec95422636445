"""Typed scans of the normalized tables and the document collections.

Every scan applies the declared schema, so a missing column reads as null, an extra stored
column is not returned, and a stored type that cannot be read as the declared one fails up
front with a message naming the column (checked against the file footer, not the data).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow import schemas

# Stored types that read safely as a wider declared type.
_WIDENS = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.IntegerType),
    (T.ByteType, T.LongType),
    (T.TimestampNTZType, T.TimestampType),
}


class SchemaMismatch(ValueError):
    """A stored column cannot be read as its declared type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(stored, T.StructType) and isinstance(declared, T.StructType):
        got = {f.name: f.dataType for f in stored.fields}
        return all(_compatible(got[f.name], f.dataType) for f in declared.fields if f.name in got)
    if isinstance(stored, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    return (type(stored), type(declared)) in _WIDENS


def _check_stored_schema(spark: SparkSession, path: str, declared: T.StructType, what: str) -> None:
    stored = spark.read.parquet(path).schema
    got = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name in got and not _compatible(got[field.name], field.dataType):
            raise SchemaMismatch(
                f"{what}: column {field.name} is stored as {got[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Scan a normalized table (or change feed / request table) under its declared schema."""
    declared = schemas.schema(entity)
    _check_stored_schema(spark, path, declared, entity)
    return spark.read.schema(declared).parquet(path)


def read_documents(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Scan a nested document collection under its declared nested schema.

    Parquet keeps array order, empty arrays and nulls, so documents come back as stored.
    JSON exports written by :func:`ledgerflow.sources.sinks.export_documents` read back with
    ``fmt="json"`` under the same schema.
    """
    if entity not in schemas.DOCUMENTS:
        raise ValueError(f"{entity} is not a document collection")
    return read_table(spark, path, entity)


def read_json_documents(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read JSON-lines documents under the declared schema (no inference)."""
    return spark.read.schema(schemas.schema(entity)).json(path)


class Tables:
    """The tables of one data folder, each read lazily under its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), name)
        return self._cache[name]


def load(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
