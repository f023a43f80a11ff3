"""Reading the export tables against their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from possum.sources import schemas


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location`` (one Parquet file or folder per table)."""
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``name`` with its declared schema, failing on a missing or retyped column.

    Only the Parquet footer is consulted for the check; the scan itself uses the
    declared schema, so Catalyst prunes columns and pushes filters into it.
    """
    schema = schema or schemas.TABLES[name]
    path = table_path(location, name)
    stored = {f.name.lower(): f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in schema.fields:
        found = stored.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found != field.dataType:
            problems.append(f"column {field.name} is {found.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The three export tables of one location."""

    orders: DataFrame
    lines: DataFrame
    master: DataFrame


def load_sources(spark: SparkSession, location: str) -> Sources:
    """Read orders, order lines and the product master from ``location``."""
    return Sources(
        orders=read_table(spark, location, "pos_orders"),
        lines=read_table(spark, location, "pos_order_lines"),
        master=read_table(spark, location, "product_master"),
    )


def orders(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "pos_orders")


def lines(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "pos_order_lines")


def master(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "product_master")
