"""Catalog tables declared over written folders, with fixed schemas.

A declaration is ``CREATE TABLE <name> (<columns>) USING <format> [OPTIONS] [PARTITIONED BY]
LOCATION <folder>``: an external table, so dropping or replacing it never touches the files.
Partitioned folders are scanned once with ``RECOVER PARTITIONS`` after declaring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starhouse.sources.formats import AVRO, CSV_READ_OPTIONS, check_format


def _literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("\u0000", "\\u0000")
    return f"'{escaped}'"


def declare_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    file_format: str,
    location: str,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Declare (or re-declare) ``name`` over ``location`` with ``schema``."""
    check_format(file_format)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    using = {"csv": "csv", "parquet": "parquet", "avro": AVRO}[file_format]
    options = ""
    if file_format == "csv":
        pairs = ", ".join(f"{k} {_literal(v)}" for k, v in CSV_READ_OPTIONS.items() if k != "mode")
        options = f"OPTIONS ({pairs})"
    partitioned = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(
        f"CREATE TABLE `{name}` ({columns}) USING {using} {options} {partitioned} "
        f"LOCATION {_literal(location)}"
    )
    if partition_by:
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")


def declared_tables(spark: SparkSession) -> DataFrame:
    """The catalog's table listing (``SHOW TABLES``)."""
    return spark.sql("SHOW TABLES")
