"""Reading the raw tables: one Parquet file per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table. Parquet carries its own schema; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in (names or RAW_TABLES)}
