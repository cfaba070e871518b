"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.session import ship_library


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters are pushed into the Parquet scan."""
    ship_library(spark)
    return spark.read.parquet(table_path(data_dir, name))
