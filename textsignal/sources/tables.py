"""Reading the input tables of a data folder.

Every table is one Parquet dataset named ``<table>.parquet`` inside a data
folder.  Reads are lazy, so Catalyst prunes columns and pushes filters down
to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
