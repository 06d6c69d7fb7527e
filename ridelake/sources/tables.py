"""Reading the named input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy, so filters and column selections applied later reach the
Parquet scan (``PushedFilters`` and a pruned ``ReadSchema``).
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))
