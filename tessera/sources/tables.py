"""Reading the raw input tables.

Each input is one Parquet table named after its content under a data folder;
the folder is always an argument, never a constant of the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table.  The scan is lazy: later projections and filters
    are pushed into the Parquet reader by the optimizer."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
