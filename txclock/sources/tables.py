"""Load a captured table from a folder of Parquet files under its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txclock.schemas import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one input table. Column pruning and filters reach the Parquet scan."""
    reader = spark.read.format(fmt)
    schema = RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(tables_dir, name))
