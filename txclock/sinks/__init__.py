"""Writers with key semantics: insert-if-absent (first stored row wins) and replace.

Parquet has no keys, so uniqueness is enforced by the writer: new rows are
anti-joined against every stored key before they are appended. This is
correct for one writer at a time; a rerun over the same input appends
nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession

from txclock.sources.rejects import union_rejects

REJECT_KEYS = ["source", "origin", "ref_id", "item", "sub_item"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def read_as(df: DataFrame, path: str) -> DataFrame:
    """The stored table with the columns and types of ``df``, also when it has no rows."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def absent_rows(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> DataFrame:
    """The rows of ``df`` whose key the table at ``path`` lacks.

    Stored keys grow with the table, so they meet the new rows in a shuffle and
    never pass through the driver.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        return df
    stored = spark.read.schema(df.schema).format(fmt).load(path).select(*keys).hint("merge")
    return df.join(stored, reduce(and_, (df[k].eqNullSafe(stored[k]) for k in keys)), "left_anti")


def insert_if_absent(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None,
                     fmt: str = "parquet") -> None:
    """Append the rows of ``df`` whose key is not stored yet.

    ``df`` must already be unique by ``keys``. Keys are compared exactly, so
    normalise them (lower-case hashes) before calling; null equals null.
    """
    writer = absent_rows(df, path, keys, fmt).write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def store_rejects(path: str, *rejects: DataFrame) -> None:
    """Keep rejected rows; a rerun over the same input adds none."""
    insert_if_absent(union_rejects(*rejects), path, REJECT_KEYS)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> None:
    """Replace the stored table with a full recomputation."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
