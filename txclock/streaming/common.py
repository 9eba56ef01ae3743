"""Stream sources and batch-versioned state tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txclock.schemas import RAW_TABLES
from txclock.sinks import path_exists


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a captured table as a file stream under its fixed schema.

    Matches ``<name>.parquet`` as a single file or as a folder of part files;
    new files appearing there are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet*")


# Largest row count a micro-batch job broadcasts after counting it. Micro-batch
# plans run without adaptive execution, so small per-run or per-bucket tables
# are broadcast explicitly, and only after their size has been checked.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_checked(df: DataFrame, rows_bound: int) -> DataFrame:
    """Broadcast ``df`` when ``rows_bound`` (a proven upper bound of its rows) is small."""
    return F.broadcast(df) if rows_bound <= MAX_BROADCAST_ROWS else df


class BatchState:
    """Parquet state tables under ``root``, one partition per batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int, bucket: str | None = None,
              stored_form: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Store a batch's version; ``bucket`` names a column with few values to lay files out by.

        Rows take their ``stored_form`` once they lie where they are written.
        """
        writer = stored_form(df.repartition(bucket)).write.partitionBy(bucket) if bucket else stored_form(df).write
        writer.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def read_before(self, name: str, batch_id: int, schema: T.StructType, buckets: Column) -> DataFrame:
        """Union of what earlier batches wrote to some buckets (empty when none)."""
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        with_id = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.IntegerType())])
        df = self.spark.read.schema(with_id).parquet(self.path(name))
        return df.filter((F.col("batch_id") < batch_id) & buckets)

    def versions(self, name: str) -> list[int]:
        """Batch ids that have written ``name``, from the folder listing."""
        if not path_exists(self.spark, self.path(name)):
            return []
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("batch_id="):
                out.append(int(n.split("=", 1)[1]))
        return sorted(out)

    def latest_before(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """The newest version written before ``batch_id`` (for snapshot tables)."""
        earlier = [v for v in self.versions(name) if v < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/batch_id={earlier[-1]}")
