"""File stream sources and versioned result tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesdeck.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream ``<folder>/<name>.parquet`` with its declared schema.

    A table written by Spark is a folder of files and is streamed as such;
    a table stored as one file is streamed from its folder with a file-name
    filter.  Files are taken in arrival order; ``max_files_per_trigger``
    bounds the size of a micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def write_version(df: DataFrame, path: str, batch_id: int, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as version ``batch_id`` of a result table (replacing only
    that version, so replays are idempotent); ``sort_by`` orders rows within
    each file for row-group skipping."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a versioned result table."""
    versions = spark.read.parquet(path)
    latest = versions.agg(F.max("batch_id").alias("batch_id"))
    return versions.join(F.broadcast(latest), "batch_id", "left_semi").drop("batch_id")


def read_log(spark: SparkSession, path: str, columns: str, before: int | None = None) -> DataFrame:
    """All micro-batch outputs of a log table (optionally only earlier ones).
    ``columns`` declares them, so a log without any row reads as empty."""
    if before == 0:
        return spark.createDataFrame([], f"{columns}, batch_id bigint")
    log = spark.read.schema(f"{columns}, batch_id bigint").parquet(path)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    return log


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                 output_mode: str, available_now: bool = True) -> StreamingQuery:
    """Start ``df`` with ``handle`` called per micro-batch.  ``available_now``
    processes everything available and stops; otherwise it runs on.

    De-duplication state holds every key seen, so unless the session names a
    state store provider the RocksDB one is used (state on local disk,
    snapshots in the checkpoint) instead of the in-memory default."""
    spark = df.sparkSession
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
