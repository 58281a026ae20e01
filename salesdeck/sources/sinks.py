"""Writers of warehouse tables and the shared folder jobs write into.

Outputs are Parquet datasets.  A job writes each run's tables into a fresh
folder (``new_output_folder``), so a new table never overwrites an existing
path; ``write_table`` refuses one.  Incremental tables are partitioned by a
load batch column and written with dynamic partition overwrite, so rewriting
a batch (after a restart, or a rerun of the same batch) replaces exactly that
batch's own partition and never adds its rows twice.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint directory).  Only a local session without one gets a fresh
    temporary folder; a cluster session without one is an error, since a
    machine-local folder is not visible to other executors."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        sc.setCheckpointDir(folder)
        return (sc.getCheckpointDir() or folder).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="salesdeck-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output tables under the shared folder."""
    return f"{shared_folder(spark)}/salesdeck/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new table at ``path``; an existing path is an error."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def hadoop_files(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path in its terms."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def finished_folders(spark: SparkSession, path: str) -> dict[str, bool]:
    """The folders in ``path``, and whether a finished write left each of them."""
    files, place = hadoop_files(spark, path)
    if not files.exists(place):
        return {}
    names = [x.getPath().getName() for x in files.listStatus(place) if x.isDirectory()]
    return {name: files.exists(hadoop_files(spark, f"{path}/{name}/_SUCCESS")[1]) for name in names}


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Number of each version under ``path``, and whether it is finished."""
    return {int(name[1:]): finished for name, finished in finished_folders(spark, path).items()
            if name[:1] == "v" and name[1:].isdigit()}


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and read it back.

    The rows are written as a new version beside the current one, so ``df`` may
    read the table it replaces, and ``read_table_at`` never sees half a table.
    Older versions stay until their owner removes them."""
    df.write.parquet(f"{path}/v{max(_versions(df.sparkSession, path), default=0) + 1}")
    return read_table_at(df.sparkSession, path)


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder of the current version of a table that ``replace_table`` writes."""
    return f"{path}/v{max(n for n, done in _versions(spark, path).items() if done)}"


def read_table_at(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table that ``replace_table`` writes."""
    return spark.read.parquet(current_folder(spark, path))


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into ``path`` replacing only the partitions it contains.

    A repeated write of the same batch value replaces that batch; other
    batches are left as they are."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def materialize(df: DataFrame, name: str = "stage", compression: str | None = None, **options) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back,
    with the session's compression unless another is named, and with the
    writer's ``options``.

    Cuts the lineage of a result that several outputs read, so it is computed
    once and survives the loss of executors."""
    path = new_output_folder(df.sparkSession, name)
    df.write.mode("error").options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staged(df: DataFrame, name: str = "stage") -> Iterator[DataFrame]:
    """``materialize`` for the duration of a block: the intermediate table is
    removed when the block ends.  Only the folder created here is removed,
    so outputs written inside the block must not be read lazily from it
    afterwards."""
    spark = df.sparkSession
    path = new_output_folder(spark, name)
    df.write.mode("error").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
