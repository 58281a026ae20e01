"""Which stored files make up the tables of a warehouse.

Jobs never change a table's files: they write new folders beside the old ones.  A
release is a small file that names the folders of every part of every table.  It is
written last, under the next number, and the highest number counts.  So readers go
over to all changed tables at once, and a job that stops half-way changes nothing.
A part is a month or a share of the ids; it may have several folders.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesdeck.sources.sinks import finished_folders, hadoop_files

Parts = dict[str, list[str]]  # folders of each part, below the warehouse's own


def _numbers(spark: SparkSession, path: str) -> list[int]:
    files, place = hadoop_files(spark, f"{path}/_releases")
    names = [x.getPath().getName() for x in files.listStatus(place)] if files.exists(place) else []
    return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())


def current_release(spark: SparkSession, path: str) -> dict[str, Parts]:
    """The folders of every table in ``path``; none before the first release."""
    numbers = _numbers(spark, path)
    if not numbers:
        return {}
    files, place = hadoop_files(spark, f"{path}/_releases/{numbers[-1]}.json")
    stream = files.open(place)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, tables: dict[str, Parts] | None = None,
            parts: dict[str, Parts] | None = None) -> dict[str, Parts]:
    """Make a new release: ``tables`` are replaced as a whole, of the tables in
    ``parts`` only the parts named; a part without folders is empty from now on.
    Everything else stays.  Fails if another job made a release meanwhile."""
    numbers = _numbers(spark, path)
    release = current_release(spark, path) | (tables or {})
    for name, changed in (parts or {}).items():
        release[name] = release.get(name, {}) | changed
    text = json.dumps(release, sort_keys=True, indent=1)
    files, draft = hadoop_files(spark, f"{path}/_releases/{uuid.uuid4().hex}.draft")
    stream = files.create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    _, final = hadoop_files(spark, f"{path}/_releases/{numbers[-1] + 1 if numbers else 1}.json")
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another job changed {path} meanwhile")
    return release


def write_parts(df: DataFrame, path: str, name: str, part: Column) -> Parts:
    """Write rows of the table ``name``, each part in a folder of its own, for a
    later ``publish``."""
    folder = f"{name}/{uuid.uuid4().hex}"
    df.withColumn("_part", part).write.partitionBy("_part").parquet(f"{path}/{folder}")
    return {found[6:]: [f"{folder}/{found}"] for found in finished_folders(df.sparkSession, f"{path}/{folder}")
            if found.startswith("_part=")}


def read_released(spark: SparkSession, path: str, name: str, schema: StructType | str,
                  parts: list[str] | None = None) -> DataFrame:
    """The table ``name`` as released; of its ``parts`` only those named are opened."""
    held = current_release(spark, path).get(name, {})
    folders = [f"{path}/{folder}" for part, own in held.items() if parts is None or part in parts for folder in own]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
