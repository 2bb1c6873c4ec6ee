"""Partitioned datasets stored as versions, so that readers have a whole one at any time.

Every write goes to a new folder ``version-<time>`` and counts once Spark has marked it as complete. A version may
hold only some partitions and name, in a list beside them, the folders of earlier versions that hold the others:
bringing one quarter up to date then leaves the files of all other quarters as they are. No version is ever deleted.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tourcube.sources.files import complete_folders, folders_like

KEPT = "_kept"

#: Whether Spark removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """The shuffle files of each write are removed when it ends.

    By default they stay until the driver's memory is next collected. A refresh writes table after table, and those of
    all of them would fill the disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def write_version(df: DataFrame, path: str, partition: str, kept: Mapping[str, str] | None = None) -> tuple[str, int]:
    """Store ``df`` as a new version below ``path``, one directory per value of ``partition``; returns its folder and rows.

    ``kept`` maps partition directories (``year=2019``) to the folders that go on holding them. The
    rows are counted on the write itself.
    """
    version = f"{path}/version-{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}"
    if kept:
        listed = df.sparkSession.createDataFrame(sorted(kept.items()), "partition string, folder string")
        listed.coalesce(1).write.json(f"{version}/{KEPT}")
    observation = Observation("version_write")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    with _shuffles_removed(df.sparkSession):
        counted.write.mode("append").partitionBy(partition).parquet(version)
    return version, int(observation.get["rows"])


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest complete version; ``path`` itself where it holds no versions; None if none is complete."""
    complete = complete_folders(spark, f"{path}/version-*")
    if complete:
        return complete[-1]
    return None if folders_like(spark, f"{path}/version-*") else path


def kept_partitions(spark: SparkSession, version: str) -> dict[str, str]:
    """Partition directories that belong to a version but lie in earlier ones, by name, with their folders."""
    if not folders_like(spark, f"{version}/{KEPT}"):
        return {}
    listed = spark.read.schema("partition string, folder string").json(f"{version}/{KEPT}").collect()
    return {r["partition"]: r["folder"] for r in listed}


def current_partitions(spark: SparkSession, version: str) -> dict[str, str]:
    """All partition directories of a version, by name, with the folders that hold them."""
    own = {folder.rsplit("/", 1)[1]: folder for folder in folders_like(spark, f"{version}/*=*")}
    return kept_partitions(spark, version) | own


def read_version(spark: SparkSession, version: str, partition: str, chosen: Collection[str] | None = None) -> DataFrame:
    """The rows of a version, or of its ``chosen`` partition directories, with the integer column ``partition`` restored."""
    by_version: dict[str, list[str]] = {}
    for name, folder in current_partitions(spark, version).items():
        if chosen is None or name in chosen:
            by_version.setdefault(folder.rsplit("/", 1)[0], []).append(folder)
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if chosen is None and len(by_version) < 2 and not kept_partitions(spark, version):
        return reader.parquet(version)
    parts = [reader.option("basePath", base).parquet(*folders) for base, folders in sorted(by_version.items())]
    # Where a version has only rows without a value, the column has no type of its own.
    return reduce(DataFrame.unionByName, [part.withColumn(partition, F.col(partition).cast("int")) for part in parts])
