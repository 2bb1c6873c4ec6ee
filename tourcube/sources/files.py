"""Folders that Spark wrote: which of them are complete, and handing on their files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _matching(spark: SparkSession, pattern: str) -> list:
    return [f.getPath() for f in _file_system(spark, pattern).globStatus(spark._jvm.org.apache.hadoop.fs.Path(pattern)) or []]


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write ended, by name: Spark leaves a marker file then."""
    return sorted(marker.getParent().toString() for marker in _matching(spark, f"{pattern}/_SUCCESS"))


def folders_like(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern``, by name, complete or not."""
    return sorted(path.toString() for path in _matching(spark, pattern))


def move_partition_files(spark: SparkSession, staged: str, dataset: str, folders: Mapping[str, str]) -> None:
    """Move the Parquet files of ``staged`` into the partitions of the same name in ``dataset``.

    ``folders`` names the folders of the partitions that exist. All lie on one file system. File names are
    unique to the write that made them, so a move that was stopped goes on with the files that are left.
    """
    files, path = _file_system(spark, dataset), spark._jvm.org.apache.hadoop.fs.Path
    for file in _matching(spark, f"{staged}/*=*/*.parquet"):
        name = file.getParent().getName()
        partition = path(folders.get(name, f"{dataset}/{name}"))
        files.mkdirs(partition)
        if not files.rename(file, path(partition, file.getName())):
            raise OSError(f"could not move {file.toString()!r} to {partition.toString()!r}")
