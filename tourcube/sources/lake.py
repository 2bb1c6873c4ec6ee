"""The Parquet lake: one dataset per extract, one directory per year.

Writes replace a dataset as a whole by a new version; readers have the earlier one until it is complete.
Rows are neither shuffled nor sorted: each task writes a file for every year it has, and tasks are as many as the size of the data asks for.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.sources.versions import current_version, read_version, write_version


#: How many files a task may have open at once; beyond that, Spark sorts the rest of its rows by partition.
OPEN_FILES, MOST_OPEN = "spark.sql.maxConcurrentOutputFileWriters", "200"


class EmptyPrefixError(FileNotFoundError):
    """A lake prefix holds no Parquet file."""


@contextmanager
def _files_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Tasks write all their partitions at once, unless the session has a limit of its own.

    By default a task first sorts its rows by partition. A split of well compressed Parquet has many times its size in
    rows, so that takes gigabytes of memory or goes to disk.
    """
    before = spark.conf.get(OPEN_FILES, "0")
    spark.conf.set(OPEN_FILES, MOST_OPEN if before == "0" else before)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_year_partitioned(df: DataFrame, path: str, partition: str = "year", kept: Mapping[str, str] | None = None) -> int:
    """Replace the dataset at ``path`` with ``df``, one directory per ``partition`` value; returns the rows written.

    NULL values go to the default (null) partition directory. The partitions named in ``kept`` stay where they are.
    """
    with _files_side_by_side(df.sparkSession):
        return write_version(df, path, partition, kept)[1]


def read_lake_dataset(spark: SparkSession, prefix: str) -> DataFrame:
    """Every row of the latest complete version under ``prefix``, with partition columns restored from directory names.

    A prefix without versions is read as it is, all ``*.parquet`` files. Fails with :class:`EmptyPrefixError`
    naming the prefix when it holds no Parquet file, or no version was written to its end, instead of returning
    no rows. The partition column ``year`` is put back in its cleaned position, before ``quarter``.
    """
    version = current_version(spark, prefix)
    if version is None:
        raise EmptyPrefixError(f"no complete version under {prefix!r}")
    try:
        df = read_version(spark, version, "year")
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise EmptyPrefixError(f"no Parquet file under {prefix!r}") from err
    return df.select(*cleaned_order(df.columns))


def cleaned_order(columns: list[str], partition: str = "year", before: str = "quarter") -> list[str]:
    """Column order of cleaned rows: the partition column moved back in front of ``before``."""
    if partition not in columns or before not in columns:
        return columns
    rest = [c for c in columns if c != partition]
    at = rest.index(before)
    return rest[:at] + [partition] + rest[at:]


def partition_row_counts(df: DataFrame, partition: str = "year") -> DataFrame:
    """Rows stored per partition value; reads only file footers and directory names."""
    return df.groupBy(partition).agg(F.count(F.lit(1)).alias("rows"))
