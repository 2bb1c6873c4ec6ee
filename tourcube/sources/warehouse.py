"""Catalog tables and views: the raw, staging and mart namespaces.

Tables are stored as Parquet under an explicit path, so a rerun in a new
session can replace them, partitioned by the month of ``period_date`` and
sorted within files by their clustering columns, so that Parquet min/max
statistics skip row groups for selective filters. Periods are always the
first day of a quarter, so ``period_date`` is its own month and serves
directly as the partition column: a range filter on it prunes partitions.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.sources.files import complete_folders
from tourcube.sources.versions import kept_partitions, write_version

RAW_NAMESPACE = "tourism_raw"
STAGING_NAMESPACE = "tourism_staging"
MART_NAMESPACE = "tourism_mart"

#: The name Spark gives the partition of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """Storage layout of a table: partition column and unit, and clustering columns."""

    partition_field: str = "period_date"
    partition_unit: str = "month"
    cluster_fields: tuple[str, ...] = ()


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if missing; the name is used as given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def store_table(df: DataFrame, table: str, path: str, layout: Layout, kept: Mapping[str, str] | None = None, gather: bool = True) -> int:
    """Replace ``table`` with ``df``, stored as a new version below ``path``; returns the rows written.

    Readers have the earlier version until the new one is complete, also when a write stops midway. Earlier
    versions stay in storage, as queries may still read them. Partitions named in ``kept`` belong to the
    new version too, and stay in the folders that hold them. The row count is observed on the write
    itself, after the shuffle, so tasks that run again before it count nothing twice. Without ``gather``, rows stay in
    the tasks that have them: right for a few large partitions, of which every task may write a file, and for rows
    already dealt out in the order of the partitions.
    """
    gathered = df.hint("rebalance", layout.partition_field) if gather else df
    packed = gathered.sortWithinPartitions(layout.partition_field, *layout.cluster_fields)
    version, rows = write_version(packed, path, layout.partition_field, kept)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    _point_table(df.sparkSession, table, version, f"({columns}) USING parquet PARTITIONED BY (`{layout.partition_field}`)")
    return rows


def _point_table(spark: SparkSession, table: str, version: str, definition: str = "USING parquet") -> None:
    """Make ``table`` the data of a version; its partitions are known before it takes the name."""
    namespace, name = table.replace("`", "").split(".")
    qualified, incoming = f"`{namespace}`.`{name}`", f"`{namespace}`.`{name}_{uuid.uuid4().hex[:12]}`"
    replaces = spark.catalog.tableExists(qualified)
    if replaces and spark.catalog.getTable(qualified).tableType != "EXTERNAL":
        raise RuntimeError(f"{qualified} exists and is not a table over files at a path of its own")
    spark.sql(f"CREATE TABLE {incoming} {definition} LOCATION '{version}'")
    spark.sql(f"ALTER TABLE {incoming} RECOVER PARTITIONS")
    if kept := kept_partitions(spark, version):
        spark.sql(f"ALTER TABLE {incoming} ADD {' '.join(map(_partition_clause, kept.items()))}")
    if replaces:
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"ALTER TABLE {incoming} RENAME TO {qualified}")


def _partition_clause(partition: tuple[str, str]) -> str:
    (column, _, value), folder = partition[0].partition("="), partition[1]
    return f"PARTITION (`{column}` = {'NULL' if value == NO_VALUE else repr(value)}) LOCATION '{folder}'"


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return re.sub("^file:/+", "/", described["data_type"]) if described else ""


def attach_table(spark: SparkSession, namespace: str, name: str, path: str) -> str:
    """Register the latest complete version of the table stored at ``path``, unless the catalog has it.

    Lets a step running in a new application find what an earlier one stored;
    the partition layout is discovered from the directories. A table without
    versions is taken as it is. Fails when no write of the table was finished. A table of
    that name stored elsewhere is forgotten by the catalog; its files stay.
    """
    complete = complete_folders(spark, f"{path}/version-*") or complete_folders(spark, path)
    if not complete:
        raise RuntimeError(f"the table at {path!r} is missing or was not written to its end")
    ensure_namespace(spark, namespace)
    qualified = f"`{namespace}`.`{name}`"
    if not spark.catalog.tableExists(qualified) or _location(spark, qualified) != re.sub("^file:/+", "/", complete[-1]):
        _point_table(spark, qualified, complete[-1])
    return qualified


def read_catalog_table(spark: SparkSession, name: str, order: list[str] | None = None) -> DataFrame:
    """A raw table or upstream model by catalog name; a missing name fails naming it.

    Cached file listings are refreshed first, since another job or session
    may have replaced the table since this session last read it.
    """
    spark.catalog.refreshTable(name)
    df = spark.table(name)
    return df.select(*order) if order is not None else df


def publish_view(spark: SparkSession, namespace: str, name: str, sql: str) -> str:
    """Create the namespace if missing, then create or replace a view in it."""
    ensure_namespace(spark, namespace)
    qualified = f"`{namespace}`.`{name}`"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {sql}")
    return qualified


def rows_per_month(df: DataFrame, date: str = "period_date") -> DataFrame:
    """Rows stored per month partition (``period_month`` NULL for the null partition)."""
    return df.groupBy(F.trunc(date, "month").alias("period_month")).agg(F.count(F.lit(1)).alias("rows"))
