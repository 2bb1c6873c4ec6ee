"""Cleaning jobs and the year-partitioned lake.

Each job cleans a raw table, replaces its lake dataset under a fresh folder
of the shared work area and returns what the lake holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourcube.operators.filters import drop_empty_obs as drop_empty_rows
from tourcube.operators.filters import drop_null_measure as drop_unparsed
from tourcube.plans.cleaning import clean_extract
from tourcube.plans.cubes import ACCOMMODATIONS, AGE_SEX, REVENUE, Cube
from tourcube.queries.tables import CLEANED_ACCOMMODATIONS_SQL, cleaned_rows, read_table
from tourcube.sources.lake import partition_row_counts, read_lake_dataset
from tourcube.workdir import new_run_dir


def clean_into_lake(spark: SparkSession, folder: str, cube: Cube, lake_root: str | None = None) -> str:
    """Clean one raw table into ``<lake_root>/<cube>``; returns the dataset path."""
    path = f"{lake_root or new_run_dir(spark, 'lake')}/{cube.name}"
    clean_extract(read_table(spark, folder, cube.name), cube, path)
    return path


def clean_accommodations(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_dataset(spark, clean_into_lake(spark, folder, ACCOMMODATIONS))


def clean_age_sex(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_dataset(spark, clean_into_lake(spark, folder, AGE_SEX))


def clean_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_dataset(spark, clean_into_lake(spark, folder, REVENUE))


def parquet_year_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored per year directory after replacing the accommodations dataset."""
    return partition_row_counts(read_lake_dataset(spark, clean_into_lake(spark, folder, ACCOMMODATIONS)), "year")


PARQUET_YEAR_SINK_SQL = f"SELECT year, count(*) AS rows FROM ({CLEANED_ACCOMMODATIONS_SQL}) GROUP BY year"


def parquet_prefix_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row stored under the accommodations lake prefix, year restored from directories."""
    return read_lake_dataset(spark, clean_into_lake(spark, folder, ACCOMMODATIONS))


def drop_empty_obs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw accommodation rows whose measure text is present and not empty, all columns unchanged."""
    return drop_empty_rows(read_table(spark, folder, ACCOMMODATIONS.name))


DROP_EMPTY_OBS_SQL = "SELECT * FROM tourist_accommodations WHERE obs_value <> ''"


def drop_null_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned accommodation rows whose measure parsed to a number."""
    return drop_unparsed(cleaned_rows(spark, folder, ACCOMMODATIONS))


DROP_NULL_MEASURE_SQL = f"SELECT * FROM ({CLEANED_ACCOMMODATIONS_SQL}) WHERE obs_value IS NOT NULL"
