"""Streaming jobs over an extract table read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourcube.plans.cubes import ACCOMMODATIONS, MART_BY_ACCOMMODATION
from tourcube.queries.tables import read_table
from tourcube.sources.lake import read_lake_dataset
from tourcube.streaming.extracts import read_extract_stream, start_cleaning_stream
from tourcube.streaming.marts import read_streamed_mart, start_mart_stream
from tourcube.workdir import new_run_dir


def _raw_stream(spark: SparkSession, folder: str):
    """The extract as a stream of its files: those of its own folder, or the one file it is stored as."""
    table, name = read_table(spark, folder, ACCOMMODATIONS.name), f"{ACCOMMODATIONS.name}.parquet"
    if table.inputFiles()[0].endswith(f"/{name}"):
        return read_extract_stream(spark, folder, table.schema, file_glob=name)
    return read_extract_stream(spark, f"{folder.rstrip('/')}/{name}", table.schema)


def stream_clean_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the accommodations extract through cleaning into the lake; return the lake's rows."""
    run = new_run_dir(spark, "stream-clean")
    lake = f"{run}/lake/{ACCOMMODATIONS.name}"
    start_cleaning_stream(_raw_stream(spark, folder), lake, f"{run}/checkpoint").awaitTermination()
    return read_lake_dataset(spark, lake)


def stream_mart_accommodation(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the accommodations extract into the stored mart; return the mart's rows."""
    run = new_run_dir(spark, "stream-mart")
    mart = f"{run}/mart/{MART_BY_ACCOMMODATION.name}"
    start_mart_stream(_raw_stream(spark, folder), mart, f"{run}/checkpoint").awaitTermination()
    return read_streamed_mart(spark, mart)
