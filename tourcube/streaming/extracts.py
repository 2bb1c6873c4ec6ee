"""Cleaning extract rows as they arrive and appending them to the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tourcube.operators.columns import DEFAULT_RULES, HeaderRules
from tourcube.plans.cleaning import clean_observations
from tourcube.sources.extracts import CSV_OPTIONS
from tourcube.sources.files import complete_folders, move_partition_files
from tourcube.sources.versions import current_partitions, current_version


def read_extract_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Raw extract rows from the files arriving in the folder ``source`` (Parquet, or CSV with a header).

    ``file_glob`` keeps only matching file names, for folders shared by several extracts.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def start_cleaning_stream(
    raw_stream: DataFrame,
    lake_path: str,
    checkpoint: str,
    rules: HeaderRules = DEFAULT_RULES,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Clean each micro-batch as the batch job does and append it to the year-partitioned lake.

    Rows that the lake already holds stay, whoever wrote them. A batch is first written
    below ``checkpoint``, then its files are moved into the lake's year folders. After a stop, a batch
    that was written to its end is not written again and only the files left are moved, so no row is lost or
    doubled. ``checkpoint`` and ``lake_path`` must be on one file system. Late rows are
    cleaned like any other: there is no watermark, as cleaning keeps no state.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        spark, staged = batch.sparkSession, f"{checkpoint}/cleaned/{batch_id}"
        if not complete_folders(spark, staged):
            batch.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(staged)
        dataset = current_version(spark, lake_path) or lake_path
        move_partition_files(spark, staged, dataset, current_partitions(spark, dataset))

    writer = clean_observations(raw_stream, rules).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()
