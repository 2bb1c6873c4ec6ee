"""Keeping the accommodation mart current while extract rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tourcube.plans.cleaning import clean_observations
from tourcube.plans.cubes import MART_BY_ACCOMMODATION, Mart
from tourcube.plans.marts import build_mart, sum_cells
from tourcube.plans.staging import stage
from tourcube.sources.files import complete_folders


def start_mart_stream(
    raw_stream: DataFrame,
    mart_path: str,
    checkpoint: str,
    mart: Mart = MART_BY_ACCOMMODATION,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Clean, stage and sum arriving rows, storing the sums of each batch in a folder of its own.

    A batch costs what it holds, whatever the mart's size, and no sums are kept
    in memory between batches. The folder is named by the batch's number, so a
    batch that was stopped and runs again replaces its own sums and nothing else.
    Late revised rows add to their groups whenever they arrive. Read the mart
    with :func:`read_streamed_mart`. ``mart_path`` and ``checkpoint`` belong
    together: a new checkpoint numbers its batches from 0 and needs a new path.
    """
    rows = stage(clean_observations(raw_stream), mart.cube.staging)

    def store(batch: DataFrame, batch_id: int) -> None:
        build_mart(batch, mart, in_order=False).write.mode("overwrite").parquet(f"{mart_path}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def read_streamed_mart(spark: SparkSession, mart_path: str, mart: Mart = MART_BY_ACCOMMODATION) -> DataFrame:
    """The mart's rows: the sums of all complete batches added up."""
    batches = complete_folders(spark, f"{mart_path}/batch=*")
    if not batches:
        raise FileNotFoundError(f"no complete batch under {mart_path!r}")
    return sum_cells(spark.read.parquet(*batches), mart)
