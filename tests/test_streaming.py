"""Streaming jobs end with exactly the batch results, also after a stop and a restart."""

from __future__ import annotations

import glob
import os
import time

from conftest import rows_of
from tourcube.plans.cleaning import clean_observations
from tourcube.plans.cubes import ACCOMMODATIONS, MART_BY_ACCOMMODATION
from tourcube.plans.marts import build_mart
from tourcube.plans.staging import stage
from tourcube.queries.tables import cleaned_rows, mart_rows, read_table
from tourcube.sources.lake import read_lake_dataset, write_year_partitioned
from tourcube.streaming.extracts import read_extract_stream, start_cleaning_stream
from tourcube.streaming.marts import read_streamed_mart, start_mart_stream
from tourcube.workdir import new_run_dir


def arriving_files(spark, folder, parts: int = 4):
    """The smallest accommodations table cut into files by territory, written to a fresh folder."""
    raw = read_table(spark, folder, ACCOMMODATIONS.name)
    territories = sorted(r[0] for r in raw.select("territorio_code").distinct().collect())
    source = new_run_dir(spark, "arriving")
    for i in range(parts):
        chunk = territories[i::parts]
        raw.where(raw.territorio_code.isin(chunk)).coalesce(1).write.parquet(f"{source}/part-{i}")
    return raw, source


def move_in(source: str, i: int) -> None:
    base = source.removeprefix("file:")
    os.makedirs(f"{base}/in", exist_ok=True)
    for name in os.listdir(f"{base}/part-{i}"):
        if name.endswith(".parquet"):
            os.rename(f"{base}/part-{i}/{name}", f"{base}/in/{i}-{name}")


def forget_commit(checkpoint: str, batch: int) -> None:
    """Take away the note that a batch ended, as if the stream had stopped before writing it."""
    base = checkpoint.removeprefix("file:")
    for name in (f"{batch}", f".{batch}.crc"):
        if os.path.exists(f"{base}/commits/{name}"):
            os.rename(f"{base}/commits/{name}", f"{base}/forgotten-{name}")


def wait_for_batches(query, n: int, timeout: float = 120) -> None:
    end = time.time() + timeout
    while time.time() < end:
        progress = query.lastProgress
        if progress and progress["batchId"] >= n - 1:
            return
        time.sleep(0.2)
    raise TimeoutError("stream made no progress")


def test_cleaning_stream_survives_stop_and_restart(spark, small_folder):
    raw, source = arriving_files(spark, small_folder)
    run = new_run_dir(spark, "stream-test")
    lake, checkpoint = f"{run}/lake", f"{run}/checkpoint"
    for i in range(3):
        move_in(source, i)

    stream = read_extract_stream(spark, f"{source}/in", raw.schema, max_files_per_trigger=1)
    query = start_cleaning_stream(stream, lake, checkpoint, processing_time="100 milliseconds")
    wait_for_batches(query, 1)
    query.stop()

    start_cleaning_stream(read_extract_stream(spark, f"{source}/in", raw.schema), lake, checkpoint).awaitTermination()
    move_in(source, 3)
    start_cleaning_stream(read_extract_stream(spark, f"{source}/in", raw.schema), lake, checkpoint).awaitTermination()
    assert rows_of(read_lake_dataset(spark, lake)) == rows_of(cleaned_rows(spark, small_folder, ACCOMMODATIONS))


def test_cleaning_stream_adds_to_a_lake_once(spark, small_folder):
    """Rows written by a batch job stay visible, and a batch that runs again after a stop adds nothing."""
    raw, source = arriving_files(spark, small_folder, parts=2)
    run = new_run_dir(spark, "stream-test")
    lake, checkpoint = f"{run}/lake", f"{run}/checkpoint"
    write_year_partitioned(clean_observations(spark.read.parquet(f"{source}/part-0")), lake)
    lake_files = f"{lake.removeprefix('file:')}/version-*/year=2019/*.parquet"
    written_by_batch_job = set(glob.glob(lake_files))
    move_in(source, 1)
    start_cleaning_stream(read_extract_stream(spark, f"{source}/in", raw.schema), lake, checkpoint).awaitTermination()
    expected = rows_of(cleaned_rows(spark, small_folder, ACCOMMODATIONS))
    assert rows_of(read_lake_dataset(spark, lake)) == expected

    # As after a stop in the middle: one file is not moved yet, and nothing notes that the batch ended.
    moved = (set(glob.glob(lake_files)) - written_by_batch_job).pop()
    os.rename(moved, f"{checkpoint.removeprefix('file:')}/cleaned/0/year=2019/{os.path.basename(moved)}")
    forget_commit(checkpoint, 0)
    assert rows_of(read_lake_dataset(spark, lake)) != expected
    start_cleaning_stream(read_extract_stream(spark, f"{source}/in", raw.schema), lake, checkpoint).awaitTermination()
    assert rows_of(read_lake_dataset(spark, lake)) == expected


def test_mart_stream_matches_batch_mart(spark, small_folder):
    raw, source = arriving_files(spark, small_folder, parts=3)
    run = new_run_dir(spark, "stream-test")
    mart_path, checkpoint = f"{run}/mart", f"{run}/checkpoint"
    move_in(source, 0)
    move_in(source, 1)
    stream = read_extract_stream(spark, f"{source}/in", raw.schema, max_files_per_trigger=1)
    start_mart_stream(stream, mart_path, checkpoint).awaitTermination()
    move_in(source, 2)
    start_mart_stream(read_extract_stream(spark, f"{source}/in", raw.schema), mart_path, checkpoint).awaitTermination()
    stored = read_streamed_mart(spark, mart_path)
    assert rows_of(stored) == rows_of(mart_rows(spark, small_folder, MART_BY_ACCOMMODATION))


def test_mart_stream_updates_groups_already_stored(spark, small_folder):
    """A later batch adds to groups an earlier batch stored (late and repeated rows)."""
    raw = read_table(spark, small_folder, ACCOMMODATIONS.name)
    late = raw.where(raw.time_period_code.startswith("2024") | raw.time_period_code.startswith("2025"))
    source = new_run_dir(spark, "arriving")
    raw.coalesce(1).write.parquet(f"{source}/part-0")
    late.coalesce(1).write.parquet(f"{source}/part-1")
    run = new_run_dir(spark, "stream-test")
    mart_path, checkpoint = f"{run}/mart", f"{run}/checkpoint"
    move_in(source, 0)
    start_mart_stream(read_extract_stream(spark, f"{source}/in", raw.schema), mart_path, checkpoint).awaitTermination()
    before = read_streamed_mart(spark, mart_path).count()
    move_in(source, 1)
    start_mart_stream(read_extract_stream(spark, f"{source}/in", raw.schema), mart_path, checkpoint).awaitTermination()
    stored = read_streamed_mart(spark, mart_path)
    expected = build_mart(stage(clean_observations(raw.unionByName(late)), ACCOMMODATIONS.staging), MART_BY_ACCOMMODATION)
    assert stored.count() == before
    assert rows_of(stored) == rows_of(expected)


def test_mart_batch_stopped_after_its_write_is_replaced(spark, small_folder):
    """Without the note that a batch ended, as after a stop, the batch runs again and counts once."""
    raw, source = arriving_files(spark, small_folder, parts=2)
    run = new_run_dir(spark, "stream-test")
    mart_path, checkpoint = f"{run}/mart", f"{run}/checkpoint"
    for i in range(2):
        move_in(source, i)
        start_mart_stream(read_extract_stream(spark, f"{source}/in", raw.schema), mart_path, checkpoint).awaitTermination()
    forget_commit(checkpoint, 1)
    start_mart_stream(read_extract_stream(spark, f"{source}/in", raw.schema), mart_path, checkpoint).awaitTermination()
    assert os.path.exists(f"{checkpoint.removeprefix('file:')}/commits/1")
    assert rows_of(read_streamed_mart(spark, mart_path)) == rows_of(mart_rows(spark, small_folder, MART_BY_ACCOMMODATION))
