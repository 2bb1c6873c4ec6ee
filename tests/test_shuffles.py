"""How often rows are shuffled, and that nearly unique groups are only formed afterwards, when tasks hold a bounded share of them."""

from __future__ import annotations

import pytest

from conftest import plan_text
from tourcube.plans import refresh
from tourcube.plans.cubes import ACCOMMODATIONS, MART_BY_ACCOMMODATION
from tourcube.queries import quality, sketches, warehouse
from tourcube.queries.tables import cleaned_rows, mart_rows
from tourcube.sources import lake
from tourcube.sources import warehouse as tables
from tourcube.streaming.marts import read_streamed_mart
from tourcube.workdir import new_run_dir


class Stored(Exception):
    """Ends a job where it would store its table."""


def shuffles(df) -> tuple[int, int]:
    """Shuffles of a plan, and aggregations before the first of them."""
    tree = plan_text(df).split("\n\n")[0].splitlines()
    at = [i for i, line in enumerate(tree) if "Exchange" in line and "Broadcast" not in line]
    return len(at), sum("Aggregate" in line for line in tree[at[-1] :])


def stored_by(monkeypatch, module, job, *args, by="store_table"):
    def store(df, *rest, **named):
        raise Stored(df)

    monkeypatch.setattr(module, by, store)
    with pytest.raises(Stored) as found:
        job(*args)
    return found.value.args[0]


def test_accommodation_mart(spark, small_folder, monkeypatch):
    assert shuffles(stored_by(monkeypatch, refresh, warehouse.mart_by_accommodation, spark, small_folder)) == (1, 0)


def test_mart_of_a_date_range(spark, small_folder, monkeypatch):
    assert shuffles(stored_by(monkeypatch, refresh, warehouse.period_range_filter, spark, small_folder)) == (1, 0)


def test_stored_marts_are_shuffled_once(spark, small_folder, monkeypatch):
    assert shuffles(stored_by(monkeypatch, tables, warehouse.mart_by_accommodation, spark, small_folder, by="write_version")) == (1, 0)


def test_lake_rows_are_not_sorted_by_year(spark, small_folder, monkeypatch):
    limits = []
    monkeypatch.setattr(lake, "write_version", lambda df, *rest: limits.append(spark.conf.get(lake.OPEN_FILES)) or ("", 0))
    lake.write_year_partitioned(cleaned_rows(spark, small_folder, ACCOMMODATIONS), new_run_dir(spark, "lake"))
    assert limits == [lake.MOST_OPEN] and spark.conf.get(lake.OPEN_FILES) == "0"


def test_cell_quantiles(spark, small_folder):
    assert shuffles(sketches.approx_cell_quantiles(spark, small_folder)) == (2, 0)


def test_streamed_mart(spark, small_folder):
    path = new_run_dir(spark, "stream-mart")
    mart_rows(spark, small_folder, MART_BY_ACCOMMODATION).write.parquet(f"{path}/batch=0")
    assert shuffles(read_streamed_mart(spark, path)) == (1, 0)


def test_repeated_cells(spark, small_folder):
    assert shuffles(quality.duplicate_cell_report(spark, small_folder)) == (1, 0)


def test_null_and_empty_fields_tell_repeated_rows_apart(spark):
    """The rows are made up for the test."""
    rows = [("x", "1", *labels) for labels in [("a", None), (None, "a"), ("", None), (None, None), (None, None)]]
    raw = spark.createDataFrame(rows, "place string, obs_value string, label_en string, label_es string")
    assert [tuple(r) for r in quality.duplicate_cells(raw, ["place"]).collect()] == [("x", 5, 4, 1)]
