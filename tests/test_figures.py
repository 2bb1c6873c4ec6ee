"""Settled figures, labels, slips, forecasts, estimates and history on small made-up rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import plan_text, rows_of
from tourcube.operators.labels import code_dictionary
from tourcube.operators.quality import latest_figures
from tourcube.plans import history
from tourcube.plans.history import figures_at, record_delivery
from tourcube.sources.warehouse import ensure_namespace
from tourcube.workdir import new_run_dir

RAW = "territorio_code string, obs_value string, estado_observacion_code string"


def test_labels_by_frequency_then_code_point(spark):
    rows = [("x", "Sea", "Mar"), ("x", "Sea", None), ("x", "SEA", ""), ("y", "b", "é"), ("y", "B", "é"), ("z", None, ""), (None, "n", "n")]
    table = spark.createDataFrame(rows, "sexo_code string, sexo_en string, sexo_es string")
    other = spark.createDataFrame([("x", "SEA", "Mar"), ("x", "SEA", "Mar")], table.schema)
    got = code_dictionary({"one": (table, ["sexo"]), "two": (other, ["sexo"])}).collect()
    assert {tuple(r)[1:] for r in got} == {("x", "SEA", "Mar"), ("y", "B", "é"), ("z", None, None)}


def test_history_gives_back_every_delivery(spark):
    name, path = "`figure_history_test`.`history`", new_run_dir(spark, "history")
    ensure_namespace(spark, "figure_history_test")
    deliveries = [{"a": 1, "b": 2, None: 3}, {"a": 1, "b": 5}, {"a": 4, "b": 2, "c": 0}]
    for number, cells in enumerate([deliveries[0], {"a": 9}, *deliveries[1:]], 1):
        raw = spark.createDataFrame([(c, str(v), "A") for c, v in cells.items()] * 2, RAW)
        record_delivery(spark, raw, number if number < 3 else number - 1, name, path, ["territorio_code"])  # the second is recorded again, corrected
    for number, cells in enumerate(deliveries, 1):
        assert dict(figures_at(spark.table(name), number).collect()) == cells
    before = rows_of(spark.table(name))
    record_delivery(spark, raw, 3, name, path, ["territorio_code"])
    assert rows_of(spark.table(name)) == before and len(before) == 7
    with pytest.raises(ValueError, match="recorded already"):
        record_delivery(spark, raw, 1, name, path, ["territorio_code"])


def test_history_shuffles_each_cell_once(spark, small_folder, monkeypatch):
    ensure_namespace(spark, "once")
    path, raw, plans = new_run_dir(spark, "once"), spark.read.parquet(f"{small_folder}/tourist_accommodations.parquet"), []
    record_delivery(spark, raw, 1, "`once`.`history`", path)
    monkeypatch.setattr(history, "store_table", lambda df, *rest, **named: plans.append(plan_text(df)) or 0)
    record_delivery(spark, raw, 2, "`once`.`history`", path)
    assert plans[0].count("hashpartitioning(") == 1
