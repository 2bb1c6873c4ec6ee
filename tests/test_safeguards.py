"""What keeps runs apart, and damaged or odd input from doing harm. All rows are made up for the tests."""

import gzip

import pytest

from tourcube.functions.periods import period_date
from tourcube.queries import streams, warehouse
from tourcube.queries.tables import read_table
from tourcube.sources.warehouse import attach_table


def test_results_of_two_folders_can_be_held_at_once(spark, small_folder, odd_folder):
    first = warehouse.mart_by_accommodation(spark, small_folder)
    rows = first.count()
    assert warehouse.mart_by_accommodation(spark, odd_folder).count() != rows
    assert first.count() == rows


def test_impossible_years_get_no_date(spark):
    df = spark.createDataFrame([("2000000000-Q1",), ("0-Q1",), ("2020-Q2",)], "code string")
    assert [str(r[0]) for r in df.select(period_date("code")).collect()] == ["None", "None", "2020-04-01"]


def test_unfinished_tables_are_not_attached(spark, tmp_path):
    stored = str(tmp_path / "stored")
    spark.range(3).selectExpr("id", "id AS part").write.partitionBy("part").parquet(stored)
    assert spark.table(attach_table(spark, "attach_test", "numbers", stored)).count() == 3
    other = str(tmp_path / "other")
    spark.range(5).selectExpr("id", "id AS part").write.partitionBy("part").parquet(other)
    assert spark.table(attach_table(spark, "attach_test", "numbers", other)).count() == 5
    (tmp_path / "other" / "_SUCCESS").unlink()
    with pytest.raises(RuntimeError, match="not written to its end"):
        attach_table(spark, "attach_test", "numbers", other)


def test_tables_stored_as_folders_stream_completely(spark, small_folder, tmp_path):
    raw = read_table(spark, small_folder, "tourist_accommodations")
    raw.repartition(3).write.parquet(str(tmp_path / "tourist_accommodations.parquet"))
    assert streams.stream_clean_extracts(spark, str(tmp_path)).count() == streams.stream_clean_extracts(spark, small_folder).count() > 0
