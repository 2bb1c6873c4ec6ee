"""Lake and catalog layout: whole replacement, partition directories, pruning, pushdown and views."""

from __future__ import annotations

import glob
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import plan_text, rows_of
from tourcube.plans.cubes import ACCOMMODATIONS, MART_BY_ACCOMMODATION
from tourcube.plans.staging import publish_staging_view
from tourcube.queries.tables import cleaned_rows, mart_rows
from tourcube.plans.refresh import load_raw_table
from tourcube.queries.warehouse import fresh_targets, store_mart_from
from tourcube.sources import lake
from tourcube.sources.lake import EmptyPrefixError, read_lake_dataset, write_year_partitioned
from tourcube.sources.warehouse import Layout, attach_table, ensure_namespace, read_catalog_table, store_table
from tourcube.workdir import new_run_dir


def local(path: str) -> str:
    return path.removeprefix("file:")


def test_lake_replaces_whole_dataset(spark, small_folder):
    cleaned = cleaned_rows(spark, small_folder, ACCOMMODATIONS)
    path = new_run_dir(spark, "lake-test")
    assert write_year_partitioned(cleaned, path) == cleaned.count()
    years = sorted(os.path.basename(d) for d in glob.glob(local(path) + "/version-*/year=*"))
    assert "year=__HIVE_DEFAULT_PARTITION__" in years and "year=2018" in years
    only_2019 = cleaned.where("year = 2019")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_year_partitioned(only_2019, path)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    latest = sorted(glob.glob(local(path) + "/version-*"))[-1]
    assert [os.path.basename(d) for d in glob.glob(latest + "/year=*")] == ["year=2019"]
    back = read_lake_dataset(spark, path)
    assert back.columns == cleaned.columns
    assert rows_of(back) == rows_of(only_2019)


def test_empty_prefix_fails_naming_it(spark):
    path = local(new_run_dir(spark, "empty"))
    os.makedirs(path)
    with open(os.path.join(path, "notes.txt"), "w") as handle:
        handle.write("not parquet")
    with pytest.raises(EmptyPrefixError, match=path):
        read_lake_dataset(spark, path)


def test_raw_table_layout_and_rerun_in_new_session(spark, small_folder):
    targets = fresh_targets(spark)
    cleaned = cleaned_rows(spark, small_folder, ACCOMMODATIONS)
    write_year_partitioned(cleaned, targets.lake_dataset(ACCOMMODATIONS.name))
    rows = load_raw_table(spark, targets, ACCOMMODATIONS)
    layout = ACCOMMODATIONS.layout
    assert rows == cleaned.count()
    table_dir = local(targets.table_path(targets.raw_namespace, ACCOMMODATIONS.name))
    parts = sorted(os.path.basename(d) for d in glob.glob(table_dir + "/version-*/period_date=*"))
    assert "period_date=__HIVE_DEFAULT_PARTITION__" in parts and "period_date=2018-01-01" in parts
    assert len(parts) == 33
    some_file = sorted(glob.glob(table_dir + "/version-*/period_date=2019-04-01/*.parquet"))[0]
    keys = pq.read_table(some_file, columns=list(layout.cluster_fields)).to_pylist()
    ordered = [tuple("" if v is None else v for v in k.values()) for k in keys]
    assert ordered == sorted(ordered)
    again = load_raw_table(spark.newSession(), targets, ACCOMMODATIONS)
    assert again == rows
    assert read_catalog_table(spark, targets.raw_table(ACCOMMODATIONS)).count() == rows


def test_range_filter_prunes_partitions(spark, small_folder):
    table = store_mart_from(spark, small_folder, MART_BY_ACCOMMODATION)
    stored = read_catalog_table(spark, table, MART_BY_ACCOMMODATION.columns)
    selected = stored.where(F.col("period_date").between(F.lit("2020-01-01").cast("date"), F.lit("2021-12-31").cast("date")))
    plan = plan_text(selected)
    assert "PartitionFilters: [isnotnull(period_date" in plan and "2020-01-01" in plan
    assert selected.count() == stored.where("year IN (2020, 2021)").count()


def test_selectors_reach_the_raw_scan(spark, small_folder):
    mart = mart_rows(spark, small_folder, MART_BY_ACCOMMODATION)
    plan = plan_text(mart.where(F.col("country_name").isin("Alnibelea", "Oltavia")))
    assert "In(pais_residencia_en, [Alnibelea,Oltavia])" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "_es:" not in read_schema and "notas_observacion" not in read_schema and "medidas" not in read_schema
    assert plan.count("+- Exchange") == 1 and "EvalPython" not in plan


def test_mart_store_replaces_table(spark, small_folder):
    targets = fresh_targets(spark)
    table = store_mart_from(spark, small_folder, MART_BY_ACCOMMODATION, targets)
    first = spark.table(table).count()
    store_mart_from(spark.newSession(), small_folder, MART_BY_ACCOMMODATION, targets)
    assert read_catalog_table(spark, table).count() == first
    small = mart_rows(spark, small_folder, MART_BY_ACCOMMODATION).where("year = 2019")
    path = targets.table_path(targets.mart_namespace, MART_BY_ACCOMMODATION.name)
    store_table(small, table, path, MART_BY_ACCOMMODATION.layout)
    assert spark.table(table).count() == small.count()
    assert {r.year for r in spark.table(table).select("year").distinct().collect()} == {2019}


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    rows = spark.range(6).selectExpr("id", "DATE'2020-01-01' AS period_date")
    ensure_namespace(spark, "failed_write_test")
    store_table(rows, "`failed_write_test`.`numbers`", str(tmp_path / "numbers"), Layout())
    broken = rows.selectExpr("IF(id = 5, raise_error('made to fail'), id) AS id", "period_date")
    with pytest.raises(Exception, match="made to fail"):
        store_table(broken, "`failed_write_test`.`numbers`", str(tmp_path / "numbers"), Layout())
    assert spark.table("failed_write_test.numbers").count() == 6
    spark.sql("DROP TABLE failed_write_test.numbers")
    assert spark.table(attach_table(spark, "failed_write_test", "numbers", str(tmp_path / "numbers"))).count() == 6


def test_view_follows_reloaded_table(spark, small_folder):
    targets = fresh_targets(spark)
    lake = targets.lake_dataset(ACCOMMODATIONS.name)
    cleaned = cleaned_rows(spark, small_folder, ACCOMMODATIONS)
    write_year_partitioned(cleaned, lake)
    load_raw_table(spark, targets, ACCOMMODATIONS)
    model = ACCOMMODATIONS.staging
    view = publish_staging_view(spark, model, targets.raw_table(ACCOMMODATIONS), "tourism_staging_test")
    view = publish_staging_view(spark, model, targets.raw_table(ACCOMMODATIONS), "tourism_staging_test")
    before = spark.table(view).count()
    write_year_partitioned(cleaned.where("year = 2018"), lake)
    load_raw_table(spark, targets, ACCOMMODATIONS)
    after = spark.table(view).count()
    assert 0 < after < before
    assert spark.table(view).columns == model.output_columns


def test_missing_catalog_name_fails_naming_it(spark):
    with pytest.raises(AnalysisException, match="no_such_table"):
        read_catalog_table(spark, "tourism_raw.no_such_table")


def test_lake_rows_are_not_shuffled(spark, small_folder, monkeypatch):
    plans = []
    monkeypatch.setattr(lake, "write_version", lambda df, *rest: plans.append(plan_text(df)) or ("", 0))
    write_year_partitioned(cleaned_rows(spark, small_folder, ACCOMMODATIONS), "unused")
    assert len(plans) == 1 and "Exchange" not in plans[0]


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.length()))
    return {name for name in names if name.startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark):
    targets, before = fresh_targets(spark), shuffle_files(spark)
    ensure_namespace(spark, targets.raw_namespace)
    rows = spark.range(1000).selectExpr("id", "date'2020-01-01' AS period_date")
    assert store_table(rows, f"`{targets.raw_namespace}`.`rows`", targets.table_path(targets.raw_namespace, "rows"), Layout()) == 1000
    until = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:  # Spark doesn't wait for their removal
        time.sleep(0.1)
    assert not left
