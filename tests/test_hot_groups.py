"""Reports stay whole when one group of copies holds a third of all rows. The rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tourcube.operators.quality import duplicate_cells, latest_figures, subtotal_reconciliation, suppression_by_territory
from tourcube.plans.cleaning import clean_observations
from tourcube.queries.quality import period_quarantine


def hot_table(spark, distinct_rows: int = 2000, copies: int = 1000):
    base = spark.range(distinct_rows).select(
        F.format_string("T%05d", F.col("id")).alias("territorio_code"),
        F.lit("Place").alias("territorio_en"),
        F.lit("2024-Q1").alias("time_period_code"),
        F.lit("AI").alias("pais_residencia_code"),
        F.lit("Alnibelea").alias("pais_residencia_en"),
        F.when(F.col("id") % 2 == 0, F.lit("_T")).otherwise(F.lit("HOTEL_ESTRELLAS_5")).alias("tipo_alojamiento_code"),
        F.lit(None).cast("string").alias("tipo_alojamiento_en"),
        F.lit("TURISTAS").alias("medidas_code"),
        F.col("id").cast("string").alias("obs_value"),
        F.lit("A").alias("estado_observacion_code"),
    )
    hot_row = base.where("territorio_code = 'T00001'")
    hot = hot_row.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).drop("_copy")
    return base.unionByName(hot)


def test_hot_copies_counted_whole(spark):
    raw = hot_table(spark)
    report = {r.territorio_code: r for r in duplicate_cells(raw).collect()}
    assert set(report) == {"T00001"}
    hot = report["T00001"]
    assert (hot.n_rows, hot.n_distinct_rows, hot.n_values) == (1001, 1, 1)


def test_hot_copies_in_subtotals_and_latest_figures(spark):
    raw = hot_table(spark)
    totals = subtotal_reconciliation(clean_observations(raw)).collect()
    assert len(totals) == 1000 and all(r.detail_sum == 0 and r.detail_types == 0 for r in totals)
    latest = latest_figures(raw)
    assert latest.count() == 2000
    assert latest.where("territorio_code = 'T00001'").count() == 1


def test_each_cell_counts_once(spark):
    raw = hot_table(spark, distinct_rows=3, copies=5).withColumn("confidencialidad_observacion_en", F.lit("Free"))
    cell = ["territorio_code", "pais_residencia_code", "tipo_alojamiento_code", "medidas_code", "time_period_code"]
    conflict = raw.where("territorio_code = 'T00002'").withColumns(
        {"obs_value": F.lit("10"), "confidencialidad_observacion_en": F.lit("Confidential")}
    )
    revised = raw.where("territorio_code = 'T00001'").withColumns({"obs_value": F.lit("0"), "estado_observacion_code": F.lit("R")})
    raw = raw.unionByName(conflict).unionByName(revised)
    latest = {r.territorio_code: r.obs_value for r in latest_figures(raw).collect()}
    assert latest == {"T00000": "0", "T00001": "0", "T00002": "10"}
    rates = {r.territorio_code: (r.cells, r.confidential) for r in suppression_by_territory(raw, "made_up", cell).collect()}
    assert rates == {"T00000": (1, 0), "T00001": (1, 0), "T00002": (1, 1)}


def test_quarantined_rows_are_in_named_tables(spark, odd_folder):
    counted = period_quarantine(spark, odd_folder, "kept_bad_rows")
    again = period_quarantine(spark, odd_folder, "kept_bad_rows")
    expected = {t: n for t, n in again.groupBy("table_name").agg(F.sum("rows")).collect()}
    assert expected and counted.count() == again.count()
    for table, rows in expected.items():
        assert spark.table(f"kept_bad_rows.{table}_periods").count() == rows
