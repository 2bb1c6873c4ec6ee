"""Invariants of the marts and shares over the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of
from tourcube.operators.analysis import share_within
from tourcube.plans.cleaning import clean_observations
from tourcube.plans.cubes import ACCOMMODATIONS, AGE_SEX, MART_BY_ACCOMMODATION, MART_BY_DEMOGRAPHICS
from tourcube.plans.marts import build_mart, mart_detail
from tourcube.plans.staging import stage
from tourcube.queries.tables import read_table


def mart_of(raw, mart):
    return build_mart(stage(clean_observations(raw), mart.cube.staging), mart)


def with_extra_totals_and_annual_rows(raw, total_columns):
    """The table plus copies of its rows turned into subtotals and into annual figures."""
    extra = [raw.withColumn(c, F.lit("_T")) for c in total_columns]
    annual = raw.withColumn("time_period_code", F.substring("time_period_code", 1, 4))
    for part in [*extra, annual]:
        raw = raw.unionByName(part)
    return raw


def test_totals_and_annual_rows_change_no_mart(spark, small_folder):
    for cube, mart, totals in (
        (ACCOMMODATIONS, MART_BY_ACCOMMODATION, ["tipo_alojamiento_code", "pais_residencia_code"]),
        (AGE_SEX, MART_BY_DEMOGRAPHICS, ["sexo_code", "edad_code", "pais_residencia_code"]),
    ):
        raw = read_table(spark, small_folder, cube.name)
        assert rows_of(mart_of(with_extra_totals_and_annual_rows(raw, totals), mart)) == rows_of(mart_of(raw, mart))


def test_mart_sum_equals_detail_sum_and_shares_add_up(spark, small_folder):
    raw = read_table(spark, small_folder, ACCOMMODATIONS.name)
    staged = stage(clean_observations(raw), ACCOMMODATIONS.staging)
    mart = build_mart(staged, MART_BY_ACCOMMODATION)
    detail = mart_detail(staged, MART_BY_ACCOMMODATION)
    assert mart.agg(F.sum("total_tourists")).first()[0] == detail.agg(F.sum("total_tourists")).first()[0]
    assert mart.count() == detail.select(*MART_BY_ACCOMMODATION.keys).distinct().count()
    per_country = share_within(mart, ["country_name", "accommodation_category"], ["country_name"])
    sums = per_country.groupBy("country_name").agg(F.sum("share_pct").alias("s")).collect()
    assert sums and all(abs(r.s - 100) < 1e-9 for r in sums if r.s is not None)


def test_dashboard_answers_equal_over_stored_mart_and_detail_rows(spark, small_folder):
    from tourcube.queries import dashboard
    from tourcube.queries.tables import mart_detail_rows, mart_rows

    accommodation = mart_rows(spark, small_folder, MART_BY_ACCOMMODATION)
    demographics = mart_rows(spark, small_folder, MART_BY_DEMOGRAPHICS)
    acc_detail = mart_detail_rows(spark, small_folder, MART_BY_ACCOMMODATION)
    demo_detail = mart_detail_rows(spark, small_folder, MART_BY_DEMOGRAPHICS)
    for name in ("category_share_by_country_of", "category_share_by_territory_of", "seasonality_by_category_of",
                 "quarterly_yoy_by_category_of", "trailing_four_quarter_total_of", "recovery_vs_2019_of",
                 "country_yoy_of", "top_origin_countries_of", "tourists_over_time_of"):
        op = getattr(dashboard, name)
        assert rows_of(op(accommodation)) == rows_of(op(acc_detail)), name
    for name in ("yearly_by_age_group_pivot_of", "age_band_crossover_of", "demographics_yoy_of",
                 "demographics_yoy_by_sex_of", "sex_age_distribution_of", "sex_age_share_by_year_of",
                 "demographic_trend_by_quarter_of"):
        op = getattr(dashboard, name)
        assert rows_of(op(demographics)) == rows_of(op(demo_detail)), name
    assert rows_of(dashboard.selector_values_of(accommodation, demographics)) == rows_of(
        dashboard.selector_values_of(acc_detail, demo_detail)
    )
