"""Edge values of the period, measure and code-list expressions, under ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tourcube.functions import (
    accommodation_category,
    accommodation_label,
    age_label,
    is_valid_period,
    lenient_long,
    period_date,
    period_quarter,
    period_year,
    year_from_date,
)

# Period codes and measure texts below are made up for the test, malformed on purpose.
PERIODS = [
    ("2018-Q1", 2018, 1, dt.date(2018, 1, 1)),
    ("2018-Q4", 2018, 4, dt.date(2018, 10, 1)),
    ("2020", 2020, None, None),
    ("2020-Q5", 2020, 5, None),
    ("2020-Q0", 2020, 0, None),
    ("2020-M01", None, None, None),
    ("2020-q1", None, None, None),
    ("2019-Q1-Q2", 2019, 1, dt.date(2019, 1, 1)),
    (None, None, None, None),
]

MEASURES = [
    ("12", 12), ("12.7", 12), (" 12 ", 12), ("-12.7", -12), ("+5", 5), ("5.", 5), (".5", 0), (".", 0),
    ("00012", 12), ("-9223372036854775808", -9223372036854775808),
    (" ", None), ("..", None), ("-", None), ("–", None), ("abc", None), ("n/a", None), ("1e3", None),
    ("1,234", None), ("1.234.567", None), ("9223372036854775808", None), ("١٢", None),
    ("12\n", None), ("+", None), ("", None), (None, None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_period_parts(spark, ansi):
    df = spark.createDataFrame([(p[0],) for p in PERIODS], "time_period_code string")
    out = df.select(
        "time_period_code",
        period_year().alias("year"),
        period_quarter().alias("quarter"),
        period_date().alias("period_date"),
        year_from_date(period_date()).alias("staging_year"),
    ).collect()
    got = {r.time_period_code: (r.year, r.quarter, r.period_date, r.staging_year) for r in out}
    for code, year, quarter, date in PERIODS:
        assert got[code] == (year, quarter, date, date.year if date else None), code


def test_period_types(spark):
    df = spark.createDataFrame([("2019-Q1",)], "time_period_code string")
    types = dict(df.select(period_year().alias("y"), period_quarter().alias("q"), period_date().alias("d"),
                           year_from_date(period_date()).alias("sy")).dtypes)
    assert types == {"y": "int", "q": "int", "d": "date", "sy": "bigint"}


def test_valid_period(spark):
    codes = ["2019", "2019-Q3", "2019-Q5", "2019-Q0", "2019-M01", "2019-q1", None, "19-Q1", "2019-Q1 "]
    df = spark.createDataFrame([(c,) for c in codes], "time_period_code string")
    got = {r[0]: r[1] for r in df.select("time_period_code", is_valid_period()).collect()}
    assert [c for c in codes if got[c]] == ["2019", "2019-Q3"]


def test_lenient_long(spark, ansi):
    df = spark.createDataFrame([(m[0],) for m in MEASURES], "obs_value string")
    got = df.select("obs_value", lenient_long().alias("v")).collect()
    assert [(r.obs_value, r.v) for r in got] == MEASURES


def test_code_lists(spark):
    rows = [
        ("HOTEL_ESTRELLAS_5", None), ("HOTEL_ESTRELLAS_5", "Hotel five stars "), ("_T", None), ("_O", None),
        ("ALBERGUE", None), ("VIVIENDA_HABITACION_ALQUILADA_PARTICULAR", None), (None, None), ("hotel_estrellas_5", None),
    ]
    df = spark.createDataFrame(rows, "tipo_alojamiento_code string, tipo_alojamiento string")
    out = df.select(accommodation_label().alias("label"), accommodation_category().alias("cat")).collect()
    assert [(r.label, r.cat) for r in out] == [
        ("5-star hotel", "Hotel"), ("Hotel five stars ", "Hotel"), ("Total", None), ("Other", "Other"),
        ("ALBERGUE", None), ("Private rental room", "Private rental"), (None, None), ("hotel_estrellas_5", None),
    ]


def test_age_label(spark):
    rows = [("Y16T44", None), ("Y_GE44", None), ("_T", None), ("Y_LT16", None), ("Y16T44", "16-44")]
    df = spark.createDataFrame(rows, "edad_code string, edad string")
    assert [r[0] for r in df.select(age_label()).collect()] == [
        "From 16 to 44 years", "From 44 years and over", "Total", "Y_LT16", "16-44",
    ]


def test_no_python_evaluation(spark):
    df = spark.createDataFrame([("2019-Q1", "12.7")], "time_period_code string, obs_value string")
    plan = df.select(period_date(), lenient_long(), accommodation_label("obs_value", "obs_value"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_figures_and_dates_are_matched_once(spark):
    """One pattern each, as both are read on every row; the rest is plain cutting."""
    texts = spark.range(1).select(F.col("id").cast("string").alias("t"))
    for column in (lenient_long("t"), period_date("t")):
        plan = texts.select(column.alias("c"))._jdf.queryExecution().analyzed().toString().lower()
        assert plan.count("rlike") == 1 and "regexp_extract" not in plan and "split(" not in plan


def test_odd_figures_and_dates(spark):
    figures = {" -.5 ": 0, "+": None, "-": None, ".": 0, "-.": 0, "+7.": 7, " 007.9 ": 7, "-12.7": -12, "1.2.3": None, "9223372036854775808": None, "-9223372036854775808": -(2**63), "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in figures], "t string").select("t", lenient_long("t")).collect()
    assert dict(map(tuple, rows)) == figures
    dates = {"2020-Q2": "2020-04-01", "+02020-Q+03": "2020-07-01", "2020-Q1-Qx\n": "2020-01-01", "2020-Q1\n": None, "0-Q1": None, "-5-Q1": None, "10000-Q1": None, "2020-Q5": None, "2020-Q": None, " 2020-Q1": None, "2020": None, None: None}
    rows = spark.createDataFrame([(t,) for t in dates], "t string").select("t", period_date("t").cast("string")).collect()
    assert dict(map(tuple, rows)) == dates
