"""The scalar rules of cleaning and staging, applied to every distinct input value.

Each job collects the distinct values of one column over the raw tables (a
partial-and-final aggregation, so hot values are combined before the
shuffle) and shows what the rule makes of each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.functions.codes import accommodation_category as category_of
from tourcube.functions.codes import accommodation_label as accommodation_label_of
from tourcube.functions.codes import age_label as age_label_of
from tourcube.functions.measures import lenient_long as lenient_long_of
from tourcube.functions.periods import period_date as period_date_of
from tourcube.functions.periods import period_quarter as period_quarter_of
from tourcube.functions.periods import period_year as period_year_of
from tourcube.functions.periods import year_from_date as year_from_date_of
from tourcube.operators.filters import drop_null_measure
from tourcube.plans.cubes import ACCOMMODATIONS, AGE_SEX, CUBES
from tourcube.queries.tables import CLEANED_ACCOMMODATIONS_SQL, LENIENT_LONG_SQL, PERIOD_DATE_SQL, PERIOD_PARTS_SQL, cleaned_rows, read_table


def distinct_values(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Distinct values of ``column`` over the three raw tables, NULL included."""
    parts = [read_table(spark, folder, cube.name).select(column) for cube in CUBES]
    return reduce(DataFrame.unionByName, parts).distinct()


def _all_codes_sql(column: str) -> str:
    return " UNION ".join(f"SELECT {column} FROM {cube.name}" for cube in CUBES)


_CODES_SQL = _all_codes_sql("time_period_code")


def period_year(spark: SparkSession, folder: str) -> DataFrame:
    codes = distinct_values(spark, folder, "time_period_code")
    return codes.select("time_period_code", period_year_of().alias("year"))


PERIOD_YEAR_SQL = f"SELECT time_period_code, _year AS year FROM ({PERIOD_PARTS_SQL.format(source='(' + _CODES_SQL + ')')})"


def period_quarter(spark: SparkSession, folder: str) -> DataFrame:
    codes = distinct_values(spark, folder, "time_period_code")
    return codes.select("time_period_code", period_quarter_of().alias("quarter"))


PERIOD_QUARTER_SQL = (
    f"SELECT time_period_code, _quarter AS quarter FROM ({PERIOD_PARTS_SQL.format(source='(' + _CODES_SQL + ')')})"
)


def period_date(spark: SparkSession, folder: str) -> DataFrame:
    codes = distinct_values(spark, folder, "time_period_code")
    return codes.select("time_period_code", period_date_of().alias("period_date"))


PERIOD_DATE_SQL_BY_CODE = (
    f"SELECT time_period_code, {PERIOD_DATE_SQL} AS period_date "
    f"FROM ({PERIOD_PARTS_SQL.format(source='(' + _CODES_SQL + ')')})"
)


def year_from_date(spark: SparkSession, folder: str) -> DataFrame:
    codes = distinct_values(spark, folder, "time_period_code")
    return codes.select(
        "time_period_code",
        period_year_of().alias("year_lake"),
        year_from_date_of(period_date_of()).alias("year"),
    )


YEAR_FROM_DATE_SQL = (
    f"SELECT time_period_code, _year AS year_lake, CAST(year({PERIOD_DATE_SQL}) AS BIGINT) AS year "
    f"FROM ({PERIOD_PARTS_SQL.format(source='(' + _CODES_SQL + ')')})"
)


def lenient_long(spark: SparkSession, folder: str) -> DataFrame:
    texts = distinct_values(spark, folder, "obs_value")
    return texts.select(F.col("obs_value").alias("obs_value_text"), lenient_long_of("obs_value").alias("obs_value"))


LENIENT_LONG_BY_TEXT_SQL = (
    f"SELECT obs_value AS obs_value_text, {LENIENT_LONG_SQL.format(v='obs_value')} AS obs_value "
    f"FROM ({_all_codes_sql('obs_value')})"
)


def typed_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged types of the cleaned accommodation rows with a measure: date, 64-bit quarter and count."""
    cleaned = drop_null_measure(cleaned_rows(spark, folder, ACCOMMODATIONS))
    return cleaned.select(
        "time_period_code",
        F.col("period_date").cast("date").alias("period_date"),
        F.col("quarter").cast("bigint").alias("quarter"),
        F.col("obs_value").cast("bigint").alias("tourists"),
    )


TYPED_CASTS_SQL = f"""
SELECT time_period_code, period_date, CAST(quarter AS BIGINT) AS quarter, obs_value AS tourists
FROM ({CLEANED_ACCOMMODATIONS_SQL}) WHERE obs_value IS NOT NULL
"""


def accommodation_label(spark: SparkSession, folder: str) -> DataFrame:
    pairs = read_table(spark, folder, ACCOMMODATIONS.name).select(
        F.col("tipo_alojamiento_code").alias("accommodation_type_code"),
        F.col("tipo_alojamiento_en").alias("source_label"),
    ).distinct()
    return pairs.withColumn("accommodation_type", accommodation_label_of("accommodation_type_code", "source_label"))


ACCOMMODATION_LABEL_SQL = """
SELECT tipo_alojamiento_code AS accommodation_type_code, tipo_alojamiento_en AS source_label,
  coalesce(tipo_alojamiento_en, CASE tipo_alojamiento_code
    WHEN 'HOTEL_ESTRELLAS_5' THEN '5-star hotel' WHEN 'HOTEL_ESTRELLAS_4' THEN '4-star hotel'
    WHEN 'HOTEL_ESTRELLAS_S1' THEN '1-3 star hotel' WHEN 'APARTAMENTO_VILLA' THEN 'Apartment / villa'
    WHEN 'VIVIENDA_HABITACION_ALQUILADA_PARTICULAR' THEN 'Private rental room'
    WHEN 'VIVIENDA_GRATUITA' THEN 'Free accommodation' WHEN '_T' THEN 'Total' WHEN '_O' THEN 'Other'
    ELSE tipo_alojamiento_code END) AS accommodation_type
FROM (SELECT DISTINCT tipo_alojamiento_code, tipo_alojamiento_en FROM tourist_accommodations)
"""


def age_label(spark: SparkSession, folder: str) -> DataFrame:
    pairs = read_table(spark, folder, AGE_SEX.name).select(
        F.col("edad_code").alias("age_group_code"), F.col("edad_en").alias("source_label")
    ).distinct()
    return pairs.withColumn("age_group", age_label_of("age_group_code", "source_label"))


AGE_LABEL_SQL = """
SELECT edad_code AS age_group_code, edad_en AS source_label,
  coalesce(edad_en, CASE edad_code WHEN 'Y16T44' THEN 'From 16 to 44 years'
    WHEN 'Y_GE44' THEN 'From 44 years and over' WHEN '_T' THEN 'Total' ELSE edad_code END) AS age_group
FROM (SELECT DISTINCT edad_code, edad_en FROM tourist_age_sex)
"""


def accommodation_category(spark: SparkSession, folder: str) -> DataFrame:
    codes = read_table(spark, folder, ACCOMMODATIONS.name).select(
        F.col("tipo_alojamiento_code").alias("accommodation_type_code")
    ).distinct()
    return codes.withColumn("accommodation_category", category_of("accommodation_type_code"))


ACCOMMODATION_CATEGORY_SQL = """
SELECT tipo_alojamiento_code AS accommodation_type_code,
  CASE tipo_alojamiento_code
    WHEN 'HOTEL_ESTRELLAS_5' THEN 'Hotel' WHEN 'HOTEL_ESTRELLAS_4' THEN 'Hotel' WHEN 'HOTEL_ESTRELLAS_S1' THEN 'Hotel'
    WHEN 'APARTAMENTO_VILLA' THEN 'Apartment / villa' WHEN 'VIVIENDA_HABITACION_ALQUILADA_PARTICULAR' THEN 'Private rental'
    WHEN 'VIVIENDA_GRATUITA' THEN 'Free accommodation' WHEN '_O' THEN 'Other' END AS accommodation_category
FROM (SELECT DISTINCT tipo_alojamiento_code FROM tourist_accommodations)
"""
