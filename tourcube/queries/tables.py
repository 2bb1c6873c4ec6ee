"""Reading the raw tables and deriving the cleaned, staged and mart rows lazily.

Jobs that only report on a layer compose these lazily, so Catalyst prunes
columns and pushes filters down to the Parquet scan of the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourcube.plans.cleaning import clean_observations
from tourcube.plans.cubes import Cube, Mart
from tourcube.plans.marts import build_mart, mart_detail
from tourcube.plans.staging import stage


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cleaned_rows(spark: SparkSession, folder: str, cube: Cube) -> DataFrame:
    return clean_observations(read_table(spark, folder, cube.name), measure=cube.measure, period=cube.period)


def staged_rows(spark: SparkSession, folder: str, cube: Cube) -> DataFrame:
    return stage(cleaned_rows(spark, folder, cube), cube.staging)


def mart_rows(spark: SparkSession, folder: str, mart: Mart) -> DataFrame:
    return build_mart(staged_rows(spark, folder, mart.cube), mart, in_order=False)


def mart_detail_rows(spark: SparkSession, folder: str, mart: Mart) -> DataFrame:
    """The detail rows behind a mart, for questions that re-sum it (see ``plans.marts.mart_detail``)."""
    return mart_detail(staged_rows(spark, folder, mart.cube), mart)


# --- DuckDB statements over the raw tables registered as views -------------

# Lenient integer reading of measure text (see tourcube.functions.measures).
LENIENT_LONG_SQL = (
    "CASE WHEN regexp_full_match({v}, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]*) *') "
    "THEN TRY_CAST(regexp_extract({v}, '^ *([+-]?)', 1) || '0' || regexp_extract({v}, '^ *[+-]?([0-9]*)', 1) AS BIGINT) END"
)

# Year, quarter and date of a period code (see tourcube.functions.periods).
PERIOD_PARTS_SQL = """
SELECT *,
  CASE WHEN regexp_full_match(_year_text, '[+-]?[0-9]+') THEN TRY_CAST(_year_text AS INTEGER) END AS _year,
  CASE WHEN regexp_full_match(_quarter_text, '[+-]?[0-9]+') THEN TRY_CAST(_quarter_text AS INTEGER) END AS _quarter
FROM (
  SELECT *,
    CASE WHEN strpos(time_period_code, '-Q') > 0
         THEN substr(time_period_code, 1, strpos(time_period_code, '-Q') - 1)
         ELSE time_period_code END AS _year_text,
    string_split(time_period_code, '-Q')[2] AS _quarter_text
  FROM {source}
)
"""

PERIOD_DATE_SQL = "CASE WHEN _year IS NOT NULL AND _quarter BETWEEN 1 AND 4 THEN make_date(_year, _quarter * 3 - 2, 1) END"


def _cleaned_sql(table: str, dimensions: tuple[str, ...]) -> str:
    columns = []
    for dim in dimensions:
        columns.append(f"{dim}_code")
        columns.append(f"{dim}_en AS {dim}")
        if dim == "territorio":
            columns.append("time_period_code")
    parts = PERIOD_PARTS_SQL.format(source=f"{table} WHERE obs_value <> ''")
    return (
        f"SELECT {', '.join(columns)}, {LENIENT_LONG_SQL.format(v='obs_value')} AS obs_value, "
        f"_year AS year, _quarter AS quarter, {PERIOD_DATE_SQL} AS period_date FROM ({parts})"
    )


CLEANED_ACCOMMODATIONS_SQL = _cleaned_sql(
    "tourist_accommodations", ("territorio", "pais_residencia", "tipo_alojamiento", "medidas")
)
CLEANED_AGE_SEX_SQL = _cleaned_sql("tourist_age_sex", ("territorio", "pais_residencia", "sexo", "edad", "medidas"))
CLEANED_REVENUE_SQL = _cleaned_sql(
    "tourist_revenue", ("territorio", "pais_residencia", "nivel_ingresos", "medidas")
)

_PLACE_SQL = (
    "territorio_code AS territory_code, territorio AS territory_name, "
    "pais_residencia_code AS country_code, pais_residencia AS country_name"
)
_TIME_SQL = (
    "time_period_code, period_date, CAST(year(period_date) AS BIGINT) AS year, "
    "CAST(quarter AS BIGINT) AS quarter, CAST(obs_value AS BIGINT) AS tourists"
)

STG_ACCOMMODATIONS_SQL = f"""
SELECT {_PLACE_SQL}, tipo_alojamiento_code AS accommodation_type_code,
  coalesce(tipo_alojamiento, CASE tipo_alojamiento_code
    WHEN 'HOTEL_ESTRELLAS_5' THEN '5-star hotel' WHEN 'HOTEL_ESTRELLAS_4' THEN '4-star hotel'
    WHEN 'HOTEL_ESTRELLAS_S1' THEN '1-3 star hotel' WHEN 'APARTAMENTO_VILLA' THEN 'Apartment / villa'
    WHEN 'VIVIENDA_HABITACION_ALQUILADA_PARTICULAR' THEN 'Private rental room'
    WHEN 'VIVIENDA_GRATUITA' THEN 'Free accommodation' WHEN '_T' THEN 'Total' WHEN '_O' THEN 'Other'
    ELSE tipo_alojamiento_code END) AS accommodation_type,
  CASE tipo_alojamiento_code
    WHEN 'HOTEL_ESTRELLAS_5' THEN 'Hotel' WHEN 'HOTEL_ESTRELLAS_4' THEN 'Hotel' WHEN 'HOTEL_ESTRELLAS_S1' THEN 'Hotel'
    WHEN 'APARTAMENTO_VILLA' THEN 'Apartment / villa' WHEN 'VIVIENDA_HABITACION_ALQUILADA_PARTICULAR' THEN 'Private rental'
    WHEN 'VIVIENDA_GRATUITA' THEN 'Free accommodation' WHEN '_O' THEN 'Other' END AS accommodation_category,
  {_TIME_SQL}
FROM ({CLEANED_ACCOMMODATIONS_SQL}) WHERE obs_value IS NOT NULL
"""

STG_AGE_SEX_SQL = f"""
SELECT {_PLACE_SQL}, sexo_code AS sex_code, sexo AS sex, edad_code AS age_group_code,
  coalesce(edad, CASE edad_code WHEN 'Y16T44' THEN 'From 16 to 44 years'
    WHEN 'Y_GE44' THEN 'From 44 years and over' WHEN '_T' THEN 'Total' ELSE edad_code END) AS age_group,
  {_TIME_SQL}
FROM ({CLEANED_AGE_SEX_SQL}) WHERE obs_value IS NOT NULL AND sexo_code != '_T' AND edad_code != '_T'
"""

STG_REVENUE_SQL = f"""
SELECT {_PLACE_SQL}, nivel_ingresos_code AS income_level_code, nivel_ingresos AS income_level, {_TIME_SQL}
FROM ({CLEANED_REVENUE_SQL}) WHERE obs_value IS NOT NULL
"""

MART_BY_ACCOMMODATION_SQL = f"""
SELECT period_date, year, quarter, territory_code, territory_name, country_code, country_name,
  accommodation_type_code, accommodation_type, accommodation_category,
  CAST(sum(tourists) AS BIGINT) AS total_tourists
FROM ({STG_ACCOMMODATIONS_SQL})
WHERE accommodation_type_code != '_T' AND country_code != '_T' AND period_date IS NOT NULL
GROUP BY ALL
"""

MART_BY_DEMOGRAPHICS_SQL = f"""
SELECT period_date, year, quarter, territory_code, territory_name, country_code, country_name,
  sex_code, sex, age_group_code, age_group, CAST(sum(tourists) AS BIGINT) AS total_tourists
FROM ({STG_AGE_SEX_SQL})
WHERE sex_code != '_T' AND age_group_code != '_T' AND country_code != '_T' AND period_date IS NOT NULL
GROUP BY ALL
"""
