"""Header rules applied to the raw tables' column names, one row per column.

The work here is on names, not rows: each job reads the tables' schemas
(Parquet footers only) and reports what the cleaning rules do to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourcube.operators.columns import DEFAULT_RULES, HeaderRules
from tourcube.plans.cubes import CUBES
from tourcube.queries.tables import read_table


def raw_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    return {cube.name: read_table(spark, folder, cube.name).columns for cube in CUBES}


def surviving_columns_of(spark: SparkSession, headers: dict[str, list[str]], rules: HeaderRules = DEFAULT_RULES) -> DataFrame:
    rows = [
        (table, name, position)
        for table, names in headers.items()
        for position, name in enumerate(rules.surviving(names), start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int")


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that survive dropping Spanish labels and observation metadata, per table."""
    return surviving_columns_of(spark, raw_headers(spark, folder))


_TABLES_SQL = "('tourist_accommodations', 'tourist_age_sex', 'tourist_revenue')"
_METADATA_SQL = (
    "('confidencialidad_observacion_en', 'confidencialidad_observacion_es', 'notas_observacion', "
    "'estado_observacion_en', 'estado_observacion_es', 'estado_observacion_code')"
)

DROP_COLUMNS_SQL = f"""
SELECT table_name, column_name,
  CAST(row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position) AS INTEGER) AS ordinal
FROM information_schema.columns
WHERE table_name IN {_TABLES_SQL} AND NOT suffix(column_name, '_es') AND column_name NOT IN {_METADATA_SQL}
"""


def _renamed(spark: SparkSession, folder: str, rename) -> DataFrame:
    rows = [(table, name, rename(name)) for table, names in raw_headers(spark, folder).items() for name in names]
    return spark.createDataFrame(rows, "table_name string, raw_name string, new_name string")


def strip_language_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw column name with a final English suffix removed."""
    return _renamed(spark, folder, DEFAULT_RULES.strip_language_suffix)


STRIP_LANGUAGE_SUFFIX_SQL = f"""
SELECT table_name, column_name AS raw_name,
  CASE WHEN suffix(column_name, '_en') THEN left(column_name, length(column_name) - 3) ELSE column_name END AS new_name
FROM information_schema.columns WHERE table_name IN {_TABLES_SQL}
"""


def snake_case_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw column name trimmed, lower-cased and with spaces turned into underscores."""
    return _renamed(spark, folder, HeaderRules.snake_case)


SNAKE_CASE_COLUMNS_SQL = f"""
SELECT table_name, column_name AS raw_name, replace(lower(trim(column_name)), ' ', '_') AS new_name
FROM information_schema.columns WHERE table_name IN {_TABLES_SQL}
"""


def header_collisions_of(
    spark: SparkSession, headers: dict[str, list[str]], rules: HeaderRules = DEFAULT_RULES
) -> DataFrame:
    """Cleaned names that two or more surviving raw columns of one table map to."""
    rows = [
        (table, clean, raws)
        for table, names in headers.items()
        for clean, raws in sorted(rules.collisions(names).items())
    ]
    return spark.createDataFrame(rows, "table_name string, clean_name string, raw_names array<string>")
