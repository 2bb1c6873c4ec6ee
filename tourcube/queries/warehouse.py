"""Raw tables, staging views and stored marts in the catalog.

Jobs here run the layers for real: clean into the lake, load raw tables
partitioned by month and clustered by their codes, publish staging views and
store marts, each under a fresh folder of the shared work area, and return
what the catalog holds afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.operators.filters import exclude_annual as keep_quarterly
from tourcube.operators.filters import exclude_totals as drop_subtotals
from tourcube.operators.filters import period_range_filter as in_date_range
from tourcube.operators.filters import selector_filter as apply_selectors
from tourcube.plans.cubes import (
    ACCOMMODATIONS,
    AGE_SEX,
    CUBES,
    MART_BY_ACCOMMODATION,
    MART_BY_DEMOGRAPHICS,
    REVENUE,
    Cube,
    Mart,
)
from tourcube.plans.cleaning import clean_extract
from tourcube.plans.refresh import RefreshTargets, load_raw_table, store_mart
from tourcube.plans.staging import publish_staging_view
from tourcube.queries.tables import (
    CLEANED_ACCOMMODATIONS_SQL,
    CLEANED_AGE_SEX_SQL,
    CLEANED_REVENUE_SQL,
    MART_BY_ACCOMMODATION_SQL,
    MART_BY_DEMOGRAPHICS_SQL,
    STG_ACCOMMODATIONS_SQL,
    cleaned_rows,
    mart_rows,
    read_table,
    staged_rows,
)
from tourcube.sources.warehouse import MART_NAMESPACE, RAW_NAMESPACE, STAGING_NAMESPACE, read_catalog_table, rows_per_month
from tourcube.workdir import new_run_dir

REPORT_SCHEMA = "table_name string, rows bigint, partition_field string, partition_unit string, cluster_fields string"


def fresh_targets(spark: SparkSession) -> RefreshTargets:
    """Storage and namespaces of this run alone, so that no run replaces the tables of another or of a refresh."""
    run = uuid.uuid4().hex[:12]
    names = (f"{namespace}_{run}" for namespace in (RAW_NAMESPACE, STAGING_NAMESPACE, MART_NAMESPACE))
    return RefreshTargets(new_run_dir(spark, "lake"), new_run_dir(spark, "warehouse"), *names)


def layout_report(spark: SparkSession, loaded: list[tuple[Cube, int]]) -> DataFrame:
    rows = [
        (cube.name, count, cube.layout.partition_field, cube.layout.partition_unit, ",".join(cube.layout.cluster_fields))
        for cube, count in loaded
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def load_cubes(spark: SparkSession, folder: str, cubes: tuple[Cube, ...], targets: RefreshTargets) -> list[tuple[Cube, int]]:
    """Clean each raw table into the lake, then load its raw table from the lake prefix."""
    loaded = []
    for cube in cubes:
        clean_extract(read_table(spark, folder, cube.name), cube, targets.lake_dataset(cube.name))
        loaded.append((cube, load_raw_table(spark, targets, cube)))
    return loaded


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per month partition after reloading the accommodations raw table from the lake."""
    targets = fresh_targets(spark)
    load_cubes(spark, folder, (ACCOMMODATIONS,), targets)
    return rows_per_month(read_catalog_table(spark, targets.raw_table(ACCOMMODATIONS)))


WAREHOUSE_LOAD_SQL = (
    f"SELECT CAST(date_trunc('month', period_date) AS DATE) AS period_month, count(*) AS rows "
    f"FROM ({CLEANED_ACCOMMODATIONS_SQL}) GROUP BY ALL"
)

_LAYOUT_SQL = """
SELECT t.table_name, t.rows, 'period_date' AS partition_field, 'month' AS partition_unit, l.cluster_fields
FROM (SELECT 'tourist_accommodations' AS table_name, count(*) AS rows FROM ({acc})
      UNION ALL SELECT 'tourist_age_sex', count(*) FROM ({age})
      UNION ALL SELECT 'tourist_revenue', count(*) FROM ({rev})) t
JOIN (VALUES ('tourist_accommodations', 'territorio_code,tipo_alojamiento_code,pais_residencia_code'),
             ('tourist_age_sex', 'territorio_code,pais_residencia_code,sexo_code,edad_code'),
             ('tourist_revenue', 'territorio_code,pais_residencia_code,nivel_ingresos_code')) l(table_name, cluster_fields)
  ON l.table_name = t.table_name
"""


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all three extracts into the lake, load the raw tables and report rows and layout."""
    return layout_report(spark, load_cubes(spark, folder, CUBES, fresh_targets(spark)))


def load_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and layout of each raw table, counted while it is written."""
    return load_raw_tables(spark, folder)


LOAD_RAW_TABLES_SQL = _LAYOUT_SQL.format(acc=CLEANED_ACCOMMODATIONS_SQL, age=CLEANED_AGE_SEX_SQL, rev=CLEANED_REVENUE_SQL)
LOAD_ROW_COUNT_SQL = LOAD_RAW_TABLES_SQL


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The accommodations raw table read back from the catalog by name."""
    targets = fresh_targets(spark)
    load_cubes(spark, folder, (ACCOMMODATIONS,), targets)
    return read_catalog_table(spark, targets.raw_table(ACCOMMODATIONS), ACCOMMODATIONS.cleaned_columns)


def staging_view(spark: SparkSession, folder: str, cube: Cube) -> DataFrame:
    """Load the cube's raw table, publish its staging view and read the view back."""
    targets = fresh_targets(spark)
    load_cubes(spark, folder, (cube,), targets)
    view = publish_staging_view(spark, cube.staging, targets.raw_table(cube), targets.staging_namespace)
    return spark.table(view)


def stg_accommodations(spark: SparkSession, folder: str) -> DataFrame:
    return staging_view(spark, folder, ACCOMMODATIONS)


def stg_age_sex(spark: SparkSession, folder: str) -> DataFrame:
    return staging_view(spark, folder, AGE_SEX)


def stg_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return staging_view(spark, folder, REVENUE)


def view_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read back through the published accommodations staging view."""
    return staging_view(spark, folder, ACCOMMODATIONS)


VIEW_MATERIALIZE_SQL = STG_ACCOMMODATIONS_SQL


def select_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned age and sex rows under English names, with no filter and no label fallback."""
    cleaned = cleaned_rows(spark, folder, AGE_SEX)
    pairs = [
        ("territorio_code", "territory_code"),
        ("territorio", "territory_name"),
        ("pais_residencia_code", "country_code"),
        ("pais_residencia", "country_name"),
        ("sexo_code", "sex_code"),
        ("sexo", "sex"),
        ("edad_code", "age_group_code"),
        ("edad", "age_group"),
        ("time_period_code", "time_period_code"),
        ("obs_value", "tourists"),
    ]
    return cleaned.select(*[F.col(a).alias(b) for a, b in pairs])


SELECT_RENAME_SQL = f"""
SELECT territorio_code AS territory_code, territorio AS territory_name, pais_residencia_code AS country_code,
  pais_residencia AS country_name, sexo_code AS sex_code, sexo AS sex, edad_code AS age_group_code,
  edad AS age_group, time_period_code, obs_value AS tourists
FROM ({CLEANED_AGE_SEX_SQL})
"""


def exclude_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Staged accommodation rows without type or country subtotals (or NULL codes)."""
    return drop_subtotals(staged_rows(spark, folder, ACCOMMODATIONS), ["accommodation_type_code", "country_code"])


EXCLUDE_TOTALS_SQL = (
    f"SELECT * FROM ({STG_ACCOMMODATIONS_SQL}) WHERE accommodation_type_code != '_T' AND country_code != '_T'"
)


def exclude_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Staged accommodation rows with a quarterly period."""
    return keep_quarterly(staged_rows(spark, folder, ACCOMMODATIONS))


EXCLUDE_ANNUAL_SQL = f"SELECT * FROM ({STG_ACCOMMODATIONS_SQL}) WHERE period_date IS NOT NULL"


def store_mart_from(spark: SparkSession, folder: str, mart: Mart, targets: RefreshTargets | None = None) -> str:
    """Build a mart from the raw table and store it, replacing the previous table; returns its name."""
    targets = targets or fresh_targets(spark)
    store_mart(spark, staged_rows(spark, folder, mart.cube), mart, targets)
    return targets.mart_table(mart)


def mart_by_accommodation(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalog_table(spark, store_mart_from(spark, folder, MART_BY_ACCOMMODATION), MART_BY_ACCOMMODATION.columns)


def mart_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalog_table(spark, store_mart_from(spark, folder, MART_BY_DEMOGRAPHICS), MART_BY_DEMOGRAPHICS.columns)


def table_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per month partition of the stored demographics mart."""
    return rows_per_month(spark.table(store_mart_from(spark, folder, MART_BY_DEMOGRAPHICS)))


TABLE_MATERIALIZE_SQL = (
    f"SELECT CAST(date_trunc('month', period_date) AS DATE) AS period_month, count(*) AS rows "
    f"FROM ({MART_BY_DEMOGRAPHICS_SQL}) GROUP BY ALL"
)


def selector_filter(
    spark: SparkSession,
    folder: str,
    year: tuple[int, ...] | None = (2019, 2022),
    country_name: tuple[str, ...] | None = ("Alnibelea",),
    territory_code: tuple[str, ...] | None = None,
) -> DataFrame:
    """Accommodation mart rows matching the dashboard selectors; unset selectors keep everything."""
    mart = mart_rows(spark, folder, MART_BY_ACCOMMODATION)
    return apply_selectors(mart, {"year": year, "country_name": country_name, "territory_code": territory_code})


SELECTOR_FILTER_SQL = (
    f"SELECT * FROM ({MART_BY_ACCOMMODATION_SQL}) WHERE year IN (2019, 2022) AND country_name IN ('Alnibelea')"
)


def period_range_filter(spark: SparkSession, folder: str, start: str = "2020-01-01", end: str = "2021-12-31") -> DataFrame:
    """Stored accommodation mart rows in an inclusive date range, reading only partitions inside it."""
    stored = read_catalog_table(spark, store_mart_from(spark, folder, MART_BY_ACCOMMODATION), MART_BY_ACCOMMODATION.columns)
    return in_date_range(stored, start, end)


PERIOD_RANGE_FILTER_SQL = (
    f"SELECT * FROM ({MART_BY_ACCOMMODATION_SQL}) "
    f"WHERE period_date BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'"
)
