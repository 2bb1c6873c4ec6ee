"""Data-quality reports over the raw and cleaned cubes, and quarantines of bad rows."""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.operators.columns import DEFAULT_RULES
from tourcube.operators.quality import (
    annual_vs_quarterly,
    count_per_value,
    duplicate_cells,
    invalid_period,
    label_conflicts,
    revised_cells,
    subtotal_reconciliation as reconcile_subtotals,
    suppression_by_territory,
    unparsable_measure,
)
from tourcube.operators.quality import latest_figures as latest_rows
from tourcube.plans.cleaning import clean_observations
from tourcube.plans.cubes import ACCOMMODATIONS, CUBES, MART_BY_ACCOMMODATION, Cube
from tourcube.plans.marts import build_mart
from tourcube.plans.staging import stage
from tourcube.queries.tables import (
    CLEANED_ACCOMMODATIONS_SQL,
    LENIENT_LONG_SQL,
    MART_BY_ACCOMMODATION_SQL,
    PERIOD_PARTS_SQL,
    cleaned_rows,
    read_table,
)
from tourcube.sources.warehouse import ensure_namespace
from tourcube.workdir import new_run_dir

log = logging.getLogger(__name__)

QUARANTINE_NAMESPACE = "tourism_quarantine"


def subtotal_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Published accommodation-type totals against the sum of their detail rows."""
    return reconcile_subtotals(cleaned_rows(spark, folder, ACCOMMODATIONS))


SUBTOTAL_RECONCILIATION_SQL = f"""
WITH c AS (SELECT * FROM ({CLEANED_ACCOMMODATIONS_SQL}) WHERE obs_value IS NOT NULL)
SELECT territorio_code, pais_residencia_code, time_period_code, medidas_code,
  CAST(sum(obs_value) FILTER (WHERE tipo_alojamiento_code = '_T') AS BIGINT) AS published_total,
  CAST(coalesce(sum(obs_value) FILTER (WHERE tipo_alojamiento_code != '_T'), 0) AS BIGINT) AS detail_sum,
  CAST(sum(obs_value) FILTER (WHERE tipo_alojamiento_code = '_T')
       - coalesce(sum(obs_value) FILTER (WHERE tipo_alojamiento_code != '_T'), 0) AS BIGINT) AS difference,
  count(DISTINCT tipo_alojamiento_code) FILTER (WHERE tipo_alojamiento_code != '_T') AS detail_types
FROM c GROUP BY ALL
HAVING count(*) FILTER (WHERE tipo_alojamiento_code = '_T') > 0
"""


def annual_vs_quarterly_check(spark: SparkSession, folder: str) -> DataFrame:
    """Published annual figures against the sum of the same cell's quarterly figures."""
    return annual_vs_quarterly(cleaned_rows(spark, folder, ACCOMMODATIONS))


ANNUAL_VS_QUARTERLY_CHECK_SQL = f"""
WITH c AS (
  SELECT *, regexp_full_match(time_period_code, '[0-9]{{4}}') AS annual, period_date IS NOT NULL AS quarterly
  FROM ({CLEANED_ACCOMMODATIONS_SQL}) WHERE obs_value IS NOT NULL
), k AS (
  SELECT *, CASE WHEN annual THEN year WHEN quarterly THEN CAST(year(period_date) AS INTEGER) END AS cell_year FROM c
)
SELECT territorio_code, pais_residencia_code, tipo_alojamiento_code, medidas_code, cell_year AS year,
  CAST(sum(obs_value) FILTER (WHERE annual) AS BIGINT) AS annual_value,
  CAST(coalesce(sum(obs_value) FILTER (WHERE quarterly), 0) AS BIGINT) AS quarterly_sum,
  count(DISTINCT quarter) FILTER (WHERE quarterly) AS quarters_present,
  CAST(sum(obs_value) FILTER (WHERE annual) - coalesce(sum(obs_value) FILTER (WHERE quarterly), 0) AS BIGINT) AS difference
FROM k WHERE cell_year IS NOT NULL
GROUP BY territorio_code, pais_residencia_code, tipo_alojamiento_code, medidas_code, cell_year
HAVING count(*) FILTER (WHERE annual) > 0
"""


def duplicate_cell_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accommodation cells found on more than one raw row: exact copies versus conflicting figures."""
    return duplicate_cells(read_table(spark, folder, ACCOMMODATIONS.name))


DUPLICATE_CELL_REPORT_SQL = """
WITH copies AS (SELECT *, count(*) AS k FROM tourist_accommodations GROUP BY ALL)
SELECT territorio_code, pais_residencia_code, tipo_alojamiento_code, medidas_code, time_period_code,
  CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows,
  count(DISTINCT coalesce(obs_value, chr(0) || 'null')) AS n_values
FROM copies
GROUP BY territorio_code, pais_residencia_code, tipo_alojamiento_code, medidas_code, time_period_code
HAVING sum(k) > 1
"""


def label_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Codes carrying more than one English label text, per table and dimension."""
    tables = {cube.name: (read_table(spark, folder, cube.name), cube.dimensions) for cube in CUBES}
    return label_conflicts(tables)


def _label_sql(table: str, dims: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{d}' AS dimension, {d}_code AS code, {d}_en AS label FROM {table}"
        for d in dims
    )


LABEL_CONFLICT_REPORT_SQL = f"""
WITH l AS ({' UNION ALL '.join(_label_sql(c.name, c.dimensions) for c in CUBES)}),
d AS (SELECT DISTINCT * FROM l WHERE code IS NOT NULL AND label IS NOT NULL)
SELECT table_name, dimension, code, count(*) AS n_labels, list_sort(list(label)) AS labels
FROM d GROUP BY ALL HAVING count(*) >= 2
"""


def _quarantine(spark: SparkSession, folder: str, namespace: str | None, kind: str, predicate, column: str, alias: str) -> DataFrame:
    """Store the rows that ``predicate`` holds for as ``<namespace>.<extract>_<kind>``, and count them per value.

    Without a namespace the run takes one of its own; the log names each table.
    """
    root = new_run_dir(spark, "quarantine")
    namespace = namespace or f"{QUARANTINE_NAMESPACE}_{uuid.uuid4().hex[:12]}"
    ensure_namespace(spark, namespace)
    counts = []
    for cube in CUBES:
        table = f"`{namespace}`.`{cube.name}_{kind}`"
        rows = read_table(spark, folder, cube.name).where(predicate)
        rows.write.mode("overwrite").format("parquet").option("path", f"{root}/{cube.name}_{kind}").saveAsTable(table)
        log.info("rows of %s with bad values in %s are in the table %s", cube.name, column, table)
        counts.append(count_per_value(spark.table(table), cube.name, column, alias))
    return reduce(DataFrame.unionByName, counts)


def period_quarantine(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Store raw rows with an invalid period code in a table ``<extract>_periods`` of ``namespace``; count per code."""
    return _quarantine(spark, folder, namespace, "periods", invalid_period(), "time_period_code", "time_period_code")


PERIOD_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{c.name}' AS table_name, time_period_code, count(*) AS rows FROM {c.name} "
    f"WHERE NOT coalesce(regexp_full_match(time_period_code, '[0-9]{{4}}(-Q[1-4])?'), false) GROUP BY ALL"
    for c in CUBES
)


def measure_quarantine(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Store raw rows whose measure text is not a number in a table ``<extract>_measures`` of ``namespace``; count per text."""
    return _quarantine(spark, folder, namespace, "measures", unparsable_measure(), "obs_value", "obs_value_text")


MEASURE_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{c.name}' AS table_name, obs_value AS obs_value_text, count(*) AS rows FROM {c.name} "
    f"WHERE obs_value <> '' AND ({LENIENT_LONG_SQL.format(v='obs_value')}) IS NULL GROUP BY ALL"
    for c in CUBES
)


def revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accommodation cells whose figure was revised beside an earlier figure that stayed."""
    return revised_cells(read_table(spark, folder, ACCOMMODATIONS.name))


REVISION_REPORT_SQL = f"""
WITH v AS (
  SELECT *, {LENIENT_LONG_SQL.format(v='obs_value')} AS value, coalesce(estado_observacion_code = 'R', false) AS revised
  FROM tourist_accommodations
), c AS (
  SELECT territorio_code, pais_residencia_code, tipo_alojamiento_code, medidas_code, time_period_code,
    count(*) FILTER (WHERE NOT revised) AS earlier_rows, count(*) FILTER (WHERE revised) AS revised_rows,
    CASE WHEN min(value) FILTER (WHERE NOT revised) = max(value) FILTER (WHERE NOT revised)
         THEN min(value) FILTER (WHERE NOT revised) END AS earlier_value,
    CASE WHEN min(value) FILTER (WHERE revised) = max(value) FILTER (WHERE revised)
         THEN min(value) FILTER (WHERE revised) END AS revised_value
  FROM v GROUP BY ALL
)
SELECT *, revised_value - earlier_value AS change FROM c WHERE earlier_rows > 0 AND revised_rows > 0
"""


def suppression_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delivered cells marked confidential per extract, territory and year."""
    parts = [suppression_by_territory(read_table(spark, folder, cube.name), cube.name, _cell(cube)) for cube in CUBES]
    return reduce(DataFrame.unionByName, parts)


def _cell(cube: Cube) -> list[str]:
    return [*(f"{dimension}_code" for dimension in cube.dimensions), cube.period]


def _cells_sql(cube: Cube) -> str:
    cell = ", ".join(_cell(cube))
    marked = "bool_or(coalesce(confidencialidad_observacion_en = 'Confidential', false))"
    return f"(SELECT {cell}, {marked} AS marked FROM {cube.name} GROUP BY {cell})"


SUPPRESSION_RATE_SQL = " UNION ALL ".join(
    f"""SELECT '{c.name}' AS table_name, territorio_code, _year AS year, count(*) AS cells,
  count(*) FILTER (WHERE marked) AS confidential, CAST(100 * count(*) FILTER (WHERE marked) AS DOUBLE) / count(*) AS confidential_pct
FROM ({PERIOD_PARTS_SQL.format(source=_cells_sql(c))}) GROUP BY territorio_code, _year"""
    for c in CUBES
)


def _latest_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, ACCOMMODATIONS.name)
    return clean_observations(latest_rows(raw.select(*DEFAULT_RULES.surviving(raw.columns), "estado_observacion_code")))


def latest_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned accommodations cube with one row per cell: its latest figure."""
    return _latest_cleaned(spark, folder)


LATEST_FIGURES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY territorio_code, pais_residencia_code, tipo_alojamiento_code, medidas_code, time_period_code
    ORDER BY ({LENIENT_LONG_SQL.format(v='obs_value')}) IS NOT NULL DESC, coalesce(estado_observacion_code = 'R', false) DESC,
      {LENIENT_LONG_SQL.format(v='obs_value')} DESC NULLS LAST, obs_value DESC NULLS LAST,
      estado_observacion_code DESC NULLS LAST, medidas_en DESC NULLS LAST, pais_residencia_en DESC NULLS LAST,
      territorio_en DESC NULLS LAST, tipo_alojamiento_en DESC NULLS LAST) AS place
  FROM tourist_accommodations
),
kept AS (SELECT * FROM ranked WHERE place = 1)
{CLEANED_ACCOMMODATIONS_SQL.replace("FROM tourist_accommodations WHERE", "FROM kept WHERE")}
"""


def corrected_mart_by_accommodation(spark: SparkSession, folder: str, measure_code: str = "TURISTAS") -> DataFrame:
    """The accommodation mart counting each cell once: latest figures of the tourist measure only."""
    tourists = _latest_cleaned(spark, folder).where(F.col("medidas_code") == measure_code)
    return build_mart(stage(tourists, ACCOMMODATIONS.staging), MART_BY_ACCOMMODATION, in_order=False)


CORRECTED_MART_BY_ACCOMMODATION_SQL = MART_BY_ACCOMMODATION_SQL.replace(
    f"({CLEANED_ACCOMMODATIONS_SQL})", f"(SELECT * FROM ({LATEST_FIGURES_SQL}) WHERE medidas_code = 'TURISTAS')"
)
