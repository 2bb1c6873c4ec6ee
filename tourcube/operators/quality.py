"""Data-quality checks on raw and cleaned cubes.

Statistical extracts store subtotals beside detail rows, deliver some rows
twice, revise figures late and let label spellings drift. These reports
make each of those visible. All but the report of repeated cells combine
rows on each task before they are shuffled, so a cell delivered any number
of times costs the shuffle one row per task, never a hot partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourcube.functions.measures import lenient_long
from tourcube.functions.periods import is_valid_period, period_year
from tourcube.operators.filters import TOTAL_CODE, drop_null_measure

ANNUAL_PERIOD = r"^[0-9]{4}\z"


def subtotal_reconciliation(
    cleaned: DataFrame,
    total_dimension: str = "tipo_alojamiento_code",
    cell: Sequence[str] = ("territorio_code", "pais_residencia_code", "time_period_code", "medidas_code"),
    measure: str = "obs_value",
) -> DataFrame:
    """Each published total on ``total_dimension`` against the sum of the detail rows beside it.

    One row per cell holding at least one '_T' row: published_total,
    detail_sum (0 without detail rows), difference and detail_types.
    """
    # Partial sums per code on each task first; the per-cell level then sees one row per code.
    per_code = drop_null_measure(cleaned, measure).groupBy(*cell, total_dimension).agg(F.sum(measure).alias("_value"))
    is_total = F.col(total_dimension) == TOTAL_CODE
    per_cell = per_code.groupBy(*cell).agg(
        F.sum(F.when(is_total, F.col("_value"))).alias("published_total"),
        F.coalesce(F.sum(F.when(~is_total, F.col("_value"))), F.lit(0)).cast("bigint").alias("detail_sum"),
        F.count(F.when(~is_total, F.lit(1))).alias("detail_types"),
        F.max(is_total).alias("_has_total"),
    )
    return (
        per_cell.where("_has_total")
        .withColumn("difference", F.col("published_total") - F.col("detail_sum"))
        .select(*cell, "published_total", "detail_sum", "difference", "detail_types")
    )


def annual_vs_quarterly(
    cleaned: DataFrame,
    cell: Sequence[str] = ("territorio_code", "pais_residencia_code", "tipo_alojamiento_code", "medidas_code"),
    measure: str = "obs_value",
) -> DataFrame:
    """Each published annual figure against the sum of the same cell's quarters in that year."""
    annual = F.col("time_period_code").rlike(ANNUAL_PERIOD)
    quarterly = F.col("period_date").isNotNull()
    keyed = drop_null_measure(cleaned, measure).withColumn(
        "_cell_year", F.when(annual, F.col("year")).when(quarterly, F.year("period_date"))
    )
    # One bit per quarter present, so the distinct count needs no second aggregation.
    quarter_bits = F.bit_or(F.when(quarterly, F.expr("shiftleft(1, quarter(period_date))")))
    per_year = (
        keyed.where(F.col("_cell_year").isNotNull())
        .groupBy(*cell, F.col("_cell_year").alias("year"))
        .agg(
            F.sum(F.when(annual, F.col(measure))).alias("annual_value"),
            F.coalesce(F.sum(F.when(quarterly, F.col(measure))), F.lit(0)).cast("bigint").alias("quarterly_sum"),
            F.coalesce(F.bit_count(quarter_bits), F.lit(0)).cast("bigint").alias("quarters_present"),
        )
    )
    return per_year.where(F.col("annual_value").isNotNull()).withColumn(
        "difference", F.col("annual_value") - F.col("quarterly_sum")
    )


def duplicate_cells(
    raw: DataFrame,
    cell: Sequence[str] = (
        "territorio_code",
        "pais_residencia_code",
        "tipo_alojamiento_code",
        "medidas_code",
        "time_period_code",
    ),
    measure: str = "obs_value",
) -> DataFrame:
    """Cells delivered on more than one row: rows, distinct rows and distinct measure texts.

    A row is told from others of its cell by a 64-bit hash, so no long column reaches the shuffle.
    Rows are shuffled and sorted once, by cell, and those of cells found once are dropped before
    the others are counted by row, by figure and by cell. All rows of a cell meet in one task, which
    spills them to disk if they are very many.
    """
    # The hash passes over NULL, so which columns are NULL is hashed too.
    digest = F.xxhash64(*raw.columns, *(F.col(c).isNull() for c in raw.columns)).alias("_digest")
    rows = raw.select(*cell, measure, digest).withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*cell)))
    per_row = rows.where("_rows > 1").groupBy(*cell, measure, "_digest").agg(F.count(F.lit(1)).alias("_copies"))
    per_value = per_row.groupBy(*cell, measure).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    per_cell = per_value.groupBy(*cell).agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_distinct_rows").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_values"),
    )
    return per_cell.where(F.col("n_rows") > 1)


def code_labels(df: DataFrame, table_name: str, dimensions: Sequence[str], suffix: str = "_en") -> DataFrame:
    """(table_name, dimension, code, label) for every dimension the table has, one pass over it."""
    present = [d for d in dimensions if f"{d}_code" in df.columns and f"{d}{suffix}" in df.columns]
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_code").alias("code"), F.col(f"{d}{suffix}").alias("label"))
            for d in present
        ]
    )
    return df.select(F.lit(table_name).alias("table_name"), F.explode(pairs).alias("_pair")).select(
        "table_name", "_pair.*"
    )


def label_conflicts(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Codes carrying two or more distinct English label texts, with the texts sorted by code point.

    ``tables`` maps a table name to its raw rows and dimension prefixes. Labels
    are de-duplicated (partially, before the shuffle) before they are listed,
    so a list holds only the distinct spellings of one code.
    """
    stacked = reduce(DataFrame.unionByName, [code_labels(df, name, dims) for name, (df, dims) in tables.items()])
    distinct = stacked.where(F.col("code").isNotNull() & F.col("label").isNotNull()).distinct()
    grouped = distinct.groupBy("table_name", "dimension", "code").agg(
        F.count(F.lit(1)).alias("n_labels"), F.sort_array(F.collect_list("label")).alias("labels")
    )
    return grouped.where(F.col("n_labels") >= 2)


def invalid_period(code: str = "time_period_code") -> Column:
    """Rows whose period code is neither ``YYYY`` nor ``YYYY-Q1`` to ``YYYY-Q4`` (NULL included)."""
    return ~is_valid_period(code)


def unparsable_measure(measure: str = "obs_value") -> Column:
    """Rows whose measure text is present and not empty but is not a number."""
    return (F.col(measure) != "") & lenient_long(measure).isNull()


def count_per_value(df: DataFrame, table_name: str, column: str, alias: str | None = None) -> DataFrame:
    return df.groupBy(F.lit(table_name).alias("table_name"), F.col(column).alias(alias or column)).agg(
        F.count(F.lit(1)).alias("rows")
    )


def revised_cells(
    raw: DataFrame,
    cell: Sequence[str] = (
        "territorio_code",
        "pais_residencia_code",
        "tipo_alojamiento_code",
        "medidas_code",
        "time_period_code",
    ),
    status: str = "estado_observacion_code",
    revised_code: str = "R",
    measure: str = "obs_value",
) -> DataFrame:
    """Cells holding a revised figure beside an earlier one, with both values and the change.

    A value is reported only when all rows of its kind agree (repeated
    deliveries of one figure); conflicting figures give NULL and are counted.
    Revised rows are few, so the cells that have one are found first and the
    rows of only those cells are grouped: a null-safe semi join that adaptive
    execution turns into a broadcast when the revised cells prove small, and a
    sort-merge join (sharing its partitioning with the grouping) when not.
    """
    is_revised = F.coalesce(F.col(status) == revised_code, F.lit(False))
    revised_keys = raw.where(is_revised).select(*[F.col(c).alias(f"_r_{c}") for c in cell]).distinct()
    on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cell])
    candidates = raw.join(revised_keys, on, "left_semi")

    value = lenient_long(measure)
    earlier, revised = F.when(~is_revised, value), F.when(is_revised, value)

    def agreed(column: Column) -> Column:
        return F.when(F.min(column) == F.max(column), F.min(column))

    per_cell = candidates.groupBy(*cell).agg(
        F.count(F.when(~is_revised, F.lit(1))).alias("earlier_rows"),
        F.count(F.when(is_revised, F.lit(1))).alias("revised_rows"),
        agreed(earlier).alias("earlier_value"),
        agreed(revised).alias("revised_value"),
    )
    return per_cell.where(F.col("earlier_rows") > 0).withColumn(
        "change", F.col("revised_value") - F.col("earlier_value")
    )


def suppression_by_territory(
    raw: DataFrame,
    table_name: str,
    cell: Sequence[str],
    flag: str = "confidencialidad_observacion_en",
    confidential: str = "Confidential",
) -> DataFrame:
    """Cells delivered and cells marked confidential per territory and year, with the percentage.

    A cell counts once however often it was delivered, and as confidential when
    any of its rows is marked so. ``cell`` must hold the territory and period codes.
    """
    is_confidential = F.coalesce(F.col(flag) == confidential, F.lit(False))
    cells = raw.groupBy(*cell).agg(F.max(is_confidential).alias("_confidential"))
    counted = cells.groupBy(
        F.lit(table_name).alias("table_name"), "territorio_code", period_year().alias("year")
    ).agg(F.count(F.lit(1)).alias("cells"), F.count_if("_confidential").alias("confidential"))
    return counted.withColumn("confidential_pct", F.lit(100.0) * F.col("confidential") / F.col("cells"))


def latest_figures(
    raw: DataFrame,
    cell: Sequence[str] = (
        "territorio_code",
        "pais_residencia_code",
        "tipo_alojamiento_code",
        "medidas_code",
        "time_period_code",
    ),
    status: str = "estado_observacion_code",
    revised_code: str = "R",
    measure: str = "obs_value",
) -> DataFrame:
    """One raw row per cell: a revised one if the cell has any, else one of the others.

    Rows without a number only stay where the cell has no other, so an empty revision never replaces a
    figure. Where figures still conflict, the largest stays; rows that differ only in
    other columns are ordered by their measure text and then by those columns in name order.
    Each task keeps one row per cell before the only shuffle. Select the
    columns needed beforehand, as all of ``raw`` are carried.
    """
    is_revised = F.coalesce(F.col(status) == revised_code, F.lit(False))
    others = sorted(set(raw.columns) - {*cell, measure})
    value = lenient_long(measure)
    best = F.max(F.struct(value.isNotNull().alias("_told"), is_revised.alias("_revised"), value.alias("_value"), measure, *others))
    latest = raw.groupBy(*cell).agg(best.alias("_best"))
    return latest.select(*[c if c in cell else F.col("_best").getField(c).alias(c) for c in raw.columns])
