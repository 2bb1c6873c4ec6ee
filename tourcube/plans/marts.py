"""Marts: staged observations summed by quarter, place and the cube's own dimensions.

Subtotal rows ('_T') and NULL codes on the listed dimensions and annual rows
are dropped first, so nothing is counted twice. Labels are grouping keys, as
the dashboards show them. Most cells have a single row, so rows are gathered by
cell before they are summed; with all keys in play, a frequent origin country
is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcube.operators.filters import exclude_annual, exclude_totals
from tourcube.operators.grouping import gathered
from tourcube.plans.cubes import Mart


def mart_detail(staged: DataFrame, mart: Mart) -> DataFrame:
    """The staged rows a mart sums, with the mart's columns (the measure named like its total).

    Any question that re-sums the mart by a subset of its keys, or asks for
    distinct key values, has the same answer over these rows, because a sum of
    group sums is the sum of the rows. Answering from them skips the mart's
    near-unique grouping: the only shuffle carries one partial row per task
    and output group.
    """
    kept = exclude_annual(exclude_totals(staged, mart.excluded_totals), mart.partition_field)
    return kept.select(*mart.keys, F.col(mart.measure).alias(mart.total))


def sum_cells(rows: DataFrame, mart: Mart, in_order: bool = False) -> DataFrame:
    """Rows with a mart's columns, those of equal keys added up; ``in_order``, each task has few periods."""
    return gathered(rows.select(*mart.columns), mart.keys, in_order).groupBy(*mart.keys).agg(F.sum(mart.total).alias(mart.total))


def build_mart(staged: DataFrame, mart: Mart, in_order: bool = True) -> DataFrame:
    """One row per distinct combination of the mart's keys, with the sum of the measure; ``in_order`` unless the mart is not stored."""
    return sum_cells(mart_detail(staged, mart), mart, in_order)
