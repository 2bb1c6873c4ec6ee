"""Approximate distinct counts and quantiles over the accommodation mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourcube.operators.sketches import distinct_estimate, quartiles
from tourcube.plans.cubes import MART_BY_ACCOMMODATION
from tourcube.queries.tables import mart_detail_rows, mart_rows


def approx_origin_count(spark: SparkSession, folder: str, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct origin countries per territory and year.

    Distinct counts over the mart equal those over its detail rows, so the
    sketch is built from the rows without forming mart cells.
    """
    mart = mart_detail_rows(spark, folder, MART_BY_ACCOMMODATION)
    return distinct_estimate(mart, ["territory_code", "year"], "country_code", "origin_countries", relative_sd)


def approx_cell_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Mart rows and estimated quartiles of cell size per accommodation category."""
    mart = mart_rows(spark, folder, MART_BY_ACCOMMODATION)
    return quartiles(mart, ["accommodation_category"], "total_tourists", accuracy)
