"""Staging: cleaned observations under English names, with labels and fixed types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourcube.plans.cubes import StagingModel
from tourcube.sources.warehouse import publish_view


def stage(cleaned: DataFrame, model: StagingModel) -> DataFrame:
    """Apply a staging model to cleaned rows (a DataFrame or a loaded raw table)."""
    return cleaned.where(model.where_clause()).selectExpr(*model.select_list())


def publish_staging_view(spark: SparkSession, model: StagingModel, raw_table: str, namespace: str) -> str:
    """Create or replace the model's view over a raw catalog table; returns its qualified name."""
    return publish_view(spark, namespace, model.name, model.sql(raw_table))
