"""Intermediate tables that outlive the executors which computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourcube.workdir import new_run_dir


class Scratch:
    """A fresh folder in the cluster's shared storage for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = new_run_dir(spark, label)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Compute ``df`` once, store it, and return the stored rows."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))
