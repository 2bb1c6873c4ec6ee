"""A delivery of some periods ends like a full refresh, leaves other quarters' files alone and can be repeated."""

from __future__ import annotations

import pytest
from conftest import rows_of
from tourcube.plans.cubes import CUBES, MARTS
from tourcube.plans.refresh import RefreshTargets
from tourcube.sources.lake import EmptyPrefixError, read_lake_dataset
from tourcube.workdir import new_run_dir


def contents(spark, targets: RefreshTargets) -> dict:
    tables = {t: spark.table(t) for t in [*map(targets.raw_table, CUBES), *map(targets.mart_table, MARTS)]}
    lake = {f"lake {cube.name}": read_lake_dataset(spark, targets.lake_dataset(cube.name)) for cube in CUBES}
    return {name.split(".")[-1]: rows_of(df.select(*sorted(df.columns))) for name, df in (tables | lake).items()}


def files(spark, targets: RefreshTargets, quarter: str) -> set[str]:
    return {f for mart in MARTS for f in spark.table(targets.mart_table(mart)).where(f"period_date = '{quarter}'").inputFiles() if quarter in f}


def test_unfinished_lake_is_refused(spark):
    path = new_run_dir(spark, "lake")
    spark.range(3).write.parquet(f"{path}/version-1/year=2019")
    with pytest.raises(EmptyPrefixError, match="no complete version"):
        read_lake_dataset(spark, path)
