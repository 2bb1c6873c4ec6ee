"""The full refresh: extracts -> lake -> raw tables -> staging views -> marts.

Steps run in order, each only after the previous one succeeded, and share
nothing but stored data: the raw area and the lake (paths) and the catalog
(names). A failure stops the run with :class:`RefreshStepError` naming the
step. Every write replaces its target as a whole, so rerunning the refresh
after a stopped or completed run, also from a new session, ends with exactly
the outputs of one clean run.

Run it from the command line::

    python -m tourcube.plans.refresh --lake s3://bucket/lake --warehouse s3://bucket/wh \\
        --source tourist_accommodations=s3://in/acc.csv,s3://backup/acc.csv ... [--step clean]
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tourcube.operators.columns import rules_for
from tourcube.plans.cleaning import clean_extract
from tourcube.plans.cubes import CUBES, CUBES_BY_NAME, MARTS, Cube, Mart
from tourcube.plans.marts import build_mart
from tourcube.plans.staging import publish_staging_view
from tourcube.sources.extracts import ExtractSource, archive_with_fallback, read_archived
from tourcube.sources.lake import read_lake_dataset
from tourcube.sources.warehouse import (
    MART_NAMESPACE,
    RAW_NAMESPACE,
    STAGING_NAMESPACE,
    attach_table,
    ensure_namespace,
    store_table,
)

log = logging.getLogger(__name__)

STEPS = ("ingest", "clean", "load", "stage", "mart")
REPORT_SCHEMA = "layer string, object_name string, rows bigint"


class RefreshStepError(RuntimeError):
    """A refresh step failed; ``step`` names it."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"refresh step {step!r} failed: {cause}")
        self.step = step


@dataclass(frozen=True)
class RefreshTargets:
    """Where a refresh stores its outputs."""

    lake_root: str
    warehouse_root: str
    raw_namespace: str = RAW_NAMESPACE
    staging_namespace: str = STAGING_NAMESPACE
    mart_namespace: str = MART_NAMESPACE

    def raw_area(self, extract: str) -> str:
        return f"{self.lake_root}/raw/{extract}"

    def delivery_area(self, extract: str) -> str:
        return f"{self.lake_root}/deliveries/{extract}"

    def lake_dataset(self, extract: str) -> str:
        return f"{self.lake_root}/processed/{extract}"

    def raw_table(self, cube: Cube) -> str:
        return f"`{self.raw_namespace}`.`{cube.name}`"

    def staging_view(self, cube: Cube) -> str:
        return f"`{self.staging_namespace}`.`{cube.staging.name}`"

    def mart_table(self, mart: Mart) -> str:
        return f"`{self.mart_namespace}`.`{mart.name}`"

    def table_path(self, namespace: str, name: str) -> str:
        return f"{self.warehouse_root}/{namespace}/{name}"


@dataclass
class IngestResult:
    extract: str
    source_used: str
    rows: int


def ingest(spark: SparkSession, sources: Sequence[ExtractSource], targets: RefreshTargets) -> list[IngestResult]:
    """Read each extract from its primary or backup and keep it unchanged in the raw area."""
    results = []
    for source in sources:
        used, rows = archive_with_fallback(spark, source, targets.raw_area(source.name))
        log.info("extract %s read from its %s source: %d rows", source.name, used, rows)
        results.append(IngestResult(source.name, used, rows))
    return results


def _ingest_step(spark, sources, targets):
    ingest(spark, sources, targets)
    return []


def _clean_step(spark, sources, targets):
    report = []
    for source in sources:
        cube = CUBES_BY_NAME[source.name]
        raw = read_archived(spark, targets.raw_area(cube.name))
        report.append(("lake", cube.name, clean_extract(raw, cube, targets.lake_dataset(cube.name), rules_for(raw.columns))))
    return report


def load_raw_table(spark: SparkSession, targets: RefreshTargets, cube: Cube) -> int:
    """Replace the cube's raw table with every row under its lake prefix; returns the rows stored."""
    ensure_namespace(spark, targets.raw_namespace)
    lake = read_lake_dataset(spark, targets.lake_dataset(cube.name))
    return store_table(lake, targets.raw_table(cube), targets.table_path(targets.raw_namespace, cube.name), cube.layout)


def store_mart(spark: SparkSession, staged: DataFrame, mart: Mart, targets: RefreshTargets) -> int:
    """Build a mart from staged rows and replace its table; returns the rows stored."""
    ensure_namespace(spark, targets.mart_namespace)
    path = targets.table_path(targets.mart_namespace, mart.name)
    return store_table(build_mart(staged, mart), targets.mart_table(mart), path, mart.layout, gather=False)


def _load_step(spark, sources, targets):
    return [("raw", s.name, load_raw_table(spark, targets, CUBES_BY_NAME[s.name])) for s in sources]


def attach_raw_table(spark: SparkSession, targets: RefreshTargets, cube: Cube) -> str:
    """The cube's raw table, registered from storage if this application has not loaded it."""
    path = targets.table_path(targets.raw_namespace, cube.name)
    table = attach_table(spark, targets.raw_namespace, cube.name, path)
    spark.catalog.refreshTable(table)
    return table


def publish_view_of(spark: SparkSession, targets: RefreshTargets, cube: Cube) -> str:
    return publish_staging_view(spark, cube.staging, attach_raw_table(spark, targets, cube), targets.staging_namespace)


def attach_outputs(spark: SparkSession, targets: RefreshTargets) -> None:
    """Register every raw table, staging view and mart a refresh stored, for readers in a new application."""
    for cube in CUBES:
        publish_view_of(spark, targets, cube)
    for mart in MARTS:
        attach_table(spark, targets.mart_namespace, mart.name, targets.table_path(targets.mart_namespace, mart.name))


def _stage_step(spark, sources, targets):
    report = []
    for source in sources:
        cube = CUBES_BY_NAME[source.name]
        view = publish_view_of(spark, targets, cube)
        report.append(("staging", cube.staging.name, spark.table(view).count()))
    return report


def _mart_step(spark, sources, targets):
    names = {s.name for s in sources}
    report = []
    for mart in MARTS:
        if mart.cube.name in names:
            staged = spark.table(publish_view_of(spark, targets, mart.cube))
            report.append(("mart", mart.name, store_mart(spark, staged, mart, targets)))
    return report


STEP_JOBS: dict[str, Callable] = {
    "ingest": _ingest_step,
    "clean": _clean_step,
    "load": _load_step,
    "stage": _stage_step,
    "mart": _mart_step,
}


def refresh_all(
    spark: SparkSession,
    sources: Sequence[ExtractSource],
    targets: RefreshTargets,
    steps: Sequence[str] | None = None,
) -> DataFrame:
    """Run the named steps (all by default) in order; one report row per object produced."""
    chosen = list(steps or STEPS)
    unknown = [s for s in chosen if s not in STEP_JOBS]
    if unknown:
        raise ValueError(f"unknown refresh steps {unknown}; steps are {list(STEPS)}")
    report: list[tuple[str, str, int]] = []
    for step in sorted(chosen, key=STEPS.index):
        try:
            report += STEP_JOBS[step](spark, sources, targets)
        except Exception as err:
            raise RefreshStepError(step, err) from err
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _parse_source(text: str) -> ExtractSource:
    name, _, locations = text.partition("=")
    primary, _, backup = locations.partition(",")
    if name not in CUBES_BY_NAME or not primary or not backup:
        raise argparse.ArgumentTypeError(f"expected NAME=PRIMARY,BACKUP with NAME one of {[c.name for c in CUBES]}")
    return ExtractSource(name, primary, backup)


def refresh_parser(description: str) -> argparse.ArgumentParser:
    """The options that name where extracts come from and where their data is stored."""
    parser = argparse.ArgumentParser(description=description)
    parser.add_argument("--lake", required=True, help="lake root (raw area and processed datasets)")
    parser.add_argument("--warehouse", required=True, help="root of the catalog tables' storage")
    parser.add_argument("--source", action="append", type=_parse_source, required=True, help="NAME=PRIMARY,BACKUP")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = refresh_parser("Refresh the tourism lake, raw tables, views and marts.")
    parser.add_argument("--step", choices=STEPS, action="append", help="run only this step (repeatable)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tourcube-refresh").getOrCreate()
    report = refresh_all(spark, args.source, RefreshTargets(args.lake, args.warehouse), args.step)
    report.show(truncate=False)


if __name__ == "__main__":
    main()
