"""Running sums over orders too long for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourcube.llm.scratch import Scratch


def with_running_starts(df: DataFrame, scratch: Scratch, name: str, groups: list[str], order: list[str], sizes: dict[str, str]) -> DataFrame:
    """Add, for each new column in ``sizes``, the sum of the column it names over the earlier rows of the same group.

    Rows are dealt into ranges of (group, order), so one large group spreads over many tasks. Each
    range sums its own rows, and the ranges' totals, a few per range, give every range its offset.
    Groups must not be NULL.
    """
    ranges = df.repartitionByRange(*groups, *order).withColumn("range_no", F.spark_partition_id())
    # Range borders are drawn from a sample, so the ranges are stored before anything relies on them.
    ranges = scratch.keep(ranges, name)
    totals = ranges.groupBy("range_no", *groups).agg(*(F.sum(size).alias(start) for start, size in sizes.items()))
    earlier = Window.partitionBy(*groups).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("range_no", *groups, *(F.coalesce(F.sum(start).over(earlier), F.lit(0)).alias(f"{start}_of_range") for start in sizes))
    within = Window.partitionBy("range_no", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranges.withColumns({start: F.coalesce(F.sum(size).over(within), F.lit(0)) for start, size in sizes.items()})
    joined = local.join(offsets, ["range_no", *groups])
    whole = {start: F.col(start) + F.col(f"{start}_of_range") for start in sizes}
    return joined.withColumns(whole).drop("range_no", *(f"{start}_of_range" for start in sizes))


def with_running_start(df: DataFrame, scratch: Scratch, name: str, groups: list[str], order: list[str], size: str) -> DataFrame:
    """Add ``start``: the sum of ``size`` over the rows of the same group that come earlier in ``order``."""
    return with_running_starts(df, scratch, name, groups, order, {"start": size})
