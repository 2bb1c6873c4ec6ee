"""Groups that are nearly as many as the rows they are made of."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def gathered(rows: DataFrame, keys: Sequence[str], in_order: bool = False) -> DataFrame:
    """The rows, those with equal ``keys`` in one task, so that grouping by them and more columns needs no other shuffle.

    Summing before the shuffle saves nothing where most groups have one row, and then each task holds every group of
    its input split, which can be tens of millions in a well compressed file. After the shuffle, tasks hold
    a share of the groups that Spark bounds by size. Select the columns needed beforehand.

    With ``in_order``, each task has a range of the keys, so that groups stored by the first key need no shuffle after
    the sums. Spark reads the rows once more to find the ranges.
    """
    return rows.repartitionByRange(*keys) if in_order else rows.repartition(*keys)
