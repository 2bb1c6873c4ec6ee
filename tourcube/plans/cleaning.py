"""Cleaning: raw extract -> typed observations in the year-partitioned lake.

The job is one projection and one filter over the raw rows, so it is a
map-only Spark stage until the write. Totals, annual rows, malformed periods
and unknown codes are all kept; later layers decide what to exclude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tourcube.functions.measures import lenient_long
from tourcube.functions.periods import period_date, period_quarter, period_year
from tourcube.operators.columns import DEFAULT_RULES, HeaderRules, clean_header
from tourcube.operators.filters import drop_empty_obs
from tourcube.plans.cubes import Cube
from tourcube.sources.lake import write_year_partitioned


def add_period_columns(df: DataFrame, period: str = "time_period_code") -> DataFrame:
    """Append ``year`` and ``quarter`` (32-bit) and ``period_date`` derived from the period code."""
    return df.withColumns(
        {
            "year": period_year(period),
            "quarter": period_quarter(period),
            "period_date": period_date(period),
        }
    )


def clean_observations(
    raw: DataFrame,
    rules: HeaderRules = DEFAULT_RULES,
    measure: str = "obs_value",
    period: str = "time_period_code",
) -> DataFrame:
    """Header rules, period columns, empty-measure filter and lenient cast, in that order.

    Values are never trimmed, re-cased or normalised; unknown columns pass through as text.
    """
    cleaned = add_period_columns(clean_header(raw, rules), period)
    return drop_empty_obs(cleaned, measure).withColumn(measure, lenient_long(measure))


def clean_extract(raw: DataFrame, cube: Cube, lake_path: str, rules: HeaderRules = DEFAULT_RULES) -> int:
    """Clean a raw extract and replace its lake dataset; returns the rows written."""
    cleaned = clean_observations(raw, rules, measure=cube.measure, period=cube.period)
    return write_year_partitioned(cleaned, lake_path, cube.lake_partition)
