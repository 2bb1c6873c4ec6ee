"""Approximate answers stay inside their error bounds against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tourcube.plans.cubes import MART_BY_ACCOMMODATION
from tourcube.queries.sketches import approx_cell_quantiles, approx_origin_count
from tourcube.queries.tables import mart_rows


def test_origin_count_within_five_percent(spark, mid_folder):
    estimate = approx_origin_count(spark, mid_folder)
    exact = mart_rows(spark, mid_folder, MART_BY_ACCOMMODATION).groupBy("territory_code", "year").agg(
        F.countDistinct("country_code").alias("exact")
    )
    joined = estimate.join(exact, ["territory_code", "year"], "full_outer").collect()
    assert joined and all(r.exact is not None and r.origin_countries is not None for r in joined)
    assert all(abs(r.origin_countries - r.exact) <= 0.05 * r.exact for r in joined)
    assert dict(estimate.dtypes)["origin_countries"] == "double"


def test_quartiles_within_one_percent_of_rank(spark, mid_folder):
    estimate = {r.accommodation_category: r for r in approx_cell_quantiles(spark, mid_folder).collect()}
    mart = mart_rows(spark, mid_folder, MART_BY_ACCOMMODATION)
    values: dict = {}
    for row in mart.select("accommodation_category", "total_tourists").collect():
        values.setdefault(row.accommodation_category, []).append(row.total_tourists)
    assert set(estimate) == set(values)
    for category, sizes in values.items():
        sizes.sort()
        got = estimate[category]
        assert got.rows == len(sizes)
        for p, value in ((0.25, got.p25), (0.5, got.p50), (0.75, got.p75)):
            target = math.ceil(p * len(sizes))
            positions = [i + 1 for i, v in enumerate(sizes) if v == value]
            assert positions and min(abs(pos - target) for pos in positions) <= max(1, 0.01 * len(sizes))
