"""Reports over time and over revisions, with results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

from tourcube.operators.quality import revised_cells
from tourcube.queries.dashboard import recovery_vs_2019_of, trailing_four_quarter_total_of


def mart(spark, *rows):
    return spark.createDataFrame(rows, "category string, day string, total_tourists long").selectExpr(
        "CAST(day AS DATE) AS period_date", "category AS accommodation_category", "total_tourists"
    )


def test_trailing_totals_cover_a_year_and_tell_missing_quarters(spark):
    cells = mart(
        spark, ("Hotel", "2019-01-01", 10), ("Hotel", "2019-01-01", 5), ("Hotel", "2019-04-01", 20), ("Hotel", "2019-10-01", 40),
        ("Hotel", "2020-01-01", 80), ("Hotel", "2021-01-01", 7), ("Villa", "2019-04-01", 3), (None, "2019-04-01", 1),
    )
    got = {(r[0], str(r[1])): tuple(r[2:]) for r in trailing_four_quarter_total_of(cells).collect()}
    assert got == {
        ("Hotel", "2019-01-01"): (15, 15, 1),
        ("Hotel", "2019-04-01"): (20, 35, 2),
        ("Hotel", "2019-10-01"): (40, 75, 3),
        ("Hotel", "2020-01-01"): (80, 140, 3),  # the first quarter of 2019 is a year ago
        ("Hotel", "2021-01-01"): (7, 7, 1),
        ("Villa", "2019-04-01"): (3, 3, 1),
        (None, "2019-04-01"): (1, 1, 1),
    }


def test_recovery_compares_with_the_same_quarter_of_the_base_year(spark):
    cells = mart(
        spark, ("Hotel", "2019-01-01", 150), ("Hotel", "2019-01-01", 50), ("Hotel", "2019-04-01", 400), ("Hotel", "2021-01-01", 50),
        ("Hotel", "2022-04-01", 500), ("Hotel", "2022-07-01", 9), ("Villa", "2019-01-01", 0), ("Villa", "2021-01-01", 5),
    )
    got = {(r.accommodation_category, str(r.period_date)): (r.total_tourists, r.base_2019, r.index_2019) for r in recovery_vs_2019_of(cells).collect()}
    assert got == {
        ("Hotel", "2019-01-01"): (200, 200, 100.0),
        ("Hotel", "2019-04-01"): (400, 400, 100.0),
        ("Hotel", "2021-01-01"): (50, 200, 25.0),
        ("Hotel", "2022-04-01"): (500, 400, 125.0),
        ("Hotel", "2022-07-01"): (9, None, None),
        ("Villa", "2019-01-01"): (0, 0, None),
        ("Villa", "2021-01-01"): (5, 0, None),
    }


def test_revisions_stand_beside_the_earlier_figure(spark):
    rows = [
        ("both", "A", "100"), ("both", "A", "100"), ("both", "R", "90.7"),  # delivered twice, then revised
        ("never revised", "A", "5"),
        ("only revised", "R", "6"),
        ("conflict", None, "1"), ("conflict", "A", "2"), ("conflict", "R", "3"),
        (None, "A", "10"), (None, "R", "12"),
    ]
    raw = spark.createDataFrame(rows, "place string, estado_observacion_code string, obs_value string")
    got = {r[0]: tuple(r[1:]) for r in revised_cells(raw, ["place"]).collect()}
    assert got == {"both": (2, 1, 100, 90, -10), "conflict": (2, 1, None, 3, None), None: (1, 1, 10, 12, 2)}
