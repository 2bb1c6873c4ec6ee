"""Peers by the spread of their figures, against the similarity of all pairs."""

from __future__ import annotations

import os

import pytest
from tourcube.operators import peers


def test_odd_profiles(spark):
    """NULL is a feature of its own; items without a name or without figures have no peers."""
    rows = [("a", "x", None, 1), ("b", "x", None, 7), ("b", "x", None, 3), ("c", None, "x", 5), ("d", "x", "x", 0), (None, "x", None, 4), ("e", "x", None, None)]
    table = spark.createDataFrame(rows, "place string, origin string, lodging string, n long")
    found = {tuple(r) for r in peers.most_alike(table, "place", ["origin", "lodging"], "n", most=1).collect()}
    assert found == {("a", "b", 1, 1.0), ("b", "a", 1, 1.0), ("c", "a", 1, 0.0)}
    assert peers.most_alike(table.where("false"), "place", ["origin", "lodging"], "n").count() == 0


def test_profiles_hold_numbers_instead_of_labels(spark):
    """Profiles are sent to every block, so that long labels would take most of the memory."""
    table = spark.createDataFrame([("a", "x" * 1000, 1), ("a", "x" * 1000, 2)], "place string, origin string, n long")
    totals = peers._totals(table, "place", ["origin"], "n")
    assert totals.dtypes == [("item", "string"), ("feature", "bigint"), ("amount", "double")]
    assert [r.amount for r in totals.collect()] == [3.0]
