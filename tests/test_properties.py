"""Property tests: the Spark expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tourcube.functions import lenient_long, period_quarter, period_year

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def lenient_long_by_rule(text: str | None) -> int | None:
    """Integer part of ' *[+-]?(digits[.digits] | .digits) *', or None."""
    if text is None:
        return None
    match = re.fullmatch(r" *([+-]?)([0-9]+(?:\.[0-9]*)?|\.[0-9]*) *", text, flags=re.ASCII)
    if not match:
        return None
    digits = match.group(2).split(".")[0] or "0"
    value = int(digits) * (-1 if match.group(1) == "-" else 1)
    return value if LONG_MIN <= value <= LONG_MAX else None


def part_by_rule(code: str | None, index: int) -> int | None:
    if code is None:
        return None
    parts = code.split("-Q")
    if index >= len(parts):
        return None
    text = parts[index]
    if not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


# Measure texts and period codes are generated for the test; most are malformed on purpose.
measure_text = st.one_of(
    st.none(),
    st.from_regex(r"\A *[+-]?[0-9]{0,20}(\.[0-9]{0,3})? *\Z"),
    st.text(alphabet=" +-.,0123456789e٢\t\n", max_size=8),
)
period_code = st.one_of(
    st.none(),
    st.from_regex(r"\A[0-9]{2,5}(-Q[0-9]{0,2}(-Q[0-9])?)?\Z"),
    st.text(alphabet="0123456789-Qq M", max_size=10),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(measure_text, min_size=1, max_size=40))
def test_lenient_long_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "obs_value string")
    got = [r[0] for r in df.select(lenient_long()).collect()]
    assert got == [lenient_long_by_rule(t) for t in texts]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(period_code, min_size=1, max_size=40))
def test_period_parts_match_rule(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "time_period_code string")
    got = [(r[0], r[1]) for r in df.select(period_year(), period_quarter()).collect()]
    assert got == [(part_by_rule(c, 0), part_by_rule(c, 1)) for c in codes]
