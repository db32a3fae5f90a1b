"""The lenient integer rule against a plain-Python statement of it, on generated texts."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from rentlens.functions.casts import lenient_int

_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def expected(text: str | None) -> int | None:
    """Decimal number with optional sign, fraction and exponent, surrounding white space
    ignored, truncated toward zero; NULL when not a number or outside 32 bits."""
    if text is None:
        return None
    core = text.strip(" \t\n\r\f\v")
    if not _NUMBER.fullmatch(core):
        return None
    try:
        value = int(Decimal(core))
    except (InvalidOperation, ValueError):
        return None
    return value if -(2**31) <= value < 2**31 else None


numbers = st.builds(
    lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
    st.sampled_from(["", "-", "+"]),
    st.integers(min_value=0, max_value=10**12).map(str),
    st.one_of(st.just(""), st.integers(min_value=0, max_value=999).map(lambda n: f".{n}")),
    st.one_of(st.just(""), st.integers(min_value=-3, max_value=9).map(lambda n: f"e{n}")),
    st.sampled_from(["", " ", "  "]),
)
junk = st.sampled_from(["", "call", "$1,395", "1,200", "NaN", "Infinity", "1d", "0x10", ".", "-", "e5", "1e", "12 34"])
texts = st.lists(st.one_of(numbers, junk, st.none()), min_size=1, max_size=60)


@pytest.mark.parametrize("ansi", ["true", "false"])
@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_lenient_int_matches_rule(spark, ansi, values):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
        got = {r["i"]: r["v"] for r in df.select("i", lenient_int("s", T.StringType()).alias("v")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert [got[i] for i in range(len(values))] == [expected(v) for v in values]


LONG_NUMBERS = {
    "0." + "0" * 30 + "1e31": 1,
    "-0." + "0" * 30 + "19e32": -19,
    "1." + "9" * 40: 1,
    "1." + "9" * 40 + "e2": 199,
    "-1." + "9" * 40: -1,
    "0" * 40 + "12.5": 12,
    "125" + "0" * 30 + "e-31": 12,
    "0." + "0" * 40: 0,
    "0." + "9" * 40: 0,
    "2147483647." + "9" * 30: 2147483647,
    "2147483648." + "0" * 30: None,
    "9" * 40: None,
    "1e" + "0" * 30 + "3": 1000,
    "12" * 20 + "x": None,
}


def test_long_numbers_are_truncated_after_their_exponent(spark):
    df = spark.createDataFrame([(s,) for s in LONG_NUMBERS], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", lenient_int("s", T.StringType()).alias("v")).collect()}
    assert got == LONG_NUMBERS == {s: expected(s) for s in LONG_NUMBERS}
