"""Strict parsing helpers against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.columns import parse_decimal, parse_int, strict_date

_INT = re.compile(r"^[+-]?[0-9]+$")
_NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def py_int(s):
    if s is None or not _INT.match(s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def py_decimal(s):
    if s is None or not _NUM.match(s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 13 else None


def py_date(s):
    if s is None or not _DAY.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


day_like = st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1000, 9999),
                     st.integers(0, 13), st.integers(0, 32))
number_like = st.one_of(st.integers(-10**12, 10**12).map(str),
                        st.decimals(-10**9, 10**9, places=3, allow_nan=False).map(str),
                        st.sampled_from(["", " ", "abc", "n/a", "1.", ".5", "+7", "-0.005", "1e3", "٣"]))
values = st.lists(st.one_of(st.none(), day_like, number_like, st.text(max_size=12)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(values)
def test_parsers_match_plain_python(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    rows = df.select("s", parse_int("s").alias("i"), parse_decimal("s", 15, 2).alias("d"),
                     strict_date("s").alias("t")).collect()
    for r in rows:
        assert r.i == py_int(r.s), r.s
        assert r.d == py_decimal(r.s), r.s
        assert r.t == py_date(r.s), r.s
