"""Property tests of the column helpers against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import math
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from headway.functions.columns import parse_int, shortest_decimal

FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

integer_like = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.builds(lambda n, a, b: " " * a + str(n) + " " * b, st.integers(-999, 999), st.integers(0, 2), st.integers(0, 2)),
    st.text(alphabet="0123456789+-. a\t", max_size=6),
)


def expected_int(text):
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


@FAST
@given(st.lists(st.one_of(st.none(), integer_like), min_size=1, max_size=40))
def test_parse_int_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_int("t").alias("v")).collect()]
    assert got == [None if t is None else expected_int(t) for t in texts]


@FAST
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=40))
def test_shortest_decimal_reads_back_exactly(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.t for r in df.select(shortest_decimal("x").alias("t")).collect()]
    for x, t in zip(xs, got):
        assert "e" not in t.lower() and "." in t and not t.endswith(".")
        assert float(t) == x or (x == 0 and float(t) == 0)
        if math.isfinite(x) and abs(x) >= 1e-300:
            assert len(t.lstrip("-").replace(".", "").strip("0")) <= len(repr(abs(x)).split("e")[0].replace(".", "").strip("0"))


@FAST
@given(st.lists(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 12, 31)), min_size=1, max_size=40))
def test_iso_weeks_match_the_calendar(spark, stamps):
    from headway.functions.columns import iso_week, iso_year, week_start

    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp_ntz")
    got = [(r.y, r.w, r.s) for r in df.select(iso_year("t").alias("y"), iso_week("t").alias("w"), week_start("t").alias("s")).collect()]
    want = []
    for t in stamps:
        y, w, d = t.date().isocalendar()
        want.append((y, w, t.date() - dt.timedelta(days=d - 1)))
    assert got == want


@FAST
@given(st.lists(st.integers(min_value=0, max_value=4_102_444_800), min_size=1, max_size=40))
def test_epoch_to_local_matches_zoneinfo(spark, epochs):
    from headway.functions.columns import epoch_to_local

    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([(e,) for e in epochs], "e long")
        got = [r.t for r in df.select(epoch_to_local("e", "America/Los_Angeles").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    la = ZoneInfo("America/Los_Angeles")
    assert got == [dt.datetime.fromtimestamp(e, la).replace(tzinfo=None) for e in epochs]
