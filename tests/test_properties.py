"""Generated odd inputs checked against plain Python statements of the rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions import parse_quantity
from strata.streaming import feed as fd

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
quantity_text = st.text(alphabet="0123456789+-. eEx\t", max_size=12) | st.integers(-(2**40), 2**40).map(str)


def _quantity(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    whole = int(t.split(".")[0])
    return whole if INT_MIN <= whole <= INT_MAX else None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), quantity_text), min_size=1, max_size=40))
def test_quantity_parsing_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    got = [r[0] for r in df.select(parse_quantity("q")).collect()]
    assert got == [_quantity(t) for t in texts]


def _date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


def _int(text, bits):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _valid(value):
    if value is None:
        return False
    parts = value.split(",")
    if len(parts) != 8:
        return False
    checks = [_date, _date, str, lambda t: _int(t, 64), lambda t: _int(t, 64), lambda t: _int(t, 32), lambda t: _int(t, 32), lambda t: _int(t, 32)]
    return all(p == "" or check(p) is not None for p, check in zip(parts, checks))


field = st.sampled_from(["", "2021-03-01", "2021-02-30", "1/2/2021", "SO1", "12", "-3", "+4", " 5", "2.0", "x", "99999999999", "3000000000"])
message = st.one_of(st.none(), st.lists(field, min_size=6, max_size=9).map(",".join), st.lists(field, min_size=8, max_size=8).map(";".join))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=30))
def test_feed_validity_matches_rule(spark, values):
    ts = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(0, i, ts, "k", v) for i, v in enumerate(values)]
    parsed = fd.parse_messages(spark.createDataFrame(rows, fd.FEED_SCHEMA)).orderBy("feed_offset").collect()
    assert [r._valid for r in parsed] == [_valid(v) for v in values]
