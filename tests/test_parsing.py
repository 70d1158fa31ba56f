"""The fast field parsers agree with their plain rules on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from stationclimate.functions.parsing import NUMBER_PATTERN, TIME_PATTERN, parse_number, parse_time
from stationclimate.operators import clean
from stationclimate.plans import common
from stationclimate.sources import raw

NUMBER_RE = re.compile(NUMBER_PATTERN)
TIME_RE = re.compile(TIME_PATTERN)


def expected_number(text):
    if text is None or text == "null":
        return None
    m = NUMBER_RE.match(text)
    return float(m.group(1)) if m else None


def expected_time(text):
    m = TIME_RE.match(text or "")
    if not m:
        return None
    try:
        return dt.datetime(*(int(g) for g in m.groups()))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.+- \te,xnul", max_size=7), min_size=100, max_size=300))
def test_number_parser_matches_the_decimal_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    got = {r.i: r.v for r in df.select("i", parse_number("x").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected_number(t), repr(t)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.builds(
    lambda y, mo, d, h, mi, tail: f"{y}-{mo}-{d} {h}:{mi}{tail}",
    st.integers(1990, 2030), st.integers(0, 14), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.sampled_from(["", ":07", " UTC", "x"])), min_size=100, max_size=300))
def test_time_parser_matches_the_calendar(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    got = {r.i: r.v for r in df.select("i", parse_time("x").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected_time(t), t


def test_each_field_is_parsed_once(spark, data_root):
    plan = common.valid_lines(spark, f"{data_root}/odd")._jdf.queryExecution().optimizedPlan().toString()
    # One time has five parts.
    assert plan.count("regexp_extract") == 5 and plan.count("try_cast(tmpf") == 1


def test_numbers_of_a_line_are_first_checked_together(spark):
    # A made-up line with one field that no number may hold, which must not spoil the others.
    fields = dict.fromkeys(raw.REPORT_FIELDS, "1") | {
        "valid": "2014-06-15 12:50", "tmpf": "1e3", "relh": " 5.50 ", "dwpf": "-.5", "sknt": None}
    lines = spark.createDataFrame([(1, *fields.values())], "seq bigint, " + ", ".join(f"{f} string" for f in fields))
    parsed = clean.parse_reports(lines)
    row = parsed.first()
    assert (row.tmp, row.relh, row.dwp, row.sknt, row.lon) == (None, 5.5, -0.5, None, 1.0)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("concat(lon") == 1 and "translate(" not in plan


def test_padded_times_read_like_all_others(spark):
    texts = ["2014-06-15 12:50", "2014-02-30 12:50", "2014-06-15 24:00", "2014-06-15T12:50", "2014-06-15 12:5Z", "2014-06-15 12:5 ",
             " 201-06-15 12:50", "+201-06-15 12:50", "2014-06-15 12:60", "2014-06-15 +1:50", "2014-06-15 12:-5", "2014-06--5 12:50"]
    got = spark.createDataFrame([(t,) for t in texts], "x string").select("x", parse_time("x").alias("v")).collect()
    assert {r.x: r.v for r in got} == {t: expected_time(t) for t in texts}
