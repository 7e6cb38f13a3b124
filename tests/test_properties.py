"""Properties of the rules on generated text, checked against plain-Python
statements of the same rules, and idempotence of the recipes."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from tidyrent import specs
from tidyrent.functions import rules
from tidyrent.operators.cleaning import clean_table
from tidyrent.sources.sheets import read_clean

ALPHABET = "0123456789+-.eEdDfxX ,\t\n naNIif:T"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=300)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_int(s):
    if s is None:
        return None
    t = s.strip("".join(chr(i) for i in range(0x21)) + "\x7f")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)", t):
        return None
    whole = t.split(".")[0]
    v = 0 if whole in ("", "+", "-") else int(whole)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def py_double(s):
    if s is None:
        return None
    t = s.strip("".join(chr(i) for i in range(0x21)))
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?", t):
        return float(t.rstrip("dDfF"))
    if re.fullmatch(r"[+-]?(nan|inf|infinity)", t, re.IGNORECASE):
        return float("nan") if "nan" in t.lower() else (float("-inf") if t.startswith("-") else float("inf"))
    return None


def py_timestamp(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = dict(df.select("i", fn(F.col("v")).alias("o")).collect())
    return [got[i] for i in range(len(values))]


@SETTINGS
@given(texts)
def test_integer_rule_matches_its_statement(spark, values):
    for v, got in zip(values, _apply(spark, values, rules.int_value)):
        assert got == py_int(v), repr(v)


@SETTINGS
@given(texts)
def test_double_rule_matches_its_statement(spark, values):
    for v, got in zip(values, _apply(spark, values, rules.double_value)):
        want = py_double(v)
        if want is not None and math.isnan(want):
            assert got is not None and math.isnan(got), repr(v)
        else:
            assert got == want, repr(v)


stamps = st.lists(
    st.builds(
        lambda y, mo, d, h, mi, s, pad, sep: f"{pad}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{pad}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", " ", "  ", "\t"]), st.sampled_from([" ", "T"]),
    ),
    min_size=1, max_size=300,
)


@SETTINGS
@given(stamps)
def test_timestamp_rule_matches_its_statement(spark, values):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for v, got in zip(values, _apply(spark, values, rules.timestamp_value)):
        assert got == py_timestamp(v), repr(v)


def test_cleaning_twice_equals_cleaning_once(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    folder = data_dir("odd")
    for spec in (specs.RENTAL, specs.FILM, specs.INVENTORY):
        once = read_clean(spark, folder, spec.name)
        as_text = once.select([F.col(c).cast("string").alias(c) for c in once.columns])
        twice = clean_table(as_text, spec)
        assert_same_rows(twice.collect(), once.collect())
