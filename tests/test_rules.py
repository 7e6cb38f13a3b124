"""Cast, trim and null rules on hand-built values, including odd ones."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidyrent.functions import rules
from tidyrent.operators import cleaning

NBSP = " "

INT_CASES = [
    (" 12 ", 12), ("\t12\n", 12), (NBSP + "12", None), ("+5", 5), ("007", 7), ("1.0", 1), ("1.", 1),
    ("1.9", 1), ("-1.9", -1), (".5", 0), (".", 0), ("-.", 0), ("1e3", None), ("1.0E7", None),
    ("1_000", None), ("0x1F", None), ("1.5d", None), ("NaN", None), ("inf", None),
    ("2147483647.9", 2147483647), ("2147483648", None), ("-2147483648", -2147483648), ("12a", None),
    ("1,5", None), ("+", None), ("", None), ("NULL", None), (None, None),
]

DOUBLE_CASES = [
    (" 12 ", 12.0), (NBSP + "12", None), ("+5", 5.0), ("1.", 1.0), (".5", 0.5), (".", None), ("-.", None),
    ("1e3", 1000.0), ("1.0E7", 1e7), ("1.5e2", 150.0), ("1_000", None), ("0x1F", None), ("0x1p3", None),
    ("1.5d", 1.5), ("2f", 2.0), ("NaN", "nan"), ("-nan", "nan"), ("inf", math.inf), ("-Infinity", -math.inf),
    ("3,99", None), ("free", None), ("", None), (None, None),
]

TS_CASES = [
    ("2005-05-24 22:53:30", dt.datetime(2005, 5, 24, 22, 53, 30)),
    ("  2005-05-24 22:53:30 ", dt.datetime(2005, 5, 24, 22, 53, 30)),
    ("2005-05-24", None), ("2005-05-24T22:53:30", None), ("2005-02-30 00:00:00", None), ("NULL", None),
    ("2005-05-24 22:53:30.5", None), ("2005-05-24 22:53:30x", None), ("2005-5-4 2:3:4", None),
    ("\t2005-05-24 22:53:30", None), ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2005-05-24 24:00:00", None), ("2005-05-24 10:00:60", None), (None, None),
]


def _eval(spark, cases, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], f"i int, v {dtype}")
    got = {r["i"]: r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).collect()}
    return [(cases[i][0], got[i], cases[i][1]) for i in range(len(cases))]


def test_integer_rule(spark):
    for raw, got, want in _eval(spark, INT_CASES, rules.int_value):
        assert got == want, raw


def test_double_rule(spark):
    for raw, got, want in _eval(spark, DOUBLE_CASES, rules.double_value):
        if want == "nan":
            assert got is not None and math.isnan(got), raw
        else:
            assert got == want, raw


def test_timestamp_rule(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for raw, got, want in _eval(spark, TS_CASES, rules.timestamp_value):
        assert got == want, raw


def test_null_token(spark):
    cases = [(" null ", None), ("NULL", None), ("Null\t", None), (NBSP + "nUlL", None), ("nullable", "nullable"),
             ("NULL1", "NULL1"), ("", ""), (None, None)]
    for raw, got, want in _eval(spark, cases, rules.null_token_to_null):
        assert got == want, raw


def test_trim_values_keeps_tabs_and_order(spark):
    df = spark.createDataFrame([(" a ", 1), ("\ta", 2), (None, 3), ("   ", 4)], "s string, k int")
    out = cleaning.trim_values(df, "s")
    assert out.columns == ["s", "k"]
    assert sorted(out.collect(), key=lambda r: r.k) == [("a", 1), ("\ta", 2), (None, 3), ("", 4)]
    assert cleaning.trim_values(out, "s").collect() == out.collect()


def test_trim_headers(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["  a", "b\t", "c d"])
    assert cleaning.trim_headers(df).columns == ["a", "b", "c d"]
    with pytest.raises(ValueError):
        cleaning.trim_headers(spark.createDataFrame([(1, 2)], [" a", "a" + NBSP]))


def test_require_columns(spark):
    df = spark.createDataFrame([(1, 2), (1, 2)], ["a", "B"])
    assert cleaning.require_columns(df, ["a", "B"]).count() == 2
    empty = cleaning.require_columns(df, ["a", "b"])
    assert empty.count() == 0 and empty.columns == ["a", "B"]


def test_keep_non_negative(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (None,), (float("nan"),)], "x double")
    got = [r.x for r in cleaning.keep_non_negative(df, "x").collect()]
    assert sorted(got[:-1] if math.isnan(got[-1]) else got) == [0.0, 1.0] and any(math.isnan(x) for x in got)


def test_fill_nulls(spark):
    df = spark.createDataFrame([(None, None), (" NULL", 1.5), ("", None)], "s string, d double")
    out = cleaning.fill_nulls(df, {"s": "0", "missing": "0"})
    assert [r.s for r in out.collect()] == ["0", " NULL", ""]


def test_drop_duplicate_rows(spark):
    df = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), (None, None), (None, None)], "k string, v string")
    assert sorted(cleaning.drop_duplicate_rows(df).collect(), key=str) == sorted(
        [("1", "a"), ("1", "b"), (None, None)], key=str)
