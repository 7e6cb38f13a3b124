"""Values that end in a line break break the exact rules."""

import pytest
from pyspark.sql import functions as F

from tidyrent.functions import rules
from tidyrent.plans.quality import type_violation

ENDS = ["\r\n", "\x85", " "]


@pytest.mark.parametrize("rule, value, padded", [
    (rules.int_value, "12.5", True), (rules.double_value, "inf", True), (rules.double_value, "1.5", True),
    (rules.timestamp_value, "2021-01-01 00:00:00", False)])
def test_rules(spark, rule, value, padded):
    # The number rules ignore control characters up to U+0020 at the ends, the others nothing but spaces.
    values = [value, *(value + e for e in ["\n", *ENDS])]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    kept = [r.i for r in df.filter(rule("v").isNotNull()).orderBy("i").collect()]
    assert kept == ([0, 1, 2] if padded else [0])


def test_declared_integer(spark):
    df = spark.createDataFrame([("12",), (" 12 ",), ("12\n",), ("12 ",)], "v string")
    assert [r[0] for r in df.select(type_violation("v", "INTEGER", "string")).collect()] == [False, False, True, True]
