"""The number reader agrees with a plain-Python statement of the same rule on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar.functions import parse_int, parse_number

RULE = re.compile(r"\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*")
ALPHABET = "0123456789+-.eE ,xNa\t"


def python_number(text):
    if text is None:
        return None
    m = RULE.fullmatch(text)
    return float(m.group(1)) if m else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=50, max_size=200))
def test_parse_number_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.x for r in df.select(parse_number(F.col("v")).alias("x")).collect()]
    want = [python_number(t) for t in texts]
    for g, w, t in zip(got, want, texts):
        if w is None or w != w or abs(w) == float("inf"):
            assert g is None or g != g or abs(g) == float("inf"), t
        else:
            assert g == w, t


@settings(max_examples=3, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=20, max_size=100))
def test_parse_int_truncates_toward_zero(spark, values):
    texts = [f"{v:.3f}" for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.x for r in df.select(parse_int(F.col("v")).alias("x")).collect()]
    assert got == [int(float(t)) for t in texts]
