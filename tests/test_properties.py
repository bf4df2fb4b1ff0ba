"""Property checks of the text conversions against plain-Python rules."""

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.functions.casting import to_int_truncated

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected_int(text):
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    if not NUMBER.fullmatch(t):
        return None
    value = int(Decimal(t))  # int() of a Decimal truncates toward zero
    return value if -2**31 <= value < 2**31 else None


numbers = st.builds(
    lambda sign, whole, frac, left, right: f"{left}{sign}{whole}{frac}{right}",
    st.sampled_from(["", "-", "+"]),
    st.one_of(st.integers(0, 10**12).map(str), st.just("")),
    st.one_of(st.just(""), st.integers(0, 999).map(lambda f: f".{f}"), st.just(".")),
    st.sampled_from(["", " ", "  ", "\t"]),
    st.sampled_from(["", " ", "\n"]),
)
texts = st.one_of(numbers, st.text(alphabet="0123456789.,-+ eEabn/", max_size=8), st.none())


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=50, max_size=150))
def test_int_conversion_follows_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, raw STRING")
    got = {r.i: r.v for r in df.select("i", to_int_truncated("raw").alias("v")).collect()}
    assert [got[i] for i in range(len(values))] == [expected_int(v) for v in values]
