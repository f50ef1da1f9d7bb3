"""Number parsing against a plain-Python statement of the rule, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from salesframe.functions.parsing import MISSING_TOKENS, null_if_missing, parse_number

PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected(text):
    if text is None or not PLAIN.fullmatch(text):
        return None
    return float(text)


# Made-up dirty number text for the test: plain decimals, decimal commas,
# missing-value tokens, words, exponents and stray blanks.
numberish = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,12}(\.[0-9]{0,8})?", fullmatch=True),
    st.from_regex(r"[0-9]{1,6},[0-9]{1,4}", fullmatch=True),
    st.sampled_from(list(MISSING_TOKENS) + ["oops", "1e5", "1d", " 12", "12 ", "Infinity", "0x10", "."]),
    st.text(alphabet="0123456789.-+eE ,", max_size=8),
    st.none(),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(numberish, min_size=200, max_size=200))
def test_parse_number_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number(df["t"])).collect()]
    assert got == [expected(t) for t in texts]


def test_missing_tokens_are_exact(spark):
    texts = ["NA", "na", " NA", "N/A", "", "  ", "null", "Null", "-nan", "value"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(null_if_missing(df["t"])).collect()]
    assert got == [None, "na", " NA", None, None, "  ", None, "Null", None, "value"]
