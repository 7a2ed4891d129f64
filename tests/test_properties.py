"""Property tests: column rules against plain-Python statements of the same rules, on text
generated by Hypothesis (each example is a batch of values, checked in one Spark job)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.money import parse_money_text
from ledgerflow.functions.text import direction, normalise_email

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def money_oracle(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


money_text = st.one_of(
    st.none(),
    st.from_regex(r"\A *[+-]?[0-9]{0,6}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})? *\Z"),
    st.sampled_from(["NaN", "Infinity", "-Infinity", "1,234.50", "$120.00", "12.5.1", "",
                     " ", ".", "e5", "abc", "\t5", "5\t", "٣"]),
    st.text(max_size=8),
)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(money_text, min_size=1, max_size=40))
def test_money_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_money_text(F.col("t"))).collect()]
    assert got == [money_oracle(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=40))
def test_email_normalisation_matches_python(spark, emails):
    df = spark.createDataFrame([(e,) for e in emails], "e string")
    got = [r[0] for r in df.select(normalise_email(F.col("e"))).collect()]
    want = [None if e is None else e.strip(" ").lower() for e in emails]
    assert got == want
    again = [r[0] for r in spark.createDataFrame([(g,) for g in got], "e string")
             .select(normalise_email(F.col("e"))).collect()]
    assert again == got


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(
    ["Credit", "debit", " CREDIT\t", "\tDebit ", "Credit ", "Reversal", "", "cred it"])),
    min_size=1, max_size=20))
def test_direction_rule(spark, types):
    df = spark.createDataFrame([(t,) for t in types], "t string")
    got = [r[0] for r in df.select(direction(F.col("t"))).collect()]

    def oracle(t):
        if t is None:
            return None
        w = t.strip(" \t").lower()
        return w if w in ("credit", "debit") else None
    assert got == [oracle(t) for t in types]
