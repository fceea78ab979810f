"""Cleaning rules on hand-written values, including the awkward ones."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strikemart.functions import text
from strikemart.functions.text import UNICODE_WHITESPACE
from strikemart.operators.staging import stage_incidents
from rows import raw_rows

CASES = {
    "fill_unknown": [(None, "UNKNOWN"), ("", "UNKNOWN"), ("   ", "UNKNOWN"), ("\t", "UNKNOWN"),
                     (" Gull ", "Gull"), ("Unknown", "Unknown"), (" HUB ", "HUB")],
    "code_to_text": [("10", "10"), ("10.0", "10"), ("10.5", "10.5"), (None, "UNKNOWN"), ("04A", "04A"),
                     (" 34.0 ", "34")],
    "blank_to_null": [(" 1", "1"), ("C", "C"), ("", None), ("  ", None), (None, None)],
    "integer_code": [("1.0", "1"), (" 7 ", "7"), ("07", "7"), ("1.5", None), ("X", None), ("", None),
                     (None, None), ("000", "0")],
    "recode_keep_null": [("CHANGE CODE", "C"), ("change code", "change code"), ("", None), (None, None),
                         (" 3 ", "3")],
    "recode_with_default": [("ENGINE SHUT DOWN", "ENGINE SHUTDOWN"), ("NONE", "NONE"), (None, "UNKNOWN"),
                            ("", "UNKNOWN"), ("engine shut down", "engine shut down")],
    "yes_no_unknown": [(" yes ", "Y"), ("false", "N"), ("maybe", "UNKNOWN"), (None, "UNKNOWN"), ("t", "Y"),
                       ("F", "N"), ("1", "Y"), ("0", "N"), ("", "UNKNOWN"), (" YES ", "Y")],
}


@pytest.mark.parametrize("rule", sorted(CASES))
def test_rule_values(spark, rule):
    values = [v for v, _ in CASES[rule]]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.CLEANERS[rule]("v")).collect()]
    assert got == [e for _, e in CASES[rule]]


whitespace = st.sampled_from(list(UNICODE_WHITESPACE))
padded = st.tuples(st.lists(whitespace, max_size=3), st.text(max_size=8), st.lists(whitespace, max_size=3)).map(
    lambda t: "".join(t[0]) + t[1] + "".join(t[2])
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), padded), min_size=1, max_size=20))
def test_fill_unknown_is_idempotent_and_trimmed(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(text.fill_unknown("v").alias("v"))
    twice = once.select(text.fill_unknown("v").alias("v"))
    a = [r[0] for r in once.collect()]
    assert a == [r[0] for r in twice.collect()]
    for v, original in zip(a, values):
        assert v is not None and v == v.strip(UNICODE_WHITESPACE)
        expected = (original or "").strip(UNICODE_WHITESPACE) or "UNKNOWN"
        assert v == expected


def test_staging_keeps_every_row_and_renames(spark):
    raw = raw_rows(spark, [{"record_id": 1}, {"record_id": 1}, {"record_id": None, "airport": None}])
    staged = stage_incidents(raw)
    assert staged.count() == 3
    assert "operator_name" in staged.columns and "airport_name" in staged.columns
    assert "source_file_name" not in staged.columns
    assert len(staged.columns) == 67
    names = [r["airport_name"] for r in staged.orderBy("record_id").collect()]
    assert names[0] == "UNKNOWN"
