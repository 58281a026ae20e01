"""Properties of the text rules on generated text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesdeck.functions.text import FORM_TRIM_CHARS, collation_key, fold_text, form_trim

edge = st.sampled_from(list(FORM_TRIM_CHARS) + [" ", " ", "é", "É", "é", "ß", "ก", "ิ"])
texts = st.lists(st.one_of(edge, st.characters(blacklist_categories=["Cs"])), max_size=12).map("".join)


@given(texts)
def test_fold_is_idempotent(value):
    assert fold_text(fold_text(value)) == fold_text(value)


@settings(max_examples=1, deadline=None)
@given(st.lists(texts, min_size=30, max_size=30))
def test_spark_rules_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(form_trim("v").alias("t"), collation_key(F.col("v")).alias("k"))
    rows = once.select("t", form_trim("t").alias("tt"), "k").collect()
    for value, row in zip(values, rows):
        assert row.t == value.strip(FORM_TRIM_CHARS)
        assert row.tt == row.t
        assert row.k == fold_text(value)
