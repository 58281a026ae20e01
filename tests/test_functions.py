"""Column functions: text rules, collation key, keyed draw, calendar, money text."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

from pyspark.sql import functions as F

from salesdeck.functions.dates import calendar_columns, is_weekend
from salesdeck.functions.draws import keyed_draw
from salesdeck.functions.money import money_text
from salesdeck.functions.text import collation_key, display_label, email_is_valid, fold_text, form_trim
from salesdeck.plans.loading import build_calendar
from salesdeck.plans.metrics import day_part


def test_fold_text_groups_case_and_accents_but_not_blanks():
    assert fold_text("Café") == fold_text("cafe") == fold_text("CAFE")
    assert fold_text("Nórth") == fold_text("NORTH") == fold_text("North")
    assert fold_text("Nórth") == fold_text("North")  # decomposed accent
    assert fold_text("East ") != fold_text("East")
    assert fold_text(" Bakery") != fold_text("Bakery")
    assert fold_text("Ｃash") == fold_text("cash")  # full-width letter: compatibility form
    assert fold_text("Straße") == fold_text("STRASSE")
    assert fold_text("กิน") == fold_text("กน")  # Thai vowel sign is a mark (combining class 0)
    assert fold_text(None) is None


def test_collation_key_column_matches_python(spark):
    values = ["Café", "cafe", "Nórth", "QR  PromptPay", None, "ก้าว", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(collation_key(F.col("v"))).collect()]
    assert got == [fold_text(v) for v in values]


def test_form_trim_removes_the_form_set_only(spark):
    df = spark.createDataFrame([("\t a \n",), (" \x00\x0bx y\r\n",), (" a ",), (None,)], "v string")
    got = [r[0] for r in df.select(form_trim("v")).collect()]
    assert got == ["a", "x y", " a ", None]


def test_display_label_treats_null_empty_and_zero_as_missing(spark):
    df = spark.createDataFrame([(None, "e1"), ("", "e2"), ("0", "e3"), ("n", "e4"), (" ", "e5")],
                               "name string, email string")
    got = [r[0] for r in df.select(display_label("name", "email")).collect()]
    assert got == ["e1", "e2", "e3", "n", " "]


def test_keyed_draw_is_md5_prefix(spark):
    keys = [0, 1, 42, 123456789, 9_000_000_000]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = [r[0] for r in df.select(keyed_draw("k")).collect()]
    want = [int(hashlib.md5(str(k).encode()).hexdigest()[:8], 16) / 2**32 for k in keys]
    assert got == want
    assert all(0 <= g < 1 for g in got)


def test_money_text_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(decimal.Decimal("1234567.891"),), (decimal.Decimal("0.125"),),
                                (decimal.Decimal("-1234.5"),), (None,), (decimal.Decimal("-0.125"),)],
                               "v decimal(22,3)")
    got = [r[0] for r in df.select(money_text("v")).collect()]
    assert got == ["1,234,567.89", "0.13", "-1,234.50", None, "-0.13"]


def test_calendar_iso_weekday_and_week(spark):
    days = [dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 3), dt.date(2021, 1, 4)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(*calendar_columns(F.col("d")), is_weekend(F.col("d")).alias("w")).collect()
    assert [r.weekday for r in rows] == [4, 5, 7, 1]
    assert [r.week_of_year for r in rows] == [53, 53, 53, 1]
    assert [r.weekday_name for r in rows] == ["Thu", "Fri", "Sun", "Mon"]
    assert [r.month_name for r in rows] == ["Dec", "Jan", "Jan", "Jan"]
    assert [r.w for r in rows] == [False, False, True, False]


def test_build_calendar_counts_both_ends(spark):
    cal = build_calendar(spark, dt.date(2023, 1, 1), dt.date(2024, 12, 30))
    assert cal.count() == 730
    assert cal.agg(F.min("date_key"), F.max("date_key")).first() == (dt.date(2023, 1, 1),
                                                                      dt.date(2024, 12, 30))
    assert build_calendar(spark, dt.date(2024, 1, 2), dt.date(2024, 1, 1)).count() == 0
    assert cal.columns == ["date_key", "y", "m", "d", "month_name", "weekday", "weekday_name",
                           "week_of_year", "is_weekend"]


def test_day_part_bands(spark):
    hours = [6, 7, 10, 11, 13, 14, 17, 18, 21, 22, -1, 24]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(day_part(F.col("h"))).collect()]
    assert got == ["rest", "morning", "morning", "noon", "noon", "afternoon", "afternoon",
                   "evening", "evening", "rest", "rest", "rest"]


def test_email_rule_matches_the_whole_value(spark):
    # made-up addresses for the test
    values = ["a@b.co", "a.b+c@d-e.f.gh", "a@b.co\n", "a@b.co\u0085", "a@b.co\u2028", "a@b", "a b@c.d",
              "é@b.co", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(email_is_valid("v")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]
