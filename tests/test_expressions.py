"""Edge cases of the column expressions and the scheme parser."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topicpulse.functions.text import chart_label, parse_number, slug_of, word_tokens
from topicpulse.sources.scheme import load_scheme
from topicpulse.sources.tables import TOPIC_SCHEME


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.mark.parametrize("text, slug", [
    ("site.test/articles/best_wine?x=1", "best_wine"),
    ("/best-gin/", "best-gin"),
    ("/en/25#top", "25#top"),
    ("/a/b/?x=1", None),
    ("/a/b//", None),
    ("/", None),
    ("", None),
    (None, None),
    ("/a/b?next=/c", "c"),
    ("50/50 martini", "50 martini"),
    ("what is gin?", "what is gin"),
    ("  /Upper/Case-Slug.html \t", "Case-Slug.html"),
    ("/café-crème/", "café-crème"),
])
def test_slug(spark, text, slug):
    assert _one(spark, slug_of, [text]) == [slug]


def test_numbers(spark):
    got = _one(spark, parse_number, ["12", "-3.5", "+7", ".5", "5.", "1,234", "", None, " 4", "1e3", "1.2.3", "12\n"])
    assert got == [12.0, -3.5, 7.0, 0.5, 5.0, None, None, None, None, None, None, None]


def test_tokens(spark):
    got = _one(spark, word_tokens, ["  Noir\tPINOT  noir ", "pinot noir,"])
    assert got == [["noir", "pinot", "noir"], ["pinot", "noir,"]]


def test_chart_label(spark):
    assert _one(spark, lambda c: chart_label(c, ("ipa",)), ["DOUBLE IPA", "pinot  noir", "Ipa"]) == [
        "Double IPA", "Pinot Noir", "IPA"]


def _scheme(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines, start=1)), TOPIC_SCHEME)
    return sorted(tuple(r) for r in load_scheme(df).collect())


def test_scheme_last_line_wins_and_order(spark):
    rows = _scheme(spark, ["name, master ,terms", "wine,MASTER,1", " merlot ,wine,11,-99,0,x, 11", "merlot,wine,12",
                           "empty,wine", ",,,", ""])
    assert rows == sorted([("WINE", "MASTER", 1, 1), ("MERLOT", "WINE", 2, 12), ("EMPTY", "WINE", 3, None)])


def test_scheme_without_master_header(spark):
    rows = _scheme(spark, ["NAME,TERMS", "wine,1,2", "beer,-3"])
    assert rows == sorted([("WINE", "NONE", 1, 1), ("WINE", "NONE", 1, 2), ("BEER", "NONE", 2, -3)])


def test_scheme_from_csv_file_keeps_line_order(spark, tmp_path):
    from topicpulse.sources.scheme import scheme_lines_from_csv
    text = "NAME,MASTER,TERMS\r\nwine,master,1\nmerlot,wine,11,-99\n\nmerlot,wine,12\n"
    path = tmp_path / "scheme.csv"
    path.write_text(text)
    rows = sorted(tuple(r) for r in load_scheme(scheme_lines_from_csv(spark, str(path))).collect())
    assert rows == sorted([("WINE", "MASTER", 1, 1), ("MERLOT", "WINE", 2, 12)])


def test_trailing_calendar(spark):
    import datetime as dt
    from topicpulse.functions.calendar import trailing_calendar
    days = [r.date for r in trailing_calendar(spark, 3, "2024-03-01").orderBy("date").collect()]
    assert days == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]


def test_fact_calendar_equals_day_calendar(spark, sf_small):
    from topicpulse.functions.calendar import fact_calendar, day_calendar
    from topicpulse.sources.tables import TableSet
    facts = TableSet(spark, sf_small).page_facts
    assert sorted(map(tuple, fact_calendar(facts).collect())) == sorted(map(tuple, day_calendar(facts).collect()))
    empty = facts.where("false")
    assert fact_calendar(empty).count() == 0


def test_calendar_with_a_stray_far_date(spark):
    import datetime as dt
    from topicpulse.functions.calendar import fact_calendar
    facts = spark.createDataFrame([(dt.date(1, 1, 1),), (dt.date(2023, 12, 31),)], "date date")
    assert fact_calendar(facts).count() == 738_885
    clipped = fact_calendar(facts, dt.date(2023, 12, 30), dt.date(2024, 5, 1)).orderBy("date").collect()
    assert [(r.date.day, r.day_index) for r in clipped] == [(30, 0), (31, 1)]
