"""A six-page, four-day example computed by hand from the trend-index formulas.

Pages, terms, values and queries are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from topicpulse.config import TrendSettings
from topicpulse.operators import taxonomy, weights
from topicpulse.plans import trend
from topicpulse.sources.scheme import load_scheme
from topicpulse.sources.tables import PAGE_FACTS, POST_TERM_LINKS, QUERY_FACTS, TOPIC_SCHEME

D = dt.date
DAYS = [D(2019, 1, 30), D(2019, 1, 31), D(2019, 2, 1), D(2019, 2, 2)]

SCHEME = ["NAME,MASTER,TERMS", "wine,master,1", "beer,master,2", "merlot,wine,11,-99", "pinot noir,wine,12,", "ipa,beer,21,-11"]
PAGE_TERMS = {101: [1, 11], 102: [1, 11, 12], 103: [2, 21], 104: [1, 2, 11, 21], 105: [1, 11, 99], 106: [99]}
PAGEVIEWS = {
    101: [50, 120, 9000, 110],
    102: [40, 60, 50, None],
    103: [30, None, 50, 40],
    104: [10, 20, None, 10],
    105: [20, None, None, 40],
}
SEARCH = [(D(2019, 1, 31), "best merlot wine", 100), (D(2019, 1, 31), "Noir pinot", 60), (D(2019, 1, 31), "ipa", 90),
          (D(2019, 1, 31), "pinot grigio", 70), (D(2019, 2, 1), "merlot", 80), (D(2019, 2, 2), "wine", 200)]


@pytest.fixture(scope="module")
def inputs(spark):
    seq = iter(range(1, 10_000))
    facts = []
    for page, values in PAGEVIEWS.items():
        for day, v in zip(DAYS, values):
            if v is not None:
                facts.append((next(seq), page, "pageviews", day, float(v)))
    facts.append((next(seq), 101, "pageviews", DAYS[0], 100.0))  # restated later
    facts.append((next(seq), 101, "scroll_events", DAYS[1], 20.0))
    facts.append((next(seq), 102, "scroll_events", DAYS[3], 5.0))
    queries = [(next(seq), q, "impressions", d, float(v)) for d, q, v in SEARCH]
    links = [(p, t, 0) for p, ts in PAGE_TERMS.items() for t in ts]
    scheme_lines = spark.createDataFrame(list(enumerate(SCHEME, start=1)), TOPIC_SCHEME)
    return trend.TrendInputs(
        spark.createDataFrame(facts, PAGE_FACTS),
        spark.createDataFrame(queries, QUERY_FACTS),
        spark.createDataFrame(links, POST_TERM_LINKS),
        load_scheme(scheme_lines),
        TrendSettings(),
    )


def test_membership(inputs):
    got = sorted((r.grp, r.page_id) for r in inputs.membership.collect())
    want = sorted([("WINE", p) for p in (101, 102, 104, 105)] + [("MERLOT", p) for p in (101, 102, 104, 105)]
                  + [("BEER", 103), ("BEER", 104), ("PINOT NOIR", 102), ("IPA", 103)])
    assert got == want


def test_weights(inputs):
    inv = {(r.grp, r.page_id): r.weight for r in weights.inverse_weights(inputs.membership).collect()}
    assert inv[("MERLOT", 102)] == pytest.approx(0.5)
    assert inv[("PINOT NOIR", 102)] == pytest.approx(0.5)
    assert all(w == 1.0 for k, w in inv.items() if k[1] != 102 or k[0] == "WINE")
    aff = weights.cosine_affinity(inputs.scheme, inputs.links, inputs.membership)
    a = {(r.grp, r.page_id): r.affinity for r in aff.collect()}
    assert a[("MERLOT", 102)] == pytest.approx(0.05)
    assert a[("PINOT NOIR", 102)] == pytest.approx(0.188497, abs=1e-6)
    cos = {(r.grp, r.page_id): r.weight for r in weights.cosine_weights(inputs.membership, aff).collect()}
    assert cos[("MERLOT", 102)] == pytest.approx(0.209646, abs=1e-6)
    assert cos[("PINOT NOIR", 102)] == pytest.approx(0.790354, abs=1e-6)


def test_spike_replaced(inputs):
    flags = inputs.flags.collect()
    assert [(r.page_id, r.date, r.value, r.substitute) for r in flags] == [(101, D(2019, 2, 1), 9000.0, 4525.0)]
    # Both WINE and MERLOT flag it; MERLOT comes later in the scheme.
    assert flags[0].grp == "MERLOT"


def _by_group(df, col):
    out = {}
    for r in df.orderBy("date").collect():
        out.setdefault(r.grp, []).append(getattr(r, col))
    return out


def test_daily_values(inputs):
    totals = _by_group(inputs.totals, "total")
    assert totals["WINE"] == [170, 180, 4575, 160]
    assert totals["BEER"] == [40, 20, 50, 50]
    assert totals["MERLOT"] == [150, 150, 4550, 160]
    assert totals["PINOT NOIR"] == [20, 30, 25, 0]
    assert totals["IPA"] == [30, 0, 50, 40]
    search = _by_group(inputs.search_totals, "total")
    assert search["WINE"] == [50, 0, 200]
    assert search["MERLOT"] == [50, 80, 0]
    assert search["PINOT NOIR"] == [60, 0, 0]
    score = _by_group(inputs.daily, "score")
    sub = _by_group(inputs.daily, "subscore")
    assert score["WINE"][:3] == pytest.approx([85, 62.5, 49.4595], abs=1e-4) and score["WINE"][3] is None
    assert score["MERLOT"][:3] == pytest.approx([75, 54.1667, 99.1892], abs=1e-4)
    assert sub["MERLOT"][:3] == pytest.approx([88.2353, 64.3939, 99.7268], abs=1e-4) and sub["MERLOT"][3] is None
    assert sub["WINE"] == pytest.approx([170, 115, 2287.5, 180])
    assert sub["IPA"][0] == pytest.approx(100) and sub["IPA"][1:] == [None, None, None]


def test_monthly_medians(inputs):
    got = {(r.grp, r.month.month): (r.score, r.subscore) for r in trend.trend_index(inputs).collect()}
    want = {
        ("WINE", 1): (73.75, 142.5), ("WINE", 2): (49.4595, 1233.75),
        ("BEER", 1): (12.7778, 25), ("BEER", 2): (0.5405, 25),
        ("MERLOT", 1): (64.5833, 76.3146), ("MERLOT", 2): (99.1892, 99.7268),
        ("PINOT NOIR", 1): (16.6667, 23.6854), ("PINOT NOIR", 2): (0.2703, 0.2732),
        ("IPA", 1): (18.75, 100), ("IPA", 2): (0.5405, None),
    }
    assert set(got) == set(want)
    for key, (score, sub) in want.items():
        assert got[key][0] == pytest.approx(score, abs=1e-4), key
        if sub is None:
            assert got[key][1] is None, key
        else:
            assert got[key][1] == pytest.approx(sub, abs=1e-4), key


def test_exclusion_needs_tracked_term(inputs):
    strict = taxonomy.group_membership(inputs.scheme, inputs.links, exclude_untracked=True)
    merlot = sorted(r.page_id for r in strict.where(F.col("grp") == "MERLOT").collect())
    assert merlot == [101, 102, 104]


def test_saved_trend_table_and_date_range(spark, sf_small, tmp_path):
    import datetime as dt
    from topicpulse.config import TrendSettings
    from topicpulse.sources.scheme import saved_scheme
    from topicpulse.sources.snapshots import SnapshotStore
    from topicpulse.sources.tables import TableSet
    t = TableSet(spark, sf_small)
    settings = TrendSettings(start=dt.date(2022, 1, 1), end=dt.date(2022, 3, 31))
    inputs = trend.TrendInputs(t.page_facts, t.query_facts, t.post_term_links, saved_scheme(t.topic_scheme), settings)
    store = SnapshotStore(spark, str(tmp_path))
    returned = trend.save_trend_index(inputs, store)
    saved, meta = store.load("trend_monthly", returned.schema)
    assert sorted(map(str, returned.collect())) == sorted(map(str, saved.collect()))
    assert {r.month.month for r in returned.collect()} == {1, 2, 3} and meta["start"] == "2022-01-01"
    assert inputs.calendar.count() == 90
