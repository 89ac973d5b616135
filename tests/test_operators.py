"""Thresholds and quirks of individual operators, on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest

from topicpulse.operators import facts, outliers, panels, search, taxonomy
from topicpulse.operators.scoring import monthly
from topicpulse.plans import refresh
from topicpulse.session import new_workspace
from topicpulse.sources import reports
from topicpulse.sources.scheme import load_scheme
from topicpulse.sources.snapshots import SnapshotStore
from topicpulse.sources.tables import PAGE_FACTS, POST_TERM_LINKS, SEARCH_REPORTS, TOPIC_SCHEME, TRAFFIC_REPORTS

D = dt.date


def test_net_metric_missing_rules(spark):
    rows = [(1, 1, "pageviews", D(2020, 1, 1), 10.0), (2, 2, "scroll_events", D(2020, 1, 1), 5.0),
            (3, 3, "pageviews", D(2020, 1, 1), 3.0), (4, 3, "scroll_events", D(2020, 1, 1), 5.0),
            (5, 4, "pageviews", D(2020, 1, 1), 8.0), (6, 4, "pageviews", D(2020, 1, 1), None)]
    got = {r.page_id: r.net for r in facts.net_metric(spark.createDataFrame(rows, PAGE_FACTS)).collect()}
    # A NULL newest value wins over an older number.
    assert got == {1: 10.0, 2: None, 3: -2.0, 4: None}


def test_volume_filter(spark):
    base = (1, "st", D(2020, 1, 1), 0, ["q"], 0.0, None, 0.0, 1.0, "usa", dt.datetime(2020, 1, 2))
    rows = []
    for i, (clicks, imps, feed) in enumerate([(1.0, 50.0, "st"), (0.0, 500.0, "st"), (9.0, 49.0, "st"),
                                             (None, 90.0, "st"), (0.0, 0.0, "sp")]):
        r = list(base)
        r[1], r[3], r[5], r[7] = feed, i, clicks, imps
        rows.append(tuple(r))
    kept = reports.filter_search_volume(spark.createDataFrame(rows, SEARCH_REPORTS)).collect()
    assert sorted(r.row_no for r in kept) == [0, 4]


def test_scroll_label_prefix(spark):
    def row(i, label):
        return (1, "ev", D(2020, 1, 1), i, ["ga:eventCategory", "ga:eventAction", "ga:eventLabel"],
                ["scroll", "depth", label], ["ga:totalEvents"], [["7"]], "United States", dt.datetime(2020, 1, 2))
    labels = ["scrolled-to #2 /a/b/", "scrolled-to #20 /a/c/", "x scrolled-to #2 /a/d/", "Scrolled-To #2 /a/e/"]
    df = spark.createDataFrame([row(i, lab) for i, lab in enumerate(labels)], TRAFFIC_REPORTS)
    got = sorted((r.slug, r.scroll_events) for r in reports.load_scroll_events(df).collect())
    assert got == [("b", 7.0), ("c", 7.0)]


def test_last_date_range_wins(spark):
    row = (1, "pv", D(2020, 1, 1), 0, ["ga:pagePathLevel2"], ["/a/"], ["ga:sessions", "ga:pageviews"],
           [["1", "2"], ["3", "1,234"]], "United States", dt.datetime(2020, 1, 2))
    flat = reports.flatten_reports(spark.createDataFrame([row], TRAFFIC_REPORTS)).first()
    assert flat.metrics == {"ga:sessions": 3.0, "ga:pageviews": None}
    assert flat.dims == {"ga:pagePathLevel2": "/a/"}


def test_empty_metric_values_give_empty_map(spark):
    row = (1, "pv", D(2020, 1, 1), 0, ["ga:pagePathLevel2"], ["/a/"], ["ga:sessions"], [], "United States",
           dt.datetime(2020, 1, 2))
    assert reports.flatten_reports(spark.createDataFrame([row], TRAFFIC_REPORTS)).first().metrics == {}


def test_query_matching(spark):
    groups = spark.createDataFrame([("PINOT NOIR",)], "grp string")
    queries = spark.createDataFrame([("noir PINOT",), ("pinot",), ("pinot noir,",), (None,)], "query string")
    assert [r.query for r in search.match_queries(queries, groups).collect()] == ["noir PINOT"]


def test_leaf_sharing_top_level_term_is_pinned(spark):
    lines = ["NAME,MASTER", "wine,master,1", "merlot,wine,1,11", "pinot,wine,12"]
    scheme = load_scheme(spark.createDataFrame(list(enumerate(lines, 1)), TOPIC_SCHEME))
    links = spark.createDataFrame([(5, 1, 0), (5, 11, 0), (6, 12, 0)], POST_TERM_LINKS)
    got = {(r.grp, r.page_id): (r.leaf, r.pinned) for r in taxonomy.group_membership(scheme, links).collect()}
    assert got[("MERLOT", 5)] == (True, True)
    assert got[("PINOT", 6)] == (True, False)
    assert got[("WINE", 5)] == (False, True)


def test_outlier_thresholds_are_strict(spark):
    # Page 1 spikes to exactly the hard floor; page 2 to exactly half of its group's day.
    cal = spark.createDataFrame([(D(2020, 1, d),) for d in range(1, 21)], "date date")
    vals = [(1, D(2020, 1, d), 1.0) for d in range(1, 20)] + [(1, D(2020, 1, 20), 5000.0)]
    vals += [(2, D(2020, 1, d), 1.0) for d in range(1, 20)] + [(2, D(2020, 1, 20), 6000.0)]
    vals += [(3, D(2020, 1, 20), 6000.0)]
    values = spark.createDataFrame(vals, "page_id long, date date, net double")
    membership = spark.createDataFrame([("A", 1), ("B", 2), ("B", 3)], "grp string, page_id long")
    groups = spark.createDataFrame([("A", 1), ("B", 2)], "grp string, ordinal int")
    assert outliers.flag_outliers(values, membership, groups, cal).count() == 0


def test_monthly_all_null(spark):
    daily = spark.createDataFrame([("g", D(2020, 1, 1), None), ("g", D(2020, 1, 2), None)], "grp string, date date, v double")
    assert monthly(daily, ["grp"], ["v"], "sum").first().v == 0.0
    assert monthly(daily, ["grp"], ["v"], "median").first().v is None
    with pytest.raises(ValueError):
        monthly(daily, ["grp"], ["v"], "mode")


def test_summary_earliest_extreme(spark):
    vals = spark.createDataFrame([(1, D(2020, 1, 3), 5.0), (1, D(2020, 1, 1), 5.0), (1, D(2020, 1, 2), 0.0),
                                  (2, D(2020, 1, 1), 0.0)], "page_id long, date date, value double")
    rows = {r.page_id: r for r in panels.series_summary(vals).collect()}
    assert set(rows) == {1}
    assert rows[1].max_date == D(2020, 1, 1) and rows[1].min_date == D(2020, 1, 2) and rows[1].n_nonzero == 2


def test_merge_second_wins_even_with_null(spark):
    a = spark.createDataFrame([(1, D(2020, 1, 1), 5.0), (1, D(2020, 1, 2), 6.0)], "page_id long, date date, pageviews double")
    b = spark.createDataFrame([(1, D(2020, 1, 2), None), (2, D(2020, 1, 2), 1.0)], "page_id long, date date, pageviews double")
    got = {(r.page_id, r.date.day): r.pageviews for r in panels.merge_panels(a, b, "pageviews").collect()}
    assert got == {(1, 1): 5.0, (1, 2): None, (2, 1): None, (2, 2): 1.0}


def test_sparse_coverage_and_profile_equal_dense(spark, sf_small):
    from topicpulse.functions.calendar import day_calendar
    from topicpulse.sources.tables import TableSet
    t = TableSet(spark, sf_small)
    scheme = load_scheme(t.topic_scheme)
    series = taxonomy.tracked_pages(taxonomy.group_membership(scheme, t.post_term_links))
    calendar = day_calendar(t.page_facts)
    dense = panels.densify_panel(series, calendar, t.page_facts)
    assert sorted(map(tuple, panels.panel_coverage(dense).collect())) == sorted(
        map(tuple, panels.coverage_of_facts(series, calendar, t.page_facts).collect()))
    assert sorted(map(tuple, panels.panel_profile(dense).collect())) == sorted(
        map(tuple, panels.profile_of_facts(series, calendar, t.page_facts).collect()))


def test_chart_series_by_series(spark):
    daily = spark.createDataFrame([("A", D(2020, 1, 1), 1.0, None)], "grp string, date date, score double, subscore double")
    rows = sorted(tuple(r) for r in panels.chart_series(daily, grouping="byseries").collect())
    assert rows == [("A", "score A", D(2020, 1, 1), 1.0), ("A", "subscore A", D(2020, 1, 1), None)]


def test_month_calendar_extra(spark):
    from topicpulse.functions.calendar import fixed_calendar, month_calendar
    days = fixed_calendar(spark, "2020-11-20", "2020-12-03")
    assert sorted(r.month for r in month_calendar(days, extra=True).collect()) == [
        D(2020, 11, 1), D(2020, 12, 1), D(2021, 1, 1)]


def test_sum_pages_counts_repeats_and_prefilters(spark):
    cal = spark.createDataFrame([(D(2020, 1, d),) for d in (1, 2, 3)], "date date")
    vals = spark.createDataFrame([(1, D(2020, 1, 1), 1.0), (1, D(2020, 1, 2), 100.0), (1, D(2020, 1, 3), 3.0)],
                                 "page_id long, date date, value double")
    twice = spark.createDataFrame([(1,), (1,)], "page_id long")
    assert sorted(tuple(r) for r in panels.sum_pages(vals, twice, cal).collect()) == [
        (D(2020, 1, 1), 2.0), (D(2020, 1, 2), 200.0), (D(2020, 1, 3), 6.0)]
    smoothed = {r.date.day: r.total for r in panels.sum_pages(vals, twice.distinct(), cal, prefilter=True).collect()}
    assert smoothed == {1: 3.0, 2: 3.0, 3: 3.0}


def test_repeated_and_null_header_names(spark):
    row = (1, "pv", D(2020, 1, 1), 0, ["ga:pagePathLevel2", None, "ga:x"], ["/a/", "skip", "y"],
           ["ga:pageviews", "ga:pageviews", "ga:sessions"], [["1", "2", "3"]], "United States", dt.datetime(2020, 1, 2))
    df = spark.createDataFrame([row], TRAFFIC_REPORTS)
    flat = reports.flatten_reports(df).first()
    assert flat.metrics == {"ga:pageviews": 2.0, "ga:sessions": 3.0}
    assert flat.dims == {"ga:pagePathLevel2": "/a/", "ga:x": "y"}
    loaded = reports.load_pageviews(df).first()
    assert (loaded.pageviews, loaded.sessions, loaded.exitRate) == (2.0, 3.0, None)


def test_top_queries_with_a_dominant_group(spark):
    # Made-up queries: most of them match the one group 'COLD BREW'.
    rows, seq = [], 0
    for i in range(300):
        for day in (1, 2):
            seq += 1
            rows.append((seq, f"cold brew {i % 97} q{i}", "impressions", D(2020, 1, day), float((i * 37) % 101)))
    for i in range(5):
        seq += 1
        rows.append((seq, f"latte art {i}", "impressions", D(2020, 1, 1), float(i)))
    qf = spark.createDataFrame(rows, "seq long, query string, metric string, date date, value double")
    groups = spark.createDataFrame([("COLD BREW",), ("LATTE ART",)], "grp string")
    cal = spark.createDataFrame([(D(2020, 1, d),) for d in (1, 2)], "date date")
    got = [tuple(r) for r in search.top_queries(qf, groups, cal, k=7, salt_buckets=8).orderBy("grp", "rank").collect()]
    totals = {}
    for _, q, _, _, v in rows:
        totals[q] = totals.get(q, 0.0) + v
    want = []
    for grp, prefix in (("COLD BREW", "cold brew"), ("LATTE ART", "latte art")):
        best = sorted(((-v, q) for q, v in totals.items() if q.startswith(prefix)))[:7]
        want += [(grp, D(2020, 1, 1), q, -v, r + 1) for r, (v, q) in enumerate(best)]
    assert got == want


def test_upsert_creates_missing_frame_and_drops_off_grid_points(spark):
    panel = spark.createDataFrame([(1, D(2020, 1, 1), 5.0), (1, D(2020, 1, 2), 6.0)],
                                  "page_id long, date date, pageviews double")
    points = spark.createDataFrame([(1, D(2020, 1, 2), None), (1, D(2020, 1, 9), 3.0), (2, D(2020, 1, 1), 4.0)],
                                   "page_id long, date date, value double")
    got = sorted(tuple(r) for r in panels.upsert_series(panel, "pageviews", points).collect())
    assert got == [(1, D(2020, 1, 1), 5.0), (1, D(2020, 1, 2), None)]
    created = panels.upsert_series(panel, "sessions", points.where("page_id = 1 AND day(date) = 1"))
    assert created.columns == ["page_id", "date", "pageviews", "sessions"]


def test_prefilter_moves(spark):
    vals = spark.createDataFrame([(1, D(2020, 1, d), v) for d, v in zip(range(1, 6), [1.0, 1.0, 50.0, 1.0, 1.0])],
                                 "page_id long, date date, value double")
    got = panels.prefilter_moves(panels.median_prefilter(vals)).first()
    assert (got.n_points, got.n_moved) == (5, 1)


def test_chart_table_is_wide_and_ordered(spark):
    from topicpulse.sources import export
    rows = spark.createDataFrame(
        [("M", D(2020, 2, 1), "Feb-2020", "Ipa Two", 1.0), ("M", D(2020, 1, 1), "Jan-2020", "Ipa Two", 2.0),
         ("M", D(2020, 1, 1), "Jan-2020", "Stout", 3.0)],
        "master string, month date, month_label string, label string, value double")
    got = [tuple(r) for r in export.chart_table(rows, "M").collect()]
    assert got == [("Jan-2020", 2.0, 3.0), ("Feb-2020", 1.0, None)]


def shuffles_after_days(panel):
    """Shuffles that a panel passes through after its series were crossed with the days."""
    plan = panel._jdf.queryExecution().executedPlan().toString()
    above, crossed, _ = plan.partition("BroadcastNestedLoopJoin")
    assert crossed
    return above.count("Exchange hashpartitioning")


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def small_panel_inputs(spark):
    """Series, calendar and facts, with a restated fact, one off the calendar and one of another page."""
    facts = spark.createDataFrame(
        [(1, 7, "pageviews", D(2020, 1, 2), 5.0), (2, 7, "pageviews", D(2020, 1, 2), 6.0), (3, 7, "scroll_events", D(2020, 1, 3), 1.0),
         (4, 7, "pageviews", D(2020, 1, 9), 8.0), (5, 9, "pageviews", D(2020, 1, 1), 9.0)], PAGE_FACTS)
    series = spark.createDataFrame([(7,), (8,), (7,)], "page_id long")
    return series, spark.createDataFrame([(D(2020, 1, d),) for d in (1, 2, 3)], "date date"), facts


def test_dense_panel_shuffles_only_known_cells(spark, no_broadcast):
    dense = panels.densify_panel(*small_panel_inputs(spark))
    assert shuffles_after_days(dense) == 0
    assert sorted(((r.page_id, r.date.day), r.pageviews, r.scroll_events) for r in dense.collect()) == [
        ((7, 1), None, None), ((7, 2), 6.0, None), ((7, 3), None, 1.0), ((8, 1), None, None), ((8, 2), None, None), ((8, 3), None, None)]


def test_extended_panel_shuffles_only_known_cells(spark, no_broadcast):
    series, calendar, facts = small_panel_inputs(spark)
    saved = spark.createDataFrame([(7, D(2020, 1, d), v) for d, v in ((1, None), (2, 4.0), (3, None))], refresh.PAGE_PANEL)
    wider = series.unionByName(spark.createDataFrame([(9,)], "page_id long"))
    panel = refresh.extended_panel(saved, wider, calendar, facts, "pageviews")
    assert shuffles_after_days(panel) == 0
    # Page 7 keeps its saved value; page 9 comes from the facts.
    assert sorted((r.page_id, r.date.day, r.value) for r in panel.where("value is not null").collect()) == [(7, 2, 4.0), (9, 1, 9.0)]
    assert panel.count() == 9


def test_panel_is_saved_without_shuffling_its_grid(spark, no_broadcast):
    panel = panels.densify_panel(*small_panel_inputs(spark), ("pageviews",))
    assert shuffles_after_days(panel) == 0
    store = SnapshotStore(spark, new_workspace(spark, "t-small-panel"))
    store.save(" Small ", panel)
    loaded = store.load("SMALL", panel.schema)[0]
    assert sorted(map(str, loaded.collect())) == sorted(map(str, panel.collect())) and loaded.count() == 6
