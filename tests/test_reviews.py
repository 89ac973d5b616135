"""Review reports, reloads and trend histories, on small built rows and on landed reports."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from topicpulse.operators import ingest, landing, review
from topicpulse.plans import history, sync
from topicpulse.session import new_workspace
from topicpulse.sources.snapshots import SnapshotStore
from topicpulse.sources.tables import TableSet

FACTS = "seq long, page_id long, metric string, date date, value double"
JAN, FEB = dt.date(2023, 1, 1), dt.date(2023, 2, 1)


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame([(1, "http://host.example/Bread/"), (2, None)], "post_id long, permalink string")


def test_equal_affinities_share_a_rank(spark, posts):
    rows = [("A", 1, 0.5), ("A", 2, 0.5 + 1e-9), ("A", 3, 0.3), ("B", 1, 0.05)]
    got = review.page_affinity_report(spark.createDataFrame(rows, "grp string, page_id long, affinity double"), posts)
    assert rows_of(got, "grp", "page_id", "slug", "rank") == [
        ("A", 1, "Bread", 1), ("A", 2, "Unknown", 1), ("A", 3, "Unknown", 3), ("B", 1, "Bread", 1)]


def test_expected_clicks_follow_the_usual_rate_of_a_place(spark, posts):
    def day(page, date, clicks, impressions, position, seq=0):
        return [(seq + i, page, m, date, v) for i, (m, v) in enumerate(
            [("clicks", clicks), ("impressions", impressions), ("position", position)])]

    rows = [*day(1, JAN, 10.0, 100.0, 3.9), *day(2, JAN, 30.0, 100.0, 3.1), *day(1, FEB, 5.0, 10.0, 4.0),
            *day(2, FEB, 7.0, 10.0, 3.0), (99, 2, "clicks", FEB, None), *day(3, JAN, 0.0, 0.0, 3.0)]
    got = review.missed_search_clicks(spark.createDataFrame(rows, FACTS), posts)
    assert rows_of(got) == [(1, JAN, "Bread", 10.0, 100.0, pytest.approx(20.0)), (1, FEB, "Bread", 5.0, 10.0, pytest.approx(5.0)),
                            (2, JAN, "Unknown", 30.0, 100.0, pytest.approx(20.0))]


def test_words_of_uncovered_searches(spark):
    rows = [(1, "Apple pie apple", "impressions", JAN, 50.0), (2, "Apple pie apple", "impressions", JAN, 60.0),
            (3, "pie", "clicks", JAN, 2.0), (4, "pie", "clicks", FEB, None), (5, "rye SOURDOUGH", "clicks", JAN, 9.0),
            (6, None, "clicks", JAN, 9.0), (7, "late", "position", JAN, 1.0)]
    facts = spark.createDataFrame(rows, "seq long, query string, metric string, date date, value double")
    got = review.uncovered_search_demand(facts, spark.createDataFrame([("SOURDOUGH",)], "grp string"))
    assert rows_of(got) == [("apple", JAN, 1, 60.0, 0.0), ("pie", JAN, 2, 60.0, 2.0), ("pie", FEB, 1, 0.0, 0.0)]


def test_candidate_terms_leave_out_the_groups_own(spark):
    scheme = spark.createDataFrame([("A", 1), ("A", -3), ("B", None)], "grp string, signed_term long")
    links = spark.createDataFrame([(10, 1), (10, 2), (11, 1), (11, 3), (12, 2), (12, 2)], "object_id long, term_taxonomy_id long")
    members = spark.createDataFrame([("A", 10), ("A", 11)], "grp string, page_id long")
    taxonomy = spark.createDataFrame([(2, 7, "post_tag")], "term_taxonomy_id long, term_id long, taxonomy string")
    names = spark.createDataFrame([(7, "rye ")], "term_id long, name string")
    got = review.candidate_topic_terms(scheme, links, members, taxonomy, names)
    assert rows_of(got) == [("A", 2, "rye ", 1, 2, pytest.approx(0.75))]


def test_audit_accounts_for_every_landed_row(spark, odd_dir):
    t = TableSet(spark, odd_dir)
    counts, quarantine = landing.landing_audit(t.traffic_reports, t.search_reports, t.posts)
    n = {r.fate: r.n for r in counts.groupBy("fate").agg(F.sum("n").alias("n")).collect()}
    assert sum(n.values()) == t.traffic_reports.count() + t.search_reports.count()
    traffic, search = map(ingest.drop_landed_copies, (t.traffic_reports, t.search_reports))
    assert sum(n.values()) - n["copy"] == traffic.count() + search.count()
    assert quarantine.count() == n["no_slug"] + n["no_page"]
    pages = ingest.landed_page_rows(traffic, search, t.posts).select("feed", "page_id", "date").distinct().count()
    assert n["stored"] == pages + ingest.landed_query_rows(search).select("query", "date").distinct().count()


def test_reloading_twice_changes_nothing_more(spark, sf_small):
    t = TableSet(spark, sf_small)
    root = new_workspace(spark, "reload")
    stores = [sync.page_table(spark, root, t.page_facts), sync.query_table(spark, root, t.query_facts)]
    first, last = dt.date(2023, 12, 24), dt.date(2023, 12, 31)
    others = [rows_of(s.rows().where(~F.col("date").between(F.lit(first), F.lit(last))), "seq") for s in stores]
    once, twice = (sync.reload_days(*stores, t.traffic_reports, t.search_reports, t.posts, first, last).cache() for _ in range(2))
    key = ["table_name", "page_id", "query", "metric", "date"]
    assert once.count() == once.select(key).distinct().count() > 0
    assert once.select(*key, "new_value").exceptAll(twice.select(*key, "old_value")).isEmpty()
    assert {r.change for r in twice.select("change").distinct().collect()} == {"same"} and twice.count() == once.count()
    for store, before in zip(stores, others, strict=True):
        rows = store.rows()
        inside = rows.where(F.col("date").between(F.lit(first), F.lit(last)))
        assert inside.count() == inside.select(*store.key).distinct().count()
        assert rows_of(rows.where(~F.col("date").between(F.lit(first), F.lit(last))), "seq") == before


def test_first_load_into_empty_tables_is_complete(spark, sf_small):
    t = TableSet(spark, sf_small)
    root = new_workspace(spark, "first-load")
    stores = [sync.page_table(spark, root), sync.query_table(spark, root)]
    added = [sync.sync_facts(*stores, t.traffic_reports, t.search_reports, t.posts, "2024-01-31", start=dt.date(2016, 1, 1)) for _ in range(2)]
    assert added[0]["pages_added"] > 0 and added[0]["queries_added"] > 0
    assert added[1] == {"pages_added": 0, "queries_added": 0}


def test_history_takes_the_update_even_where_it_is_null(spark):
    schema = "grp string, master string, month date, score double, subscore double"
    store = SnapshotStore(spark, new_workspace(spark, "history"))
    store.save("trend_history", spark.createDataFrame([("A", "M", JAN, 1.0, 2.0), ("A", "M", FEB, 3.0, 4.0)], schema))
    update = spark.createDataFrame([("A", "M", FEB, None, 5.0), ("B", "N", FEB, 6.0, None)], schema)
    want = {("A", "M", JAN, 1.0, 2.0), ("A", "M", FEB, None, 5.0), ("B", "N", JAN, None, None), ("B", "N", FEB, 6.0, None)}
    for _ in range(2):
        got = [tuple(r) for r in history.update_history(store, update).collect()]
        assert set(got) == want and len(got) == len(want)
