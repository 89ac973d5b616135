"""Jobs that write: fact stores, sync, dedup, snapshots, refreshes, export and the stream."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import diff_rows
from topicpulse import jobs
from topicpulse.functions.calendar import day_calendar
from topicpulse.operators import ingest, taxonomy
from topicpulse.plans import refresh, sync
from topicpulse.session import new_workspace
from topicpulse.sources import export
from topicpulse.sources.scheme import load_scheme
from topicpulse.sources.snapshots import SnapshotStore
from topicpulse.sources.tables import PAGE_FACTS, QUERY_FACTS, SEARCH_REPORTS, TableSet
from topicpulse.streaming import report_stream


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_append_gives_landed_values_precedence(spark, sf_small):
    t = TableSet(spark, sf_small)
    table = sync.page_table(spark, new_workspace(spark, "t-append"), t.page_facts)
    before = table.max_seq()
    traffic = ingest.drop_landed_copies(t.traffic_reports)
    landed = ingest.landed_page_rows(traffic, t.search_reports, t.posts)
    n = sync.append_landed(table, None, traffic, t.search_reports, t.posts)["pages_added"]
    assert n == landed.count() > 0
    appended = table.rows().where(F.col("seq") > before)
    assert appended.count() == appended.select("seq").distinct().count() == n
    # Later landing order means larger seq: both orders name the same winner of every key.
    key = ["page_id", "metric", "date"]
    winners = ingest.winning_rows(landed.select(*key, "landed_at", "file_id", "row_no", "value"), key).select(*key, "value")
    assert diff_rows(_rows(winners), _rows(jobs.facts.newest_rows(appended, key).select(*key, "value")), tol=0) == []
    # Empty input appends nothing.
    assert table.append(spark.createDataFrame([], PAGE_FACTS)) == 0


def test_seq_rises_with_landing_order(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2020, 1, 2), 5, 1, "ctr"), (dt.datetime(2020, 1, 1), 9, 3, "ctr"), (dt.datetime(2020, 1, 2), 5, 0, "ctr"),
         (dt.datetime(2020, 1, 2), 4, 7, "ctr"), (dt.datetime(2020, 1, 2), 4, 7, "clicks"), (dt.datetime(2020, 1, 1, 5), 1, 0, "sessions")],
        "landed_at timestamp_ntz, file_id long, row_no int, metric string",
    ).repartition(3)
    numbered = ingest.assign_seq(rows, ingest.landing_offsets(rows), 100)
    got = [(r.file_id, r.row_no) for r in numbered.orderBy("seq").collect()]
    assert got == [(9, 3), (1, 0), (4, 7), (4, 7), (5, 0), (5, 1)]
    assert numbered.agg(F.min("seq")).first()[0] > 100 and numbered.select("seq").distinct().count() == 6


def test_numbering_needs_no_sort_of_the_rows(spark, sf_small):
    t = TableSet(spark, sf_small)
    landed = ingest.landed_page_rows(t.traffic_reports, t.search_reports, t.posts)
    numbered = ingest.assign_seq(landed, ingest.landing_offsets(t.traffic_reports, t.search_reports), 0)
    plan = numbered._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan
    # The number parsing of a report stays out of the filter on its scan.
    scans = [line for line in plan.splitlines() if "Filter" in line]
    assert scans and not any("size(array" in line or "try_cast" in line for line in scans)


def test_sync_is_idempotent(spark, sf_small):
    t = TableSet(spark, sf_small)
    root = new_workspace(spark, "t-sync")
    pages = sync.page_table(spark, root, t.page_facts)
    queries = sync.query_table(spark, root, t.query_facts)
    first = sync.sync_facts(pages, queries, t.traffic_reports, t.search_reports, t.posts, "2024-01-31")
    assert first["pages_added"] > 0 and first["queries_added"] > 0
    after_first = _rows(pages.newest())
    missing_after = sync.missing_dates(pages.rows(), queries.rows(), "2024-01-31").count()
    second = sync.sync_facts(pages, queries, t.traffic_reports, t.search_reports, t.posts, "2024-01-31")
    assert second["pages_added"] == 0 and second["queries_added"] == 0
    assert diff_rows(after_first, _rows(pages.newest())) == []
    assert sync.missing_dates(pages.rows(), queries.rows(), "2024-01-31").count() == missing_after
    # Compacted: one row per key.
    assert pages.rows().count() == pages.newest().count()


def test_sync_restart_after_partial_run(spark, sf_small):
    t = TableSet(spark, sf_small)
    full_root = new_workspace(spark, "t-sync-full")
    pages = sync.page_table(spark, full_root, t.page_facts)
    queries = sync.query_table(spark, full_root, t.query_facts)
    sync.sync_facts(pages, queries, t.traffic_reports, t.search_reports, t.posts, "2024-01-31")
    # A run stopped after its page append: the query append and compaction never happened.
    root = new_workspace(spark, "t-sync-stopped")
    p2 = sync.page_table(spark, root, t.page_facts)
    q2 = sync.query_table(spark, root, t.query_facts)
    gaps = sync.missing_dates(p2.rows(), q2.rows(), "2024-01-31")
    missing = gaps.withColumnRenamed("date", "report_date")
    traffic, search = (ingest.drop_landed_copies(rows.join(missing, ["feed", "report_date"], "left_semi")) for rows in (t.traffic_reports, t.search_reports))
    sync.append_landed(p2, None, traffic, search, t.posts)
    sync.sync_facts(p2, q2, t.traffic_reports, t.search_reports, t.posts, "2024-01-31")
    assert diff_rows(_rows(pages.newest()), _rows(p2.newest())) == []
    assert diff_rows(_rows(queries.newest()), _rows(q2.newest())) == []


def test_gap_retention_edges(spark):
    as_of = dt.date(2024, 1, 31)
    days = [as_of - dt.timedelta(days=a) for a in (539, 540, 799, 800, 2000)]
    metrics = ["sessions", "pageviews", "uniquePageviews", "avgSessionDuration", "entrances", "bounceRate", "exitRate",
               "scroll_events", "clicks", "ctr", "impressions", "position"]
    start = as_of - dt.timedelta(days=2000)
    all_days = [start + dt.timedelta(days=i) for i in range(2001)]
    present = [d for d in all_days if d not in days]
    pf = spark.createDataFrame([(i, 1, m, d, 1.0) for i, (m, d) in enumerate((m, d) for d in present for m in metrics)]
                               + [(10**7, 1, "pageviews", days[-1], None)], PAGE_FACTS)
    qf = spark.createDataFrame([(i, "q", m, d, None) for i, (m, d) in enumerate(
        (m, d) for d in present for m in ["clicks", "ctr", "impressions", "position"])], QUERY_FACTS)
    got = sorted((r.feed, (as_of - r.date).days) for r in sync.missing_dates(pf, qf, as_of).collect())
    assert got == sorted([("pv", 539), ("pv", 540), ("pv", 799), ("pv", 800), ("pv", 2000),
                          ("ev", 539), ("ev", 540), ("ev", 799), ("sp", 539), ("st", 539)])


def test_dedup_is_idempotent(spark, sf_small):
    t = TableSet(spark, sf_small)
    root = new_workspace(spark, "t-dedup")
    stores = {"page_facts": sync.page_table(spark, root, t.page_facts),
              "query_facts": sync.query_table(spark, root, t.query_facts)}
    first = {r.table_name: r for r in sync.dedup_report(spark, stores).collect()}
    assert first["page_facts"].rows_before == t.page_facts.count()
    assert first["page_facts"].rows_after == t.page_facts.select("page_id", "metric", "date").distinct().count()
    again = {r.table_name: r.removed for r in sync.dedup_report(spark, stores).collect()}
    assert again == {"page_facts": 0, "query_facts": 0}


def test_snapshot_round_trip(spark, sf_small):
    panel = jobs.densify_panel(spark, sf_small)
    store = SnapshotStore(spark, new_workspace(spark, "t-snap"))
    store.save("  Daily_PV ", panel)
    loaded, _ = store.load("DAILY_PV", panel.schema)
    assert diff_rows(_rows(panel), _rows(loaded), tol=0) == []
    empty, meta = store.load("never saved", panel.schema)
    assert empty.count() == 0 and empty.columns == panel.columns and meta is None


def test_refresh_equals_recompute(spark, sf_small):
    t = TableSet(spark, sf_small)
    scheme = load_scheme(t.topic_scheme)
    series = taxonomy.tracked_pages(taxonomy.group_membership(scheme, t.post_term_links))
    calendar = day_calendar(t.page_facts)
    full = refresh.page_panel(series, calendar, t.page_facts, "pageviews")
    store = SnapshotStore(spark, new_workspace(spark, "t-refresh"))
    # No snapshot: recompute.
    got = refresh.refresh_panel(store, "pv", series, calendar, t.page_facts)
    assert diff_rows(_rows(full), _rows(got), tol=0) == []
    # A valid snapshot covering part of the series: reuse it and add the rest.
    part = series.where(F.col("page_id") % 2 == 0)
    store.save("pv2", refresh.page_panel(part, calendar, t.page_facts, "pageviews"),
               refresh.panel_meta(calendar, t.page_facts, "pageviews"))
    got = refresh.refresh_panel(store, "pv2", series, calendar, t.page_facts)
    assert diff_rows(_rows(full), _rows(got), tol=0) == []


def test_search_refresh_equals_recompute(spark, sf_small):
    t = TableSet(spark, sf_small)
    groups = taxonomy.scheme_groups(load_scheme(t.topic_scheme))
    calendar = day_calendar(t.page_facts)
    store = SnapshotStore(spark, new_workspace(spark, "t-search-refresh"))
    older = t.query_facts.where(F.col("seq") <= 1000)
    refresh.save_search_panel(store, "imp", older, groups, calendar)
    got = refresh.refresh_search_panel(store, "imp", t.query_facts, groups, calendar)
    assert diff_rows(_rows(jobs.search_attribution(spark, sf_small)), _rows(got)) == []
    # Saved totals that match everything are reused as they are.
    again = refresh.refresh_search_panel(store, "imp", t.query_facts, groups, calendar)
    assert diff_rows(_rows(got), _rows(again), tol=0) == []


def test_export_parses_back(spark, sf_small):
    rows = export.chart_rows(jobs.trend_index(spark, sf_small))
    out = new_workspace(spark, "t-export")
    export.write_chart_json(rows, out)
    expected = {}
    for r in rows.collect():
        expected.setdefault(r.master, {}).setdefault(r.month, {"MONTH": r.month_label})[r.label] = r.value
    folders = glob.glob(os.path.join(out.replace("file:", ""), "master=*"))
    assert sorted(os.path.basename(f)[7:] for f in folders) == sorted(expected)
    for folder in folders:
        master = os.path.basename(folder)[7:]
        text = "".join(open(p).read() for p in glob.glob(os.path.join(folder, "part-*")))
        objects = json.loads(text)
        months = sorted(expected[master])
        assert [o["MONTH"] for o in objects] == [expected[master][m]["MONTH"] for m in months]
        assert objects == [expected[master][m] for m in months]


def test_stream_restart_neither_loses_nor_doubles(spark, sf_small):
    t = TableSet(spark, sf_small)
    # Landing folder made up for the test: the traffic table split into files by landing day.
    landing = tempfile.mkdtemp(prefix="landing-")
    days = sorted(r[0] for r in t.traffic_reports.select(F.to_date("landed_at")).distinct().collect())
    for i, d in enumerate(days[:4]):
        t.traffic_reports.where(F.to_date("landed_at") == d).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    # One file landed twice.
    shutil.copytree(os.path.join(landing, "f1"), os.path.join(landing, "f1-copy"))
    glob_path = os.path.join(landing, "f*", "*.parquet")
    root = new_workspace(spark, "t-stream")
    q = report_stream.run_report_stream(spark, glob_path, t.posts, f"{root}/facts", f"{root}/ckpt", max_files_per_trigger=1)
    assert q.lastProgress is not None
    # A restart from the saved progress after new files land.
    for i, d in enumerate(days[4:8], start=4):
        t.traffic_reports.where(F.to_date("landed_at") == d).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    report_stream.run_report_stream(spark, glob_path, t.posts, f"{root}/facts", f"{root}/ckpt", max_files_per_trigger=2,
                                    compact_every=2)
    got = report_stream.stream_facts(spark, f"{root}/facts")
    # After the final compaction the table holds one row per key.
    table = report_stream.fact_table(spark, f"{root}/facts")
    assert table.rows().count() == got.count()
    in_scope = t.traffic_reports.where(F.to_date("landed_at").isin(days[:8]))
    batch = ingest.winning_rows(report_stream.traffic_facts(in_scope, t.posts), report_stream.FACT_KEY)
    want = batch.select(*report_stream.FACT_KEY, "value")
    assert diff_rows(_rows(want), _rows(got), tol=0) == []
    assert got.count() == got.select(*report_stream.FACT_KEY).distinct().count()


def test_pull_sync_lets_landed_values_win(spark, sf_small):
    t = TableSet(spark, sf_small)
    root = new_workspace(spark, "t-pull")
    pages = sync.page_table(spark, root, t.page_facts)
    queries = sync.query_table(spark, root, t.query_facts)
    sync.sync_facts(pages, queries, t.traffic_reports, t.search_reports, t.posts, "2024-01-31", "PULL")
    got = _rows(pages.newest())
    # Brute force: the winning landed row per key, else the stored newest value.
    landed = ingest.landed_page_rows(t.traffic_reports, t.search_reports, t.posts)
    in_range = landed.where(F.col("date") <= F.lit("2024-01-31").cast("date"))
    winners = ingest.winning_rows(in_range.select("page_id", "metric", "date", "landed_at", "file_id", "row_no", "value"),
                                  ["page_id", "metric", "date"]).select("page_id", "metric", "date", "value")
    stored = jobs.facts.newest_rows(t.page_facts, ["page_id", "metric", "date"]).select("page_id", "metric", "date", "value")
    want = winners.unionByName(stored.join(winners, ["page_id", "metric", "date"], "left_anti"))
    assert diff_rows(_rows(want), got, tol=0) == []


def _files_of_month(table, month):
    return sorted(glob.glob(os.path.join(table.path.replace("file:", ""), f"month={month}", "part-*")))


def test_compaction_rewrites_only_the_given_months(spark, sf_small):
    t = TableSet(spark, sf_small)
    table = sync.page_table(spark, new_workspace(spark, "t-compact"), t.page_facts)
    table.compact()
    top = table.max_seq()
    # Made-up restatements: two existing keys of one month get new values, plus one new key.
    some = t.page_facts.where(F.col("date").between("2022-03-01", "2022-03-31")).orderBy("seq").limit(2).collect()
    restated = [(top + 1 + i, r.page_id, r.metric, r.date, -1.0 - i) for i, r in enumerate(some)]
    restated.append((top + 10, 424242, "pageviews", dt.date(2022, 3, 15), 7.0))
    others = {month: _files_of_month(table, month) for month in ("2022-02-01", "2022-04-01")}
    march = _files_of_month(table, "2022-03-01")
    assert table.append(spark.createDataFrame(restated, PAGE_FACTS)) == 3
    table.compact([dt.date(2022, 3, 1)])
    assert {month: _files_of_month(table, month) for month in others} == others and all(others.values())
    assert not set(march) & set(_files_of_month(table, "2022-03-01"))
    everything = t.page_facts.unionByName(spark.createDataFrame(restated, PAGE_FACTS))
    want = jobs.facts.newest_rows(everything, ["page_id", "metric", "date"]).drop("seq")
    assert diff_rows(_rows(want), _rows(table.rows().drop("seq")), tol=0) == []


def test_months_prune_the_folders_that_are_read(spark, sf_small):
    table = sync.page_table(spark, new_workspace(spark, "t-prune"), TableSet(spark, sf_small).page_facts)
    one = table.rows([dt.date(2022, 3, 1)])
    assert len(one.inputFiles()) >= 1 and one.select(F.trunc("date", "month")).distinct().collect() == [(dt.date(2022, 3, 1),)]
    plan = one._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(month" in plan or "PartitionFilters: [(month" in plan


def test_taxonomy_import_replaces_current_dimensions(spark, sf_small):
    from topicpulse.sources import cms
    t = TableSet(spark, sf_small)
    out = new_workspace(spark, "t-taxonomy")
    assert cms.load_dimension(spark, out, "terms").count() == 0
    cms.import_taxonomy(t.posts, t.post_term_links, t.term_taxonomy, t.term_names, out)
    fewer = t.post_term_links.where(F.col("term_order") == 0)
    cms.import_taxonomy(t.posts, fewer, t.term_taxonomy, t.term_names, out)
    current = cms.load_dimension(spark, out, "page_terms")
    assert current.count() == fewer.select("object_id", "term_taxonomy_id").distinct().count()
    assert cms.load_dimension(spark, out, "page_slugs").where(F.col("slug").isNull()).count() == 0


def test_first_load_into_empty_tables_and_pull_of_one_week(spark, sf_small, tmp_path):
    import datetime as dt
    t = TableSet(spark, sf_small)
    pages, queries = sync.page_table(spark, str(tmp_path)), sync.query_table(spark, str(tmp_path))
    end = dt.date(2023, 12, 10)
    added = sync.sync_facts(pages, queries, t.traffic_reports, t.search_reports, t.posts, end, "PULL", start=6)
    assert added["pages_added"] > 0
    days = pages.rows().agg(F.min("date"), F.max("date")).first()
    assert dt.date(2023, 12, 4) <= days[0] and days[1] <= end


def test_sync_filters_days_before_removing_copies(spark, sf_small):
    import datetime as dt
    pairs = spark.createDataFrame([("pv", dt.date(2023, 12, 4))], "feed string, date date")
    traffic = TableSet(spark, sf_small).traffic_reports
    plan = sync.drop_landed_copies(sync.rows_of_days(traffic, pairs))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(report_date,2023-12-04)" in plan
    rows = sync.rows_of_days(traffic, pairs)
    assert rows.count() == traffic.where("feed = 'pv' and report_date = '2023-12-04'").count()


def test_merge_shuffles_once_and_leaves_the_newest_rows(spark, tmp_path):
    march, april = dt.date(2022, 3, 1), dt.date(2022, 4, 1)
    stored = [(1, 7, "ctr", march, 1.0), (2, 7, "ctr", march, 2.0), (3, 8, "ctr", march, 3.0), (4, 7, "ctr", april, 4.0), (5, 7, "ctr", april, 5.0)]
    table = sync.page_table(spark, str(tmp_path), spark.createDataFrame(stored, PAGE_FACTS))
    # A restated fact that landed twice, and a new one.
    landed = spark.createDataFrame([(9, 7, "ctr", march, None), (9, 7, "ctr", march, None), (10, 9, "ctr", march, 6.0)], PAGE_FACTS)
    assert table._newest_by_month(landed)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert table.merge(landed, [march], table.max_seq()) == 2
    assert sorted(_rows(table.rows())) == [stored[2], stored[3], stored[4], (9, 7, "ctr", march, None), (10, 9, "ctr", march, 6.0)]


def test_landed_rows_meet_their_offsets_before_they_become_rows_per_metric(spark):
    # Made-up search report rows of two files.
    at = dt.datetime(2020, 1, 2)
    landed = spark.createDataFrame([(f, "st", at.date(), r, [f"query {r}"], 5.0, 0.1, 60.0, 2.0, "usa", at) for f in (1, 2) for r in (0, 1)], SEARCH_REPORTS)
    offsets = ingest.landing_offsets(landed)
    early, late = (ingest.assign_seq(ingest.landed_query_rows(landed, *given), offsets, 100) for given in ((offsets,), ()))
    columns = ["seq", "query", "metric", "date", "value"]
    assert sorted(_rows(early.select(columns))) == sorted(_rows(late.select(columns))) and early.count() == 16
    plan = early._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Join")
