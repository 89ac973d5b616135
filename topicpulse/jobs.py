"""One function per named query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the input tables of ``tables_dir`` with declared schemas and
returns a DataFrame. Intermediates that are used several times are computed and
saved while the plan is built, so calling a job starts work. Jobs that write (fact stores,
snapshots, exports, stream progress) work in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.config import TrendSettings
from topicpulse.functions import calendar as cal
from topicpulse.operators import facts, ingest, interest, landing, outliers, panels, review, scoring, search, taxonomy, weights
from topicpulse.plans import history, seasonal, sync, trend
from topicpulse.session import checkpointed, new_workspace
from topicpulse.sources import cms, export, reports, snapshots
from topicpulse.sources.scheme import saved_scheme, load_scheme as parse_scheme
from topicpulse.sources.tables import TableSet
from topicpulse.streaming import report_stream


def _trend_inputs(spark: SparkSession, tables_dir: str, settings: TrendSettings = TrendSettings()) -> trend.TrendInputs:
    t = TableSet(spark, tables_dir)
    return trend.TrendInputs(t.page_facts, t.query_facts, t.post_term_links, saved_scheme(t.topic_scheme), settings)


def _scheme_and_links(spark: SparkSession, tables_dir: str):
    t = TableSet(spark, tables_dir)
    return saved_scheme(t.topic_scheme), t.post_term_links


# ---- facts and calendars -------------------------------------------------------------

def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest pageviews per page and day, over all pages."""
    return facts.latest_metrics(TableSet(spark, tables_dir).page_facts, "pageviews")


def fact_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date range, day count and metric names of the page fact table."""
    return facts.fact_catalog(TableSet(spark, tables_dir).page_facts)


def page_series(spark: SparkSession, tables_dir: str, page_id: int = 977, metric: str = "pageviews") -> DataFrame:
    """One page's newest values of one metric in date order."""
    return facts.page_series(TableSet(spark, tables_dir).page_facts, page_id, metric)


def net_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pageviews net of scroll events per page and day."""
    return facts.net_metric(TableSet(spark, tables_dir).page_facts)


def day_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inclusive day dimension of the page facts."""
    return cal.day_calendar(TableSet(spark, tables_dir).page_facts)


def month_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month starts touched by the day calendar."""
    return cal.month_calendar(cal.day_calendar(TableSet(spark, tables_dir).page_facts))


# ---- scheme and taxonomy --------------------------------------------------------------

def load_scheme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed topic scheme: groups, masters, order and signed term ids."""
    return parse_scheme(TableSet(spark, tables_dir).topic_scheme)


def tracked_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term-to-page index limited to terms some group includes."""
    scheme, links = _scheme_and_links(spark, tables_dir)
    return taxonomy.tracked_edges(scheme, links)


def master_term_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per master, its groups' included terms and every group including them."""
    return taxonomy.master_term_groups(saved_scheme(TableSet(spark, tables_dir).topic_scheme))


def group_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member pages of every topic group, with master, leaf and pinned flags."""
    scheme, links = _scheme_and_links(spark, tables_dir)
    return taxonomy.group_membership(scheme, links)


def tracked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that belong to at least one group."""
    scheme, links = _scheme_and_links(spark, tables_dir)
    return taxonomy.tracked_pages(taxonomy.group_membership(scheme, links))


def scheme_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per group and groups per master."""
    scheme, links = _scheme_and_links(spark, tables_dir)
    return taxonomy.scheme_summary(scheme, taxonomy.group_membership(scheme, links))


def self_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group as its own only member."""
    return taxonomy.self_membership(saved_scheme(TableSet(spark, tables_dir).topic_scheme))


def page_term_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page-term relation of the CMS links."""
    return taxonomy.page_term_edges(TableSet(spark, tables_dir).post_term_links)


def page_term_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's term ids as one comma-joined list."""
    return taxonomy.page_term_lists(TableSet(spark, tables_dir).post_term_links)


def label_pages_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slugs for pages, names and taxonomies for terms."""
    t = TableSet(spark, tables_dir)
    return taxonomy.label_pages_terms(t.posts, t.post_term_links, t.term_taxonomy, t.term_names)


def pages_for_terms(spark: SparkSession, tables_dir: str, name: str = "sourdough", kind: str = "post_tag") -> DataFrame:
    """Pages carrying the tag with the given name."""
    t = TableSet(spark, tables_dir)
    wanted = taxonomy.terms_named(t.term_taxonomy, t.term_names, name, kind)
    return taxonomy.pages_for_terms(t.post_term_links, wanted)


def terms_for_pages(spark: SparkSession, tables_dir: str, page_id: int = 977) -> DataFrame:
    """Terms on one page with their names and taxonomies."""
    t = TableSet(spark, tables_dir)
    return taxonomy.terms_for_pages(t.post_term_links, t.term_taxonomy, t.term_names, [page_id])


# ---- weights ---------------------------------------------------------------------------

def term_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit tracked-term profiles of the site and of each group."""
    scheme, links = _scheme_and_links(spark, tables_dir)
    return weights.term_profiles(scheme, links, taxonomy.group_membership(scheme, links))


def cosine_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clipped affinity of each member page to its group's profile."""
    scheme, links = _scheme_and_links(spark, tables_dir)
    return weights.cosine_affinity(scheme, links, taxonomy.group_membership(scheme, links))


def inverse_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal split of each page among its unpinned groups."""
    scheme, links = _scheme_and_links(spark, tables_dir)
    return weights.inverse_weights(taxonomy.group_membership(scheme, links))


def cosine_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affinity-proportional split of each page among its unpinned groups."""
    scheme, links = _scheme_and_links(spark, tables_dir)
    membership = taxonomy.group_membership(scheme, links)
    return weights.cosine_weights(membership, weights.cosine_affinity(scheme, links, membership))


# ---- outliers, totals, shares, search ---------------------------------------------------

def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged page-day spikes with their substitutes."""
    return _trend_inputs(spark, tables_dir).flags


def replace_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net member values with flagged spikes replaced."""
    return _trend_inputs(spark, tables_dir).filtered


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net history, label and substitutes of pages with large flagged spikes."""
    t = TableSet(spark, tables_dir)
    inputs = _trend_inputs(spark, tables_dir)
    labels = taxonomy.label_pages_terms(t.posts, t.post_term_links, t.term_taxonomy, t.term_names).where(
        F.col("kind") == "page"
    )
    return outliers.outlier_report(inputs.filtered, inputs.flags, labels)


def group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weighted totals per group."""
    return _trend_inputs(spark, tables_dir).totals.select("grp", "master", "date", "total")


def share_of_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of each group in the total over leaf groups."""
    return scoring.with_shares(_trend_inputs(spark, tables_dir).totals).select("grp", "date", "score")


def share_of_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of each leaf among its master's leaves; raw totals for top-level groups."""
    return scoring.with_shares(_trend_inputs(spark, tables_dir).totals).select("grp", "date", "subscore")


def match_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search queries matched to groups by the words of the group name."""
    t = TableSet(spark, tables_dir)
    groups = taxonomy.scheme_groups(saved_scheme(t.topic_scheme))
    return search.match_queries(t.query_facts.select("query"), groups)


def search_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily search impressions per group, split among matching groups."""
    return _trend_inputs(spark, tables_dir).search_totals


def blend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily blended score and subscore per group."""
    return _trend_inputs(spark, tables_dir).daily


def trend_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share-of-interest score and subscore per topic group, saved as a named table."""
    store = snapshots.SnapshotStore(spark, new_workspace(spark, "trend_index"))
    return trend.save_trend_index(_trend_inputs(spark, tables_dir), store)


def trend_index_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly trend index with affinity-proportional page weights."""
    return trend.trend_index(_trend_inputs(spark, tables_dir, TrendSettings(weighting="cos")))


def monthly_page_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimal trend: monthly median share of raw daily pageviews."""
    t = TableSet(spark, tables_dir)
    return trend.monthly_page_share(t.page_facts, t.post_term_links, saved_scheme(t.topic_scheme))


# ---- landed reports ---------------------------------------------------------------------


SYNC_AS_OF = "2024-01-31"


def flatten_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed analytics rows as named dimension and metric maps."""
    return reports.flatten_reports(TableSet(spark, tables_dir).traffic_reports)


def key_by_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed page path keyed by its content slug."""
    return reports.key_by_slug(TableSet(spark, tables_dir).traffic_reports)


def filter_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows of the tracked country."""
    t = TableSet(spark, tables_dir)
    return reports.filter_country(t.traffic_reports, t.search_reports)


def filter_search_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search rows that pass the volume rule."""
    return reports.filter_search_volume(TableSet(spark, tables_dir).search_reports)


def unpivot_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pageview rows as one row per metric."""
    return reports.unpivot_metrics(TableSet(spark, tables_dir).traffic_reports)


def resolve_page_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed page paths mapped to page ids through post slugs."""
    t = TableSet(spark, tables_dir)
    keyed = reports.key_by_slug(t.traffic_reports).select("file_id", "row_no", "slug")
    return ingest.resolve_page_ids(keyed, t.posts).select("file_id", "row_no", "slug", "page_id")


def load_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pageview rows with seven traffic metrics."""
    return reports.load_pageviews(TableSet(spark, tables_dir).traffic_reports)


def load_scroll_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-screen scroll counts keyed by page slug."""
    return reports.load_scroll_events(TableSet(spark, tables_dir).traffic_reports)


def load_search_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed search rows with four search metrics."""
    return reports.load_search_reports(TableSet(spark, tables_dir).search_reports)


def append_page_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all landed page-level values as facts; return the newest facts."""
    t = TableSet(spark, tables_dir)
    pages = sync.page_table(spark, new_workspace(spark, "append_page_metrics"), t.page_facts)
    sync.append_landed(pages, None, t.traffic_reports, t.search_reports, t.posts)
    return pages.newest()


def append_search_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append landed query-level search values as facts; return the newest query facts."""
    t = TableSet(spark, tables_dir)
    queries = sync.query_table(spark, new_workspace(spark, "append_search_metrics"), t.query_facts)
    sync.append_landed(None, queries, None, t.search_reports, None)
    return queries.newest()


def missing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed and date pairs a sync must load."""
    t = TableSet(spark, tables_dir)
    return sync.missing_dates(t.page_facts, t.query_facts, SYNC_AS_OF, "SYNC")


def sync_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing days from landed reports, append and compact; return the page facts."""
    t = TableSet(spark, tables_dir)
    root = new_workspace(spark, "sync_facts")
    pages = sync.page_table(spark, root, t.page_facts)
    queries = sync.query_table(spark, root, t.query_facts)
    sync.sync_facts(pages, queries, t.traffic_reports, t.search_reports, t.posts, SYNC_AS_OF, "SYNC")
    return pages.newest()


def dedup_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact both fact tables to the newest row per key and report the rows removed."""
    t = TableSet(spark, tables_dir)
    root = new_workspace(spark, "dedup_facts")
    tables = {
        "page_facts": sync.page_table(spark, root, t.page_facts),
        "query_facts": sync.query_table(spark, root, t.query_facts),
    }
    return sync.dedup_report(spark, tables)


# ---- panels, reports and exports ---------------------------------------------------------


def _tracked_panel(spark: SparkSession, tables_dir: str, frames=panels.DEFAULT_FRAMES) -> DataFrame:
    t = TableSet(spark, tables_dir)
    scheme = saved_scheme(t.topic_scheme)
    series = taxonomy.tracked_pages(taxonomy.group_membership(scheme, t.post_term_links))
    return panels.densify_panel(series, cal.fact_calendar(t.page_facts), t.page_facts, frames)


def _tracked_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest pageviews ``(page_id, date, value)`` of pages in some group."""
    t = TableSet(spark, tables_dir)
    scheme = saved_scheme(t.topic_scheme)
    pages = taxonomy.tracked_pages(taxonomy.group_membership(scheme, t.post_term_links))
    return facts.latest_metrics(t.page_facts, "pageviews", pages)


def densify_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked pages x calendar with newest pageviews and scroll events."""
    return _tracked_panel(spark, tables_dir)


def slice_panel(spark: SparkSession, tables_dir: str, group: str = "SOURDOUGH",
                start: str | None = "2022-01-01", end: str | None = "2022-12-31") -> DataFrame:
    """Pageviews of one group's members within an inclusive date range."""
    t = TableSet(spark, tables_dir)
    scheme = saved_scheme(t.topic_scheme)
    members = taxonomy.group_membership(scheme, t.post_term_links).where(F.col("grp") == group)
    panel = _tracked_panel(spark, tables_dir)
    return panels.slice_panel(panel, ["pageviews"], members, start, end)


def upsert_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pageviews panel after writing landed pageviews into it."""
    t = TableSet(spark, tables_dir)
    panel = _tracked_panel(spark, tables_dir, ("pageviews",))
    landed = reports.load_pageviews(t.traffic_reports, keep_landing=True)
    resolved = ingest.resolve_page_ids(landed, t.posts)
    return panels.upsert_series(panel, "pageviews", panels.latest_points(resolved, "pageviews"))


def merge_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of an older and a newer pageviews panel; the newer wins on its grid."""
    t = TableSet(spark, tables_dir)
    pv = t.page_facts.where(F.col("metric") == "pageviews")

    def panel(before: str | None, since: str | None, start: str, end: str) -> DataFrame:
        rows = pv
        if before is not None:
            rows = rows.where(F.col("date") < F.to_date(F.lit(before)))
        if since is not None:
            rows = rows.where(F.col("date") >= F.to_date(F.lit(since)))
        series = rows.select("page_id").distinct()
        return panels.densify_panel(series, cal.fixed_calendar(spark, start, end), t.page_facts, ("pageviews",))

    older = panel("2023-01-01", None, "2021-01-01", "2022-12-31")
    newer = panel(None, "2022-07-01", "2022-07-01", "2023-12-31")
    return panels.merge_panels(older, newer, "pageviews")


def snapshot_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the tracked-page panel under a name and load it back."""
    panel = _tracked_panel(spark, tables_dir)
    store = snapshots.SnapshotStore(spark, new_workspace(spark, "snapshot_panel"))
    store.save("  Daily_PV ", panel)
    return store.load("DAILY_PV", panel.schema)[0]


def _tracked_series(spark: SparkSession, tables_dir: str):
    t = TableSet(spark, tables_dir)
    scheme = saved_scheme(t.topic_scheme)
    series = taxonomy.tracked_pages(taxonomy.group_membership(scheme, t.post_term_links))
    return series, cal.fact_calendar(t.page_facts), t.page_facts


def panel_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frame and series, points with data; per frame, the span holding data
    (computed from the sparse facts, without densifying the panel)."""
    return panels.coverage_of_facts(*_tracked_series(spark, tables_dir))


def panel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and missing cells of the tracked-page panel (computed from the sparse facts)."""
    return panels.profile_of_facts(*_tracked_series(spark, tables_dir))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily score and subscore lines per group for charting."""
    return panels.chart_series(_trend_inputs(spark, tables_dir).daily)


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each tracked page's daily pageviews."""
    return panels.series_summary(_tracked_pageviews(spark, tables_dir))


def median_prefilter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running-median smoothing of each tracked page's observed pageviews."""
    return panels.median_prefilter(_tracked_pageviews(spark, tables_dir))


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median and sum of daily pageviews per page and month."""
    return panels.monthly_rollup(facts.latest_metrics(TableSet(spark, tables_dir).page_facts, "pageviews"))


def sum_pages(spark: SparkSession, tables_dir: str, group: str = "BAKING") -> DataFrame:
    """Unweighted daily pageviews of one group's member pages."""
    t = TableSet(spark, tables_dir)
    scheme = saved_scheme(t.topic_scheme)
    pages = taxonomy.group_membership(scheme, t.post_term_links).where(F.col("grp") == group).select("page_id").distinct()
    values = facts.latest_metrics(t.page_facts, "pageviews", pages)
    return panels.sum_pages(values, pages, cal.day_calendar(t.page_facts))


def export_chart_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write monthly scores as one JSON array per master; return the exported values."""
    # Materialised once: the JSON files and the returned rows share one computation.
    rows = checkpointed(export.chart_rows(trend.trend_index(_trend_inputs(spark, tables_dir))))
    export.write_chart_json(rows, new_workspace(spark, "export_chart_json"))
    return rows


def seasonal_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, weekly seasonal and residual parts of each group's daily score."""
    return seasonal.decompose(checkpointed(_trend_inputs(spark, tables_dir).daily))


def import_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the slug, page-term and term dimensions from the CMS tables."""
    t = TableSet(spark, tables_dir)
    out = new_workspace(spark, "import_taxonomy")
    return cms.import_taxonomy(t.posts, t.post_term_links, t.term_taxonomy, t.term_names, out)


def stream_report_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed traffic rows into page facts and return the facts after the stream."""
    t = TableSet(spark, tables_dir)
    root = new_workspace(spark, "stream_report_ingest")
    landing = f"{tables_dir.rstrip('/')}/traffic_reports*.parquet"
    report_stream.run_report_stream(spark, landing, t.posts, f"{root}/facts", f"{root}/checkpoint")
    return report_stream.stream_facts(spark, f"{root}/facts")


# ---- further trend views -------------------------------------------------------------------

def trend_forecast(spark: SparkSession, tables_dir: str, horizon: int = 28) -> DataFrame:
    """Next ``horizon`` days of each group's blended score: the last weekly-trend
    level plus the weekday's seasonal term."""
    return seasonal.forecast(seasonal.decompose(checkpointed(_trend_inputs(spark, tables_dir).daily)), horizon)


def search_trend_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly median share of search interest alone per group: ``(grp, master,
    month, score, subscore)`` from search totals, on days with search data."""
    inputs = _trend_inputs(spark, tables_dir)
    totals = inputs.search_totals.join(F.broadcast(inputs.groups.select("grp", "master", "leaf")), "grp")
    shares = scoring.with_shares(totals).select("grp", "master", "date", "score", "subscore")
    return scoring.monthly(shares, ["grp", "master"], ["score", "subscore"], "median")


def sync_facts_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sync in PULL mode: reload every landed day whatever is stored, so
    restated reports replace stored values; return the compacted page facts."""
    t = TableSet(spark, tables_dir)
    root = new_workspace(spark, "sync_facts_pull")
    pages = sync.page_table(spark, root, t.page_facts)
    queries = sync.query_table(spark, root, t.query_facts)
    sync.sync_facts(pages, queries, t.traffic_reports, t.search_reports, t.posts, SYNC_AS_OF, "PULL")
    return pages.newest()


def top_search_queries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` matching queries per group and month by impressions: a report of
    which searches carry each topic's search interest."""
    inputs = _trend_inputs(spark, tables_dir)
    return search.top_queries(inputs.query_facts, inputs.groups, inputs.calendar, k)


def forecast_backtest(spark: SparkSession, tables_dir: str, horizon: int = 28) -> DataFrame:
    """Held-out accuracy of the score forecast per group: the last ``horizon``
    days forecast from the earlier ones, against a naive last-value forecast."""
    # The daily scores (groups x days) are read three times; they are saved once.
    return seasonal.backtest(checkpointed(_trend_inputs(spark, tables_dir).daily), horizon)


# ---- publishing, reloading and reviewing -----------------------------------------------------

def trends_from_reports(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2016, 1, 1)) -> DataFrame:
    """First load of a new site: fill empty fact tables from the landed reports and score the landed months."""
    t = TableSet(spark, tables_dir)
    root = new_workspace(spark, "trends_from_reports")
    pages, queries = sync.page_table(spark, root), sync.query_table(spark, root)
    sync.sync_facts(pages, queries, t.traffic_reports, t.search_reports, t.posts, SYNC_AS_OF, "SYNC", start)
    inputs = trend.TrendInputs(pages.rows(), queries.rows(), t.post_term_links, saved_scheme(t.topic_scheme))
    return trend.save_trend_index(inputs, snapshots.SnapshotStore(spark, f"{root}/trends"))


def publish_period_trends(
        spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2022, 1, 1), end: dt.date = dt.date(2023, 11, 13),
        groups: tuple[str, ...] = ("SOURDOUGH", "BANANA BREAD", "COLD BREW", "ESPRESSO"),
        export_from: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Score one period, save its daily and monthly tables, and export ``groups`` from ``export_from`` on for charts."""
    root = new_workspace(spark, "publish_period_trends")
    inputs = _trend_inputs(spark, tables_dir, TrendSettings(start=start, end=end))
    months = history.publish_trends(inputs, snapshots.SnapshotStore(spark, f"{root}/trends"))
    chosen = F.col("grp").isin(*groups) & F.col("month").between(F.lit(export_from), F.lit(end))
    export.write_chart_json(export.chart_rows(months.where(chosen)), f"{root}/charts")
    return months.withColumn("exported", chosen)


def update_trend_history(spark: SparkSession, tables_dir: str, added: str = "DRINKS") -> DataFrame:
    """A saved trend history up to mid-2023, updated by the scores of 2023 after the topics under ``added`` came in."""
    t = TableSet(spark, tables_dir)
    store = snapshots.SnapshotStore(spark, new_workspace(spark, "update_trend_history"))
    scheme = saved_scheme(t.topic_scheme)

    def scores(topics: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
        return trend.trend_index(trend.TrendInputs(t.page_facts, t.query_facts, t.post_term_links, topics, TrendSettings(start=start, end=end)))

    before = scheme.where((F.col("grp") != added) & (F.col("master") != added))
    store.save("trend_history", scores(before, dt.date(2021, 1, 1), dt.date(2023, 6, 30)))
    return history.update_history(store, scores(scheme, dt.date(2023, 1, 1), dt.date(2023, 12, 31)))


def reload_week(spark: SparkSession, tables_dir: str, end: dt.date = dt.date(2023, 12, 31), days_back: int = 7) -> DataFrame:
    """Pull the days up to ``end`` again from the landed reports and list what changed in the facts."""
    t = TableSet(spark, tables_dir)
    root = new_workspace(spark, "reload_week")
    pages = sync.page_table(spark, root, t.page_facts)
    queries = sync.query_table(spark, root, t.query_facts)
    return sync.reload_days(pages, queries, t.traffic_reports, t.search_reports, t.posts, end - dt.timedelta(days=days_back), end)


def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every landed report row; rows that found no page are saved apart."""
    t = TableSet(spark, tables_dir)
    return landing.landing_audit(t.traffic_reports, t.search_reports, t.posts)[0]


def page_affinity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member pages of each group ranked by how well the group's profile describes them."""
    return review.page_affinity_report(cosine_affinity(spark, tables_dir), TableSet(spark, tables_dir).posts)


def missed_search_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly search clicks of each page beside those usual at its positions."""
    t = TableSet(spark, tables_dir)
    return review.missed_search_clicks(t.page_facts, t.posts)


def uncovered_search_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the searches that no topic covers, by month."""
    t = TableSet(spark, tables_dir)
    return review.uncovered_search_demand(t.query_facts, taxonomy.scheme_groups(saved_scheme(t.topic_scheme)))


def candidate_topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that mark a group's pages although the group doesn't use them yet."""
    t = TableSet(spark, tables_dir)
    scheme = saved_scheme(t.topic_scheme)
    members = taxonomy.group_membership(scheme, t.post_term_links)
    return review.candidate_topic_terms(scheme, t.post_term_links, members, t.term_taxonomy, t.term_names)


# ---- how interest develops -------------------------------------------------------------------

def rising_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which topics gain or lose interest from year to year, with the season taken out."""
    inputs = _trend_inputs(spark, tables_dir)
    return interest.rising_topics(checkpointed(trend.trend_index(inputs)), inputs.groups)


def trend_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each page adds to its topics' share of page traffic, against the month before."""
    inputs = _trend_inputs(spark, tables_dir)
    return interest.trend_drivers(checkpointed(inputs.totals), inputs.weights, inputs.filtered, TableSet(spark, tables_dir).posts)


def topic_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time spent, bounces and exits per topic and month."""
    inputs = _trend_inputs(spark, tables_dir)
    return interest.topic_engagement(inputs.page_facts, inputs.membership, inputs.groups, inputs.calendar)


def article_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of each topic's articles by their age."""
    inputs = _trend_inputs(spark, tables_dir)
    return interest.article_lifespan(inputs.page_facts, inputs.membership, inputs.calendar)


def topic_charts(spark: SparkSession, tables_dir: str, start: str = "2023-01-01", end: str = "2023-11-13") -> DataFrame:
    """One chart per topic with its page traffic, search interest and score."""
    inputs = _trend_inputs(spark, tables_dir)
    measures = {"traffic": inputs.totals.withColumnRenamed("total", "value"), "search": inputs.search_totals.withColumnRenamed("total", "value"),
                "score": inputs.daily.withColumnRenamed("score", "value")}
    return interest.topic_charts(measures, inputs.groups, inputs.calendar, start, end)


def nightly_trend_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the missing days, score all months again, replace the published scores and list how they moved."""
    t = TableSet(spark, tables_dir)
    root = new_workspace(spark, "nightly_trend_update")
    published = snapshots.SnapshotStore(spark, f"{root}/trends")
    pages, queries = sync.page_table(spark, root, t.page_facts), sync.query_table(spark, root, t.query_facts)
    scheme = saved_scheme(t.topic_scheme)
    trend.save_trend_index(trend.TrendInputs(t.page_facts, t.query_facts, t.post_term_links, scheme), published)
    return history.update_trends(pages, queries, published, t.traffic_reports, t.search_reports, t.posts, t.post_term_links, scheme, SYNC_AS_OF)
