"""Reports on how interest develops, on small built rows and against the scores they explain."""

from __future__ import annotations

import datetime as dt

from compare import diff_rows
from conftest import rows_of
from pyspark.sql import functions as F

from topicpulse import jobs
from topicpulse.functions.calendar import fixed_calendar
from topicpulse.operators import interest
from topicpulse.plans import history, sync
from topicpulse.session import new_workspace
from topicpulse.sources.scheme import load_scheme
from topicpulse.sources.snapshots import SnapshotStore
from topicpulse.sources.tables import PAGE_FACTS, TableSet


def facts(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], PAGE_FACTS)


def test_a_repeating_season_is_no_trend(spark):
    def months(grp, by_year):
        return [(grp, dt.date(year, month, 1), score) for year, scores in by_year.items() for month, score in scores.items()]

    rows = [*months("A", {2021: {1: 1.0, 7: 9.0}, 2022: {1: 1.0, 7: 9.0}, 2023: {1: 1.0, 7: None}}), *months("B", {2021: {1: 1.0, 2: 5.0}, 2023: {1: 5.0, 2: 4.0}})]
    groups = spark.createDataFrame([("A", "M"), ("B", "M"), ("C", "M")], "grp string, master string")
    got = interest.rising_topics(spark.createDataFrame(rows, "grp string, month date, score double"), groups)
    assert rows_of(got) == [("A", "M", 4, 0, 0, 0.0), ("B", "M", 2, 1, 1, 0.75), ("C", "M", 0, 0, 0, None)]


def test_rates_are_means_over_sessions(spark):
    day, other = dt.date(2023, 1, 5), dt.date(2023, 1, 6)
    rows = [(1, "sessions", day, 5.0), (1, "sessions", day, 1.0), (1, "bounceRate", day, 100.0), (2, "sessions", day, 3.0), (2, "bounceRate", day, 20.0),
            (2, "sessions", other, None), (2, "bounceRate", other, 99.0), (2, "exitRate", other, 7.0), (2, "pageviews", other, 4.0), (3, "sessions", day, 50.0)]
    members = spark.createDataFrame([("A", 1), ("A", 2), ("B", 2)], "grp string, page_id long")
    groups = spark.createDataFrame([("A",), ("B",), ("C",)], "grp string")
    got = interest.topic_engagement(facts(spark, rows), members, groups, fixed_calendar(spark, "2023-01-05", "2023-01-06"))
    month = dt.date(2023, 1, 1)
    assert rows_of(got) == [("A", month, 4.0, None, 40.0, 7.0), ("B", month, 3.0, None, 20.0, 7.0), ("C", month, 0.0, None, None, None)]


def test_articles_count_for_the_ages_they_reached(spark):
    first = dt.date(2023, 1, 1)

    def seen(page, day, value):
        return page, "pageviews", first + dt.timedelta(days=day), value

    # Page 1 may be older than the calendar; page 4 is not yet 30 days old; page 3 is seen on its first day only.
    rows = [seen(1, 29, 5.0), seen(2, 29, 0.0), seen(2, 30, 2.0), seen(2, 59, 3.0), seen(2, 60, 4.0), seen(3, 40, 1.0), seen(3, 41, None), seen(4, 71, 9.0)]
    members = spark.createDataFrame([("A", p) for p in (1, 2, 3, 4, 5)] + [("B", 3)], "grp string, page_id long")
    got = interest.article_lifespan(facts(spark, rows), members, fixed_calendar(spark, "2023-01-01", "2023-04-10"))
    assert rows_of(got) == [("A", 0, 2, 6.0, 3.0), ("A", 1, 2, 4.0, 2.0), ("B", 0, 1, 1.0, 1.0), ("B", 1, 1, 0.0, 0.0)]


def test_drivers_add_up_to_the_score(spark, sf_small):
    drivers = jobs.trend_drivers(spark, sf_small).cache()
    scores = jobs.share_of_all(spark, sf_small).groupBy("grp", F.trunc("date", "month").alias("month")).agg(F.avg("score").alias("score"))
    sums = drivers.groupBy("grp", "month").agg(F.sum("points").alias("points"))
    off = scores.where("score is not null").join(sums, ["grp", "month"], "left").where("abs(score - coalesce(points, 0)) > 1e-6")
    assert off.isEmpty() and drivers.count() == drivers.select("grp", "month", "page_id").distinct().count() > 0
    earlier = drivers.select("grp", "page_id", F.add_months("month", 1).alias("month"), F.col("points").alias("then"))
    assert drivers.join(earlier, ["grp", "page_id", "month"]).where("abs(previous - then) > 1e-9").isEmpty()


def test_lines_of_a_chart_share_their_days(spark):
    days = [dt.date(2023, 1, d) for d in (1, 2, 3)]
    measures = {"search": spark.createDataFrame([("A", days[1], 0.0), ("A", days[2], 3.0)], "grp string, date date, value double")}
    groups = spark.createDataFrame([("A",), ("B",)], "grp string")
    got = interest.topic_charts(measures, groups, fixed_calendar(spark, "2023-01-01", "2023-01-03"), "2022-01-01", "2023-01-02")
    assert rows_of(got.na.fill(-1.0)) == [("A", "search A", days[0], -1.0), ("A", "search A", days[1], 0.0), ("B", "search B", days[0], -1.0), ("B", "search B", days[1], -1.0)]


def test_a_second_nightly_run_moves_nothing(spark, sf_small):
    t = TableSet(spark, sf_small)
    root = new_workspace(spark, "t-nightly")
    pages, queries = sync.page_table(spark, root, t.page_facts), sync.query_table(spark, root, t.query_facts)
    published = SnapshotStore(spark, f"{root}/trends")
    once, twice = ([tuple(r) for r in history.update_trends(pages, queries, published, t.traffic_reports, t.search_reports, t.posts, t.post_term_links,
                                                            load_scheme(t.topic_scheme), "2024-01-31").collect()] for _ in range(2))
    assert all(r[3] is None and r[4] is None for r in once)
    assert diff_rows([r[:3] + r[5:] for r in once], [r[:5] for r in twice]) == [] == diff_rows([r[3:5] for r in twice], [r[5:] for r in twice])
    assert len(once) == len(twice) > 0
