"""Invariants of the trend pipeline on the sf0.01 tables, and plan checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topicpulse import jobs
from topicpulse.plans import trend
from topicpulse.session import scale_settings
from topicpulse.sources.scheme import saved_scheme
from topicpulse.sources.tables import TableSet


@pytest.fixture(scope="module")
def inputs(spark, sf_mid):
    t = TableSet(spark, sf_mid)
    return trend.TrendInputs(t.page_facts, t.query_facts, t.post_term_links, saved_scheme(t.topic_scheme))


@pytest.mark.parametrize("job", ["inverse_weights", "cosine_weights"])
def test_unpinned_weights_sum_to_one(spark, sf_mid, inputs, job):
    w = getattr(jobs, job)(spark, sf_mid).join(inputs.membership.select("grp", "page_id", "pinned"), ["grp", "page_id"])
    sums = w.where(~F.col("pinned")).groupBy("page_id").agg(F.sum("weight").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    assert w.where(F.col("pinned") & (F.col("weight") != 1.0)).count() == 0


def test_leaf_scores_sum_to_100(inputs):
    shares = jobs.scoring.with_shares(inputs.totals)
    sums = shares.where("leaf").groupBy("date").agg(F.sum("score").alias("s"), F.count("score").alias("n"))
    defined = sums.where(F.col("n") > 0)
    assert defined.count() > 0
    assert defined.where(F.abs(F.col("s") - 100.0) > 1e-6).count() == 0


def test_attribution_conserves_matched_value(spark, sf_mid, inputs):
    t = TableSet(spark, sf_mid)
    matched = jobs.search.match_queries(t.query_facts.select("query"), inputs.groups).select("query").distinct()
    values = jobs.search.query_values(t.query_facts).join(matched, "query", "left_semi").join(
        F.broadcast(inputs.calendar), "date", "left_semi")
    want = {r.date: r.s for r in values.groupBy("date").agg(F.sum("value").alias("s")).collect()}
    got = {r.date: r.s for r in inputs.search_totals.groupBy("date").agg(F.sum("total").alias("s")).collect()}
    assert set(want) <= set(got)
    for d, s in got.items():
        assert s == pytest.approx(want.get(d, 0.0), rel=1e-9, abs=1e-9)


def test_result_does_not_depend_on_partitioning(spark, sf_mid):
    t = TableSet(spark, sf_mid)
    scheme = saved_scheme(t.topic_scheme)
    base = trend.trend_index(trend.TrendInputs(t.page_facts, t.query_facts, t.post_term_links, scheme))
    shuffled = trend.trend_index(trend.TrendInputs(
        t.page_facts.repartition(13, "date"), t.query_facts.repartition(5), t.post_term_links.repartition(7), scheme))
    a = sorted(tuple(r) for r in base.collect())
    b = sorted(tuple(r) for r in shuffled.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        for u, v in zip(x[3:], y[3:]):
            assert (u is None and v is None) or u == pytest.approx(v, rel=1e-9)


def test_flagship_plan_is_jvm_only_with_pushdown(inputs):
    df = trend.trend_index(inputs)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_op not in plan
    assert "CartesianProduct" not in plan
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,impressions)" in plan
    assert "ReadSchema: struct<query:string>" in plan


def test_scale_settings():
    s = scale_settings(100 * 1024 ** 4)
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(s["spark.sql.shuffle.partitions"]) == 819200
