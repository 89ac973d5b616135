"""Published trend tables: scores of a chosen period, and a history that newer periods update."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicpulse.operators.scoring import monthly
from topicpulse.plans.sync import sync_facts
from topicpulse.plans.trend import TrendInputs, save_trend_index
from topicpulse.sources.fact_table import FactTable
from topicpulse.sources.snapshots import SnapshotStore

TREND_MONTHS = "grp string, master string, month date, score double, subscore double"


def publish_trends(inputs: TrendInputs, store: SnapshotStore) -> DataFrame:
    """Save the daily trend table, then the monthly one made from it; returns the saved monthly rows."""
    daily, settings = inputs.daily, {k: str(v) for k, v in vars(inputs.settings).items()}
    store.save("trend_daily", daily, settings)
    saved = store.load("trend_daily", daily.schema)[0]
    months = monthly(saved, ["grp", "master"], ["score", "subscore"], inputs.settings.monthly).select(
        "grp", "master", "month", "score", "subscore")
    store.save("trend_monthly", months, settings)
    return store.load("trend_monthly", months.schema)[0]


def merge_months(history: DataFrame, update: DataFrame) -> DataFrame:
    """``(grp, master, month, score, subscore)`` for every group and month of either table.

    Where the update has a group and month, its scores stand, even if NULL; elsewhere
    the history's do. Merging the same update again changes nothing.
    """
    both = history.withColumn("_newer", F.lit(False)).unionByName(update.withColumn("_newer", F.lit(True)))
    groups = both.groupBy("grp").agg(F.max_by("master", "_newer").alias("master"))
    scores = both.groupBy("grp", "month").agg(F.max_by(F.struct("score", "subscore"), "_newer").alias("_scores"))
    # Groups x months: as large as the published table itself.
    grid = groups.crossJoin(F.broadcast(both.select("month").distinct()))
    return grid.join(scores, ["grp", "month"], "left").select("grp", "master", "month", "_scores.score", "_scores.subscore")


def update_history(store: SnapshotStore, update: DataFrame, name: str = "trend_history") -> DataFrame:
    """Replace the saved history by its merge with ``update``; returns the saved rows."""
    merged = merge_months(store.load(name, update.schema)[0], update)
    store.save(name, merged)
    return store.load(name, merged.schema)[0]


def update_trends(pages: FactTable, queries: FactTable, published: SnapshotStore, traffic: DataFrame, search: DataFrame, posts: DataFrame,
                  links: DataFrame, scheme: DataFrame, as_of: dt.date | str, name: str = "trend_monthly") -> DataFrame:
    """The regular run: load missing days, score all months anew and publish them.

    Returns ``(grp, master, month, old_score, old_subscore, score, subscore)``, the old ones as published
    before, NULL for new months. A run without new reports adds no fact and moves no score.
    """
    old = published.load(name, T.StructType.fromDDL(TREND_MONTHS))[0].select(
        "grp", "month", F.col("score").alias("old_score"), F.col("subscore").alias("old_subscore"))
    sync_facts(pages, queries, traffic, search, posts, as_of)
    new = save_trend_index(TrendInputs(pages.rows(), queries.rows(), links, scheme), published, name)
    return new.join(old, ["grp", "month"], "left").select("grp", "master", "month", "old_score", "old_subscore", "score", "subscore")
