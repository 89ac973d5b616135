"""Incremental refresh of stored panels.

A snapshot is reused only while it is still valid: same calendar, same frame
(and, for search totals, the same group set) and the same largest fact
version. For a valid page panel only series missing from the snapshot are
computed; otherwise everything is recomputed. Either way the refreshed panel
is saved again, and the result equals a full recompute on the current facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicpulse.operators.panels import densify_panel, newest_frames, on_grid
from topicpulse.operators.search import search_attribution
from topicpulse.sources.snapshots import SnapshotStore

PAGE_PANEL = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("date", T.DateType()), T.StructField("value", T.DoubleType()),
])
SEARCH_PANEL = T.StructType([
    T.StructField("grp", T.StringType()), T.StructField("date", T.DateType()), T.StructField("total", T.DoubleType()),
])


def panel_meta(calendar: DataFrame, facts: DataFrame, frame: str, groups: DataFrame | None = None) -> dict:
    """What a snapshot must match to be reused: calendar bounds, frame, largest
    fact version and, optionally, the sorted group names (one small row)."""
    cal = calendar.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    top = facts.agg(F.max("seq").alias("max_seq"))
    stats = cal.crossJoin(top)
    if groups is not None:
        stats = stats.crossJoin(groups.agg(F.array_sort(F.collect_set("grp")).alias("groups")))
    row = stats.first().asDict()
    meta = {"first": str(row["first"]), "last": str(row["last"]), "frame": frame, "max_seq": row["max_seq"]}
    if groups is not None:
        meta["groups"] = list(row["groups"])
    return meta


def page_panel(series: DataFrame, calendar: DataFrame, page_facts: DataFrame, frame: str) -> DataFrame:
    """``(page_id, date, value)``: one frame of the dense page panel."""
    return densify_panel(series, calendar, page_facts, (frame,)).withColumnRenamed(frame, "value")


def extended_panel(saved: DataFrame, series: DataFrame, calendar: DataFrame, page_facts: DataFrame, frame: str) -> DataFrame:
    """The panel of ``series``, taken from ``saved`` for the series in it and computed for the others.

    ``saved`` covers the same days, so its cells with a value say all about its series.
    """
    wanted = series.select("page_id").distinct()
    kept = saved.where(F.col("value").isNotNull()).join(wanted, "page_id", "left_semi")
    new_series = wanted.join(saved.select("page_id").distinct(), "page_id", "left_anti")
    added = newest_frames(page_facts.join(new_series, "page_id", "left_semi"), (frame,)).withColumnRenamed(frame, "value")
    return on_grid(wanted, calendar, kept.unionByName(added))


def refresh_panel(snapshots: SnapshotStore, name: str, series: DataFrame, calendar: DataFrame,
                  page_facts: DataFrame, frame: str = "pageviews") -> DataFrame:
    """Refresh the saved page panel ``name`` and return it as saved."""
    meta = panel_meta(calendar, page_facts, frame)
    saved, saved_meta = snapshots.load(name, PAGE_PANEL)
    if saved_meta == meta:
        panel = extended_panel(saved, series, calendar, page_facts, frame)
    else:
        panel = page_panel(series, calendar, page_facts, frame)
    snapshots.save(name, panel, meta)
    return snapshots.load(name, PAGE_PANEL)[0]


def save_search_panel(snapshots: SnapshotStore, name: str, query_facts: DataFrame, groups: DataFrame,
                      calendar: DataFrame, frame: str = "impressions") -> None:
    """Compute and save search totals per group and day with their metadata."""
    totals = search_attribution(query_facts, groups, calendar, frame)
    snapshots.save(name, totals, panel_meta(calendar, query_facts, frame, groups))


def refresh_search_panel(snapshots: SnapshotStore, name: str, query_facts: DataFrame, groups: DataFrame,
                         calendar: DataFrame, frame: str = "impressions") -> DataFrame:
    """Refresh saved search totals: reuse them only if calendar, frame, group set
    and largest fact version all match; return the panel as saved."""
    meta = panel_meta(calendar, query_facts, frame, groups)
    saved, saved_meta = snapshots.load(name, SEARCH_PANEL)
    if saved_meta == meta:
        return saved
    snapshots.save(name, search_attribution(query_facts, groups, calendar, frame), meta)
    return snapshots.load(name, SEARCH_PANEL)[0]
