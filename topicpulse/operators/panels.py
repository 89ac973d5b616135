"""Panels: series x calendar grids with one column per measure ("frame").

A panel is a DataFrame ``(series, date, <frame columns>)``. Facts stay sparse
until a dense grid is asked for; the grid is the series crossed with the
broadcast calendar, which is bounded by the date range, and is filled in after
the last shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicpulse.operators.ingest import LANDING_ORDER, winning_rows

DEFAULT_FRAMES = ("pageviews", "scroll_events")
# Half-width of the running-median window, in observed points.
MEDIAN_HALF_WIDTH = 3


def newest_frames(page_facts: DataFrame, metrics: tuple[str, ...] = DEFAULT_FRAMES) -> DataFrame:
    """``(page_id, date, <metric>...)``: newest value of each metric per page and day."""
    rows = page_facts.where(F.col("metric").isin(list(metrics))).select("page_id", "date", "metric", "seq", "value")

    def newest_of(m: str) -> F.Column:
        hit = F.col("metric") == m
        return F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("seq"))).alias(m)

    return rows.groupBy("page_id", "date").agg(*[newest_of(m) for m in metrics])


def densify_panel(series: DataFrame, calendar: DataFrame, page_facts: DataFrame,
                  frames: tuple[str, ...] = DEFAULT_FRAMES) -> DataFrame:
    """One row per series (``page_id``) and calendar day with the newest value of
    each frame's metric, NULL where there is no row or the newest value is NULL."""
    pages = series.select("page_id").distinct()
    return on_grid(pages, calendar, newest_frames(page_facts.join(pages, "page_id", "left_semi"), frames))


def on_grid(series: DataFrame, calendar: DataFrame, cells: DataFrame) -> DataFrame:
    """Every series (``page_id``) on every calendar day, with the values of ``cells
    (page_id, date, <frames>)``, one row per page and day, and NULL where there is none.

    The cells of a page are gathered first and its other days are added after the
    join, so the shuffles carry the cells only and never the dense grid.
    """
    frames = [c for c in cells.columns if c not in ("page_id", "date")]
    days = calendar.agg(F.collect_list("date").alias("days"))
    known = (cells.join(F.broadcast(calendar.select("date")), "date", "left_semi")
             .groupBy("page_id").agg(F.collect_list(F.struct("date", *frames)).alias("known")))
    # Zipped with empty lists, the days without a cell get NULL in every frame.
    none = [F.array().cast(T.ArrayType(cells.schema[f].dataType)).alias(f) for f in frames]
    gap_days = F.array_except("days", F.coalesce(F.col("known")["date"], F.array().cast("array<date>")))
    filled = (series.select("page_id").distinct().join(known, "page_id", "left").crossJoin(F.broadcast(days))
              .select("page_id", "known", gap_days.alias("date"))
              .select("page_id", F.coalesce("known", F.array()).alias("known"), F.arrays_zip("date", *none).alias("gaps")))
    return filled.select("page_id", F.inline(F.sort_array(F.concat("known", "gaps"))))


def slice_panel(panel: DataFrame, frames: list[str] | None = None, series: DataFrame | None = None,
                start: str | None = None, end: str | None = None) -> DataFrame:
    """Select frames, series (a frame of ``page_id``) and an inclusive date range;
    either bound may be given alone."""
    out = panel
    if series is not None:
        out = out.join(series.select("page_id").distinct(), "page_id", "left_semi")
    if start is not None:
        out = out.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col("date") <= F.to_date(F.lit(end)))
    keep = list(frames) if frames is not None else [c for c in panel.columns if c not in ("page_id", "date")]
    return out.select("page_id", "date", *keep)


def upsert_series(panel: DataFrame, frame: str, points: DataFrame) -> DataFrame:
    """Write ``points (page_id, date, value)`` into one frame of a panel.

    Each point overwrites its cell, even with NULL; points for unknown series or
    dates off the calendar are dropped. A frame the panel lacks is created
    (empty) first. Other frames are unchanged.
    """
    if frame not in panel.columns:
        panel = panel.withColumn(frame, F.lit(None).cast("double"))
    hits = points.select("page_id", "date", F.col("value").alias("_new"), F.lit(True).alias("_hit"))
    merged = panel.join(hits, ["page_id", "date"], "left")
    return merged.withColumn(frame, F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(frame))).drop("_new", "_hit")


def latest_points(rows: DataFrame, value_col: str) -> DataFrame:
    """``(page_id, date, value)``: per page and day, the landed row with the latest
    landed_at, then largest file_id, then largest row_no."""
    picked = winning_rows(rows.select("page_id", "date", *LANDING_ORDER, F.col(value_col).alias("value")),
                          ["page_id", "date"])
    return picked.select("page_id", "date", "value")


def merge_panels(first: DataFrame, second: DataFrame, frame: str) -> DataFrame:
    """Union the series and dates of two dense panels; the second wins on its whole grid.

    A cell on the second panel's grid (one of its series on one of its dates)
    takes its value even if NULL; other cells take the first panel's value, NULL
    where it has none.
    """
    series = first.select("page_id").union(second.select("page_id")).distinct()
    dates = first.select("date").union(second.select("date")).distinct()
    b_series = second.select("page_id").distinct().withColumn("_in_b_series", F.lit(True))
    b_dates = second.select("date").distinct().withColumn("_in_b_dates", F.lit(True))
    grid = series.crossJoin(F.broadcast(dates))
    a = first.select("page_id", "date", F.col(frame).alias("_a"))
    b = second.select("page_id", "date", F.col(frame).alias("_b"))
    merged = (
        grid.join(b_series, "page_id", "left")
        .join(F.broadcast(b_dates), "date", "left")
        .join(b, ["page_id", "date"], "left")
        .join(a, ["page_id", "date"], "left")
    )
    on_b = F.coalesce(F.col("_in_b_series") & F.col("_in_b_dates"), F.lit(False))
    return merged.select("page_id", "date", F.when(on_b, F.col("_b")).otherwise(F.col("_a")).alias(frame))


def _long(panel: DataFrame, frames: tuple[str, ...]) -> DataFrame:
    return panel.unpivot(["page_id", "date"], list(frames), "frame", "value")


def panel_coverage(panel: DataFrame, frames: tuple[str, ...] = DEFAULT_FRAMES) -> DataFrame:
    """Per frame and series: ``n_points`` non-NULL cells; per frame, the first and
    last date holding data over all series."""
    long = _long(panel, frames)
    points = long.groupBy("frame", "page_id").agg(F.count("value").alias("n_points"))
    has = F.col("value").isNotNull()
    span = long.groupBy("frame").agg(
        F.min(F.when(has, F.col("date"))).alias("first_date"), F.max(F.when(has, F.col("date"))).alias("last_date")
    )
    return points.join(F.broadcast(span), "frame").select("frame", "page_id", "n_points", "first_date", "last_date")


def panel_profile(panel: DataFrame, frames: tuple[str, ...] = DEFAULT_FRAMES) -> DataFrame:
    """Per frame: numbers of series and dates, the calendar's first and last date,
    and the frame's NULL cells."""
    shape = panel.agg(
        F.count_distinct("page_id").alias("n_series"), F.count_distinct("date").alias("n_dates"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )
    missing = _long(panel, frames).groupBy("frame").agg(F.count_if(F.col("value").isNull()).alias("n_missing"))
    return missing.crossJoin(F.broadcast(shape)).select(
        "frame", "n_series", "n_dates", "first_date", "last_date", "n_missing"
    )


def chart_series(daily: DataFrame, frames: tuple[str, ...] = ("score", "subscore"), series_col: str = "grp",
                 grouping: str = "byframe") -> DataFrame:
    """Chart lines ``(panel, line, date, value)`` with ``line = '<frame> <series>'``;
    NULL values kept. ``byframe`` makes one panel per frame, ``byseries`` one
    panel per series."""
    if grouping not in ("byframe", "byseries"):
        raise ValueError("grouping must be 'byframe' or 'byseries'")
    long = daily.unpivot([series_col, "date"], list(frames), "frame", "value")
    panel = F.col("frame") if grouping == "byframe" else F.col(series_col)
    return long.select(panel.alias("panel"), F.concat_ws(" ", "frame", series_col).alias("line"), "date", "value")


def series_summary(values: DataFrame) -> DataFrame:
    """Per series, over its non-NULL values ``(page_id, date, value)``: non-zero
    count, mean, median, population deviation, extremes and the earliest date of
    each. Series without a non-zero value give no row."""
    obs = values.where(F.col("value").isNotNull())
    return (
        obs.groupBy("page_id")
        .agg(
            F.count_if(F.col("value") != 0).alias("n_nonzero"),
            F.avg("value").alias("mean"),
            F.median("value").alias("median"),
            F.stddev_pop("value").alias("stddev"),
            F.max("value").alias("max_value"),
            F.min_by("date", F.struct(-F.col("value"), F.col("date"))).alias("max_date"),
            F.min("value").alias("min_value"),
            F.min_by("date", F.struct(F.col("value"), F.col("date"))).alias("min_date"),
        )
        .where(F.col("n_nonzero") > 0)
    )


def median_prefilter(values: DataFrame, half_width: int = MEDIAN_HALF_WIDTH) -> DataFrame:
    """Centred running median over each series' observed points (non-NULL values
    in date order), using up to ``half_width`` points on each side."""
    obs = values.where(F.col("value").isNotNull())
    w = Window.partitionBy("page_id").orderBy("date").rowsBetween(-half_width, half_width)
    return obs.select("page_id", "date", "value", F.percentile("value", 0.5).over(w).alias("smoothed"))


def prefilter_moves(smoothed: DataFrame) -> DataFrame:
    """``(page_id, n_points, n_moved)``: per series, the points the running median
    moved by more than the series' mean smoothed value (input: the output of
    ``median_prefilter``)."""
    w = Window.partitionBy("page_id")
    moved = F.abs(F.col("value") - F.col("smoothed")) > F.avg("smoothed").over(w)
    return smoothed.withColumn("moved", moved).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_if("moved").alias("n_moved"))


def monthly_rollup(values: DataFrame) -> DataFrame:
    """Per page and month with a row: mean and median of non-NULL values (NULL if
    none) and their sum (0 if none)."""
    return (
        values.withColumn("month", F.trunc("date", "month"))
        .groupBy("page_id", "month")
        .agg(F.avg("value").alias("mean"), F.median("value").alias("median"),
             F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"))
    )


def sum_pages(values: DataFrame, pages: DataFrame, calendar: DataFrame, prefilter: bool = False) -> DataFrame:
    """``(date, total)``: unweighted daily sum over a page list, NULL values skipped,
    0 on calendar days without data. A page listed twice counts twice. With
    ``prefilter`` each page's series is replaced by its running median first."""
    if prefilter:
        values = median_prefilter(values).select("page_id", "date", F.col("smoothed").alias("value"))
    listed = values.where(F.col("value").isNotNull()).join(pages.select("page_id"), "page_id")
    sums = listed.groupBy("date").agg(F.sum("value").alias("total"))
    return calendar.select("date").join(sums, "date", "left").select(
        "date", F.coalesce("total", F.lit(0.0)).alias("total")
    )


def _observed(series: DataFrame, calendar: DataFrame, page_facts: DataFrame, frames: tuple[str, ...]) -> DataFrame:
    """Non-NULL newest cells ``(frame, page_id, date)`` of the dense panel, without building it."""
    pages = series.select("page_id").distinct()
    values = newest_frames(page_facts.join(pages, "page_id", "left_semi"), frames).join(
        F.broadcast(calendar.select("date")), "date", "left_semi"
    )
    return _long(values, frames).where(F.col("value").isNotNull()).select("frame", "page_id", "date")


def coverage_of_facts(series: DataFrame, calendar: DataFrame, page_facts: DataFrame,
                      frames: tuple[str, ...] = DEFAULT_FRAMES) -> DataFrame:
    """``panel_coverage`` of the dense panel of ``series`` x ``calendar``, computed
    from the sparse facts: only observed cells are touched."""
    observed = _observed(series, calendar, page_facts, frames)
    points = observed.groupBy("frame", "page_id").agg(F.count("date").alias("n_points"))
    span = observed.groupBy("frame").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    names = series.sparkSession.createDataFrame([(f,) for f in frames], "frame string")
    grid = F.broadcast(names).crossJoin(series.select("page_id").distinct())
    return (
        grid.join(points, ["frame", "page_id"], "left")
        .join(F.broadcast(span), "frame", "left")
        .select("frame", "page_id", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
                "first_date", "last_date")
    )


def profile_of_facts(series: DataFrame, calendar: DataFrame, page_facts: DataFrame,
                     frames: tuple[str, ...] = DEFAULT_FRAMES) -> DataFrame:
    """``panel_profile`` of the dense panel of ``series`` x ``calendar``, computed
    from the sparse facts: missing cells are the grid size minus observed cells."""
    n_series = series.select("page_id").distinct().agg(F.count(F.lit(1)).alias("n_series"))
    days = calendar.agg(F.count(F.lit(1)).alias("n_dates"), F.min("date").alias("first_date"),
                        F.max("date").alias("last_date"))
    shape = n_series.crossJoin(days)
    observed = _observed(series, calendar, page_facts, frames).groupBy("frame").agg(F.count(F.lit(1)).alias("n_obs"))
    names = series.sparkSession.createDataFrame([(f,) for f in frames], "frame string")
    return (
        names.crossJoin(F.broadcast(shape))
        .join(F.broadcast(observed), "frame", "left")
        .select("frame", "n_series", "n_dates",
                F.when(F.col("n_dates") > 0, F.col("first_date")).alias("first_date"),
                F.when(F.col("n_dates") > 0, F.col("last_date")).alias("last_date"),
                (F.col("n_series") * F.col("n_dates") - F.coalesce("n_obs", F.lit(0))).alias("n_missing"))
    )
