"""Readers of landed analytics and search report rows.

Analytics rows carry positional header and value arrays; they are paired by
position into maps with built-in array functions (no Python per row). Numbers
arrive as text and are read strictly: grouped, padded or empty text is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import parse_number, slug_of

# Country values that select the tracked market in each report kind.
TRAFFIC_COUNTRY = "United States"
SEARCH_COUNTRY = "usa"
# Analytics metric names of a pageview report, in report order.
PAGEVIEW_METRICS = (
    "ga:sessions", "ga:pageviews", "ga:uniquePageviews", "ga:avgSessionDuration",
    "ga:entrances", "ga:bounceRate", "ga:exitRate",
)
EVENT_LABEL = "ga:eventLabel"
EVENT_COUNT = "ga:totalEvents"
# Event labels of second-screen scrolls start with this text.
SCROLL_PREFIX = "scrolled-to #2"
SEARCH_METRICS = ("clicks", "ctr", "impressions", "position")
# Low-volume search queries are dropped before storage.
MIN_CLICKS = 1
MIN_IMPRESSIONS = 50


def _paired_length(names: Column, values: Column) -> Column:
    """Number of positions present in both arrays (0 when either is NULL)."""
    return F.least(F.coalesce(F.size(names), F.lit(0)), F.coalesce(F.size(values), F.lit(0)))


def value_by_name(names: Column, values: Column, name: str) -> Column:
    """The value paired with ``name`` by position, as a dict built from the pairs
    would give it: the last occurrence among the paired positions wins, and a
    name without a paired value gives NULL.

    Written with plain array functions (no lambdas), so it compiles to code.
    For several lookups on the same arrays, stage ``reversed_header`` once and
    use ``value_at_name``.
    """
    return value_at_name(reversed_header(names, values), values, name)


def reversed_header(names: Column, values: Column) -> Column:
    """Header names over the paired positions, last first."""
    n = _paired_length(names, values)
    return F.when(n > 0, F.reverse(F.slice(names, 1, F.greatest(n, F.lit(1))))).otherwise(F.array().cast("array<string>"))


def value_at_name(reversed_names: Column, values: Column, name: str) -> Column:
    """Lookup of ``name`` through a staged ``reversed_header`` column."""
    from_end = F.array_position(reversed_names, F.lit(name))
    return F.when(from_end > 0, F.try_element_at(values, (F.size(reversed_names) - from_end + 1).cast("int")))


def _positional_map(names: Column, values: Column, n: Column) -> Column:
    """Map names[i] -> values[i] over the first ``n`` positions; a repeated name
    keeps its last value. Headers without repeats or NULLs (the usual case) take
    a direct ``map_from_arrays``; others are de-duplicated element-wise."""
    k = F.slice(names, 1, F.greatest(n, F.lit(1)))
    v = F.slice(values, 1, F.greatest(n, F.lit(1)))
    clean = (F.size(F.array_distinct(k)) == n) & (F.size(F.array_compact(k)) == n)
    pairs = F.filter(F.arrays_zip(k.alias("k"), v.alias("v")), lambda e: e.getField("k").isNotNull())
    last = F.filter(
        pairs,
        lambda e, i: ~F.array_contains(F.slice(F.transform(pairs, lambda x: x.getField("k")), i + 2, F.lit(1 << 30)),
                                       e.getField("k")),
    )
    return F.when(n <= 0, F.lit(None)).when(clean, F.map_from_arrays(k, v)).otherwise(
        F.map_from_arrays(F.transform(last, lambda e: e.getField("k")), F.transform(last, lambda e: e.getField("v")))
    )


def _last_range(metric_values: Column) -> Column:
    """Text values of the last date range; an empty or NULL list gives NULL."""
    return F.try_element_at(metric_values, F.lit(-1))


def flatten_reports(traffic: DataFrame) -> DataFrame:
    """``(file_id, row_no, feed, report_date, dims, metrics)``: one row per landed row.

    ``dims`` pairs dimension names with values by position; ``metrics`` pairs
    metric names with the last date range's values read as numbers. Empty or
    NULL arrays give empty maps.
    """
    staged = traffic.select(
        "file_id", "row_no", "feed", "report_date", "dimension_names", "dimensions", "metric_names",
        _last_range(F.col("metric_values")).alias("last"),
    ).select(
        "*",
        _paired_length(F.col("dimension_names"), F.col("dimensions")).alias("n_dims"),
        _paired_length(F.col("metric_names"), F.col("last")).alias("n_metrics"),
    )
    numbers = F.transform(F.slice("last", 1, F.greatest(F.col("n_metrics"), F.lit(1))), parse_number)
    dims = _positional_map(F.col("dimension_names"), F.col("dimensions"), F.col("n_dims"))
    metrics = _positional_map(F.col("metric_names"), numbers, F.col("n_metrics"))
    return staged.select(
        "file_id", "row_no", "feed", "report_date",
        F.coalesce(dims, F.create_map().cast("map<string,string>")).alias("dims"),
        F.coalesce(metrics, F.create_map().cast("map<string,double>")).alias("metrics"),
    )


def key_by_slug(traffic: DataFrame) -> DataFrame:
    """``(file_id, row_no, path, slug)`` for every pageview row; copies kept."""
    rows = traffic.where(F.col("feed") == "pv").select(
        "file_id", "row_no", F.try_element_at("dimensions", F.lit(1)).alias("path")
    )
    return rows.select("file_id", "row_no", "path", slug_of("path").alias("slug"))


def filter_country(traffic: DataFrame, search: DataFrame, traffic_country: str = TRAFFIC_COUNTRY,
                   search_country: str = SEARCH_COUNTRY) -> DataFrame:
    """``(source, file_id, row_no, feed)`` of the landed rows of the chosen country (exact match)."""
    t = traffic.where(F.col("country") == traffic_country).select(
        F.lit("traffic").alias("source"), "file_id", "row_no", "feed")
    s = search.where(F.col("country") == search_country).select(
        F.lit("search").alias("source"), "file_id", "row_no", "feed")
    return t.unionByName(s)


def volume_ok() -> Column:
    """Query rows need at least one click and fifty impressions; page rows always pass."""
    return (F.col("feed") == "sp") | (
        (F.col("feed") == "st") & (F.col("clicks") >= MIN_CLICKS) & (F.col("impressions") >= MIN_IMPRESSIONS)
    )


def filter_search_volume(search: DataFrame) -> DataFrame:
    """``(file_id, row_no, feed, key_text, clicks, impressions)`` of rows passing the volume rule."""
    return search.where(volume_ok()).select(
        "file_id", "row_no", "feed", F.try_element_at("keys", F.lit(1)).alias("key_text"), "clicks", "impressions"
    )


def unpivot_metrics(traffic: DataFrame) -> DataFrame:
    """``(file_id, row_no, metric, value)``: one row per metric name of each pageview
    row, without the ``ga:`` prefix; unreadable values are NULL."""
    rows = traffic.where(F.col("feed") == "pv").select(
        "file_id", "row_no", "metric_names", _last_range(F.col("metric_values")).alias("last")
    )
    return rows.select("file_id", "row_no", "last", F.posexplode("metric_names").alias("pos", "name")).select(
        "file_id", "row_no",
        F.regexp_replace("name", "^ga:", "").alias("metric"),
        parse_number(F.try_element_at("last", F.col("pos") + 1)).alias("value"),
    )


def load_pageviews(traffic: DataFrame, country: str | None = TRAFFIC_COUNTRY, keep_landing: bool = False) -> DataFrame:
    """One row per pageview row of the chosen country: ``date``, ``slug`` and the
    seven traffic metrics by name (NULL if missing or unreadable); copies kept."""
    rows = traffic.where(F.col("feed") == "pv")
    if country is not None:
        rows = rows.where(F.col("country") == country)
    staged = rows.select(
        "file_id", "row_no", "landed_at", F.col("report_date").alias("date"),
        slug_of(F.try_element_at("dimensions", F.lit(1))).alias("slug"),
        "metric_names", _last_range(F.col("metric_values")).alias("last"),
    ).select("*", reversed_header(F.col("metric_names"), F.col("last")).alias("header"))
    texts = staged.select(
        "file_id", "row_no", "landed_at", "date", "slug",
        *[value_at_name(F.col("header"), F.col("last"), m).alias(m[3:]) for m in PAGEVIEW_METRICS],
    )
    out = texts.select(
        "file_id", "row_no", "landed_at", "date", "slug", *[parse_number(m[3:]).alias(m[3:]) for m in PAGEVIEW_METRICS]
    )
    return out if keep_landing else out.drop("landed_at")


def load_scroll_events(traffic: DataFrame, country: str | None = TRAFFIC_COUNTRY, keep_landing: bool = False) -> DataFrame:
    """Second-screen scroll rows of the chosen country: ``(file_id, row_no, date, slug, scroll_events)``.

    The event label must start with ``scrolled-to #2`` (case-sensitive); its slug
    keys the page.
    """
    rows = traffic.where(F.col("feed") == "ev")
    if country is not None:
        rows = rows.where(F.col("country") == country)
    labelled = rows.select(
        "file_id", "row_no", "landed_at", F.col("report_date").alias("date"),
        value_by_name(F.col("dimension_names"), F.col("dimensions"), EVENT_LABEL).alias("label"),
        "metric_names", _last_range(F.col("metric_values")).alias("last"),
    ).where(F.col("label").startswith(SCROLL_PREFIX))
    out = labelled.select(
        "file_id", "row_no", "landed_at", "date", slug_of("label").alias("slug"),
        parse_number(value_by_name(F.col("metric_names"), F.col("last"), EVENT_COUNT)).alias("scroll_events"),
    )
    return out if keep_landing else out.drop("landed_at")


def load_search_reports(search: DataFrame, country: str | None = SEARCH_COUNTRY, keep_landing: bool = False) -> DataFrame:
    """``(file_id, row_no, feed, date, key_slug, clicks, ctr, impressions, position)``
    of the chosen country; ``key_slug`` is the slug of the query or page URL."""
    rows = search if country is None else search.where(F.col("country") == country)
    out = rows.select(
        "file_id", "row_no", "feed", "landed_at", F.col("report_date").alias("date"),
        slug_of(F.try_element_at("keys", F.lit(1))).alias("key_slug"), *SEARCH_METRICS,
    )
    return out if keep_landing else out.drop("landed_at")
