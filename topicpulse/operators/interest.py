"""How reader interest develops: why topics move, which ones rise, hold their readers, and last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.calendar import month_calendar, with_month
from topicpulse.operators.facts import latest_metrics
from topicpulse.operators.panels import newest_frames
from topicpulse.operators.review import page_labels

#: Days in one step of an article's age.
AGE_DAYS = 30


def rising_topics(months: DataFrame, groups: DataFrame) -> DataFrame:
    """``(grp, master, pairs, rises, falls, yearly_change)``: the trend of each group from year to year.

    Only equal months of different years are compared, each pair of them by its change per
    year, so a season that repeats is no trend. ``yearly_change`` is the median of these
    changes, which single odd months can't sway. Months without a score don't count.
    """
    scores = months.where("score is not null").select("grp", F.month("month").alias("season"), F.year("month").alias("year"), "score")
    later = scores.select("grp", "season", F.col("year").alias("later"), F.col("score").alias("then"))
    changes = scores.join(later, ["grp", "season"]).where("later > year").select("grp", ((F.col("then") - F.col("score")) / (F.col("later") - F.col("year"))).alias("change"))
    found = changes.groupBy("grp").agg(F.count("*").alias("pairs"), F.count_if(F.col("change") > 1e-9).alias("rises"),
                                       F.count_if(F.col("change") < -1e-9).alias("falls"), F.median("change").alias("yearly_change"))
    return groups.select("grp", "master").join(found, "grp", "left").na.fill(0, ["pairs", "rises", "falls"]).select(
        "grp", "master", "pairs", "rises", "falls", "yearly_change")


def trend_drivers(totals: DataFrame, weights: DataFrame, values: DataFrame, posts: DataFrame) -> DataFrame:
    """``(grp, month, page_id, label, points, previous, change)``: what each page adds to its group's share of page traffic.

    ``points`` is the mean of the page's daily shares over the month's days with traffic; those of a
    group's pages add up to the mean of its scores. ``previous`` is that of the month before: 0 if the
    page had no traffic then, NULL if nothing had. Pages are summed up by month before they meet their groups.
    """
    days = totals.where("leaf").groupBy("date").agg(F.sum("total").alias("all")).where("all != 0")
    counted = with_month(days).groupBy("month").agg(F.count("*").alias("days"))
    own = with_month(values.join(F.broadcast(days), "date")).groupBy("page_id", "month").agg(F.sum(100 * F.col("filtered") / F.col("all")).alias("now"))
    before = own.select("page_id", F.add_months("month", 1).alias("month"), F.col("now").alias("before"))
    both = own.join(before, ["page_id", "month"], "full")
    # Months x pages; the number of months is that of the calendar.
    previous = counted.select(F.add_months("month", 1).alias("month"), F.col("days").alias("days_before"))
    dated = both.join(F.broadcast(counted.join(previous, "month", "left")), "month")

    def mean(shares: str, number: str) -> F.Column:
        return F.col("weight") * F.coalesce(shares, F.lit(0.0)) / F.col(number)

    rows = dated.join(weights.select("grp", "page_id", "weight"), "page_id").select(
        "grp", "month", "page_id", mean("now", "days").alias("points"), mean("before", "days_before").alias("previous"))
    return page_labels(rows, posts, "label").select("grp", "month", "page_id", "label", "points", "previous", (F.col("points") - F.col("previous")).alias("change"))


def topic_engagement(page_facts: DataFrame, membership: DataFrame, groups: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(grp, month, sessions, session_duration, bounce_rate, exit_rate)``: how well each topic holds its readers.

    Rates are means over all sessions (exits: over all page views), so small pages don't sway
    them. A page and day counts if both its rate and its weight are known and the weight is above 0.
    """
    rates = {"session_duration": ("avgSessionDuration", "sessions"), "bounce_rate": ("bounceRate", "sessions"), "exit_rate": ("exitRate", "pageviews")}
    days = with_month(newest_frames(page_facts, ("sessions", "pageviews", "avgSessionDuration", "bounceRate", "exitRate")))
    sums = [F.sum("sessions").alias("sessions")]
    for name, (rate, weight) in rates.items():
        counts = F.col(rate).isNotNull() & (F.col(weight) > 0)
        sums += [F.sum(F.when(counts, F.col(rate) * F.col(weight))).alias(f"{name}_sum"), F.sum(F.when(counts, F.col(weight))).alias(f"{name}_weight")]
    by_page = days.groupBy("page_id", "month").agg(*sums)
    totals = by_page.join(membership.select("grp", "page_id"), "page_id").groupBy("grp", "month").agg(
        *(F.sum(c).alias(c) for c in by_page.columns if c not in ("page_id", "month")))
    every = groups.select("grp").crossJoin(F.broadcast(month_calendar(calendar)))
    return every.join(totals, ["grp", "month"], "left").select(
        "grp", "month", F.coalesce("sessions", F.lit(0.0)).alias("sessions"), *(F.try_divide(f"{n}_sum", f"{n}_weight").alias(n) for n in rates))


def article_lifespan(page_facts: DataFrame, membership: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(grp, age, pages, views, views_per_page)``: how long the articles of each topic keep drawing readers.

    Age counts whole periods of 30 days since a page's first view. A page has reached an age if all of that
    period lies in the calendar. Pages first seen in the calendar's first 30 days may be older, and are left out.
    """
    first_day, last_day = calendar.agg(F.min("date"), F.max("date")).first()
    if first_day is None:
        first_day = last_day = "1970-01-01"
    views = latest_metrics(page_facts, "pageviews", membership.select("page_id")).where("value is not null")
    start = F.min(F.when(F.col("value") > 0, F.col("date"))).over(Window.partitionBy("page_id"))
    aged = (views.withColumn("start", start).where(F.datediff("start", F.lit(first_day).cast("date")) >= AGE_DAYS)
            .withColumn("age", F.floor(F.datediff("date", "start") / AGE_DAYS).cast("int")))
    by_age = aged.groupBy("page_id", "start", "age").agg(F.sum("value").alias("views"))
    reached = F.floor((F.datediff(F.lit(last_day).cast("date"), "start") + 1) / AGE_DAYS).cast("int")
    pages = by_age.groupBy("page_id").agg(F.min(reached).alias("ages")).where("ages > 0")
    every = pages.select("page_id", F.explode(F.sequence(F.lit(0), F.col("ages") - 1)).alias("age"))
    return (every.join(by_age.drop("start"), ["page_id", "age"], "left").join(membership.select("grp", "page_id"), "page_id")
            .groupBy("grp", "age").agg(F.count("*").alias("pages"), F.coalesce(F.sum("views"), F.lit(0.0)).alias("views"))
            .withColumn("views_per_page", F.col("views") / F.col("pages")))


def topic_charts(measures: dict[str, DataFrame], groups: DataFrame, calendar: DataFrame, start: str, end: str) -> DataFrame:
    """``(panel, line, date, value)``: a panel per group with a line per measure, all on the calendar's days from ``start`` to ``end``.

    Each measure is a table ``(grp, date, value)``. Days that it lacks are NULL, so every line has the same days.
    """
    days = calendar.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select("date")
    names = F.explode(F.array(*map(F.lit, measures))).alias("measure")
    grid = groups.select("grp", names).crossJoin(F.broadcast(days))
    values = None
    for name, rows in measures.items():
        part = rows.select("grp", F.lit(name).alias("measure"), "date", "value")
        values = part if values is None else values.unionByName(part)
    return grid.join(values, ["grp", "measure", "date"], "left").select(
        F.col("grp").alias("panel"), F.concat_ws(" ", "measure", "grp").alias("line"), "date", "value")
