"""The trend index: what share of reader interest did each topic hold, month by month?

Stages, each a DataFrame step:
    scheme and membership  -> which pages belong to which topic groups
    net page values        -> newest pageviews minus scroll events
    de-spiking             -> extreme page-days replaced by a share of their group's day
    weights                -> pages in several groups split their weight
    totals and shares      -> per group and day, share of all leaves and of the master's leaves
    search attribution     -> impressions of matching queries, split among matching groups
    blend and roll-up      -> half page, half search, median per month

Shuffles happen by fact key (newest rows), by page (outlier statistics and
weights) and by group and day (totals); the rest works on the small
groups x days table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.config import TrendSettings
from topicpulse.functions.calendar import fact_calendar
from topicpulse.functions.joins import broadcast_if_small
from topicpulse.operators.facts import latest_metrics, net_metric
from topicpulse.operators.outliers import flag_outliers, replace_outliers
from topicpulse.operators.scoring import blend_scores, group_totals, monthly, with_shares
from topicpulse.operators.search import search_attribution
from topicpulse.operators.taxonomy import group_membership, scheme_groups, tracked_pages
from topicpulse.operators.weights import cosine_affinity, cosine_weights, inverse_weights
from topicpulse.session import checkpointed, stored
from topicpulse.sources.snapshots import SnapshotStore


@dataclass
class TrendInputs:
    """The four inputs of the trend index, and the stages derived from them."""

    page_facts: DataFrame
    query_facts: DataFrame
    links: DataFrame
    scheme: DataFrame
    settings: TrendSettings = TrendSettings()

    # The calendar and membership are small and reused by most stages; each is
    # materialised on first use, so later plans read saved rows.

    @cached_property
    def groups(self) -> DataFrame:
        return scheme_groups(self.scheme)

    @cached_property
    def membership(self) -> DataFrame:
        return stored(group_membership(self.scheme, self.links), "membership")

    @cached_property
    def calendar(self) -> DataFrame:
        return fact_calendar(self.page_facts, self.settings.start, self.settings.end)

    @cached_property
    def member_values(self) -> DataFrame:
        """Non-NULL net values ``(page_id, date, net)`` of pages in some group."""
        minus = "scroll_events" if self.settings.subtract_scroll else None
        metrics = [self.settings.metric] + ([minus] if minus else [])
        # Rows are combined by page and day before and after one shuffle, so those of a busy
        # page don't meet in one task. Only its days do: they are placed by page for the
        # statistics and joins that follow.
        in_range = F.lit(True)
        if self.settings.start:
            in_range &= F.col("date") >= F.lit(self.settings.start)
        if self.settings.end:
            in_range &= F.col("date") <= F.lit(self.settings.end)
        rows = (
            self.page_facts.where(F.col("metric").isin(metrics) & in_range)
            .join(broadcast_if_small(tracked_pages(self.membership)), "page_id", "left_semi")
        )
        net = net_metric(rows, self.settings.metric, minus)
        # Read four times (page statistics, candidates, day totals, replacement).
        return checkpointed(net.where(F.col("net").isNotNull()).repartition("page_id"))

    @cached_property
    def flags(self) -> DataFrame:
        s = self.settings
        # Flagged points are few; saved once, they are read by the replacement and reports.
        return checkpointed(flag_outliers(self.member_values, self.membership, self.groups, self.calendar,
                                          s.cutoff, s.sigcut, s.hardcut))

    @cached_property
    def filtered(self) -> DataFrame:
        return replace_outliers(self.member_values, self.flags)

    @cached_property
    def weights(self) -> DataFrame:
        how = self.settings.weighting
        if how == "inv":
            return inverse_weights(self.membership)
        if how == "cos":
            return cosine_weights(self.membership, cosine_affinity(self.scheme, self.links, self.membership))
        return self.membership.select("grp", "page_id", F.lit(1.0).alias("weight"))

    @cached_property
    def totals(self) -> DataFrame:
        return group_totals(self.groups, self.calendar, self.weights, self.filtered)

    @cached_property
    def search_totals(self) -> DataFrame:
        return search_attribution(self.query_facts, self.groups, self.calendar, self.settings.search_metric)

    @cached_property
    def daily(self) -> DataFrame:
        return blend_scores(self.totals, self.search_totals, self.settings.search_weight)


def trend_index(inputs: TrendInputs) -> DataFrame:
    """``(grp, master, month, score, subscore)``: monthly aggregate of the daily blended shares."""
    return monthly(inputs.daily, ["grp", "master"], ["score", "subscore"], inputs.settings.monthly).select(
        "grp", "master", "month", "score", "subscore"
    )


def save_trend_index(inputs: TrendInputs, store: SnapshotStore, name: str = "trend_monthly") -> DataFrame:
    """Save the monthly trend table under ``name`` and return the saved rows."""
    table = trend_index(inputs)
    settings = {k: str(v) for k, v in vars(inputs.settings).items()}
    store.save(name, table, settings)
    return store.load(name, table.schema)[0]


def monthly_page_share(page_facts: DataFrame, links: DataFrame, scheme: DataFrame) -> DataFrame:
    """``(grp, month, share)``: monthly median of each group's daily share of raw
    newest pageviews among all leaf groups; no netting, weights, de-spiking or search."""
    groups = scheme_groups(scheme)
    membership = stored(group_membership(scheme, links), "membership")
    calendar = fact_calendar(page_facts)
    values = latest_metrics(page_facts, "pageviews", tracked_pages(membership)).where(F.col("value").isNotNull())
    weights = membership.select("grp", "page_id", F.lit(1.0).alias("weight"))
    totals = group_totals(groups, calendar, weights, values, "value")
    shares = with_shares(totals).select("grp", "date", F.col("score").alias("share"))
    return monthly(shares, ["grp"], ["share"], "median")
