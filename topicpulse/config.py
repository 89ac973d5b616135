"""Settings of the trend index."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

WEIGHTINGS = ("inv", "cos", "none")


@dataclass(frozen=True)
class TrendSettings:
    """Defaults of the monthly trend index.

    metric:           page metric to score
    subtract_scroll:  net the metric of scroll events (second-screen scrolls)
    weighting:        'inv' equal split among unpinned groups, 'cos' affinity
                      split, 'none' every member counts fully
    search_metric:    query metric attributed to groups
    search_weight:    share of the search score in the blend
    cutoff, sigcut, hardcut: outlier thresholds (share of the group's day,
                      deviations above the page mean, absolute floor)
    monthly:          'median', 'mean' or 'sum' of daily values per month
    start, end:       first and last day to score (default: all days with facts);
                      outliers are judged by the days in this range alone
    """

    metric: str = "pageviews"
    subtract_scroll: bool = True
    weighting: str = "inv"
    search_metric: str = "impressions"
    search_weight: float = 0.5
    cutoff: float = 0.5
    sigcut: float = 10.0
    hardcut: float = 5000.0
    monthly: str = "median"
    start: dt.date | None = None
    end: dt.date | None = None

    def __post_init__(self):
        if self.weighting not in WEIGHTINGS:
            raise ValueError(f"unknown weighting {self.weighting!r}; use one of {WEIGHTINGS}")
        if not 0.0 <= self.search_weight <= 1.0:
            raise ValueError("search_weight must lie in [0, 1]")
