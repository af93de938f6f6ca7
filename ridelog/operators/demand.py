"""Days on which a station's demand changed for good."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS = 28
CUT_PENALTY = 3.0
EQUAL_COSTS = 1e-9


def best_cuts(demand: np.ndarray) -> list[int]:
    """First days of the new parts when a series is cut at the least cost; none if it is best left whole.

    A cost is the squared deviation of each day from its part's mean, plus a penalty for each
    cut that grows with the day-to-day noise. The best way to cut the first ``n`` days is found
    for every ``n`` in turn, from the best ways for fewer days. Of equal costs fewer cuts win, then earlier ones.
    """
    n = len(demand)
    penalty = CUT_PENALTY * math.log(n) * float(np.mean(np.diff(demand) ** 2)) / 2 if n > 1 else 0.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (demand, demand**2))
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -penalty
    for end in range(MIN_DAYS, n + 1):
        starts = np.concatenate([[0], np.arange(MIN_DAYS, end - MIN_DAYS + 1)])
        deviation = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + penalty + np.maximum(deviation, 0.0)
        equal = starts[total <= total.min() * (1 + EQUAL_COSTS) + 1e-12]
        ways = [(cuts[s] + (int(s),) if s else (), s) for s in equal]
        cuts[end], start = min(ways, key=lambda way: (len(way[0]), way[0]))
        cost[end] = total[starts == start][0]
    return list(cuts[n])


def demand_shifts(departures: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Lasting changes of each station's daily departures between two days: ``station, date, before, after``.

    ``departures`` has one row for each ``station`` and ``date`` with departures; other days count
    as zero. A group is one station's days, however many trips it has.
    """
    days = (last - first).days + 1

    def shifts(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        demand = np.zeros(days)
        demand[[(date - first).days for date in rows["date"]]] = rows["departures"]
        edges = [0, *best_cuts(demand), days]
        means = [demand[a:b].mean() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        dates = pd.Series([first + dt.timedelta(days=cut) for cut in edges[1:-1]], dtype=object)
        return pd.DataFrame({"station": key[0], "date": dates, "before": means[:-1], "after": means[1:]})

    return departures.groupBy("station").applyInPandas(shifts, "station string, date date, before double, after double")


def daily_departures(history: DataFrame) -> DataFrame:
    """Trips that start at each station on each day."""
    started = history.where(F.col("from_station").isNotNull() & F.col("started_at").isNotNull())
    return started.groupBy(F.col("from_station").alias("station"), F.to_date("started_at").alias("date")).agg(F.count("*").alias("departures"))
