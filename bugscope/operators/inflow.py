"""Days on which the rate of daily counts changed for good."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 28  # days between two changes


def best_cuts(counts: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where to cut a series so that constant rates explain its parts best.

    A stretch of L days with T events costs 2 T ln(L / T), as unlikely as it is
    under its own mean rate, and each cut costs 2 ln(n). The cheapest cuts of the
    first t days extend the cheapest ones of some shorter start.
    """
    days = len(counts)
    before = np.r_[0, np.cumsum(counts)].astype(float)
    cost, last = np.full(days + 1, np.inf), np.zeros(days + 1, int)
    cost[0] = -2 * np.log(days)  # the first stretch needs no cut
    for end in range(shortest, days + 1):
        length = np.arange(end, shortest - 1, -1)
        events = before[end] - before[:end - shortest + 1]
        stretch = 2 * events * np.log(length / np.where(events > 0, events, length))
        total = cost[:end - shortest + 1] + stretch
        last[end] = total.argmin()
        cost[end] = total[last[end]] + 2 * np.log(days)
    cuts, end = [], days
    while days >= shortest and last[end]:
        end = last[end]
        cuts.append(int(end))
    return cuts[::-1]


def inflow_shifts(rows: DataFrame, group: str, day: str) -> DataFrame:
    """Per ``group``, the days from which its number of rows per day is another one for good.

    Rows are counted per group and day first, so what meets in one task is a
    group's calendar, not its rows. Days without rows between the first and the last count 0.
    """
    counts = rows.where(F.col(group).isNotNull() & F.col(day).isNotNull()).groupBy(group, day).agg(F.count("*").alias("rows"))

    def shifts(found: pd.DataFrame) -> pd.DataFrame:
        first = min(found[day])
        place = np.array([(d - first).days for d in found[day]])
        series = np.zeros(place.max() + 1, np.int64)
        series[place] = found["rows"]
        cuts = best_cuts(series)
        edges = [0, *cuts, len(series)]
        rates = [float(series[a:b].mean()) for a, b in zip(edges, edges[1:], strict=False)]
        days = pd.Series([first + timedelta(days=c) for c in cuts], dtype=object)
        return pd.DataFrame({group: found[group].iloc[0], "shift_day": days, "rate_before": rates[:-1],
                             "rate_after": rates[1:]})

    return counts.groupBy(group).applyInPandas(
        shifts, f"{group} string, shift_day date, rate_before double, rate_after double")
