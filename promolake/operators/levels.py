"""Find the days on which a store's daily sales moved to another level for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 28


def level_starts(series: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Starts of the runs of the cheapest cut of a series.

    A run costs the squared differences from its mean, plus a price that noise alone
    does not repay: ``2 v ln n``, with ``v`` half the mean squared step between
    neighbours.  The best cut of every beginning follows from those of shorter ones.
    """
    n = len(series)
    noise = np.mean(np.diff(series) ** 2) / 2 if n > 1 else 0
    if noise == 0 or n < 2 * shortest:
        return [0]
    centred = series - series.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred**2))
    price = 2 * noise * np.log(n)
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(shortest, n + 1):
        first = np.arange(0, end - shortest + 1)
        costs = best[first] + squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first) + price
        start[end] = costs.argmin()
        best[end] = costs[start[end]]
    cuts = [start[n]]
    while cuts[-1]:
        cuts.append(start[cuts[-1]])
    return [int(c) for c in reversed(cuts)]


def sales_level_shifts(sales: DataFrame, time_by_day: DataFrame) -> DataFrame:
    """Days from which a store's unit sales stay on another level, with the levels before and after.

    Spark adds up each store's days; a task then cuts one store's series, as long as the
    calendar, at a time.  Days without sales count as zero.
    """
    days = [tuple(r) for r in time_by_day.select("time_id", "the_date").orderBy("the_date", "time_id").collect()]  # one row a day
    place, dates = {t: i for i, (t, _) in enumerate(days)}, [d for _, d in days]
    daily = sales.where("store_id is not null").groupBy("store_id", "time_id").agg(F.sum("unit_sales").cast("double").alias("units"))

    def shifts(store: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(len(days))
        at = store["time_id"].map(place)
        series[at[at.notna()].astype(int)] = store["units"][at.notna()]
        starts = level_starts(series)
        levels = [series[a:b].mean() for a, b in zip(starts, [*starts[1:], len(series)])] if len(series) else []
        return pd.DataFrame({
            "store_id": store["store_id"].iloc[0], "first_day": [dates[s] for s in starts[1:]],
            "level_before": levels[:-1], "level_after": levels[1:]}).astype({"first_day": "datetime64[us]"})

    return daily.groupBy("store_id").applyInPandas(shifts, "store_id long, first_day timestamp, level_before double, level_after double")
