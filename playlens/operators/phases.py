"""When a listener's taste turned: lasting phases in the popularity of what they play."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.operators.plays import with_play_time

# Costs this close, as a share of all variation, count as equal.
ROUNDING = 1e-9


def best_phases(plays: np.ndarray, total: np.ndarray, squares: np.ndarray) -> list[int]:
    """Where each phase starts in a series of weeks, given the number, sum and sum of squares of each week's values.

    A split costs the squared differences of all values from their phase's mean, and for each phase
    after the first the values' variance times the logarithm of their number. Of all splits the cheapest is
    returned; among equals, that with the fewest phases, then the earliest starts.
    """
    weeks = len(plays)
    n, s, q = (np.concatenate([[0.0], np.cumsum(values, dtype=float)]) for values in (plays, total, squares))
    variation = q[-1] - s[-1] ** 2 / n[-1]
    penalty = variation / n[-1] * np.log(n[-1])
    cost, phases, following = np.zeros(weeks + 1), np.zeros(weeks + 1, dtype=int), np.zeros(weeks, dtype=int)
    for start in range(weeks - 1, -1, -1):  # the best split of the weeks from ``start`` on
        ends = np.arange(start + 1, weeks + 1)
        within = q[ends] - q[start] - (s[ends] - s[start]) ** 2 / (n[ends] - n[start])
        costs = within + cost[ends] + penalty * (ends < weeks)
        cheap = np.flatnonzero(costs <= costs.min() + ROUNDING * (variation + 1))
        choice = cheap[np.argmin(phases[ends[cheap]])]
        cost[start], phases[start], following[start] = costs[choice], phases[ends[choice]] + 1, ends[choice]
    starts = [0]
    while following[starts[-1]] < weeks:
        starts.append(int(following[starts[-1]]))
    return starts


def taste_change_points(plays: DataFrame) -> DataFrame:
    """Each listener's phases of steady popularity: first and last week, plays, average, and change from the phase before.

    Plays without a time or a popularity are left out. A listener's weeks are summed up first, so
    a task holds a few numbers for each week, however many plays there were.
    """
    popularity = F.col("track_popularity")
    weekly = (with_play_time(plays).where(F.col("play_date").isNotNull() & popularity.isNotNull())
              .groupBy("user_id", C.week_start("play_date").alias("week"))
              .agg(F.count("*").alias("plays"), F.sum(popularity).alias("total"), F.sum(popularity * popularity).alias("squares")))
    weeks = F.array_sort(F.collect_list(F.struct("week", "plays", "total", "squares")))
    listeners = weekly.groupBy("user_id").agg(weeks.alias("weeks"))
    listeners = listeners.select("user_id", *[F.col("weeks")[name].alias(name) for name in ("week", "plays", "total", "squares")])

    def split(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for user, week, plays, total, squares in batch.itertuples(index=False):
                starts, before = best_phases(plays, total, squares), None
                for phase, (first, end) in enumerate(zip(starts, starts[1:] + [len(week)]), 1):
                    count = int(plays[first:end].sum())
                    average = float(total[first:end].sum() / count)
                    rows.append((user, phase, week[first], week[end - 1], count, average, None if before is None else average - before))
                    before = average
            yield pd.DataFrame(rows, columns=["user_id", "phase", "first_week", "last_week", "plays", "avg_popularity", "change"])

    return listeners.mapInPandas(split, "user_id bigint, phase int, first_week date, last_week date, plays bigint, "
                                        "avg_popularity double, change double")
