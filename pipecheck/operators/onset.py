"""Change points: cut a series of daily shares into periods of one share each."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Cost of a period; keeps chance variation from making a cut.
PERIOD = 20.0


def cut_periods(rows: np.ndarray, hits: np.ndarray, period: float = PERIOD) -> list[int]:
    """First places of the periods of least total cost; ties go to fewer periods, then to earlier cuts.

    A period costs ``period`` less twice the log likelihood of its days at the period's own share.
    Found from the end: the best cut of every rest of the series is kept.
    """
    total, hit = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (rows, hits))
    size = len(rows)
    cost, parts, following = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    for start in range(size - 1, -1, -1):
        n, k = total[start + 1 :] - total[start], hit[start + 1 :] - hit[start]
        with np.errstate(divide="ignore", invalid="ignore"):
            fit = np.where(k > 0, k * np.log(k / n), 0) + np.where(n > k, (n - k) * np.log((n - k) / n), 0)
        every = period - 2 * fit + cost[start + 1 :]
        tied = np.flatnonzero(every <= every.min() + 1e-7)
        best = tied[parts[start + 1 :][tied].argmin()]
        cost[start], parts[start], following[start] = every[best], parts[start + 1 + best] + 1, start + 1 + best
    out = [0] if size else []
    while out and following[out[-1]] < size:
        out.append(int(following[out[-1]]))
    return out


def null_share_periods(daily: DataFrame) -> DataFrame:
    """Periods of one null share per channel, from ``day, channel, total_rows, null_rows``.

    A task reads one channel's days, a row for each: few, however many sales stand behind them.
    """
    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        first = cut_periods(days["total_rows"].to_numpy(), days["null_rows"].to_numpy())
        last = [*(f - 1 for f in first[1:]), len(days) - 1]
        sums = np.add.reduceat(days[["total_rows", "null_rows"]].to_numpy(), first)
        share = sums[:, 1] / sums[:, 0]
        return pd.DataFrame({
            "channel": days["channel"][0], "first_day": days["day"][first].to_numpy(), "last_day": days["day"][last].to_numpy(),
            "total_rows": sums[:, 0], "null_rows": sums[:, 1], "null_share": share, "onset": np.concatenate([[False], share[1:] > share[:-1]])})

    return daily.select("channel", "day", "total_rows", "null_rows").groupBy("channel").applyInPandas(
        periods, "channel string, first_day date, last_day date, total_rows long, null_rows long, null_share double, onset boolean")
