"""Up-probabilities corrected by how often earlier ones came true."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_ROWS = 250
COLUMNS = ["prediction_id", "symbol", "fold", "date", "direction_prob"]


def rising_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``x``, ascending, and the non-decreasing values
    closest to ``y`` there by least squares: neighbours that would fall are
    merged into their mean."""
    at, which, counts = np.unique(x, return_inverse=True, return_counts=True)
    merged: list[tuple[float, int, int]] = []  # sum of y, rows, distinct values of x
    for total, rows in zip(np.bincount(which, weights=y).tolist(), counts.tolist(), strict=True):
        values = 1
        while merged and merged[-1][0] * rows >= total * merged[-1][1]:
            before = merged.pop()
            total, rows, values = total + before[0], rows + before[1], values + before[2]
        merged.append((total, rows, values))
    return at, np.repeat([t / n for t, n, _ in merged], [v for _, _, v in merged])


def calibrated_probabilities(preds: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Adds ``calibrated_prob`` to each prediction.

    A fold is corrected by the symbol's settled predictions dated before the
    fold begins; with fewer than ``min_rows`` of them it stays NULL. Between the
    probabilities seen there the correction runs in straight lines, outside of
    them it is level. A task holds one symbol's predictions, at most a few per
    trading day.
    """
    def correct(rows: pd.DataFrame) -> pd.DataFrame:
        p, day, up = (rows[c].to_numpy(dtype=float) for c in ("p", "day", "up"))
        out = np.full(len(rows), np.nan)
        for at in rows.groupby("fold", dropna=False).indices.values():
            known = (day < np.nanmin(day[at])) & ~np.isnan(up) & ~np.isnan(p)
            if known.sum() >= min_rows:
                out[at] = np.interp(p[at], *rising_fit(p[known], up[known]))
        result = rows[COLUMNS].copy()
        result["calibrated_prob"] = pd.Series(out, index=rows.index).astype(object).where(~np.isnan(out), None)
        return result

    kinds = ", ".join(f"{c} {preds.schema[c].dataType.simpleString()}" for c in COLUMNS)
    return (preds.select(*COLUMNS, F.round("direction_prob", 6).alias("p"), F.unix_date("date").alias("day"),
                         F.col("target_direction").cast("double").alias("up"))
            .groupBy("symbol").applyInPandas(correct, f"{kinds}, calibrated_prob double"))
