"""The dashboard record against a pandas reading of the same tables."""

import datetime as dt
import os

import pandas as pd
import pytest

from quantloom.plans import daily

AS_OF = "2026-06-24"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_record_per_symbol_with_the_day_or_newest_signal(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    out = daily.dashboard(spark, root, AS_OF, "pro").toPandas()
    hist = pd.read_parquet(os.path.join(root, "signal_history.parquet"))
    hist = hist[pd.to_datetime(hist["signal_date"]).dt.date <= dt.date.fromisoformat(AS_OF)]
    assert out["symbol"].is_unique
    assert set(out["symbol"]) == set(hist["symbol"].dropna())
    newest = hist.groupby("symbol")["signal_date"].max()
    today = set(hist.loc[pd.to_datetime(hist["signal_date"]).dt.date
                         == dt.date.fromisoformat(AS_OF), "symbol"])
    for _, r in out.iterrows():
        want = dt.date.fromisoformat(AS_OF) if r["symbol"] in today else newest[r["symbol"]]
        assert pd.Timestamp(r["signal"]["signal_date"]).date() == pd.Timestamp(want).date()
        assert r["signal_is_fallback"] == (r["symbol"] not in today)
