"""Order-log jobs against brute-force versions written row by row."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
from pipwise.plans import jobs
from pipwise.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 12, 7, 10, 0, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    cols = [f.name for f in SCHEMAS["order_events"].fields]
    full = [{c: r.get(c) for c in cols} for r in rows]
    return spark.createDataFrame(pd.DataFrame(full, columns=cols), schema=SCHEMAS["order_events"])


def _ticks(spark, rows):
    cols = [f.name for f in SCHEMAS["tick_messages"].fields]
    full = [{c: r.get(c) for c in cols} for r in rows]
    return spark.createDataFrame(pd.DataFrame(full, columns=cols), schema=SCHEMAS["tick_messages"])


def _ledger_brute(fills: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in fills.sort_values(["ts", "seq"]).groupby(["account", "con_id"]):
        pos, pw, wsum, wqty = 0, None, 0.0, 0
        for r in g.itertuples():
            prev = pos
            pos = prev + r.qty
            if prev == 0:
                pw = r.price
                wsum, wqty = abs(pos) * r.price, abs(pos)
            else:
                pw = (pw + r.price) / 2
                if pos != 0 and np.sign(prev) != np.sign(pos):
                    wsum, wqty = abs(pos) * r.price, abs(pos)
                elif abs(pos) > abs(prev):
                    wsum, wqty = wsum + abs(r.qty) * r.price, wqty + abs(r.qty)
                else:
                    wsum, wqty = wsum * abs(pos) / wqty, abs(pos)
            flat = pos == 0
            out.append((r.order_id, pos, None if flat else pw, None if flat else wsum / wqty))
    return pd.DataFrame(out, columns=["order_id", "position", "avg_pairwise", "avg_weighted"])


def test_order_timeline(spark, data_dir):
    sf = os.path.join(data_dir, "odd")
    got = jobs.order_times(spark, sf).toPandas().set_index("order_id")
    ev = jobs._read(spark, sf, "order_events").toPandas()
    ev["st"] = ev.status.str.strip().str.upper()
    for oid, g in list(ev.groupby("order_id"))[:50]:
        row = got.loc[oid]
        first = dict(g.sort_values(["ts", "seq"]).groupby("st").ts.min())
        assert set(row.status_times) == set(first)
        sent = first.get("SENT", g.ts.min())
        filled = first.get("FILLED")
        late = filled is None or (filled - sent).total_seconds() > 90
        assert bool(row.late) == late
        act = g.sort_values(["ts", "seq"]).iloc[0]
        assert row["size"] == (-act.total_qty if act.action.strip().upper() == "SELL" else act.total_qty)
