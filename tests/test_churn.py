"""The risk that viewers stay away, on made-up sessions and judged by what viewers really did afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelflow.operators.churn import churn_risk
from reelflow.plans import queries

DAY = dt.date(2024, 6, 1)


def auc(scored):
    """Share of pairs (stayed away, returned) in which the first has the higher score; equal scores count half."""
    away, back = ([s for s, gone in scored if gone is kind] for kind in (True, False))
    return sum((a > b) + (a == b) / 2 for a in away for b in back) / (len(away) * len(back))


def test_risk_foresees_who_stays_away(spark, sf_medium):
    watch = queries.silver_sessions(spark, sf_medium).select("user_id", "watch_date").persist()
    later = {r[0] for r in watch.where("watch_date BETWEEN '2024-06-01' AND '2024-06-28'").select("user_id").distinct().collect()}
    rows = churn_risk(watch, DAY).collect()
    want = watch.where("user_id IS NOT NULL AND watch_date < '2024-06-01'").groupBy("user_id").agg(F.count("*"), F.max("watch_date"))
    assert {tuple(r)[:3] for r in rows} == {tuple(r) for r in want.collect()} and len({r.user_id for r in rows}) == len(rows)
    assert all(0 <= r.risk <= 1 for r in rows)
    gone = [r.user_id not in later for r in rows]
    learned, plain = auc([(r.risk, g) for r, g in zip(rows, gone)]), auc([(-r.sessions, g) for r, g in zip(rows, gone)])
    print(f"pairs in order: {learned:.3f}, by sessions alone: {plain:.3f}; mean risk {sum(r.risk for r in rows) / len(rows):.3f}, away {sum(gone) / len(gone):.3f}")
    assert learned >= plain - 0.02
    assert abs(sum(r.risk for r in rows) / len(rows) - sum(gone) / len(gone)) < 0.1
    watch.unpersist()


def test_little_or_no_history(spark):
    def risks(rows):
        return {r.user_id: r.risk for r in churn_risk(spark.createDataFrame(rows, "user_id string, watch_date date"), DAY).collect()}

    assert risks([]) == {}
    late = [("u1", dt.date(2024, 5, 20)), ("", dt.date(2024, 5, 31)), (None, dt.date(2024, 5, 1)), ("u2", None), ("u3", DAY)]
    assert risks(late) == {"u1": 0.5, "": 0.5}
    assert set(risks([*late, ("u4", dt.date(2024, 1, 1))])) == {"u1", "", "u4"}  # all that is known is one who stayed away
