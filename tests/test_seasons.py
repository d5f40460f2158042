"""The split of monthly births obeys both of its rules, worked out plainly here."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from tabwright.plans.births import births_seasonal_trend
from tabwright.session import fresh_dir


def check_rules(rows):
    values, trend, season = (np.array([r[c] for r in rows], float) for c in ("births", "trend", "season"))
    for t in range(len(rows)):
        near = [i for i in range(len(rows)) if abs(i - t) < 12]
        weights = np.array([(1 - (abs(i - t) / 12) ** 3) ** 3 for i in near])
        slope, level = np.polyfit(np.array(near) - t, (values - season)[near], 1, w=np.sqrt(weights))
        assert trend[t] == pytest.approx(level, abs=1e-6)
    names = [r.month.month for r in rows]
    means = {m: np.mean([v for v, n in zip(values - trend, names, strict=True) if n == m]) for m in set(names)}
    for s, n in zip(season, names, strict=True):
        assert s == pytest.approx(means[n] - np.mean(list(means.values())), abs=1e-6)
    assert [r.remainder for r in rows] == pytest.approx(list(values - trend - season))


def test_trend_and_season_hold_at_once(spark, data_root):
    states = defaultdict(list)
    for r in births_seasonal_trend(spark, f"{data_root}/sf0.01").collect():
        states[r.state].append(r)
    for rows in list(states.values())[:5]:
        check_rules(sorted(rows, key=lambda r: r.month))


def test_short_and_broken_series(spark):
    # made up: one long state with a gap, one too short, rows that do not count
    rows = [("A", 2000 + i // 12, i % 12 + 1) for i in range(30) for _ in range(i % 7) if i != 11]
    rows += [("B", 2001, 5), ("B", 2001, 8), (None, 2001, 1), ("B", 2009, 13), ("C", 2001, None)]
    tables = fresh_dir(spark, "test-births")
    spark.createDataFrame(rows, "state string, birth_year int, birth_month int").write.parquet(f"{tables}/births.parquet")
    found = sorted(births_seasonal_trend(spark, tables).collect(), key=lambda r: (r.state, r.month))
    check_rules([r for r in found if r.state == "A"])
    short = [tuple(r) for r in found if r.state != "A"]
    assert short == [("B", date(2001, m, 1), int(m in (5, 8)), None, None, None) for m in (5, 6, 7, 8)]
