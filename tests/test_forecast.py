"""The forecast on a made-up panel whose pattern is known, and adjusted p values."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ridepulse.operators import stats
from ridepulse.plans import forecast

PANEL = "zone string, hour_start timestamp_ntz, dow int, hour int, num_rides long"
START = dt.datetime(2019, 1, 7)  # a Monday


def panel(spark, days, rides, zones="ab"):
    times = [START + dt.timedelta(hours=h) for h in range(24 * days)]
    return spark.createDataFrame([(z, t, t.weekday(), t.hour, rides(z, t)) for z in zones for t in times], PANEL)


def test_forecast_of_noisy_weeks(spark):
    rng = random.Random(5)
    level = lambda z, t: (40 if z < "e" else 4) * (2 if 7 <= t.hour < 20 else 1)
    rows = panel(spark, 62, lambda z, t: max(0, round(rng.gauss(level(z, t), level(z, t) ** 0.5))), "abcdefgh")
    found, model = forecast.forecast_week(rows)
    got = found.collect()
    last = START + dt.timedelta(hours=24 * 62 - 1)
    assert sorted((r.zone, r.hour_start) for r in got) == [(z, last + dt.timedelta(hours=h)) for z in "abcdefgh" for h in range(1, 169)]
    assert model is not None and got[0].model_rmse < got[0].usual_rmse  # the mean of four weeks is noisier
    for r in got:
        assert (r.dow, r.hour) == (r.hour_start.weekday(), r.hour_start.hour)
        assert r.predicted_rides == pytest.approx(level(r.zone, r.hour_start), rel=0.35, abs=1)
    past = {(r.zone, r.hour_start): r.num_rides for r in rows.collect()}
    usual = lambda z, t, end: [past[z, t - k * forecast.WEEK] for k in range(1, 9) if end - forecast.MEMORY < t - k * forecast.WEEK <= end]
    assert all(r.usual_rides == sum(u := usual(r.zone, r.hour_start, last)) / len(u) for r in got)
    before = last - forecast.WEEK
    off = [(n - sum(u := usual(z, t, before)) / len(u)) ** 2 for (z, t), n in past.items() if t > before]
    assert got[0].usual_rmse == pytest.approx((sum(off) / len(off)) ** 0.5)


def test_later_rows_change_nothing_known_before(spark):
    cut = START + dt.timedelta(days=30)
    known = lambda rides: sorted(map(tuple, forecast.known_by(panel(spark, 40, rides), [cut]).collect()))
    assert known(lambda z, t: t.hour) == known(lambda z, t: t.hour if t <= cut else 1_000)


@pytest.mark.parametrize("days", [0, 1, 9])
def test_short_panels(spark, days):
    got = forecast.forecast_week(panel(spark, days, lambda z, t: 3))[0].collect()
    assert len(got) == (2 * 168 if days else 0) and all(r.predicted_rides >= 0 for r in got)


def test_adjusted_p_values(spark):
    values = {"x": [0.01, 0.04, 0.03, 0.04, None, 0.9, 0.0], "y": [0.5], "z": [None]}
    rows = [(k, i, p) for k, ps in values.items() for i, p in enumerate(ps)]
    got = stats.adjust_p_values(spark.createDataFrame(rows, "test string, i int, p double"), "p", "q", ["test"]).collect()
    for r in got:
        known = [p for p in values[r.test] if p is not None]
        rank = lambda p: sum(q <= p for q in known)
        assert r.q == (None if r.p is None else pytest.approx(min(p * len(known) / rank(p) for p in known if p >= r.p)))
