"""Boosted trees against plain boosting over single rows."""

from __future__ import annotations

import numpy as np
import pytest

from ridepulse.operators.boosting import Boosting


def plain_stumps(x, y, rounds, rate):
    """Boosting with trees of depth 1, every threshold tried."""
    fitted = np.zeros(len(y))
    for number in range(rounds):
        error, best = y - fitted, None
        for cut in np.unique(x)[:-1]:
            low = x <= cut
            means = np.where(low, error[low].mean(), error[~low].mean())
            if best is None or ((error - means)**2).sum() < ((error - best)**2).sum() - 1e-9:
                best = means
        fitted = fitted + (2 * rate if number else 1.0) * best
    return fitted


def test_every_threshold_is_tried_and_stored_errors_change_nothing(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 150, 900)
    y = np.sqrt(x) + 5.0 * (x > 77) + rng.normal(0, 0.3, 900)
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "id int, x double, num_rides double")
    model = Boosting(13, 1).fit(rows, ["x"])
    got = [r["prediction"] for r in model.transform(rows).orderBy("id").collect()]
    assert got == pytest.approx(plain_stumps(x.astype(float), y, 13, 0.1).tolist())
