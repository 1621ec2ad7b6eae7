"""Correlation screening against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from downfield.operators.screen import feature_correlations


def test_correlations_of_many_candidates(spark):
    """The sums to compute don't grow with the number of candidates; constant and empty ones are left out."""
    rng = np.random.default_rng(3)
    values = rng.normal(size=(40, 14)).tolist()
    rows = [(int(10 * v[0]), int(10 * v[1]), 1.0, None, None if i < 5 else v[2], *v[3:]) for i, v in enumerate(values)]
    names = ["constant", "empty", "gaps", *[f"x{i}" for i in range(11)]]
    games = spark.createDataFrame(rows, ", ".join(["home_score int", "away_score int", *[f"{n} double" for n in names]]))

    few, many = [feature_correlations(games, c)._jdf.queryExecution().analyzed().toString().count("regr_sxy") for c in (names[:3], names)]
    assert few == many
    found = {r.feature: r for r in feature_correlations(games, names).collect()}
    assert set(found) == {*names} - {"constant", "empty"}
    for at, name in enumerate(names[2:], 4):
        known = [r for r in rows if r[at] is not None]
        home, away = [abs(np.corrcoef([r[side] for r in known], [r[at] for r in known])[0, 1]) for side in (0, 1)]
        assert (found[name].corr_home, found[name].corr_away, found[name].max_corr) == pytest.approx((home, away, max(home, away)))
