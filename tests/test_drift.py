"""Drift distances against their definition."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from transferwatch.operators.drift import feature_drift


def exact_distance(a, b):
    """Largest difference between the cumulative shares of two samples, tried at every value."""
    at = np.unique(np.concatenate([a, b]))
    share = lambda x: np.searchsorted(np.sort(x), at, "right") / len(x)
    return float(np.abs(share(a) - share(b)).max())


def test_distances_follow_their_definition(spark):
    draw = np.random.default_rng(3)
    # Made-up features: smooth, mostly one value, and few different values.
    make = lambda n, shift: list(zip(
        draw.normal(shift, 1, n).tolist(), np.where(draw.random(n) < 0.7 - shift / 4, 0.0, draw.exponential(5, n)).tolist(),
        draw.integers(0, 4, n).tolist(), draw.choice(["USD", "usd ", "EUR", "RUB"], n, p=[0.5 - shift / 4, 0.2, 0.3, shift / 4]).tolist(),
    ))
    reference = make(5000, 0.0)
    groups = {1: make(700, 0.0), 2: make(300, 1.5), 3: [(99.0, -1.0, 9, "NEW")], 4: reference}
    kinds = "smooth double, spiky double, few int, currency string"
    rows = spark.createDataFrame([(g, *r) for g, part in groups.items() for r in part], f"batch_id long, {kinds}")
    found = feature_drift(rows, spark.createDataFrame(reference, kinds), "batch_id", ["smooth", "spiky", "few"], ["currency"])
    got = {(r.batch_id, r.feature): r.distance for r in found.collect()}
    assert len(got) == 16
    for g, part in groups.items():
        for i, name in enumerate(["smooth", "spiky", "few"]):
            exact = exact_distance(np.array([r[i] for r in part]), np.array([r[i] for r in reference]))
            assert got[g, name] == pytest.approx(exact, abs=0.005)
        own, theirs = (Counter(r[3] for r in x) for x in (part, reference))
        exact = sum(abs(own[v] / len(part) - theirs[v] / len(reference)) for v in own | theirs) / 2
        assert got[g, "currency"] == pytest.approx(exact, abs=1e-9)
    assert all(0 <= d <= 1 for d in got.values()) and max(got[4, f] for f in ("smooth", "spiky", "few")) == 0


def test_wide_profiles_are_joined_last(spark, sf001, monkeypatch):
    from transferwatch.operators import features
    from transferwatch.plans import history

    join, widths = features.join_profile, []
    monkeypatch.setattr(features, "join_profile", lambda rows, profile, keys: widths.append(len(profile.columns)) or join(rows, profile, keys))
    history.build_features_job(spark, sf001)
    assert len(widths) == 3 and widths == sorted(widths)  # a join shuffles all that was joined before it
