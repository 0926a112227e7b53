"""Model invariants on planted signals (seeded) and checks against brute-force computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from demandlens.models.boosting import fit_boosted
from demandlens.models.lstm import init_params, loss_and_grads, train_lstm
from demandlens.models.sarima import fit_sarima, forecast_sarima


def _simulate_sarima(n, a, b, A, C, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 200)
    w = np.zeros(n + 200)
    for t in range(14, n + 200):
        w[t] = a * w[t - 1] + A * w[t - 12] - a * A * w[t - 13] + e[t] + b * e[t - 1] + C * e[t - 12] + b * C * e[t - 13]
    w = w[200:]
    y = np.zeros(n)
    for t in range(n):
        y[t] = w[t] + (y[t - 12] if t >= 12 else 0.0)
    return y


def test_sarima_recovers_coefficients():
    truth = np.array([0.5, 0.3, -0.4, 0.2])
    y = _simulate_sarima(400, *truth, seed=0)
    fit = fit_sarima(y)
    assert np.all(np.abs(fit.params - truth) <= 3 * fit.std_errors[:4])
    assert fit.aic == pytest.approx(10 - 2 * fit.loglik)
    mean, lo, hi = forecast_sarima(fit, y, 3)
    assert np.all(lo <= mean) and np.all(mean <= hi)
    assert np.all(np.diff(hi - lo) >= -1e-9)


def test_boosting_first_tree_and_training_loss():
    rng = np.random.default_rng(2)
    X = rng.normal(size=(40, 3))
    y = 3 * X[:, 0] + np.where(X[:, 1] > 0, 2.0, 0.0)
    losses = [np.mean((fit_boosted(X, y, trees=k).predict(X) - y) ** 2) for k in (1, 10, 50)]
    assert losses[0] > losses[1] > losses[2]
    # a single stump equals the hand calculation: best split of the mean-centred target
    one = fit_boosted(X, y, trees=1, rate=1.0, max_depth=1)
    root = one.trees[0]
    left = X[:, root.feature] < root.threshold
    g = one.base - y
    assert root.left.value == pytest.approx(-g[left].sum() / (left.sum() + 1.0))


def test_lstm_gradients_and_training():
    rng = np.random.default_rng(0)
    p = init_params(4, 1, rng)
    X = rng.normal(size=(3, 6, 1))
    y = rng.normal(size=3)
    _, grads = loss_and_grads(p, X, y)
    for arr, grad in zip(p.arrays(), grads):
        idx = tuple(np.unravel_index(0, arr.shape))
        old = arr[idx]
        arr[idx] = old + 1e-6
        up, _ = loss_and_grads(p, X, y)
        arr[idx] = old - 1e-6
        down, _ = loss_and_grads(p, X, y)
        arr[idx] = old
        assert (up - down) / 2e-6 == pytest.approx(grad[idx], abs=1e-7)
    t = np.arange(40)
    s = 0.5 + 0.3 * np.sin(2 * np.pi * t / 12)
    Xs = np.stack([s[i : i + 6] for i in range(34)])[:, :, None]
    _, losses = train_lstm(Xs, s[6:40], units=8, epochs=20, seed=5)
    _, again = train_lstm(Xs, s[6:40], units=8, epochs=20, seed=5)
    assert losses[-1] < losses[0]
    assert losses == again
