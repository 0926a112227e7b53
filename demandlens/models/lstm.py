"""One-layer LSTM with a linear output, trained by Adam on squared error.

Hochreiter and Schmidhuber (1997); Kingma and Ba (2015). Inputs are windows of
one feature; the last hidden state feeds a dense unit. Initialisation follows
common practice: Glorot-uniform input and output weights, an orthogonal
recurrent matrix, zero biases except a forget-gate bias of 1. Gradients are
computed by back-propagation through time. Everything is seeded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


@dataclass
class LstmParams:
    W: np.ndarray  # (features, 4H) input weights, gates i, f, g, o
    U: np.ndarray  # (H, 4H) recurrent weights
    b: np.ndarray  # (4H,)
    V: np.ndarray  # (H, 1) output weights
    c: np.ndarray  # (1,)

    def arrays(self) -> list[np.ndarray]:
        return [self.W, self.U, self.b, self.V, self.c]


def init_params(units: int, features: int, rng: np.random.Generator) -> LstmParams:
    lim = np.sqrt(6.0 / (features + 4 * units))
    W = rng.uniform(-lim, lim, (features, 4 * units))
    q, r = np.linalg.qr(rng.normal(size=(4 * units, units)))
    q = q * np.sign(np.diag(r))
    U = q.T  # (H, 4H) with orthonormal rows
    b = np.zeros(4 * units)
    b[units : 2 * units] = 1.0
    lim_v = np.sqrt(6.0 / (units + 1))
    V = rng.uniform(-lim_v, lim_v, (units, 1))
    return LstmParams(W, U, b, V, np.zeros(1))


def forward(p: LstmParams, X: np.ndarray):
    """X: (batch, steps, features). Returns predictions (batch,) and the cache for backward."""
    n, steps, _ = X.shape
    H = p.U.shape[0]
    h = np.zeros((n, H))
    c = np.zeros((n, H))
    cache = []
    for t in range(steps):
        z = X[:, t, :] @ p.W + h @ p.U + p.b
        i, f, g, o = _sigmoid(z[:, :H]), _sigmoid(z[:, H : 2 * H]), np.tanh(z[:, 2 * H : 3 * H]), _sigmoid(z[:, 3 * H :])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        h_new = o * tc
        cache.append((X[:, t, :], h, c, i, f, g, o, tc))
        h, c = h_new, c_new
    out = (h @ p.V + p.c)[:, 0]
    return out, (cache, h)


def loss_and_grads(p: LstmParams, X: np.ndarray, y: np.ndarray):
    """Mean squared error and its gradients for every parameter array."""
    pred, (cache, h_last) = forward(p, X)
    n = X.shape[0]
    H = p.U.shape[0]
    err = pred - y
    loss = float(np.mean(err**2))
    d_out = (2.0 / n) * err[:, None]
    gV = h_last.T @ d_out
    gc = d_out.sum(axis=0)
    gW, gU, gb = np.zeros_like(p.W), np.zeros_like(p.U), np.zeros_like(p.b)
    dh = d_out @ p.V.T
    dc = np.zeros((n, H))
    for x_t, h_prev, c_prev, i, f, g, o, tc in reversed(cache):
        do = dh * tc
        dc = dc + dh * o * (1.0 - tc**2)
        di, df, dg = dc * g, dc * c_prev, dc * i
        dz = np.concatenate([di * i * (1 - i), df * f * (1 - f), dg * (1 - g**2), do * o * (1 - o)], axis=1)
        gW += x_t.T @ dz
        gU += h_prev.T @ dz
        gb += dz.sum(axis=0)
        dh = dz @ p.U.T
        dc = dc * f
    return loss, [gW, gU, gb, gV, gc]


def train_lstm(
    X: np.ndarray,
    y: np.ndarray,
    units: int = 64,
    epochs: int = 50,
    batch: int = 4,
    rate: float = 0.001,
    seed: int = 42,
) -> tuple[LstmParams, list[float]]:
    """Trains on windows ``X`` (samples, steps, features) and targets ``y``; returns params and epoch losses."""
    rng = np.random.default_rng(seed)
    p = init_params(units, X.shape[2], rng)
    params = p.arrays()
    m = [np.zeros_like(a) for a in params]
    v = [np.zeros_like(a) for a in params]
    b1, b2, eps = 0.9, 0.999, 1e-7
    step = 0
    losses = []
    for _ in range(epochs):
        order = rng.permutation(X.shape[0])
        total = 0.0
        for s in range(0, X.shape[0], batch):
            idx = order[s : s + batch]
            loss, grads = loss_and_grads(p, X[idx], y[idx])
            total += loss * idx.size
            step += 1
            for k, (a, gk) in enumerate(zip(params, grads)):
                m[k] = b1 * m[k] + (1 - b1) * gk
                v[k] = b2 * v[k] + (1 - b2) * gk * gk
                mhat = m[k] / (1 - b1**step)
                vhat = v[k] / (1 - b2**step)
                a -= rate * mhat / (np.sqrt(vhat) + eps)
        losses.append(total / X.shape[0])
    return p, losses


def predict_lstm(p: LstmParams, X: np.ndarray) -> np.ndarray:
    return forward(p, X)[0]
