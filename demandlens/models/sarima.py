"""Seasonal ARIMA (1,0,1)(1,1,1)_s without constant (Box and Jenkins, 1970).

    (1 - a B)(1 - A B^s)(1 - B^s) y_t = (1 + b B)(1 + C B^s) e_t

The seasonal difference ``w_t = y_t - y_{t-s}`` is an ARMA(s+1, s+1) process.
Its exact Gaussian likelihood is evaluated with a Kalman filter started from
the stationary state covariance; the noise variance is concentrated out and
the four coefficients are found by Nelder-Mead on ``tanh``-mapped values, which
keeps every factor stationary and invertible. Standard errors come from a
numerical Hessian of the full log-likelihood. Forecasts undo the differencing;
their variance uses the psi-weights of the full model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

PARAMETERS = ["ar1", "ma1", "sar12", "sma12", "sigma2"]
Z95 = 1.959963984540054


@dataclass
class SarimaFit:
    params: np.ndarray  # a, b, A, C
    sigma2: float
    loglik: float
    std_errors: np.ndarray  # for a, b, A, C, sigma2
    n_obs: int
    n_eff: int
    season: int

    @property
    def aic(self) -> float:
        return 2.0 * 5 - 2.0 * self.loglik

    @property
    def bic(self) -> float:
        return 5 * math.log(self.n_eff) - 2.0 * self.loglik


def polynomials(params: np.ndarray, s: int) -> tuple[np.ndarray, np.ndarray]:
    """AR coefficients ``phi`` (w_t = sum phi_i w_{t-i} + ...) and MA coefficients ``theta``."""
    a, b, A, C = params
    phi = np.zeros(s + 1)
    phi[0], phi[s - 1], phi[s] = a, A, -a * A
    theta = np.zeros(s + 1)
    theta[0], theta[s - 1], theta[s] = b, C, b * C
    return phi, theta


def _state_space(phi: np.ndarray, theta: np.ndarray):
    r = max(phi.size, theta.size + 1)
    T = np.zeros((r, r))
    T[: phi.size, 0] = phi
    T[: r - 1, 1:] = np.eye(r - 1)
    R = np.zeros(r)
    R[0] = 1.0
    R[1 : theta.size + 1] = theta
    return T, R


def _stationary_cov(T: np.ndarray, RR: np.ndarray, max_doublings: int = 64) -> np.ndarray:
    """Solution ``P`` of ``P = T P T' + RR`` for a stable ``T``.

    By doubling: ``P`` is the sum of ``T^k RR T^k'``, and each step adds the
    next block of as many terms as were summed so far, so ``k`` steps cover
    ``2^k`` terms with small matrix products. Falls back to the direct
    ``r^2``-sized linear solve if the sum has not settled.
    """
    P, A = RR.copy(), T.copy()
    for _ in range(max_doublings):
        step = A @ P @ A.T
        P = P + step
        if np.max(np.abs(step)) <= 1e-15 * max(np.max(np.abs(P)), 1e-300):
            return P
        A = A @ A
    r = T.shape[0]
    vec = np.linalg.solve(np.eye(r * r) - np.kron(T, T), RR.reshape(-1))
    return vec.reshape(r, r)


def _filter(w: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Innovations and their scaled variances; also the final predicted state."""
    T, R = _state_space(phi, theta)
    RR = np.outer(R, R)
    P = _stationary_cov(T, RR)
    x = np.zeros(T.shape[0])
    v = np.empty(w.size)
    F = np.empty(w.size)
    for t in range(w.size):
        f = P[0, 0]
        if f <= 0:
            f = 1e-12
        e = w[t] - x[0]
        K = (T @ P[:, 0]) / f
        x = T @ x + K * e
        P = T @ P @ T.T + RR - np.outer(K, K) * f
        v[t], F[t] = e, f
    return v, F, x, P, T, RR


def concentrated_loglik(params: np.ndarray, w: np.ndarray, s: int) -> tuple[float, float]:
    phi, theta = polynomials(params, s)
    v, F, *_ = _filter(w, phi, theta)
    n = w.size
    sigma2 = float(np.mean(v * v / F))
    if sigma2 <= 0:
        return -math.inf, 0.0
    ll = -0.5 * n * (math.log(2 * math.pi) + math.log(sigma2) + 1.0) - 0.5 * float(np.sum(np.log(F)))
    return ll, sigma2


def full_loglik(params: np.ndarray, sigma2: float, w: np.ndarray, s: int) -> float:
    phi, theta = polynomials(params, s)
    v, F, *_ = _filter(w, phi, theta)
    if sigma2 <= 0:
        return -math.inf
    return float(-0.5 * w.size * math.log(2 * math.pi * sigma2) - 0.5 * np.sum(np.log(F)) - 0.5 * np.sum(v * v / F) / sigma2)


def nelder_mead(f, x0: np.ndarray, step: float = 0.3, iterations: int = 600, tol: float = 1e-9) -> np.ndarray:
    """Minimises ``f`` from ``x0`` with the Nelder-Mead simplex method."""
    n = x0.size
    simplex = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    values = [f(p) for p in simplex]
    for _ in range(iterations):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol):
            break
        centroid = np.mean(simplex[:-1], axis=0)
        worst = simplex[-1]
        xr = centroid + (centroid - worst)
        fr = f(xr)
        if fr < values[0]:
            xe = centroid + 2.0 * (centroid - worst)
            fe = f(xe)
            simplex[-1], values[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (worst - centroid) if fr >= values[-1] else centroid + 0.5 * (xr - centroid)
            fc = f(xc)
            if fc < min(fr, values[-1]):
                simplex[-1], values[-1] = xc, fc
            else:
                best = simplex[0]
                simplex = [best] + [best + 0.5 * (p - best) for p in simplex[1:]]
                values = [values[0]] + [f(p) for p in simplex[1:]]
    return simplex[int(np.argmin(values))]


def _hessian(f, x: np.ndarray) -> np.ndarray:
    n = x.size
    h = 1e-4 * np.maximum(np.abs(x), 1.0)
    H = np.empty((n, n))
    for i in range(n):
        for j in range(i, n):
            ei, ej = np.eye(n)[i] * h[i], np.eye(n)[j] * h[j]
            val = (f(x + ei + ej) - f(x + ei - ej) - f(x - ei + ej) + f(x - ei - ej)) / (4 * h[i] * h[j])
            H[i, j] = H[j, i] = val
    return H


def fit_sarima(y: np.ndarray, s: int = 12) -> SarimaFit:
    """Maximum-likelihood fit on a gap-free series ``y``."""
    y = np.asarray(y, dtype=float)
    w = y[s:] - y[:-s]
    scale = float(np.std(w)) or 1.0
    ws = w / scale

    def objective(u: np.ndarray) -> float:
        ll, _ = concentrated_loglik(np.tanh(u) * 0.999, ws, s)
        return -ll if np.isfinite(ll) else 1e12

    u = nelder_mead(objective, np.zeros(4))
    params = np.tanh(u) * 0.999
    ll_scaled, sigma2_scaled = concentrated_loglik(params, ws, s)
    sigma2 = sigma2_scaled * scale * scale
    loglik = ll_scaled - w.size * math.log(scale)

    def neg(theta: np.ndarray) -> float:
        return -full_loglik(theta[:4], theta[4], w, s)

    try:
        H = _hessian(neg, np.append(params, sigma2))
        cov = np.linalg.inv(H)
        se = np.sqrt(np.where(np.diag(cov) > 0, np.diag(cov), np.nan))
    except np.linalg.LinAlgError:
        se = np.full(5, np.nan)
    return SarimaFit(params, sigma2, loglik, se, y.size, w.size, s)


def _psi_weights(params: np.ndarray, s: int, h: int) -> np.ndarray:
    """MA(infinity) weights of the full model, seasonal difference included."""
    a, b, A, C = params
    # (1 - aB)(1 - AB^s)(1 - B^s) as a polynomial in B
    poly = np.polynomial.polynomial
    full_ar = poly.polymul(poly.polymul([1.0, -a], np.r_[1.0, np.zeros(s - 1), -A]), np.r_[1.0, np.zeros(s - 1), -1.0])
    ma = poly.polymul([1.0, b], np.r_[1.0, np.zeros(s - 1), C])
    psi = np.zeros(h)
    for j in range(h):
        acc = ma[j] if j < ma.size else 0.0
        for i in range(1, min(j, full_ar.size - 1) + 1):
            acc -= full_ar[i] * psi[j - i]
        psi[j] = acc
    return psi


def forecast_sarima(fit: SarimaFit, y: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean forecasts and 95% bounds for the next ``horizon`` periods."""
    s = fit.season
    y = np.asarray(y, dtype=float)
    w = y[s:] - y[:-s]
    phi, theta = polynomials(fit.params, s)
    _, _, x, _, T, _ = _filter(w, phi, theta)
    w_hat = np.empty(horizon)
    for h in range(horizon):
        w_hat[h] = x[0]
        x = T @ x
    ext = list(y)
    for h in range(horizon):
        ext.append(w_hat[h] + ext[-s])
    mean = np.array(ext[-horizon:])
    psi = _psi_weights(fit.params, s, horizon)
    sd = np.sqrt(fit.sigma2 * np.cumsum(psi**2))
    return mean, mean - Z95 * sd, mean + Z95 * sd
