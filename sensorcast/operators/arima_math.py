"""Per-series seasonal ARIMA arithmetic, used inside grouped Spark tasks.

Model, without constant or regressors:

    phi(B) Phi(B^s) (1 - B)^d (1 - B^s)^D y_t = theta(B) Theta(B^s) e_t

with ``phi(B) = 1 - phi_1 B - ...`` and ``theta(B) = 1 + theta_1 B + ...``.
Coefficients are estimated by conditional least squares (residuals before
the first full lag are zero) with damped Gauss-Newton (Levenberg-Marquardt)
steps; stationarity and invertibility are not enforced, but a step whose
residuals explode is rejected.  ``params`` is laid out as AR, MA, seasonal
AR, seasonal MA coefficients.

Everything here works on one short NumPy array (one row per day); Spark
partitions the series and runs these functions in its tasks.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

from .arima_fits import Fit, Problem, fit_all, run_together

# Relative change of the squared error at which a candidate's fit is good enough to compare.
SEARCH_TOLERANCE = 1e-6
# Days whose errors are solved together.
BLOCK = 64


def _poly_mul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.convolve(a, b)


def _lag_poly(coefs, step: int, sign: float) -> np.ndarray:
    """1 + sign * (c_1 B^step + c_2 B^(2 step) + ...)."""
    out = np.zeros(len(coefs) * step + 1)
    out[0] = 1.0
    for i, c in enumerate(coefs, start=1):
        out[i * step] = sign * c
    return out


def split_params(params, order, seasonal_order):
    p, _, q = order
    P, _, Q, _ = seasonal_order
    params = list(params)
    return params[:p], params[p:p + q], params[p + q:p + q + P], params[p + q + P:p + q + P + Q]


def polynomials(params, order, seasonal_order):
    """The full AR-with-differencing polynomial ``c`` and MA polynomial ``m`` (both start at 1)."""
    _, d, _ = order
    _, D, _, s = seasonal_order
    ar, ma, sar, sma = split_params(params, order, seasonal_order)
    c = _poly_mul(_lag_poly(ar, 1, -1.0), _lag_poly(sar, s, -1.0))
    for _ in range(d):
        c = _poly_mul(c, np.array([1.0, -1.0]))
    for _ in range(D):
        c = _poly_mul(c, _lag_poly([1.0], s, -1.0))
    m = _poly_mul(_lag_poly(ma, 1, 1.0), _lag_poly(sma, s, 1.0))
    return c, m


def residuals(y: np.ndarray, c: np.ndarray, m: np.ndarray, start: int | None = None,
              constant: float = 0.0) -> np.ndarray:
    """One-step errors ``e_t = sum c_k y_(t-k) - constant - sum_(k>=1) m_k e_(t-k)`` from ``start`` on."""
    n = len(y)
    t0 = len(c) - 1 if start is None else start
    u = np.convolve(y, c)[:n] - constant
    u[:t0] = 0.0
    return _solved(u, m, t0)


def _moved(v: np.ndarray, rows: int, width: int) -> np.ndarray:
    """The first ``width`` numbers of ``v``, one place later in each row; what falls off its end comes in at the front."""
    return np.resize(v, (rows, len(v) - 1))[:, :width]


@lru_cache(maxsize=16)
def _block_effects(m: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray]:
    """What each ``u`` of a block of days adds to the errors ``e`` of that block, and each of the last errors before it.

    ``m(B) e = u``; both are matrices with one column for each day of the block.
    """
    back = len(m) - 1
    # One unit of u changes its own day and those after it; what it adds to twice the days follows from the first half.
    effect = np.ones(1)
    while len(effect) < max(BLOCK, back):
        left = np.convolve(effect, m)[len(effect):]
        effect = np.concatenate([effect, -np.convolve(effect, left)[:len(effect)]])
    size = len(effect)
    within = _moved(np.concatenate([effect, np.zeros(size)]), size, size)
    return within, _moved(-np.concatenate([m[-1:], np.zeros(size), m[1:-1]]), back, size) @ within


def _solved(u: np.ndarray, m: np.ndarray, t0: int) -> np.ndarray:
    """The ``e`` with ``m(B) e = u`` that is zero before ``t0``, for each row of ``u``; a row that explodes is all infinite.

    Days are solved a block at a time: first as if no error came before the
    block, then with what the last errors before it add.
    """
    n = u.shape[-1]
    if not m[1:].any() or n <= t0:
        return u
    with np.errstate(all="ignore"):
        within, carried = _block_effects(tuple(m.tolist()))
        back, size = carried.shape
        blocks = math.ceil((n - t0) / size)
        padded = np.zeros((*u.shape[:-1], blocks * size))
        padded[..., :n - t0] = u[..., t0:]
        # One matrix for each block, with a row for each row of u.
        e = padded.reshape(-1, blocks, size).swapaxes(0, 1) @ within
        for before, block in zip(e, e[1:]):
            block += before[:, size - back:] @ carried
        out = np.zeros(u.shape)
        out[..., t0:] = e.swapaxes(0, 1).reshape(padded.shape)[..., :n - t0]
        out[~(np.abs(out).max(axis=-1) <= 1e12)] = np.inf
    return out


def fit(y, order, seasonal_order, start: int | None = None, constant: bool = False, tolerance: float = 1e-10) -> Fit:
    """Conditional least squares fit of one model, see ``Problem``."""
    return fit_all([Problem(y, order, seasonal_order, start, constant, tolerance)])[0]


def one_step_predictions(y, params, order, seasonal_order) -> np.ndarray:
    """Prediction of each day from the days before it, coefficients fixed (``y_t - e_t``)."""
    y = np.asarray(y, dtype=float)
    c, m = polynomials(params, order, seasonal_order)
    e = residuals(y, c, m)
    pred = y - e
    pred[: len(c) - 1] = np.nan
    return pred


def forecast(y, params, order, seasonal_order, steps: int) -> list[float]:
    """Point forecasts for ``steps`` days after the end of ``y`` (future errors are zero)."""
    return forecasts_after(y, params, order, seasonal_order, steps, [len(y)])[0]


def forecasts_after(y, params, order, seasonal_order, steps: int, lengths) -> list[list[float]]:
    """The forecasts made after the first n days of ``y``, for each n of ``lengths``."""
    y = np.asarray(y, dtype=float)
    c, m = polynomials(params, order, seasonal_order)
    e = np.asarray(residuals(y, c, m))
    reach = max(len(c), len(m)) - 1
    return [continued(y[max(0, n - reach):n].tolist(), e[max(0, n - reach):n].tolist(), c, m, steps)
            if np.all(np.isfinite(e[:n])) else [math.nan] * steps for n in lengths]


def continued(yy: list[float], ee: list[float], c, m, steps: int) -> list[float]:
    """The next ``steps`` values after the latest values ``yy`` and errors ``ee``."""
    known = len(yy)
    for _ in range(steps):
        val = 0.0
        for k in range(1, min(len(c) - 1, len(yy)) + 1):
            val -= c[k] * yy[-k]
        for k in range(1, min(len(m) - 1, len(ee)) + 1):
            val += m[k] * ee[-k]
        yy.append(val)
        ee.append(0.0)
    return yy[known:]


def errors_after(values, errors, new, c: np.ndarray, m: np.ndarray) -> np.ndarray:
    """One-step errors of the ``new`` days that follow the latest ``values`` and ``errors``."""
    if not len(new):
        return np.zeros(0)
    back = len(c) - 1
    known = np.concatenate([np.zeros(max(0, back - len(values))), values, new])
    u = np.convolve(known, c)[len(known) - len(new):len(known)]
    taps = [(k, float(m[k])) for k in range(1, len(m)) if m[k] != 0.0]
    e = [0.0] * max(0, len(m) - 1 - len(errors)) + list(errors)
    for ut in u.tolist():
        e.append(ut - sum(mk * e[-k] for k, mk in taps))
    return np.array(e[len(e) - len(new):])


def latest_state(y, params, order, seasonal_order) -> tuple[list[float], list[float]]:
    """The latest values and one-step errors, as many as the model looks back."""
    c, m = polynomials(params, order, seasonal_order)
    e = residuals(np.asarray(y, dtype=float), c, m)
    return [float(v) for v in y[len(y) - len(c) + 1:]], [float(v) for v in e[len(y) - len(m) + 1:]]


def shock_weights(c: np.ndarray, m: np.ndarray, steps: int) -> list[float]:
    """What one unit of error adds to the same day and to each of the days after it."""
    weights: list[float] = []
    for k in range(steps):
        own = float(m[k]) if k < len(m) else 0.0
        weights.append(own - sum(float(c[j]) * weights[k - j] for j in range(1, min(k, len(c) - 1) + 1)))
    return weights


def kpss_statistic(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with the short Newey-West lag (Kwiatkowski et al., 1992)."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(4 * (n / 100.0) ** 0.25)
    lrv = float(e @ e) / n
    for j in range(1, lags + 1):
        lrv += 2 * (1 - j / (lags + 1)) * float(e[j:] @ e[:-j]) / n
    return float(s @ s) / (n * n * lrv) if lrv > 0 else math.inf


def seasonal_strength(x: np.ndarray, s: int) -> float:
    """Strength of the period-``s`` pattern: 1 - var(remainder) / var(seasonal + remainder)."""
    n = len(x)
    if n < 2 * s + 1:
        return 0.0
    kernel = np.ones(s + 1) / s
    kernel[0] = kernel[-1] = 0.5 / s
    trend = np.convolve(x, kernel, mode="valid")
    off = s // 2
    detr = x[off:off + len(trend)] - trend
    idx = (np.arange(len(detr)) + off) % s
    means = np.array([detr[idx == i].mean() if np.any(idx == i) else 0.0 for i in range(s)])
    seas = means[idx] - means.mean()
    rem = detr - seas
    denom = np.var(seas + rem)
    return max(0.0, 1.0 - np.var(rem) / denom) if denom > 0 else 0.0


def choose_differencing(y: np.ndarray, s: int, max_d: int = 2, max_D: int = 1,
                        kpss_critical: float = 0.463, strength_threshold: float = 0.64):
    """Seasonal differencing when the weekly pattern is strong, then ordinary
    differencing while the KPSS test rejects level stationarity at 5%."""
    x = np.asarray(y, dtype=float)
    D = 0
    if max_D and seasonal_strength(x, s) > strength_threshold:
        D = 1
        x = x[s:] - x[:-s]
    d = 0
    while d < max_d and len(x) > 10 and kpss_statistic(x) > kpss_critical:
        x = np.diff(x)
        d += 1
    return d, D


def stepwise_search(y, s: int = 7, max_p: int = 3, max_q: int = 3, max_P: int = 2, max_Q: int = 2):
    """Order search on one series, see ``search_steps``."""
    return run_together([search_steps(y, s, max_p, max_q, max_P, max_Q)])[0]


def search_steps(y, s: int = 7, max_p: int = 3, max_q: int = 3, max_P: int = 2, max_Q: int = 2):
    """Stepwise order search (Hyndman and Khandakar, 2008) starting from p = q = 0, as a study for ``run_together``.

    Every candidate is scored on the same days, so AICs compare, and with an
    intercept when d + D <= 1.  Failed
    fits are skipped.  Returns (order, seasonal_order, aic, n_models).
    """
    y = np.asarray(y, dtype=float)
    d, D = choose_differencing(y, s)
    start = d + s * D + max_p + s * max_P
    # Candidates are scored with an intercept when at most one difference is taken;
    # only the orders leave the search.
    with_constant = d + D <= 1
    seen: dict = {}

    def scores(*candidates):
        new = [c for c in candidates if c not in seen and all(0 <= v <= most for v, most in zip(c, (max_p, max_q, max_P, max_Q)))]
        if new:
            fits = yield [Problem(y, (p, d, q), (P, D, Q, s), start, with_constant, SEARCH_TOLERANCE) for p, q, P, Q in new]
            seen.update((c, f.aic if f.status == "ready" and math.isfinite(f.aic) else math.inf) for c, f in zip(new, fits))
        return [seen.get(c, math.inf) for c in candidates]

    best, best_aic = None, math.inf
    first = [(0, 0, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)]
    for cand, a in zip(first, (yield from scores(*first))):
        if a < best_aic:
            best, best_aic = cand, a
    if best is None:
        return (0, d, 0), (0, D, 0, s), math.nan, len(seen)
    moves = [(0, 0, 1, 0), (0, 0, -1, 0), (0, 0, 0, 1), (0, 0, 0, -1), (0, 0, 1, 1), (0, 0, -1, -1),
             (1, 0, 0, 0), (-1, 0, 0, 0), (0, 1, 0, 0), (0, -1, 0, 0), (1, 1, 0, 0), (-1, -1, 0, 0),
             (1, -1, 0, 0), (-1, 1, 0, 0)]
    improved = True
    while improved:
        improved = False
        for mv in moves:
            cand = tuple(b + v for b, v in zip(best, mv))
            a, = yield from scores(cand)
            if a < best_aic - 1e-9:
                best, best_aic, improved = cand, a, True
                break
    p, q, P, Q = best
    return (p, d, q), (P, D, Q, s), best_aic, len(seen)
