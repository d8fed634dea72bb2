"""Seasonal ARIMA coefficients of many series estimated side by side.

One series is too short to keep NumPy busy: most of the time would go into
calling it.  So every step of the estimation works on arrays with one row per
model and one column per day.  The models may differ in orders and length.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Generator, Iterable
from copy import copy
from dataclasses import dataclass

import numpy as np

MAX_ITER = 50
# Models estimated side by side; the arrays of more would not fit into a core's cache.
TOGETHER = 16
# Days whose errors are solved together.
BLOCK = 32
# The widest orders of a usual search: AR, MA, seasonal AR and MA, and an intercept.
USUAL = (3, 3, 2, 2, 1)
# Errors beyond this count as exploded.
EXPLODED = 1e12


@dataclass
class Problem:
    """A model to fit to ``y``.

    ``start`` fixes the first scored day (for comparable AICs).  With
    ``constant`` a free intercept of the differenced series is fitted too (it
    counts in the AIC); ``params`` never includes it.  Coefficients settle once
    a step lowers the squared error by less than ``tolerance`` of it.
    """
    y: np.ndarray
    order: tuple
    seasonal_order: tuple
    start: int | None = None
    constant: bool = False
    tolerance: float = 1e-10

    def __post_init__(self) -> None:
        self.y = np.asarray(self.y, dtype=float)
        (p, d, q), (P, D, Q, s) = self.order, self.seasonal_order
        self.free_orders = (p, q, P, Q, int(self.constant))
        self.n_coefs = sum(self.free_orders)
        self.first = d + s * D + p + s * P if self.start is None else self.start
        self.n_used = len(self.y) - self.first
        self.sound = self.n_used > self.n_coefs + 1 and bool(np.all(np.isfinite(self.y)))

    def differenced(self) -> np.ndarray:
        (_, d, _), (_, D, _, s) = self.order, self.seasonal_order
        w = self.y
        for lag in [1] * d + [s] * D:
            w = w - np.concatenate([np.zeros(lag), w[:-lag]])
        return w


@dataclass
class Fit:
    params: list
    sigma2: float
    loglik: float
    aic: float
    n_used: int
    status: str


class _Recurrence:
    """The recurrence ``m(B) e = u`` of several models, solved for many series ``u`` of each.

    Blocks of days are solved as if no error came before them.  The last errors
    of each block are then corrected from block to block, and what they add to
    the days of the next block follows for all blocks at once.
    """

    def __init__(self, ma: np.ndarray, sma: np.ndarray, s: int, size: int) -> None:
        n, q, back = len(ma), ma.shape[1], ma.shape[1] + s * sma.shape[1]
        if not back:
            self.within = self.carried = np.zeros((n, 0, size))
            return
        m = np.zeros((n, back + 2))
        m[:, 0], m[:, 1:q + 1] = 1.0, ma
        for i in range(sma.shape[1], 0, -1):
            m[:, s * i:s * i + q + 1] += sma[:, i - 1, None] * m[:, :q + 1]
        # What one unit of u adds to its own day and those after it, behind as many zeros.
        effect, latest_last = np.zeros((n, 2 * size)), m[:, back:0:-1].copy()
        effect[:, size] = 1.0
        for day in range(size + 1, 2 * size):
            effect[:, day] = -np.einsum("ak,ak->a", effect[:, day - back:day], latest_last)
        day = np.arange(size)
        self.within = effect[:, size + day - day[:, None]]
        # An error reaches the days up to ``back`` later; the last place of m is zero.
        self.carried = -m[:, np.minimum(day + back - np.arange(back)[:, None], back + 1)] @ self.within

    def of(self, at: np.ndarray) -> _Recurrence:
        some = copy(self)
        some.within, some.carried = self.within[at], self.carried[at]
        return some

    def solved(self, u: np.ndarray) -> np.ndarray:
        """``e`` for ``u``, by model, series and day."""
        n, back, size = self.carried.shape
        if not back:
            return u
        e = u.reshape(n, -1, size) @ self.within
        ends = e.reshape(n, u.shape[1], -1, size)[..., size - back:]
        # By block first, so that each step works on one piece of memory.
        last, onward = ends.transpose(2, 0, 1, 3).copy(), self.carried[:, :, size - back:].copy()
        for before, block in zip(last, last[1:]):
            block += before @ onward
        earlier = np.zeros(ends.shape)
        earlier[:, :, 1:] = last[:-1].transpose(1, 2, 0, 3)
        e += earlier.reshape(n, -1, back) @ self.carried
        return e.reshape(u.shape)


class _Pool:
    """Models being fitted, as arrays with a row for each, by Levenberg-Marquardt steps.

    All have one season length; the pool's widest orders and longest series
    are those of the problems it was made for, or of a usual search.
    """

    def __init__(self, problems: list[Problem]) -> None:
        self.s = s = problems[0].seasonal_order[3]
        same = [p for p in problems if p.seasonal_order[3] == s]
        self.widest = np.max([USUAL, *[p.free_orders for p in same]], axis=0)
        p, q, P, Q, _ = self.widest
        self.reach, self.block = p + s * P, max(BLOCK, q + s * Q)
        self.days = math.ceil(max(p.n_used for p in same) / self.block) * self.block
        self.kinds, k = np.repeat(np.arange(5), self.widest), self.widest.sum()
        self.owners: list = []
        self.w, self.used = np.zeros((0, self.reach + self.days)), np.zeros(0, int)
        self.free, self.x, self.trial = np.zeros((0, k), bool), np.zeros((0, k)), np.zeros((0, k))
        self.hess, self.g = np.zeros((0, k, k)), np.zeros((0, k))
        # Squared error, damping, steps taken (-1: not even the starting point), refusals in a row, tolerance.
        self.facts = np.zeros((0, 5))

    def takes(self, problem: Problem) -> bool:
        return (problem.seasonal_order[3] == self.s and problem.n_used <= self.days
                and all(own <= most for own, most in zip(problem.free_orders, self.widest)))

    def add(self, owners: list, problems: list[Problem]) -> None:
        """Takes more models in, at their starting points."""
        n, k = len(problems), self.x.shape[1]
        w, x = np.zeros((n, self.w.shape[1])), np.zeros((n, k))
        for row, problem in zip(w, problems):
            known = problem.differenced()[max(0, problem.first - self.reach):]
            at = self.reach - min(self.reach, problem.first)
            row[at:at + len(known)] = known
        used = np.array([p.n_used for p in problems])
        orders = np.array([p.free_orders for p in problems])
        free = np.concatenate([np.arange(most) < own[:, None] for most, own in zip(self.widest, orders.T)], axis=1)
        x[:, -1] = np.where(free[:, -1], w[:, self.reach:].sum(axis=1) / used, 0.0)
        self.owners += owners
        new = {"w": w, "used": used, "free": free, "x": x, "trial": x,
               "hess": np.zeros((n, k, k)), "g": np.zeros((n, k)),
               "facts": np.array([[math.inf, 1e-3, -1, 0, p.tolerance] for p in problems])}
        for name, rows in new.items():
            setattr(self, name, np.concatenate([getattr(self, name), rows]))

    def step(self) -> list:
        """Tries one step of every model; returns ``(owner, coefficients, squared error)`` of those settled, which leave."""
        sse, lam, taken, refused, tolerance = self.facts.T
        e, found, recurrence = self._errors()
        better = found < sse
        lam[:] = np.where(better, np.where(taken >= 0, np.maximum(lam / 10, 1e-9), lam), lam * 10)
        refused[:] = np.where(better, 0, refused + 1)
        taken += better
        gains = (sse - found > tolerance * np.maximum(found, 1e-12)) & (taken < MAX_ITER) & self.free.any(axis=1)
        # A starting point that explodes has nowhere to go.
        going = np.where(better, gains, (refused < 10) & (taken >= 0))
        sse[better] = found[better]
        self.x[better] = self.trial[better]
        at = np.flatnonzero(better & going)
        if len(at):
            jac = self._slopes(e[at], at, recurrence.of(at))
            going[at] = np.maximum(jac.max(axis=(1, 2)), -jac.min(axis=(1, 2))) <= EXPLODED
            columns = np.flatnonzero(self.free.any(axis=0))
            self.hess[np.ix_(at, columns, columns)] = jac @ jac.swapaxes(1, 2)
            self.g[np.ix_(at, columns)] = (jac @ e[at][..., None])[..., 0]
        done = [(self.owners[i], self.x[i, self.free[i]].tolist(), float(sse[i])) for i in np.flatnonzero(~going)]
        if done:
            self.owners = [owner for owner, on in zip(self.owners, going) if on]
            for name in ("w", "used", "free", "x", "hess", "g", "facts"):
                setattr(self, name, getattr(self, name)[going])
        self.trial = self.x + _steps(self.hess, self.g, self.facts[:, 1], self.free)
        return done

    def _parts(self, x: np.ndarray) -> list[np.ndarray]:
        """The coefficients ``x`` by kind, without those that no model of the pool has."""
        columns = self.free.any(axis=0)
        return np.split(x[:, columns], np.cumsum(np.bincount(self.kinds[columns], minlength=5))[:-1], axis=1)

    def _filtered(self, w: np.ndarray, coefs: np.ndarray, step: int, before: int) -> np.ndarray:
        """``w - c_1 B^step w - ...`` from ``before`` days ahead of the first scored day."""
        end = w.shape[1]
        first = end - self.days - before
        out = w[:, first:].copy()
        for i, c in enumerate(coefs.T, start=1):
            out -= c[:, None] * w[:, first - step * i:end - step * i]
        return out

    def _errors(self) -> tuple[np.ndarray, np.ndarray, _Recurrence]:
        """One-step errors with the coefficients to try, and their squared sums (infinite if they explode)."""
        ar, ma, sar, sma, constant = self._parts(self.trial)
        recurrence = _Recurrence(ma, sma, self.s, self.block)
        u = self._filtered(self._filtered(self.w, sar, self.s, ar.shape[1]), ar, 1, 0) - constant.sum(axis=1, keepdims=True)
        e = recurrence.solved(u[:, None])[:, 0]
        for own, used in zip(e, self.used):
            own[used:] = 0.0
        sound = np.maximum(e.max(axis=1), -e.min(axis=1)) <= EXPLODED
        return e, np.where(sound, np.einsum("an,an->a", e, e), np.inf), recurrence

    def _slopes(self, e: np.ndarray, at: np.ndarray, recurrence: _Recurrence) -> np.ndarray:
        """How each error of the models ``at`` changes with each coefficient: by model, coefficient and day."""
        ar, ma, sar, sma, constant = self._parts(self.x[at])
        w, n, s, (p, q, P, Q, c) = self.w[at], self.days, self.s, [part.shape[1] for part in (ar, ma, sar, sma, constant)]
        # Moving-average slopes are one solved series each, at different lags.
        moving = [m for m in ((1, 1, sma, s), (3, s, ma, 1)) if (q, Q)[m[0] // 2]]
        u = np.full((len(at), p + P + c + len(moving), n), -1.0)
        if p:
            seasonal = self._filtered(w, sar, s, p)
            for i in range(p):
                np.negative(seasonal[:, p - 1 - i:p - 1 - i + n], out=u[:, i])
        if P:
            daily = self._filtered(w, ar, 1, s * P)
            for i in range(P):
                np.negative(daily[:, s * (P - 1 - i):s * (P - 1 - i) + n], out=u[:, p + i])
        for row, (_, _, coefs, lag) in enumerate(moving, start=p + P + c):
            np.negative(e, out=u[:, row])
            for i, coef in enumerate(coefs.T, start=1):
                u[:, row, lag * i:] -= coef[:, None] * e[:, :max(0, n - lag * i)]
        solved, out = recurrence.solved(u), np.zeros((len(at), p + q + P + Q + c, n))
        parts = np.split(out, np.cumsum((p, q, P, Q)), axis=1)
        parts[0][:], parts[2][:], parts[4][:] = solved[:, :p], solved[:, p:p + P], solved[:, p + P:p + P + c]
        for row, (kind, lag, _, _) in enumerate(moving, start=p + P + c):
            for i in range(1, parts[kind].shape[1] + 1):
                parts[kind][:, i - 1, lag * i:] = solved[:, row, :max(0, n - lag * i)]
        out[~self.free[at][:, self.free.any(axis=0)]] = 0.0
        for own, used in zip(out, self.used[at]):
            own[:, used:] = 0.0
        return out


def _steps(hess: np.ndarray, g: np.ndarray, lam: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Damped Gauss-Newton steps; not a number where there is none."""
    own = np.einsum("aii->ai", hess)
    damped = hess + np.eye(g.shape[1]) * (lam[:, None] * (own + 1e-12) + ~free)[:, None]
    try:
        return np.linalg.solve(damped, -g[..., None])[..., 0]
    except np.linalg.LinAlgError:
        if len(g) == 1:
            return np.full(g.shape, np.nan)
        return np.concatenate([_steps(hess[i:i + 1], g[i:i + 1], lam[i:i + 1], free[i:i + 1]) for i in range(len(g))])


def fit_all(problems: list[Problem]) -> list[Fit]:
    """Conditional least squares fits, in the order of ``problems``."""
    def study():
        return (yield problems)
    return run_together([study()])[0]


def _described(problem: Problem, x: list, sse: float) -> Fit:
    n, coefs = problem.n_used, x[:-1] if problem.constant else x
    if not math.isfinite(sse):
        return Fit(coefs, math.nan, math.nan, math.nan, n, "failed")
    sigma2 = sse / n if sse > 0 else 1e-12
    loglik = -0.5 * n * (math.log(2 * math.pi * sigma2) + 1.0)
    return Fit(coefs, sigma2, loglik, 2 * (problem.n_coefs + 1) - 2 * loglik, n, "ready")


def run_together(studies: Iterable[Generator]) -> list:
    """Runs studies of single series side by side and returns their results.

    A study is a generator that yields lists of ``Problem``s and is sent their
    ``Fit``s.  It goes on as soon as it has them, whatever the others wait for.
    """
    studies = list(studies)
    results, fits, waiting = [None] * len(studies), [[] for _ in studies], deque()

    def go_on(i: int) -> None:
        while None not in fits[i]:
            try:
                problems = studies[i].send(fits[i] or None)
            except StopIteration as end:
                results[i] = end.value
                return
            fits[i] = [None if p.sound else Fit([], math.nan, math.nan, math.nan, max(p.n_used, 0), "failed") for p in problems]
            waiting.extend((i, j, p) for j, p in enumerate(problems) if p.sound)

    for i in range(len(studies)):
        go_on(i)
    with np.errstate(all="ignore"):
        while waiting:
            pool = _Pool([waiting[0][2], *[p for _, _, p in waiting]])
            while pool.owners or waiting and pool.takes(waiting[0][2]):
                new = []
                while waiting and len(pool.owners) + len(new) < TOGETHER and pool.takes(waiting[0][2]):
                    new.append(waiting.popleft())
                if new:
                    pool.add(new, [p for _, _, p in new])
                for (i, j, problem), x, sse in pool.step():
                    fits[i][j] = _described(problem, x, sse)
                    go_on(i)
    return results
