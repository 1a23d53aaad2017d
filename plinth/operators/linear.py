"""Linear models from one pass of sufficient statistics.

Executors reduce batches of sparse feature rows to the cross products of the
features that meet in some row, with the label and a constant as two further
columns. Spark adds these up before and after its shuffle. The driver then holds
a d x d matrix, whose size depends on the feature count and never on the rows, and
solves Ridge, least squares and Lasso from it. Dense features are shifted by known
means, and the label by one of its values, before the products are summed, which
keeps the centring exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.columns import double_array


@dataclass
class NormalStats:
    n: float
    mean_x: np.ndarray      # means of the (unshifted) features
    mean_y: float
    cxx: np.ndarray         # centred cross-product matrix
    cxy: np.ndarray         # centred cross products with the label
    syy: float              # centred label square sum

    @property
    def d(self) -> int:
        return len(self.mean_x)

    def of_features(self, keep: list) -> NormalStats:
        """The statistics of some of the features, by their positions."""
        return NormalStats(self.n, self.mean_x[keep], self.mean_y,
                           self.cxx[np.ix_(keep, keep)], self.cxy[keep], self.syy)


def normal_stats(sparse: DataFrame, d: int, label: str, shift: np.ndarray | None = None,
                 fidx: str = "fidx", fval: str = "fval") -> NormalStats:
    """Centred cross products of sparse rows (fidx, fval arrays) and the label.

    Only features present on every row may be shifted: an absent entry is taken as
    zero, which is right only for an unshifted feature.
    """
    shift = np.zeros(d) if shift is None else np.asarray(shift, dtype=float)
    first = sparse.select(F.col(label).cast("double")).first()
    if first is None:
        raise ValueError("no training rows")
    total = cross_products(sparse, d, label, shift, first[0], fidx=fidx, fval=fval).toArrow()
    g = np.zeros((d + 2) ** 2)
    g[total["cell"].to_numpy()] = total["s"].to_numpy()
    return centred_stats(g, shift, first[0])


def cross_products(sparse: DataFrame, d: int, label: str, shift: np.ndarray, some_y: float,
                   part: str | None = None, fidx: str = "fidx", fval: str = "fval") -> DataFrame:
    """Rows (part, cell, s): sums of products of shifted features, label and a constant.

    A cell is a place in the upper half of the matrix of ``d + 2`` such columns. The integer
    column ``part`` sums groups of rows apart. Products of several parts add up to those of
    all their rows.
    """
    width = d + 2
    rows = sparse.select(F.col(fidx).alias("i"), F.col(fval).alias("v"),
                         F.col(label).cast("double").alias("y"),
                         (F.col(part) if part else F.lit(0)).cast("long").alias("part"))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = np.diff(batch.column("i").offsets.to_numpy())
            index = batch.column("i").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            value = batch.column("v").flatten().to_numpy(zero_copy_only=False) - shift[index]
            y = batch.column("y").to_numpy(zero_copy_only=False) - some_y
            offset = batch.column("part").to_numpy() * width ** 2
            starts = np.cumsum(sizes) - sizes
            cells, sums = [], []
            for size in np.unique(sizes):
                here = np.flatnonzero(sizes == size)
                at = starts[here][:, None] + np.arange(size)
                ends = np.broadcast_to([d, d + 1], (len(here), 2))
                i = np.hstack([index[at], ends])
                v = np.hstack([value[at], y[here][:, None], np.ones((len(here), 1))])
                a, b = np.triu_indices(size + 2)
                cells.append((offset[here][:, None] + i[:, a] * width + i[:, b]).ravel())
                sums.append((v[:, a] * v[:, b]).ravel())
            cell, group = np.unique(np.concatenate(cells), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell // width ** 2), pa.array(cell % width ** 2),
                 pa.array(np.bincount(group, np.concatenate(sums)))], ["part", "cell", "s"])

    return rows.mapInArrow(products, "part long, cell long, s double").groupBy("part", "cell").agg(
        F.sum("s").alias("s"))


def centred_stats(g: np.ndarray, shift: np.ndarray, some_y: float) -> NormalStats:
    """Statistics from the upper half of a matrix of cross products, given flat."""
    d = len(shift)
    g = g.reshape(d + 2, d + 2)
    g = np.triu(g) + np.triu(g, 1).T
    n = g[-1, -1]
    c = g[:-1, :-1] - np.outer(g[:-1, -1], g[:-1, -1]) / n
    mean = g[:-1, -1] / n
    return NormalStats(n=n, mean_x=mean[:d] + shift, mean_y=mean[d] + some_y,
                       cxx=c[:d, :d], cxy=c[:d, d], syy=max(c[d, d], 0.0))


def ridge(stats: NormalStats, alpha: float) -> tuple[np.ndarray, float]:
    """Minimise sum (y - Xw - b)^2 + alpha |w|^2 with b unpenalised."""
    a = stats.cxx + alpha * np.eye(stats.d)
    w = np.linalg.solve(a, stats.cxy)
    return w, stats.mean_y - stats.mean_x @ w


def ols_min_norm(stats: NormalStats, rcond: float = 1e-11) -> tuple[np.ndarray, float]:
    """Least squares with a free intercept; the smallest |w| among the minimisers.

    The rank is found with every feature at unit variance. In original units the cut
    would depend on the number of rows and discard the directions of rare levels.
    """
    w = np.zeros(stats.d)
    scale = np.sqrt(np.clip(np.diag(stats.cxx), 0.0, None))
    live = scale > 0
    if live.any():
        s = scale[live]
        vals, vecs = np.linalg.eigh(stats.cxx[np.ix_(live, live)] / np.outer(s, s))
        keep = vals > rcond * vals.max()
        some = vecs[:, keep] @ ((vecs[:, keep].T @ (stats.cxy[live] / s)) / vals[keep]) / s
        # Directions that change no prediction, in original units.
        free, _ = np.linalg.qr(vecs[:, ~keep] / s[:, None])
        w[live] = some - free @ (free.T @ some)
    return w, stats.mean_y - stats.mean_x @ w


def lasso(stats: NormalStats, alpha: float, tol: float = 1e-6) -> tuple[np.ndarray, float]:
    """Minimise (1/2n) sum (y - Xw - b)^2 + alpha |w|_1 with b unpenalised.

    An active-set solver: the non-zero coefficients and their signs are held, the
    quadratic problem they leave is solved exactly, and features enter and leave until
    the optimality conditions hold to ``tol`` of the penalty. Columns have unit
    variance inside, with a weighted penalty, so the problem is unchanged.
    """
    w = np.zeros(stats.d)
    s = np.sqrt(np.clip(np.diag(stats.cxx) / stats.n, 0.0, None))
    live = s > 0
    if live.any():
        sl = s[live]
        q = stats.cxx[np.ix_(live, live)] / stats.n / np.outer(sl, sl)
        w[live] = _signed_solve(q, stats.cxy[live] / stats.n / sl, alpha / sl, tol) / sl
    return w, stats.mean_y - stats.mean_x @ w


def _signed_solve(q: np.ndarray, c: np.ndarray, pen: np.ndarray, tol: float) -> np.ndarray:
    """Minimise u'qu / 2 - c'u + pen'|u| for a ``q`` with unit diagonal."""
    # Small penalties leave most features in, so the search starts from all of them.
    u = np.linalg.solve(q + 1e-6 * np.eye(len(c)), c)
    sign = np.sign(u)
    # Rounding in the gradient, which large label values raise above a small penalty.
    slack = tol * pen + 1e-12 * np.abs(c).max()
    for _ in range(100 * len(c) + 100):
        active = np.flatnonzero(sign)
        if len(active):
            step, bounded = _step(q[np.ix_(active, active)],
                                  (c - q @ u - pen * sign)[active], (pen * sign)[active])
            # The first coefficient that would change its sign stops the step.
            falling = step * sign[active] < 0
            reach = np.full(len(active), np.inf)
            reach[falling] = np.abs(u[active][falling] / step[falling])
            stop = reach.argmin()
            if reach[stop] < 1 or not bounded:
                u[active] += reach[stop] * step
                u[active[stop]] = sign[active[stop]] = 0.0
                continue
            u[active] += step
        grad = c - q @ u
        over = np.where(sign == 0, np.abs(grad) - pen - slack, -np.inf)
        enter = over.argmax()
        if over[enter] <= 0:
            if (np.abs(grad - pen * sign)[active] > slack[active]).any():
                continue            # another step removes what rounding left
            return u
        sign[enter] = np.sign(grad[enter])
    raise ArithmeticError("the Lasso optimality conditions were not reached")


def _step(q: np.ndarray, residual: np.ndarray, pull: np.ndarray) -> tuple[np.ndarray, bool]:
    """The step to the minimum, or along a direction that changes no prediction.

    Dependent columns have such a direction. It is taken towards the smaller penalty
    and ends only where a coefficient reaches zero.
    """
    try:
        factor = np.linalg.cholesky(q)
        if np.diag(factor).min() ** 2 > 1e-10:
            return np.linalg.solve(q, residual), True
    except np.linalg.LinAlgError:
        pass
    flat = np.linalg.eigh(q)[1][:, 0]
    flat = np.where(np.abs(flat) > 1e-9, flat, 0.0)
    return (-flat if flat @ pull > 0 else flat), False


def lasso_objective(stats: NormalStats, w: np.ndarray, alpha: float) -> float:
    sse = stats.syy - 2 * stats.cxy @ w + w @ stats.cxx @ w
    return sse / (2 * stats.n) + alpha * np.abs(w).sum()


def predict_sparse(sparse: DataFrame, w: np.ndarray, b: float, out: str = "prediction",
                   fidx: str = "fidx", fval: str = "fval") -> DataFrame:
    """Append x.w + b computed inside the JVM; the coefficients ride in the plan."""
    warr = double_array(w)
    dot = F.aggregate(F.arrays_zip(F.col(fidx).alias("i"), F.col(fval).alias("v")), F.lit(0.0),
                      lambda acc, e: acc + e["v"] * F.element_at(warr, e["i"] + 1))
    return sparse.withColumn(out, dot + F.lit(float(b)))
