"""Standardisation and principal components from the same sufficient statistics.

The covariance of the standardised features is the centred cross-product matrix
scaled by the feature deviations, so one aggregation pass (the one the linear
models use) gives the scaling, the components and the variance shares. Scores
are sparse dot products evaluated inside the JVM: for a row with features x,
score_k = sum_f x_f L_fk / s_f - sum_f m_f L_fk / s_f, so absent one-hot entries
never have to be materialised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.columns import double_array
from plinth.operators.linear import NormalStats
from plinth.operators.wide import FeatureRows, leading_components


@dataclass
class Scaling:
    mean: np.ndarray
    scale: np.ndarray          # population deviation, 1 where it is 0


@dataclass
class Components:
    loadings: np.ndarray       # d x k, unit columns
    eigenvalues: np.ndarray    # descending; those of the components at least
    ratio: np.ndarray          # k variance shares

    @property
    def k(self) -> int:
        return self.loadings.shape[1]


def fit_scaling(stats: NormalStats) -> Scaling:
    var = np.clip(np.diag(stats.cxx) / stats.n, 0.0, None)
    sd = np.sqrt(var)
    return Scaling(mean=stats.mean_x.copy(), scale=np.where(sd > 0, sd, 1.0))


def with_fixed_signs(vectors: np.ndarray, names: list) -> np.ndarray:
    """Make each column's entry of largest magnitude positive; of equal magnitudes the
    feature first by name decides."""
    load = vectors.copy()
    by_name = np.argsort(np.array(names, dtype=object))
    rank_of = np.empty(len(names), dtype=int)
    rank_of[by_name] = np.arange(len(names))
    for j in range(load.shape[1]):
        col = load[:, j]
        mags = np.abs(col)
        top = mags.max()
        cands = np.where(mags >= top * (1 - 1e-12))[0]
        pick = cands[np.argmin(rank_of[cands])]
        if col[pick] < 0:
            load[:, j] = -col
    return load


def wide_components(rows: FeatureRows, k: int, names: list) -> tuple[Scaling, Components]:
    """Scaling and leading components of very many features, without their covariance.

    Standardised features have unit variance, so the total is their number.
    """
    live = rows.squares > 0
    scaling = Scaling(rows.mean + rows.shift, np.where(live, np.sqrt(rows.squares / rows.n), 1.0))
    values, vectors = leading_components(rows, k)
    return scaling, Components(with_fixed_signs(vectors, names), values, values / max(live.sum(), 1))


def fit_components(stats: NormalStats, scaling: Scaling, k: int, names: list) -> Components:
    """Leading eigenvectors of the standardised covariance, with a fixed sign rule."""
    cov = stats.cxx / stats.n / np.outer(scaling.scale, scaling.scale)
    cov = (cov + cov.T) / 2
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    k = min(k, len(vals))
    load = with_fixed_signs(vecs[:, :k], names)
    total = vals.clip(min=0).sum()
    ratio = vals[:k].clip(min=0) / total if total > 0 else np.zeros(k)
    return Components(loadings=load, eigenvalues=vals, ratio=ratio)


def projection_weights(scaling: Scaling, comps: Components) -> tuple[np.ndarray, np.ndarray]:
    """(W, b) such that scores = x W + b for raw feature rows."""
    w = comps.loadings / scaling.scale[:, None]
    b = -(scaling.mean / scaling.scale) @ comps.loadings
    return w, b


def project_sparse(sparse: DataFrame, w: np.ndarray, b: np.ndarray, out: str = "scores",
                   fidx: str = "fidx", fval: str = "fval") -> DataFrame:
    """Append array<double> of k scores, all summed in one walk over a row's features."""
    k = w.shape[1]
    weights = double_array(w.ravel())
    scores = F.aggregate(
        F.arrays_zip(F.col(fidx).alias("i"), F.col(fval).alias("v")), double_array(b),
        lambda sums, e: F.zip_with(sums, F.slice(weights, e["i"] * k + 1, F.lit(k)),
                                   lambda total, weight: total + e["v"] * weight))
    return sparse.withColumn(out, scores)


def feature_importance(comps: Components) -> np.ndarray:
    """Sum over components of variance share times squared loading."""
    return (comps.loadings ** 2) @ comps.ratio
