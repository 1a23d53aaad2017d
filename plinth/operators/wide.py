"""Ridge, least squares and principal components for very many features.

Nothing here has a features x features matrix. The only distributed step multiplies the
centred feature rows by a few vectors and the result by the rows again; tasks add up their
products in slices of features, which Spark sums. The driver keeps a few vectors as long as
the feature list. Conjugate gradients solve the linear models, and a block of vectors turned
towards the leading components (the locally optimal method of Knyazev, 2001) finds those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.session import scratch_folder

SLICE_FEATURES = 4096
EXTRA_VECTORS = 8
Entries = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def entries(batch: pa.RecordBatch, shift: np.ndarray) -> Entries:
    """All entries of a batch of sparse rows: row, feature and shifted value; and the labels."""
    row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("i").offsets.to_numpy()))
    index = batch.column("i").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    value = batch.column("v").flatten().to_numpy(zero_copy_only=False) - shift[index]
    return row, index, value, batch.column("y").to_numpy(zero_copy_only=False)


def sum_slices(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(b.as_py()) for b in table["sums"])
    return pa.table({"slice": table["slice"][:1], "sums": pa.array([total.tobytes()], pa.binary())})


class FeatureRows:
    """Distributed sparse rows with a label, centred and scaled as they are multiplied.

    Only features present on every row may be shifted, as in ``linear.normal_stats``. The
    rows are written once, as Parquet in the shared folder, since every step reads them.
    """

    def __init__(self, sparse: DataFrame, d: int, label: str, shift: np.ndarray | None = None):
        self.spark, self.d = sparse.sparkSession, d
        self.shift = np.zeros(d) if shift is None else np.asarray(shift, float)
        path = scratch_folder(self.spark, "feature-rows")
        sparse.select(F.col("fidx").alias("i"), F.col("fval").alias("v"),
                      F.col(label).cast("double").alias("y")).write.parquet(path)
        self.rows = self.spark.read.parquet(path)
        first = self.rows.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("y")).first()
        self.n = first["n"]
        if not self.n:
            raise ValueError("no training rows")
        self.mean_y = mean_y = first["y"]

        def moments(part: Entries) -> np.ndarray:
            row, index, value, y = part
            return np.stack([np.bincount(index, value * w, d) for w in (1.0, value, y[row] - mean_y)], 1)

        sums = self.total(moments, 3)
        self.mean = sums[:, 0] / self.n                      # of the shifted features
        self.squares = np.clip(sums[:, 1] - self.n * self.mean ** 2, 0, None)
        self.squares[self.squares <= 1e-12 * sums[:, 1]] = 0.0   # constant features
        self.with_label = sums[:, 2]

    def total(self, product: Callable[[Entries], np.ndarray], width: int) -> np.ndarray:
        """Sum a d x ``width`` matrix over all batches of rows."""
        d, shift = self.d, self.shift

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((d, width))
            for batch in batches:
                if batch.num_rows:
                    sums += product(entries(batch, shift))
            starts = range(0, d, SLICE_FEATURES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(starts))),
                 pa.array([sums[s:s + SLICE_FEATURES].tobytes() for s in starts], pa.binary())],
                names=["slice", "sums"])

        schema = "slice long, sums binary"
        found = self.rows.mapInArrow(add, schema).groupBy("slice").applyInArrow(
            sum_slices, schema).toArrow().sort_by("slice")
        return np.frombuffer(b"".join(found["sums"].to_pylist())).reshape(d, width)

    def gram_times(self, vectors: np.ndarray) -> np.ndarray:
        """X'Xv for the centred rows X and each column v of ``vectors``."""
        shared = self.spark.sparkContext.broadcast((vectors, self.mean @ vectors))
        d, width = vectors.shape

        def product(part: Entries) -> np.ndarray:
            row, index, value, y = part
            own, middle = shared.value
            out = np.empty((d, width))
            for k in range(width):
                dots = np.bincount(row, value * own[index, k], len(y)) - middle[k]
                out[:, k] = np.bincount(index, value * dots[row], d)
            return out

        out = self.total(product, width)
        shared.destroy()
        return out  # the dot products add up to zero, so the features' means don't matter


def ridge(rows: FeatureRows, alpha: float, tolerance: float = 1e-11, keep: np.ndarray | None = None,
          most_steps: int = 2000) -> tuple[np.ndarray, float]:
    """Minimise sum (y - Xw - b)^2 + alpha |w|^2 with b unpenalised.

    With ``alpha`` 0 this is least squares; where features depend on each other, one of
    the minimisers is returned, all of which predict the same for rows like these. ``keep``
    marks the features that may be used. Fails if ``most_steps`` don't reach ``tolerance``.
    """
    live = rows.squares > 0 if keep is None else (rows.squares > 0) & keep
    scale = np.where(live, 1 / np.sqrt(np.where(live, rows.squares + alpha, 1.0)), 0.0)
    target = scale * rows.with_label
    u, residual = np.zeros(rows.d), target.copy()
    direction, size = residual.copy(), residual @ residual
    enough = (tolerance ** 2) * size
    for _ in range(most_steps):
        if size <= enough:
            w = scale * u
            return w, rows.mean_y - (rows.mean + rows.shift) @ w
        v = scale * direction
        image = scale * (rows.gram_times(v[:, None])[:, 0] + alpha * v)
        step = size / (direction @ image)
        u += step * direction
        residual -= step * image
        before, size = size, residual @ residual
        direction = residual + size / before * direction
    raise ArithmeticError(f"no solution within {most_steps} steps")


def leading_components(rows: FeatureRows, k: int, tolerance: float = 1e-8, seed: int = 0,
                       most_steps: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of the standardised features' covariance, and their vectors.

    Each step improves all vectors within the space of the vectors, their errors and the
    last improvement. Fails if ``most_steps`` don't bring the errors below ``tolerance``.
    """
    live = rows.squares > 0
    scale = np.where(live, 1 / np.sqrt(np.where(live, rows.squares, 1.0)), 0.0)[:, None]

    def times(vectors: np.ndarray) -> np.ndarray:
        return scale * rows.gram_times(scale * vectors)

    k = min(k, int(live.sum()))
    width = min(k + EXTRA_VECTORS, int(live.sum()))
    start = np.random.default_rng(seed).normal(size=(rows.d, width)) * live[:, None]
    x = np.linalg.qr(start)[0]
    image, last = times(x), np.zeros((rows.d, 0))
    for _ in range(most_steps):
        values, turn = np.linalg.eigh(x.T @ image)
        x, image, values = x @ turn[:, ::-1], image @ turn[:, ::-1], values[::-1]
        errors = image - x * values
        size = np.linalg.norm(errors, axis=0)
        if size[:k].max(initial=0) <= tolerance * values[:1].max(initial=0):
            return values[:k], x[:, :k]
        new = np.hstack([errors / np.maximum(size, 1e-300), last])
        for _ in range(2):  # the second time removes what rounding left of x
            new = np.linalg.qr(new - x @ (x.T @ new))[0]
        space, images = np.hstack([x, new]), np.hstack([image, times(new)])
        inner = space.T @ images
        best = np.linalg.eigh((inner + inner.T) / 2)[1][:, -width:]
        x, image, last = space @ best, images @ best, new @ best[width:]
        last /= np.maximum(np.linalg.norm(last, axis=0), 1e-300)
    raise ArithmeticError(f"no components within {most_steps} steps")
