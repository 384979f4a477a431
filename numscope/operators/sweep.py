"""K-means with several numbers of clusters at once, in every group of a table.

The rows are packed once into blocks of numbers, each from one group.  A pass
measures every block with NumPy for all numbers of clusters and adds the
measures up by group.  Between passes, a group is one short vector: its scaler
and its centres, to which the scoring passes add what they find.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from numscope.operators.features import Scaler
from numscope.operators.joins import broadcast_if_small
from numscope.session import ensure_checkpoint_dir

BLOCK_ROWS = 1 << 17  # rows, about, that are sorted into blocks at a time


def packed(rows: DataFrame, group: str, xs: Sequence[str]) -> DataFrame:
    """Blocks ``group, x`` of the columns ``xs``, without moving rows."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= BLOCK_ROWS:
                yield blocks(held)
                held, n = [], 0
        if n:
            yield blocks(held)

    def blocks(held: list[pd.DataFrame]) -> pd.DataFrame:
        parts = [(g, own[list(xs)].to_numpy(np.float64).tobytes())
                 for g, own in pd.concat(held).groupby(group, sort=False, dropna=False)]
        return pd.DataFrame(parts, columns=[group, "x"])

    doubles = rows.select(group, *[F.col(x).cast("double").alias(x) for x in xs])
    return doubles.mapInPandas(pack, f"`{group}` {rows.schema[group].dataType.simpleString()}, x binary")


def total(blocks: DataFrame, models: DataFrame, group: str, measure: Callable, finish: Callable) -> DataFrame:
    """Each group's next vector, ``finish(model, sum of measure(x, model))``,
    from the table ``group, model`` of the present ones."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for g, x, model in zip(batch[group], batch["x"], batch["model"]):
                found = measure(np.frombuffer(x), np.frombuffer(model))
                sums[g] = (model, sums[g][1] + found if g in sums else found)
        yield pd.DataFrame([(g, m, s.tobytes()) for g, (m, s) in sums.items()], columns=[group, "model", "sums"])

    def close(parts: pd.DataFrame) -> pd.DataFrame:
        all_parts = np.sum([np.frombuffer(p) for p in parts["sums"]], axis=0)
        out = parts[[group]].head(1)
        return out.assign(model=[finish(np.frombuffer(parts["model"].iloc[0]), all_parts).tobytes()])

    key = f"`{group}` {blocks.schema[group].dataType.simpleString()}, model binary"
    return (blocks.join(broadcast_if_small(models), group).mapInPandas(add, f"{key}, sums binary")
            .groupBy(group).applyInPandas(close, key))


@dataclass(frozen=True)
class Sweep:
    """Measures for fits with each of ``ks`` clusters on ``d`` features.  A
    model is means, standard deviations, then the centres of all fits in scaled
    units.  Centres that a fit does not have are NaN."""

    ks: tuple[int, ...]
    d: int

    @property
    def size(self) -> int:
        return self.d * (2 + sum(self.ks))

    def model(self, means: Sequence[float], stds: Sequence[float], centres: Sequence[np.ndarray]) -> bytes:
        return np.concatenate([np.ravel(np.asarray(v, float)) for v in (means, stds, *centres)]).tobytes()

    def by_fit(self, cells: np.ndarray) -> list[np.ndarray]:
        """The rows of a table of all clusters, split by fit."""
        return np.split(cells, np.cumsum(self.ks)[:-1])

    def centres(self, model: np.ndarray) -> np.ndarray:
        return model[2 * self.d:self.size].reshape(-1, self.d)

    def centred(self, x: np.ndarray, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values less their means, and scaled (0 for a constant feature)."""
        y, std = x.reshape(-1, self.d) - model[:self.d], model[self.d:2 * self.d]
        return y, np.divide(y, std, out=np.zeros_like(y), where=std > 0)

    # ---- one step of all fits

    def members(self, x: np.ndarray, model: np.ndarray) -> np.ndarray:
        """Size and sums of scaled values of every cluster."""
        _, z = self.centred(x, model)
        return np.concatenate([_sums(nearest(z, c), len(c), z) for c in self.by_fit(self.centres(model))]).ravel()

    def moved(self, model: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Centres at the means of their members, and the largest squared move:
        infinite where a centre lost its last row."""
        old, sums = self.centres(model), sums.reshape(-1, self.d + 1)
        n = sums[:, :1]
        new = np.divide(sums[:, 1:], n, out=np.full_like(old, np.nan), where=n > 0)
        moves = np.where(np.isnan(new[:, 0]), np.inf, ((new - old) ** 2).sum(axis=1))[~np.isnan(old[:, 0])]
        return np.concatenate((model[:2 * self.d], new.ravel(), [moves.max(initial=0.0)]))

    # ---- scores of all fits

    def ordered(self, model: np.ndarray) -> list[np.ndarray]:
        """Each fit's centres in lexicographic order, missing ones last."""
        return [c[np.lexsort(c.T[::-1])] for c in self.by_fit(self.centres(model))]

    def moments(self, x: np.ndarray, model: np.ndarray) -> np.ndarray:
        """Size, sums and sums of squares of centred values of every cluster."""
        y, z = self.centred(x, model)
        both = np.hstack((y, y * y))
        return np.concatenate([_sums(nearest(z, c), len(c), both) for c in self.ordered(model)]).ravel()

    def described(self, model: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """The model, then size, mean and variances of every cluster."""
        sums = sums.reshape(-1, 2 * self.d + 1)
        n = np.maximum(sums[:, :1], 1)
        mean = sums[:, 1:self.d + 1] / n
        variance = np.maximum(sums[:, self.d + 1:] / n - mean ** 2, 0.0)
        return np.concatenate((model[:self.size], np.hstack((sums[:, :1], mean, variance)).ravel()))

    def silhouettes(self, x: np.ndarray, model: np.ndarray) -> np.ndarray:
        """Per fit, the sums of the rows' silhouettes on raw and scaled values."""
        y, z = self.centred(x, model)
        std = model[self.d:2 * self.d]
        scale = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
        out = []
        for c, found in zip(self.ordered(model), self.by_fit(model[self.size:].reshape(-1, 2 * self.d + 1))):
            own = nearest(z, c)
            out += [_silhouette_sum(y * w, own, found[:, 0], found[:, 1:self.d + 1] * w, found[:, self.d + 1:] @ (w * w))
                    for w in (np.ones(self.d), scale)]
        return np.array(out)

    def scored(self, model: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Per fit: clusters, cost in scaled units, mean silhouettes on raw and
        scaled values (NaN with fewer than two clusters)."""
        std = model[self.d:2 * self.d]
        out = []
        for found, s in zip(self.by_fit(model[self.size:].reshape(-1, 2 * self.d + 1)), sums.reshape(-1, 2)):
            n, used = found[:, 0], int((found[:, 0] > 0).sum())
            scaled = np.divide(found[:, self.d + 1:], std ** 2, out=np.zeros_like(found[:, self.d + 1:]), where=std > 0)
            out.append([used, (n[:, None] * scaled).sum(), *(s / n.sum() if used > 1 else (np.nan, np.nan))])
        return np.array(out).ravel()

    def scores(self, blocks: DataFrame, models: DataFrame, group: str) -> DataFrame:
        """``group, k, n_clusters, cost, raw, scaled`` of every fit."""
        described = total(blocks, models, group, self.moments, self.described).checkpoint()
        scored = total(blocks, described, group, self.silhouettes, self.scored)
        ks = self.ks

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for g, model in zip(batch[group], batch["model"]):
                    out = pd.DataFrame(np.frombuffer(model).reshape(-1, 4), columns=["n_clusters", "cost", "raw", "scaled"])
                    out.insert(0, group, g)
                    out.insert(1, "k", ks)
                    yield out.astype({"n_clusters": int})

        found = scored.mapInPandas(rows, f"`{group}` {scored.schema[group].dataType.simpleString()}, k int, "
                                         "n_clusters int, cost double, raw double, scaled double")
        return found.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("raw", "scaled")})


def score_fits(rows: DataFrame, scaler: Scaler, fits: Sequence[Sequence[Sequence[float]]]) -> list[Row]:
    """Number of clusters used, cost and silhouettes (``n_clusters, cost, raw,
    scaled``) of several fits on the same rows, each given by its centres.  All
    are scored in the same two passes."""
    ensure_checkpoint_dir(rows.sparkSession)
    sweep = Sweep(tuple(map(len, fits)), len(scaler.features))
    blocks = packed(rows.withColumn("part", F.lit(0)), "part", scaler.features).persist(StorageLevel.MEMORY_AND_DISK)
    models = rows.sparkSession.createDataFrame(
        [(0, sweep.model(scaler.means, scaler.stds, list(map(np.array, fits))))], "part int, model binary")
    try:
        return sweep.scores(blocks, models, "part").collect()
    finally:
        blocks.unpersist()


def nearest(z: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the nearest centre, the lowest on a tie."""
    away = np.zeros((len(z), len(centres)))
    for t in range(z.shape[1]):
        away += (z[:, t, None] - centres[:, t]) ** 2
    return np.where(np.isnan(away), np.inf, away).argmin(axis=1)


def _sums(own: np.ndarray, k: int, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(own, minlength=k), *[np.bincount(own, v, k) for v in values.T]], axis=1)


def _silhouette_sum(x: np.ndarray, own: np.ndarray, n: np.ndarray, mean: np.ndarray, variance: np.ndarray) -> float:
    away = np.tile(variance, (len(x), 1))
    for t in range(x.shape[1]):
        away += (x[:, t, None] - mean[:, t]) ** 2
    row = np.arange(len(x))
    a = away[row, own] * (n / np.maximum(n - 1, 1))[own]
    away[:, n == 0] = np.inf
    away[row, own] = np.inf
    b = away.min(axis=1)
    if np.isinf(b).any():  # a single cluster
        return 0.0
    top = np.maximum(a, b)
    return float(np.divide(b - a, top, out=np.zeros_like(a), where=(top > 0) & (n[own] > 1)).sum())
