"""Lloyd's k-means, fitted for many K (or many restarts) in one pass per iteration.

Rules: seeds are the K points with the least md5 hex of ``seed:id`` (ties by id)
and seed order numbers the clusters 0..K-1; a point goes to the nearest centre by
squared Euclidean distance, ties to the lower number; each centre moves to the
mean of its points and an empty cluster keeps its centre; the shift is the sum of
squared centre moves; steps repeat until shift <= tolerance, at least once and at
most ``max_iter`` times.  Scores use the points reassigned to the final centres.

Plan: callers cache the points.  Every iteration is a single pass over them that
serves all unfinished fits together: each task takes its points in Arrow batches,
finds the nearest centres with NumPy and adds up count, coordinates and error per
cluster.  Only those sums, at most the total number of centres per task, are
shuffled and reach the driver, which moves the centres and decides convergence.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from edgepoint.functions.columns import seed_digest

DEFAULT_TOLERANCE = 0.5
DEFAULT_MAX_ITER = 100
DEFAULT_SEED = 42


@dataclass
class Fit:
    """The state of one k-means fit."""

    centres: list[list[float]]
    iterations: int = 0
    shifts: list[float] = field(default_factory=list)
    done: bool = False
    last_moves: list[float] = field(default_factory=list)
    last_sizes: list[int] = field(default_factory=list)
    sse: float | None = None


def pick_seeds(points: DataFrame, k: int, id_cols: list[str], feature_cols: list[str],
               seed: int = DEFAULT_SEED) -> list[list[float]]:
    """The ``k`` starting centres: least md5 of ``seed:id...``, ties by id.

    ``orderBy().limit(k)`` keeps k rows per task and merges them, so it never sorts
    the points.  Raises ValueError when there are fewer than k points.
    """
    digest = seed_digest(seed, *[F.col(c) for c in id_cols])
    rows = (
        points.select(digest.alias("_digest"), *id_cols, *feature_cols)
        .orderBy("_digest", *id_cols)
        .limit(k)
        .collect()
    )
    if len(rows) < k:
        raise ValueError(f"k = {k} exceeds the number of points ({len(rows)})")
    return [[float(r[c]) for c in feature_cols] for r in rows]


def seed_table(points: DataFrame, k: int, id_col: str, feature_cols: list[str],
               seed: int = DEFAULT_SEED) -> DataFrame:
    """(cluster, id, features...) of the seeds, cluster numbered in digest order."""
    digest = seed_digest(seed, F.col(id_col))
    best = points.select(digest.alias("_digest"), id_col, *feature_cols).orderBy("_digest", id_col).limit(k)
    order = Window.orderBy("_digest", id_col)
    return best.select((F.row_number().over(order) - 1).cast("int").alias("cluster"), id_col, *feature_cols)


def spread_seeds(points: DataFrame, k: int, id_cols: list[str], feature_cols: list[str],
                 seed: int = DEFAULT_SEED, rounds: int = 5) -> list[list[float]]:
    """``k`` starting centres that lie apart, reproducible whatever the partitioning.

    Starting from one point, each round draws about 2k more, a point the likelier the larger its
    squared distance from those drawn before.  Of these few candidates, weighted by the points
    nearest to them, the k are chosen that together leave the least error.  Every round reads
    ``points`` twice, so cache them first.  Raises ValueError when there are fewer than k points.
    """
    by_digest = pick_seeds(points, k, id_cols, feature_cols, seed)
    drawn = by_digest[:1]
    for turn in range(rounds):
        error = sum(sse for _, sse, _ in _cluster_sums(points, feature_cols, {0: drawn}).values())
        if not error:
            break
        # The digest of an id serves as its random number.
        chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), *id_cols), F.lit(1 << 53)) / float(1 << 53)
        far = assign(points, feature_cols, drawn, keep=list(dict.fromkeys([*id_cols, *feature_cols])))
        rows = far.where(chance < F.col("distance") * (2 * k / error)).select(*feature_cols).distinct().collect()
        drawn = drawn + sorted([float(v) for v in r] for r in rows)
    if len(drawn) < k:
        return by_digest
    sums = _cluster_sums(points, feature_cols, {0: drawn})
    weight = np.array([sums.get((0, c), (0,))[0] for c in range(len(drawn))], float)
    x = np.asarray(drawn)
    apart = np.stack([((x - c) ** 2).sum(axis=1) for c in x])
    left, chosen = np.full(len(x), np.inf), []
    for _ in range(k):
        error = np.minimum(apart, left) @ weight
        error[chosen] = np.inf
        chosen.append(int(error.argmin()))
        left = np.minimum(left, apart[chosen[-1]])
    return [drawn[c] for c in chosen]


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the nearest centre per row; ties to the lowest index."""
    d = np.stack([((x - c) ** 2).sum(axis=1) for c in centres])
    return d.argmin(axis=0).astype("int32"), d.min(axis=0)


def _cluster_sums(points: DataFrame, feature_cols: list[str], centre_sets: dict) -> dict:
    """{(key, cluster): (count, error, [coordinate sums])} of each non-empty cluster, in one pass for all centre sets."""
    keys = list(centre_sets)
    sets = [np.asarray(centre_sets[k], dtype="float64") for k in keys]
    names = ["_n", "_sse", *[f"_s{j}" for j in range(len(feature_cols))]]

    def totals(batches):
        sums = [np.zeros((len(centres), len(names))) for centres in sets]
        for batch in batches:
            x = batch.to_numpy(dtype="float64")
            for centres, total in zip(sets, sums):
                cluster, error = _nearest(x, centres)
                for j, weights in enumerate((None, error, *x.T)):
                    total[:, j] += np.bincount(cluster, weights, minlength=len(centres))
        for i, total in enumerate(sums):
            rows = pd.DataFrame(total, columns=names)
            rows.insert(0, "_cluster", range(len(rows)))
            rows.insert(0, "_fit", i)
            yield rows[rows["_n"] > 0]

    schema = "_fit int, _cluster int, " + ", ".join(f"{c} double" for c in names)
    features = points.select(*[F.col(c).cast("double") for c in feature_cols])
    rows = features.mapInPandas(totals, schema).groupBy("_fit", "_cluster").agg(*[F.sum(c) for c in names]).collect()
    return {(keys[fit], cluster): (int(n), sse, sums) for fit, cluster, n, sse, *sums in rows}


def lloyd_step(points: DataFrame, feature_cols: list[str], fits: dict) -> None:
    """One assignment and update for every fit in ``fits`` (mutated in place)."""
    sums = _cluster_sums(points, feature_cols, {key: fit.centres for key, fit in fits.items()})
    for key, fit in fits.items():
        moved, sizes, new_centres = [], [], []
        for c, old in enumerate(fit.centres):
            n, _, s = sums.get((key, c), (0, 0.0, None))
            centre = [v / n for v in s] if n else list(old)
            moved.append(sum((a - b) * (a - b) for a, b in zip(centre, old)))
            sizes.append(n)
            new_centres.append(centre)
        fit.centres = new_centres
        fit.iterations += 1
        fit.shifts.append(sum(moved))
        fit.last_moves = moved
        fit.last_sizes = sizes


def fit_all(points: DataFrame, feature_cols: list[str], starts: dict, tolerance: float = DEFAULT_TOLERANCE,
            max_iter: int = DEFAULT_MAX_ITER) -> dict:
    """Run Lloyd's algorithm for every start in ``starts`` ({key: centres}) together."""
    fits = {key: Fit([list(map(float, c)) for c in centres]) for key, centres in starts.items()}
    while True:
        active = {k: f for k, f in fits.items() if not f.done}
        if not active:
            return fits
        lloyd_step(points, feature_cols, active)
        for f in active.values():
            if f.shifts[-1] <= tolerance or f.iterations >= max_iter:
                f.done = True


def score(points: DataFrame, feature_cols: list[str], fits: dict) -> dict:
    """{fit key: sse} over points reassigned to each fit's centres, in one pass."""
    errors = dict.fromkeys(fits, 0.0)
    for (key, _), (_, sse, _) in _cluster_sums(points, feature_cols, {k: f.centres for k, f in fits.items()}).items():
        errors[key] += sse
    return errors


def assign_all(points: DataFrame, feature_cols: list[str], centre_sets: dict[int, list], keep: list[str]) -> DataFrame:
    """Every point once per centre set: k (the set's key), ``keep`` columns, cluster and squared distance."""
    sets = {k: np.asarray(centres, dtype="float64") for k, centres in centre_sets.items()}
    features = [f"_x{j}" for j in range(len(feature_cols))]
    given = points.select(*keep, *[F.col(c).cast("double").alias(x) for c, x in zip(feature_cols, features)])
    schema = StructType().add("k", IntegerType())
    for c in keep:
        schema.add(given.schema[c])
    schema.add("cluster", IntegerType()).add("distance", DoubleType())

    def label(batches):
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in features])
            for k, centres in sets.items():
                cluster, distance = _nearest(x, centres)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), k, "int32")), *[batch.column(c) for c in keep], pa.array(cluster), pa.array(distance)],
                    names=["k", *keep, "cluster", "distance"])

    return given.mapInArrow(label, schema)


def assign(points: DataFrame, feature_cols: list[str], centres: list[list[float]],
           keep: list[str]) -> DataFrame:
    """``keep`` columns plus cluster and distance (squared) to the nearest centre."""
    return assign_all(points, feature_cols, {0: centres}, keep).drop("k")


def cluster_summary(points: DataFrame, feature_cols: list[str], centres: list[list[float]]) -> DataFrame:
    """(cluster, features..., size, sse) per cluster 0..K-1 after reassignment.

    Clusters without points still appear, with size 0 and their centre.
    """
    sums = _cluster_sums(points, feature_cols, {0: centres})
    rows = [(c, *map(float, centre), *sums.get((0, c), (0, 0.0))[:2]) for c, centre in enumerate(centres)]
    schema = "cluster int, " + ", ".join(f"{c} double" for c in feature_cols) + ", size bigint, sse double"
    return points.sparkSession.createDataFrame(rows, schema)


def sweep(points: DataFrame, feature_cols: list[str], ks: list[int], id_cols: list[str],
          seed: int = DEFAULT_SEED, tolerance: float = DEFAULT_TOLERANCE,
          max_iter: int = DEFAULT_MAX_ITER) -> dict:
    """Fit every K of ``ks`` together; returns {k: Fit} with ``sse`` attached.

    Seeds of a smaller K are the first seeds of the largest K, so one top-k pass
    picks them all.  Every step reads ``points``, so cache them first.  Raises ValueError when a K exceeds the point count.
    """
    ks = sorted(set(int(k) for k in ks))
    if not ks:
        return {}
    seeds = pick_seeds(points, max(ks), id_cols, feature_cols, seed)
    fits = fit_all(points, feature_cols, {k: seeds[:k] for k in ks}, tolerance, max_iter)
    for k, sse in score(points, feature_cols, fits).items():
        fits[k].sse = sse
    return fits


def elbow(curve: list[tuple[int, float]]) -> int | None:
    """The K furthest below the chord of the min-max scaled (k, sse) curve.

    Ties go to the least K; with fewer than three points the least K is chosen.
    """
    if not curve:
        return None
    pts = sorted(curve)
    if len(pts) < 3:
        return pts[0][0]
    ks = [k for k, _ in pts]
    ss = [s for _, s in pts]

    def scale(vals):
        lo, hi = min(vals), max(vals)
        return [0.0 if hi == lo else (v - lo) / (hi - lo) for v in vals]

    xk, ys = scale(ks), scale(ss)
    x0, y0, x1, y1 = xk[0], ys[0], xk[-1], ys[-1]
    best_k, best_gap = None, None
    for k, x, y in zip(ks, xk, ys):
        chord = y0 if x1 == x0 else y0 + (y1 - y0) * (x - x0) / (x1 - x0)
        gap = chord - y
        if best_gap is None or gap > best_gap:
            best_k, best_gap = k, gap
    return best_k
