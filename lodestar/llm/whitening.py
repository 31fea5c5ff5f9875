r"""Whitening of embeddings with an exact covariance by polarisation.

Entries are brought to whole numbers first, so sums are exact in any order. For
dimensions i and j, Var(i + j) = Var(i) + Var(j) + 2 Cov(i, j): the squared
centred values of every dimension and of the sum of every two dimensions give
all covariances. Each task adds up squares; only these sums, as many as there
are pairs of dimensions, are brought together for the eigendecomposition.

Values are centred at the whole number next to their mean before they are
squared; the rest of the mean, under one, is taken off exactly at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import saved

BLOCK = 2_000_000  # numbers of a task's block


@dataclass
class Whitening:
    """What whitening needs: the fit list's size and sums, its components and the share of variance of each."""

    n: int
    sums: list[int]
    components: np.ndarray  # one row for each component, divided by the root of its variance
    explained: list[float]
    identity_error: float  # largest absolute entry of the whitened fit list's covariance minus the identity, as measured


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 256.0) -> DataFrame:
    """``vec_id, x``: each entry times ``scale``, rounded down to a whole number.

    Vectors that are null or empty, or hold null or non-finite entries, are left
    out, as are those whose length is not the most frequent one (the greatest of equals).
    """
    value = lambda c: c.cast("double")
    usable = lambda c: c.isNotNull() & ~F.isnan(value(c)) & (F.abs(value(c)) != float("inf"))
    whole = (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("x"))
             .where(F.size("x") > 0).where(F.forall("x", usable))
             .select("vec_id", F.transform("x", lambda c: F.floor(value(c) * scale)).alias("x")))
    sizes = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("x") == (sizes["size"] if sizes else 0))


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as a matrix."""
    for batch in batches:
        if batch.num_rows:
            width = len(batch.column(column)[0])
            step = max(1, BLOCK // width)
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                yield part, part.column(column).flatten().to_numpy().reshape(-1, width)


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """64-bit integers, or Python's if sums up to ``largest`` would not fit."""
    return values if largest < 2**62 else values.astype(object)


def pair_squares(centred: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``i, j, total`` for i <= j: the sum of squares of dimension i, or of the sum of dimensions i and j."""
    largest = 4 * int(np.abs(centred).max()) ** 2 * len(centred)
    centred = _exact(centred, largest).T.copy()
    for i, values in enumerate(centred):
        yield i, i, int((values * values).sum())
        both = centred[i + 1:] + values
        for j, total in enumerate((both * both).sum(1).tolist(), i + 1):
            yield i, j, int(total)


def fit(whole: DataFrame, components: int = 4) -> Whitening:
    """Find the components of the different vectors in ``x``, by falling variance.

    Components without variance are left out, so a table with fewer than two
    different vectors has none.
    """
    distinct = saved(whole.select("x").distinct(), "distinct-vectors")

    def add_up(batches):
        total, rows = 0, 0
        for _, x in _blocks(batches, "x"):
            total, rows = total + x.astype(object).sum(0) if np.abs(x).max() > 2**40 else total + x.sum(0), rows + len(x)
        if rows:
            yield pa.RecordBatch.from_pydict({"dim": range(-1, len(total)), "total": [str(v) for v in (rows, *total)]},
                                             pa.schema([("dim", pa.int32()), ("total", pa.string())]))

    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    found = {r["dim"]: int(r["total"]) for r in
             distinct.mapInArrow(add_up, "dim int, total string").groupBy("dim").agg(exact("total")).collect()}
    if not found:
        return Whitening(0, [], np.empty((0, 0)), [], 0.0)
    n, sums = found.pop(-1), [found[d] for d in sorted(found)]
    near, rest = zip(*(divmod(s, n) for s in sums), strict=True)

    def squares(batches):
        totals = {}
        for _, x in _blocks(batches, "x"):
            for i, j, total in pair_squares(x - np.array(near)):
                totals[i, j] = totals.get((i, j), 0) + total
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in totals], pa.int32()), pa.array([j for _, j in totals], pa.int32()),
                                              pa.array([str(t) for t in totals.values()], pa.string())], ["i", "j", "total"])

    pairs = distinct.mapInArrow(squares, "i int, j int, total string").groupBy("i", "j").agg(exact("total")).collect()
    # n * x - sum = n * (x - near) - rest; n times its squares' sum is n^3 times the variance, still a whole number.
    variance = {(r["i"], r["j"]): n * int(r["total"]) - (rest[r["i"]] + (rest[r["j"]] if r["i"] != r["j"] else 0)) ** 2 for r in pairs}
    covariance = np.empty((len(sums), len(sums)))
    for (i, j), total in variance.items():
        both = total if i == j else total - variance[i, i] - variance[j, j]
        covariance[i, j] = covariance[j, i] = both / (n * n if i == j else 2 * n * n)
    values, vectors = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values)[:components] if values[k] > 1e-12 * max(1e-300, values[-1])]
    model = Whitening(n, sums, (vectors[:, order] / np.sqrt(values[order])).T,
                      (values[order] / np.trace(covariance)).tolist() if order else [], 0.0)
    model.identity_error = _identity_error(distinct, model)
    return model


def whiten(whole: DataFrame, model: Whitening) -> DataFrame:
    """Project vectors on the components: ``vec_id, deviation, whitened``.

    ``deviation`` is the sum of (n * x - sum)^2 over the dimensions, exactly;
    ``whitened`` has an entry for each component. Repeated rows give repeated results.
    """
    n, (near, rest) = model.n, np.array([divmod(s, model.n) for s in model.sums], np.int64).reshape(-1, 2).T

    def project(batches):
        for part, x in _blocks(batches, "x"):
            centred = x - near
            largest = int(np.abs(centred).max()) * max(int(np.abs(centred).max()), n) * len(near)
            exact = _exact(centred, largest)
            squares, mixed = (exact * exact).sum(1).astype(object), (exact * rest).sum(1).astype(object)
            deviation = n * n * squares - 2 * n * mixed + sum(r * r for r in rest.tolist())
            values = (centred - rest / n) @ model.components.T
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array([str(d) for d in deviation], pa.string()), pa.array([*values], pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    return (whole.mapInArrow(project, f"vec_id {kind}, deviation string, whitened array<double>")
            .withColumn("deviation", F.col("deviation").cast("decimal(38,0)")))


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    k = len(model.components)
    if not k:
        return 0.0
    values = whiten(distinct.select(F.lit(0).alias("vec_id"), "x"), model)
    found = values.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i in range(k) for j in range(k)]).first()
    return float(np.abs(np.array(found).reshape(k, k) - np.eye(k)).max())
