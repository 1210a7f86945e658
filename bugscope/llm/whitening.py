"""Whiten vectors: turn them to their principal components, each of variance 1.

Every partition keeps the eigenvectors and eigenvalues of what it has seen and
adds each vector as a centred rank-one update. An update solves the secular
equation, whose roots are the new eigenvalues, after deflation has set aside
directions that don't change. Spectra of partitions are combined up a tree by
further rank-one updates. One last pass over all vectors (Rayleigh-Ritz) gives
the components to double precision, whatever rounding the updates left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.vectors import matrix, of_width, whole_vectors
from bugscope.sources.catalog import read_table
from bugscope.workspace import scratch_table

COMPONENTS = 4
HALVINGS = 40   # of the interval that holds a new eigenvalue
EPSILON = float(np.finfo(float).eps)


def _roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances from every pole (row) to every new eigenvalue (column).

    New eigenvalues solve 1 + sum(weights / (poles - x)) = 0. One lies above
    each pole and below the next, the last at most sum(weights) above. Each is
    found as a distance from the nearer end of its interval, to keep its digits.
    """
    gaps = np.diff(np.r_[poles, poles[-1] + weights.sum()])
    apart = poles[:, None] - poles
    upper = 1 + (weights[:, None] / (apart - gaps / 2)).sum(0) < 0  # the root lies in the upper half
    apart -= np.where(upper, gaps, 0)
    low, high = np.where(upper, -gaps / 2, 0), np.where(upper, 0, gaps / 2)
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        above = 1 + (weights[:, None] / (apart - middle)).sum(0) < 0
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2 - apart


@dataclass
class Spectrum:
    """Eigenvalues (ascending) and eigenvectors (columns) of the scatter of ``count`` vectors around ``mean``."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add_direction(self, direction: np.ndarray) -> None:
        """Add ``direction`` times its transpose to the scatter."""
        turned = self.basis.T @ direction
        length = np.linalg.norm(turned)
        tiny = 8 * EPSILON * max(abs(self.values[-1]), length**2)
        if not length:
            return
        # Deflation: among equal eigenvalues, a reflection leaves one direction that changes.
        starts = np.flatnonzero(np.r_[True, np.diff(self.values) > tiny])
        for a, b in zip(starts, np.r_[starts[1:], len(turned)], strict=True):
            part = turned[a:b]
            size = np.linalg.norm(part)
            if b - a > 1 and size:
                mirror = part.copy()
                mirror[-1] += np.copysign(size, part[-1])
                mirror /= np.linalg.norm(mirror)
                self.basis[:, a:b] -= 2 * np.outer(self.basis[:, a:b] @ mirror, mirror)
                last = -np.copysign(size, part[-1])
                turned[a:b] = 0
                turned[b - 1] = last
        changing = np.flatnonzero(abs(turned) * length > tiny)
        if not len(changing):
            return
        poles = self.values[changing]
        to_roots = _roots(poles, turned[changing] ** 2)
        # Weights for which these roots are exact keep the eigenvectors orthogonal.
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1)
        weights = np.exp((np.log(abs(to_roots)) - np.log(abs(between))).sum(1) / 2)
        vectors = np.copysign(weights, turned[changing])[:, None] / to_roots
        vectors /= np.linalg.norm(vectors, axis=0)
        self.basis[:, changing] = self.basis[:, changing] @ vectors
        self.values[changing] = poles + np.diag(to_roots)
        order = np.argsort(self.values, kind="stable")
        self.values, self.basis = self.values[order], self.basis[:, order]

    def add(self, vector: np.ndarray) -> None:
        apart = vector - self.mean
        self.count += 1
        self.mean += apart / self.count
        self.add_direction(np.sqrt((self.count - 1) / self.count) * apart)

    def merge(self, other: Spectrum) -> Spectrum:
        """Add another spectrum, one direction after the other."""
        if not self.count or not other.count:
            return self if self.count else other
        for value, direction in zip(other.values, other.basis.T, strict=True):
            self.add_direction(np.sqrt(max(value, 0)) * direction)
        apart, count = other.mean - self.mean, self.count + other.count
        self.add_direction(np.sqrt(self.count * other.count / count) * apart)
        self.mean += apart * (other.count / count)
        self.count = count
        return self


def _sum_over(vectors: DataFrame, width: int, of_batch, start):
    """Sum of ``of_batch(matrix of vectors)`` over a table, first per task, then up a tree."""
    def run(batches):
        total = start
        for batch in batches:
            total = total + of_batch(matrix(batch.column(0), width))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    parts = vectors.select("vector").mapInArrow(run, "total binary").rdd
    return parts.map(lambda r: np.frombuffer(r.total, start.dtype).reshape(start.shape)).treeReduce(lambda a, b: a + b)


def _spectra(width: int):
    """One spectrum per partition: count, exact sums, mean, eigenvalues and eigenvectors."""
    def run(batches):
        found, sums = Spectrum.empty(width), np.zeros(width, np.int64)
        for batch in batches:
            rows = matrix(batch.column(0), width)
            sums += rows.sum(0)
            for row in rows.astype(float):
                found.add(row)
        numbers = np.concatenate([found.mean, found.values, found.basis.ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array([found.count]), pa.array([sums.tolist()], pa.list_(pa.int64())),
             pa.array([numbers.tobytes()], pa.binary())], names=["count", "sums", "numbers"])

    return run


@dataclass
class Whitening:
    """What whitening needs to know: ``count`` distinct vectors, their exact ``sums``, and the components
    (columns, by falling variance) with their ``variances`` among a ``total`` variance."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components / np.sqrt(self.variances)


def fit_whitening(distinct: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Fit on a table of ``vector`` of ``width`` integers, each one counted once.

    Only spectra (``width`` squared numbers) are sent on, up a tree of tasks.
    Components without variance, of which copies or constant places leave some, are not kept.
    """
    def combine(a: tuple, b: tuple) -> tuple:
        return [x + y for x, y in zip(a[0], b[0], strict=True)], a[1].merge(b[1])

    def read(row) -> tuple:
        numbers = np.frombuffer(row.numbers).copy()
        return row.sums, Spectrum(row["count"], numbers[:width], numbers[width:2 * width],
                                  numbers[2 * width:].reshape(width, width))

    sums, found = (distinct.select("vector")
                   .mapInArrow(_spectra(width), "count long, sums array<long>, numbers binary").rdd
                   .map(read).treeReduce(combine))
    count = found.count
    mean, basis = np.array([s / count for s in sums]), np.linalg.qr(found.basis)[0]

    def scatter(rows: np.ndarray) -> np.ndarray:
        turned = (rows - mean) @ basis
        return turned.T @ turned

    values, turn = np.linalg.eigh(_sum_over(distinct, width, scatter, np.zeros((width, width))) / count)
    total = float(values.sum())
    kept = [i for i in range(width - 1, -1, -1)[:components] if values[i] > width * EPSILON * total]
    return Whitening(count, sums, basis @ turn[:, kept], values[kept], total)


def _project(fit: Whitening, error: float):
    """Rows of (vec_id, vector) to one row per component."""
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    sums, kept = np.array(fit.sums, object), len(fit.variances)

    def run(batches):
        for batch in batches:
            vectors = matrix(batch.column(1), len(fit.sums))
            # Of Python's integers where 64 bits might not do.
            small = (fit.count * float(abs(vectors).max(initial=0)) + float(max(map(abs, fit.sums)))) ** 2 \
                * len(fit.sums) < 2**62
            number = np.int64 if small else object
            deviation = ((fit.count * vectors.astype(number) - sums.astype(number)) ** 2).sum(1).tolist()
            times = np.repeat(np.arange(len(vectors)), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(times)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(vectors))),
                 pa.array(np.full(len(times), fit.count)),
                 pa.array([deviation[t] if deviation[t] < 2**63 else None for t in times.tolist()], pa.int64()),
                 pa.array(fit.whiten(vectors).ravel()),
                 pa.array(np.tile(fit.variances / fit.total, len(vectors))), pa.array(np.full(len(times), error))],
                names=names)

    return run


def whiten_vectors(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened components of every sound vector.

    ``rows`` hold ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, or hold a null, NaN or infinity, are left out.
    Components are taken as floor(256 * x); shorter vectors end in zeros. The fit
    counts repeated vectors once, while each of their rows is returned.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (squared distance to the mean times n squared, exact; null
    beyond 64 bits), ``whitened``, ``explained`` (share of the total variance) and ``identity_error``:
    the largest absolute entry of the whitened vectors' covariance minus the
    identity. Components without variance give no rows, nor does an empty table.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    vectors = whole_vectors(rows, "vec_id")
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return rows.sparkSession.createDataFrame([], schema)
    vectors = of_width(vectors, width)
    distinct = scratch_table(vectors.select("vector").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, width, components)

    def covariance(some: np.ndarray) -> np.ndarray:
        white = fit.whiten(some)
        return white.T @ white

    kept = len(fit.variances)
    spread = _sum_over(distinct, width, covariance, np.zeros((kept, kept))) / fit.count
    error = float(abs(spread - np.eye(kept)).max(initial=0))
    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(_project(fit, error), schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten_vectors(read_table(spark, data_dir, "embeddings"))
