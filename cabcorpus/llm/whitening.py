"""Whitened principal components of embeddings, by the Jacobi-Davidson method.

The covariance matrix is never formed.  Spark multiplies it with a few vectors
at a time: each task holds some packed rows, centres them and returns its part
of the product.  The driver keeps a search space of a few dozen vectors.

1. Rayleigh-Ritz: the covariance within the search space gives estimates of the
   leading eigenvectors, and their residuals.
2. Estimates whose residual is down to rounding errors are locked.
3. For the others, a few steps of MINRES solve the correction equation,
   projected away from all estimates.  All equations advance together, so a step
   is one pass over the data.  The corrections widen the search space.

Entries are whole numbers, so sums and the centre are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.llm.tables import staged
from cabcorpus.sources.files import read_table

COMPONENTS = 16
# Residuals, as a share of the largest eigenvalue, that count as rounding errors.
TOLERANCE = 1e-13
INNER_STEPS = 4
MAX_OUTER_STEPS = 300
# Eigenvalues below this share of the largest belong to directions without any spread.
NO_SPREAD = 1e-10
# Embeddings are compared and summed in steps of 1/64, as positive whole numbers.
STEPS_PER_UNIT = 64
STEP_OFFSET = 1_000_000

_PACKED_ENTRIES = 2 ** 18

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal base of what ``vectors`` add to the orthonormal ``against``."""
    norms = np.linalg.norm(vectors, axis=0)
    vectors = vectors[:, norms > 0] / norms[norms > 0]
    for _ in range(2):  # the second time removes what rounding left
        vectors = vectors - against @ (against.T @ vectors)
        left, size, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, size > 1e-8]
    return vectors


def solve_corrections(product: Product, shifts: np.ndarray, project: Callable[[np.ndarray], np.ndarray],
                      targets: np.ndarray, steps: int) -> np.ndarray:
    """``steps`` steps of MINRES for ``(A - shift) x = target`` in the space that
    ``project`` keeps, for all columns side by side."""
    beta = np.linalg.norm(targets, axis=0)
    safe = np.where(beta > 0, beta, 1)
    v, v_old = targets / safe, np.zeros_like(targets)
    x, w, w_old = np.zeros_like(targets), np.zeros_like(targets), np.zeros_like(targets)
    c, c_old, s, s_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    rest = beta.copy()
    for _ in range(steps):
        next_ = project(product(v) - shifts * v)
        alpha = (v * next_).sum(axis=0)
        next_ = next_ - alpha * v - beta * v_old
        beta_next = np.linalg.norm(next_, axis=0)
        diagonal = c * alpha - c_old * s * beta
        length = np.hypot(diagonal, beta_next)
        going = length > 0
        length = np.where(going, length, 1)
        direction = (v - (s * alpha + c_old * c * beta) * w - s_old * beta * w_old) / length
        c_old, c, s_old, s = c, diagonal / length, s, beta_next / length
        x = x + np.where(going, c * rest, 0) * direction
        rest = -s * rest
        w_old, w = w, direction
        v_old, v = v, next_ / np.where(beta_next > 0, beta_next, 1)
        beta = beta_next
    return x


def leading_eigenpairs(product: Product, width: int, k: int, tolerance: float = TOLERANCE,
                       inner_steps: int = INNER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as
    columns, of the symmetric matrix of ``width`` rows that ``product`` applies."""
    k = min(k, width)
    space = _orthonormal(np.random.default_rng(0).standard_normal((width, min(2 * k, width))), np.zeros((width, 0)))
    image = product(space)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    largest = 0.0
    for _ in range(MAX_OUTER_STEPS):
        ritz, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        order = np.argsort(-ritz)
        ritz, space, image = ritz[order], space @ turn[:, order], image @ turn[:, order]
        largest = max(largest, ritz[0])
        wanted = k - len(values)
        residuals = image[:, :wanted] - ritz[:wanted] * space[:, :wanted]
        open_ = np.linalg.norm(residuals, axis=0) > tolerance * largest
        done = int(np.argmax(open_)) if open_.any() else wanted  # the leading ones only, so that none is passed over
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        space, image, ritz = space[:, done:], image[:, done:], ritz[done:]
        if len(values) == k:
            order = np.argsort(-values)
            return values[order], locked[:, order]
        wanted -= done
        known = np.hstack([locked, space[:, :wanted]])

        def project(vectors: np.ndarray, known: np.ndarray = known) -> np.ndarray:
            return vectors - known @ (known.T @ vectors)

        steps = solve_corrections(product, ritz[:wanted], project, project(-residuals[:, done:]), inner_steps)
        if space.shape[1] + wanted > max(4 * k, 64):  # start again from the best estimates
            space, image = space[:, :2 * k], image[:, :2 * k]
        if locked.shape[1] + space.shape[1] == width:  # nothing is left to add: estimates are as exact as the product
            tolerance *= 4
            continue
        new = _orthonormal(steps, np.hstack([locked, space]))
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(len(values)).standard_normal((width, 1)), np.hstack([locked, space]))
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"only {len(values)} of {k} eigenvectors were found to a residual of {tolerance}")


def _pack(width: int, centre: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows as matrices of the smallest whole numbers that hold their distance to ``centre``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            rows = np.concatenate(waiting)
            kind = np.result_type(np.min_scalar_type(min(int(rows.min()), -1)), np.min_scalar_type(-abs(int(rows.max())) - 1))
            waiting.clear()
            return pa.RecordBatch.from_pydict({"kind": [kind.str], "rows": pa.array([rows.astype(kind).tobytes()], pa.binary())})

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch.column(0).flatten().to_numpy().reshape(-1, width) - centre)
            if sum(r.size for r in waiting) >= _PACKED_ENTRIES:
                yield packed()
        if waiting:
            yield packed()
    return pack


class Covariance:
    """The covariance of whole-numbered vectors, as products that Spark computes.

    ``rows`` holds them in column ``x``; ``n`` is their number, ``sums`` their sum.
    """

    def __init__(self, rows: DataFrame, n: int, sums: list[int]):
        self.n, self.width = n, len(sums)
        whole = [(2 * s + n) // (2 * n) for s in sums]
        self.centre = np.array(whole, dtype=np.int64)
        self.offset = np.array([(s - n * c) / n for s, c in zip(sums, whole)])  # the mean less the nearest whole number
        self.packed = staged(rows.select("x").mapInArrow(_pack(self.width, self.centre), "kind string, rows binary"), "packed-vectors")

    def total(self, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """The sum of an array that ``part`` computes from some centred rows."""
        width, offset = self.width, self.offset

        def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = np.zeros(shape)
            for batch in batches:
                for kind, rows in zip(*(c.to_pylist() for c in batch.columns)):
                    own += part(np.frombuffer(rows, dtype=kind).reshape(-1, width) - offset)
            yield pa.RecordBatch.from_pydict({"cell": np.arange(own.size), "value": own.ravel()})

        sums = np.zeros(int(np.prod(shape)))
        for row in self.packed.mapInArrow(sum_up, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
            sums[row.cell] = row.value
        return sums.reshape(shape)

    def product(self, vectors: np.ndarray) -> np.ndarray:
        return self.total(lambda rows: rows.T @ (rows @ vectors), vectors.shape) / self.n

    def trace(self) -> float:
        return float(self.total(lambda rows: np.array([np.square(rows).sum()]), (1,))[0]) / self.n


def in_steps(vectors: DataFrame, vector_col: str, steps_per_unit: int = STEPS_PER_UNIT, offset: int = STEP_OFFSET) -> DataFrame:
    """``vectors`` with a column ``x``: the entries rounded down to whole steps.
    Rows whose vector is null or has a null or non-finite entry are left out."""
    entry = f"cast(c as double)"
    finite = F.expr(f"forall(`{vector_col}`, c -> c is not null and not isnan(c) and abs({entry}) < double('infinity'))")
    return vectors.where(F.col(f"`{vector_col}`").isNotNull() & finite).withColumn(
        "x", F.expr(f"transform(`{vector_col}`, c -> floor({steps_per_unit} * {entry}) + {offset}L)"))


def whiten(vectors: DataFrame, id_col: str, components: int = COMPONENTS) -> DataFrame:
    """Rows of ``vectors`` in the leading principal components of column ``x``, an
    array of whole numbers, each component scaled to a variance of one.

    The components are fitted on the distinct vectors, ``n`` of them with sums
    ``S``.  One row for each vector and component: ``component`` from 1, ``n``,
    ``deviation`` (the exact sum of ``(n x - S)^2``), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the
    covariance of the result is from the identity).

    Directions in which the vectors do not differ have no component, so an empty
    table, a single vector or equal ones give no rows.  Where lengths differ, the
    commonest counts (of equally common ones the longest) and other rows are left
    out.  Ids may be null or repeat; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col("x").cast("array<bigint>").alias("x"))
    lengths = rows.where("size(x) > 0").groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = (f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, component int, n bigint, deviation decimal(38, 0), "
              "whitened double, explained double, identity_error double")
    if lengths is None:
        return spark.createDataFrame([], schema)
    width = lengths.width
    rows = rows.where(F.size("x") == width)
    distinct = staged(rows.select("x").distinct(), "distinct-vectors")
    sums = (distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20, 0)")).alias("s"), F.count("*").alias("n"))
            .orderBy("pos").collect())
    n, totals = sums[0].n, [int(r.s) for r in sums]
    covariance = Covariance(distinct, n, totals)
    trace = covariance.trace()
    if trace == 0:
        return spark.createDataFrame([], schema)
    values, axes = leading_eigenpairs(covariance.product, width, components)
    spread = values > NO_SPREAD * values[0]
    values, axes = values[spread], axes[:, spread]
    scaled, k = axes / np.sqrt(values), len(values)
    moments = covariance.total(lambda r: np.vstack([(r @ scaled).T @ (r @ scaled), (r @ scaled).sum(axis=0)]), (k + 1, k)) / n
    error = float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())
    centre, offset, explained = covariance.centre, covariance.offset, values / trace
    remainders = np.array([s - n * int(c) for s, c in zip(totals, centre)], dtype=object)  # n x - S = n (x - centre) - remainder

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = batch.column(1).flatten().to_numpy().reshape(-1, width) - centre
            whitened = (near - offset) @ scaled
            if (n * (float(np.abs(near).max()) + 1)) ** 2 * width < 2 ** 62:
                deviation = np.square(n * near - remainders.astype(np.int64)).sum(axis=1).tolist()
            else:
                deviation = np.square(n * near.astype(object) - remainders).sum(axis=1).tolist()
            each = np.repeat(np.arange(len(near)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(near))),
                 pa.array(np.full(len(each), n)), pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)), pa.array(whitened.ravel()),
                 pa.array(np.tile(explained, len(near))), pa.array(np.full(len(each), error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def run_whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened leading components of all ``embeddings``."""
    vectors = in_steps(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    return whiten(vectors, "vec_id").withColumn("deviation", F.col("deviation").try_cast("bigint"))
