"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Entries are rounded down to multiples of ``1 / SCALE``, so that sums are exact whatever
order the rows come in. The centred rows X are then reduced to a small bidiagonal matrix by
alternating products: X v for a direction v, and the transpose of X times the result. Both
sides are orthogonalised against all earlier vectors. The singular values of the small
matrix give the components' deviations, its right vectors the components.

A left vector has an entry for every row and is never stored: it is X times a short vector
that the driver keeps. So a step reads the rows once, and returns one number for each dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabindex.llm.staging import staged

SCALE = 64
# Larger entries, once multiplied, are not whole numbers that a double can hold.
LARGEST = 2.0**52
# Entries in a block of rows.
BLOCK = 1 << 20
# What is this small beside the whole is zero but for rounding.
ZERO = 1e-12
# Largest part of a component that later steps could still turn.
SETTLED = 1e-14

BLOCKS = "dimensions int, ids array<{id}>, entry_bytes int, entries binary"
WHITENED = "vec_id {id}, component int, n long, deviation long, whitened double, explained double"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with usable vectors, as one array of whole numbers for vectors of each length."""
    for batch in batches:
        batch = batch.filter(pc.is_valid(batch.column("vector")))
        vectors = batch.column("vector")
        length = np.asarray(pc.list_value_length(vectors), np.int64)
        entries = np.floor(SCALE * vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
        row_of = np.repeat(np.arange(len(length)), length)
        usable = np.bincount(row_of[~(np.abs(entries) < LARGEST)], minlength=len(length)) == 0
        for dimensions in np.unique(length[usable & (length > 0)]).tolist():
            rows = np.flatnonzero(usable & (length == dimensions))
            own = entries[np.isin(row_of, rows)].reshape(-1, dimensions)
            step = max(1, BLOCK // dimensions)
            for at in range(0, len(rows), step):
                block = own[at : at + step].astype(np.int64)
                size = next(b for b in (2, 4, 8) if b == 8 or np.abs(block).max() < 1 << 8 * b - 1)
                row = [
                    pa.array([dimensions], pa.int32()),
                    pa.ListArray.from_arrays([0, len(block)], batch.column("vec_id").take(pa.array(rows[at : at + step]))),
                    pa.array([size], pa.int32()),
                    pa.array([block.astype(f"<i{size}").tobytes()], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(row, ["dimensions", "ids", "entry_bytes", "entries"])


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and whole numbers of each block."""
    for batch in batches:
        for i in range(batch.num_rows):
            kind = f"<i{batch.column('entry_bytes')[i].as_py()}"
            entries = np.frombuffer(batch.column("entries")[i].as_buffer(), kind)
            yield batch.column("ids")[i].values, entries.reshape(-1, batch.column("dimensions")[i].as_py())


def _added_up(blocks: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the numbers that ``of_block`` returns for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, entries in _rows_of(batches):
            own = of_block(entries)
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = blocks.mapInArrow(run, f"place long, value {kind}")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return found["value"].to_numpy()


class Bidiagonal:
    """Orthonormal directions, and the small matrix that the rows become in them.

    ``product`` gives, for a direction v, the transpose of X times X v, and the square of the length of X v.
    """

    def __init__(self, product: Callable[[np.ndarray], tuple[np.ndarray, float]], dimensions: int, length: float):
        self.product, self.zero = product, ZERO * length
        self.random = np.random.default_rng(0)
        self.right = np.zeros((0, dimensions))
        # For each left vector u: the short vector with X times it = u, and the transpose of X times u.
        self.short, self.turned = np.zeros((0, dimensions)), np.zeros((0, dimensions))
        self.matrix = np.zeros((0, 0))
        self.start()

    def start(self) -> None:
        """Go on from a random direction, if there is one left."""
        self.first, self.link = len(self.right), 0.0
        self.next = self._direction(self.random.standard_normal(self.right.shape[1]))[0]

    def _direction(self, vector: np.ndarray) -> tuple[np.ndarray, float]:
        for _ in range(2):
            vector = vector - self.right.T @ (self.right @ vector)
        length = float(np.linalg.norm(vector))
        return vector / (length or 1), length

    def step(self) -> None:
        """Add one direction, and one left vector with it."""
        v, size = self.next, len(self.right)
        short, overlap = v, np.zeros(size)
        while True:
            turned, square = self.product(short)
            more = self.short @ turned  # the left vectors' products with X times short
            short, overlap = short - self.short.T @ more, overlap + more
            left = square - more @ more
            if left > square / 2 or square <= self.zero**2:
                break  # else most of it was cancelled, and what is left must be taken from the rows again
        turned = turned - self.turned.T @ more
        alpha = float(np.sqrt(max(left, 0)))
        if alpha <= self.zero:
            alpha, short, turned = 0.0, 0 * short, 0 * turned
        else:
            short, turned = short / alpha, turned / alpha
        self.right = np.vstack([self.right, v])
        self.short, self.turned = np.vstack([self.short, short]), np.vstack([self.turned, turned])
        self.matrix = np.pad(self.matrix, (0, 1))
        self.matrix[-1, -1] = alpha
        if size:
            self.matrix[-2, -1] = self.link
        self.next, self.link = self._direction(turned - alpha * v)
        if self.link <= self.zero:
            self.link = 0.0

    def settled(self, components: int) -> bool:
        """Whether further steps would leave the largest components as they are.

        A start misses all but one of several equal deviations. So the steps go on from
        another direction until the largest that this finds is none of those wanted.
        """
        size = len(self.right)
        if size == self.right.shape[1]:
            return True
        if size == self.first or (self.link and (size <= components or size % 8)):
            return False
        if size > components:
            left, values, _ = np.linalg.svd(self.matrix)
            own, own_values, _ = np.linalg.svd(self.matrix[self.first :, self.first :])
            if max(np.abs(left[-1, :components]).max(), abs(own[-1, 0])) * self.link > SETTLED * values[0]:
                return False
            if self.first and own_values[0] < values[components - 1]:
                return True
        self.start()
        return False


def fit(blocks: DataFrame, dimensions: int, mean: np.ndarray, squares: float, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Components of the centred rows as columns, and their singular values, both from the largest on."""

    def product(v: np.ndarray) -> tuple[np.ndarray, float]:
        def of_block(entries: np.ndarray) -> np.ndarray:
            centred = entries - mean
            along = centred @ v
            return np.append(along @ centred, along @ along)

        *turned, square = _added_up(blocks, of_block)
        return np.array(turned), square

    small = Bidiagonal(product, dimensions, squares**0.5)
    while not small.settled(components):
        small.step()
    _, values, turns = np.linalg.svd(small.matrix)
    some = values[:components] > small.zero
    return (turns[:components][some] @ small.right).T, values[:components][some]


def whitened(vectors: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every vector in the directions in which they vary most, with unit deviation in each.

    Rows without a vector, or with a null or non-finite entry or one beyond ``LARGEST``, are
    left out; of vectors of different lengths, only those of the most common length count.
    Returns a row for each vector and component: ``vec_id, component`` (from 1 on), ``n`` (of
    vectors), ``deviation`` (squared distance from the mean in units of ``1 / (n * SCALE)``; null
    if it does not fit), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (of the covariance of ``whitened``). Directions in which the vectors don't
    vary are no components, so equal vectors, or a single one, give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    blocks = staged(rows.mapInArrow(_blocks, BLOCKS.format(id=id_type)), "vector-blocks")
    lengths = blocks.groupBy("dimensions").agg(F.sum(F.size("ids")).alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("dimensions")).first()
    schema = WHITENED.format(id=id_type)
    empty = spark.createDataFrame([], f"{schema}, identity_error double")
    if common is None:
        return empty
    dimensions, n = common
    blocks = blocks.where(F.col("dimensions") == dimensions)
    sums = _added_up(blocks, lambda entries: entries.sum(axis=0, dtype=np.int64), "long")
    whole, rest = np.divmod(sums, n)
    mean = whole + rest / n
    squares = float(_added_up(blocks, lambda entries: np.array([np.square(entries - mean).sum()]))[0])
    if not squares:
        return empty
    directions, values = fit(blocks, dimensions, mean, squares, components)
    weights = directions * (n**0.5 / values)
    explained = values**2 / squares
    found = len(values)

    def products(entries: np.ndarray) -> np.ndarray:
        own = (entries - mean) @ weights
        return (own.T @ own).ravel()

    error = float(np.abs(_added_up(blocks, products).reshape(found, found) / n - np.eye(found)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, entries in _rows_of(batches):
            centred = entries - mean
            # Whole numbers wrap around, so the sum is exact whenever it fits.
            exact = np.square(n * entries.astype(np.int64) - sums).sum(axis=1)
            too_large = n**2 * np.square(centred).sum(axis=1) > 2.0**62.99
            size = len(entries)
            columns = [
                ids.take(pa.array(np.repeat(np.arange(size), found))),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), size)),
                pa.array(np.full(size * found, n)),
                pa.array(np.repeat(exact, found), mask=np.repeat(too_large, found)),
                pa.array((centred @ weights).ravel()),
                pa.array(np.tile(explained, size)),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, ["vec_id", "component", "n", "deviation", "whitened", "explained"]
            )

    return blocks.mapInArrow(run, schema).withColumn("identity_error", F.lit(error))
