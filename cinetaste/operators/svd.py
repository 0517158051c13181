"""Distributed, uncentered truncated SVD of a sparse matrix in long form.

Randomized subspace iteration (Halko, Martinsson and Tropp, 2011), sharpened by a Chebyshev
filter (Zhou and Saad, 2007):

* ``X`` is ``(r, c, v)``, dealt into blocks of whole rows. A task gets one block and a slice of the vectors
  of the columns in it, multiplies them with NumPy, and returns sums per column.
* A filter of a matrix with few cells is one job: each task gets the whole matrix and some of the vectors, and
  takes them through all passes.
* Only vectors of columns are kept between passes. Vectors of rows, of which there are many
  more, are made once, for the projection.
* Orthonormalization uses the ``l x l`` Gram matrix, summed from one partial
  Gram per partition; only that small matrix and its eigendecomposition live on the driver.
* The random test matrix is generated per column id from a hash, so it is never
  materialized on the driver and is identical on every run.

If the matrix has few rows or few columns, the Gram matrix of that side fits into
a task. It is then summed in one pass, and the decomposition is exact.

The projection ``X V`` is recomputed from the stored basis, so stored loadings and film vectors
agree to rounding.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..functions.vectors import array_sum_agg, scale
from ..session import durable, release

# Relative eigenvalue floor: squared singular values below this share of the
# largest are treated as numerical zero (sigma below 1e-6 of the largest).
_EIG_FLOOR = 1e-12


#: Most ids of the shorter side for an exact decomposition; its Gram matrix then takes 72 MB.
EXACT_SIDE = 3000


#: Cells of the matrix per block, which bounds a task's memory: it holds at most one slice of a vector per cell.
#: The fewer blocks, the fewer copies of the vectors move.
BLOCK_CELLS = 1_000_000

#: Blocks of a small matrix, and slices of the vectors: products run in parallel over both.
LEAST_BLOCKS = 4
SLICES = 4

#: Most cells of a matrix that tasks get whole, which takes each of them 250 MB. They then deal the vectors among
#: themselves, in slices of at most ``SLICE_NUMBERS`` numbers.
WHOLE_CELLS = 5_000_000
LEAST_SLICES = 12
SLICE_NUMBERS = 6_000_000

#: Cells of a line that is summed by itself.
LONG_LINE = 64

#: Vectors that one task sums.
PART_VECTORS = 10_000

#: How much more a filter may strengthen the first direction than the last; beyond that, rounding hides the last.
#: Directions that earlier filters have settled may grow by as much again.
MOST_GROWTH = 1e6

#: Growth over all filters at which a direction is as exact as numbers are.
FULL_GROWTH = 1e13

#: Most passes over the matrix per filter.
MOST_DEGREE = 12


@dataclass
class SvdFit:
    basis: DataFrame            # (c, loadings array<double>), k values per column id
    singular_values: list[float]
    projected: DataFrame        # (r, vec array<double>) for rows with any entry
    k: int


def _gaussian(ids: DataFrame, width: int, seed: int) -> DataFrame:
    """A standard-normal vector per column id, the same in every run."""

    def draw(batches):
        for pdf in batches:
            drawn = [np.random.default_rng(h).standard_normal(width) for h in pdf["h"].to_numpy().view(np.uint64)]
            yield pd.DataFrame({"c": pdf["c"], "vec": drawn})

    schema = T.StructType([ids.schema["c"], T.StructField("vec", T.ArrayType(T.DoubleType()))])
    return ids.select("c", F.xxhash64(F.lit(seed), F.col("c")).alias("h")).mapInPandas(draw, schema)


def _product(x: DataFrame, m: DataFrame, join_key: str, out_key: str) -> DataFrame:
    """Sum over ``join_key`` of ``v * m[join_key]``, grouped by ``out_key``."""
    return (
        x.join(m, join_key)
        .select(out_key, scale(F.col("vec"), F.col("v")).alias("vec"))
        .groupBy(out_key)
        .agg(array_sum_agg(F.col("vec")).alias("vec"))
    )


def _gram(t: DataFrame, width: int) -> np.ndarray:
    """``T^T T`` for a tall DataFrame ``(key, vec)``; partial Grams are summed by Spark."""

    def partial(batches):
        total = np.zeros((width, width))
        for batch in batches:
            a = _rows(batch["vec"])
            if len(a):
                total += a.T @ a
        yield pa.RecordBatch.from_arrays([_lists(total.reshape(1, -1))], ["g"])

    parts = t.select("vec").mapInArrow(partial, "g array<double>")
    row = parts.agg(array_sum_agg(F.col("g")).alias("g")).first()
    if row is None or row["g"] is None:
        return np.zeros((width, width))
    return np.asarray(row["g"], dtype=float).reshape(width, width)


def _apply(t: DataFrame, key: str, mat: np.ndarray) -> DataFrame:
    """Right-multiply every ``vec`` by a small dense matrix (shipped with the task)."""
    out_w = mat.shape[1]

    def mul(batches):
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch[key], _lists(_rows(batch["vec"]) @ mat)], [key, "vec"])

    schema = T.StructType([t.schema[key], T.StructField("vec", T.ArrayType(T.DoubleType()))])
    if out_w == 0:
        return t.select(key, F.array().cast("array<double>").alias("vec"))
    return t.select(key, "vec").mapInArrow(mul, schema)


def _orthonormalize(t: DataFrame, key: str, width: int, even: bool = False) -> tuple[DataFrame, np.ndarray]:
    """An orthonormal basis of the span of ``t``'s columns, and their singular values.

    ``t`` is read twice (its Gram matrix, then the basis), so it is persisted in
    between; the basis itself is written to the checkpoint folder. With ``even``, columns
    are first scaled to length 1, which keeps weak ones apart from rounding errors.
    """
    t = t.persist()
    try:
        g = _gram(t, width)
        lengths = np.sqrt(np.diag(g)) if even else np.ones(width)
        lengths = np.where(lengths > 0, lengths, 1.0)
        lam, w = np.linalg.eigh(g / np.outer(lengths, lengths))
        lam, w = lam[::-1], w[:, ::-1]
        keep = lam > max(lam[0], 0.0) * _EIG_FLOOR
        return durable(_apply(t, key, w[:, keep] / np.sqrt(lam[keep]) / lengths[:, None])), np.sqrt(lam[keep])
    finally:
        t.unpersist()


class _Lines:
    """``n`` lines of a sparse matrix, laid out once for products with several sets of ``width`` vectors.

    Lines of similar length are summed together, a cell of each at a time, few enough to stay in the processor's cache.
    """

    def __init__(self, to: np.ndarray, at: np.ndarray, values: np.ndarray, n: int, width: int):
        order = np.argsort(to, kind="stable")
        at, values = at[order], values[order]
        counts = np.bincount(to, minlength=n)
        first = np.cumsum(counts) - counts
        longest = np.argsort(-counts, kind="stable")
        n_long, together = int((counts > LONG_LINE).sum()), max(256, 25_000 // max(width, 1))
        self.n, self.long, self.short = n, [], []
        for line in longest[:n_long]:
            end = first[line] + counts[line]
            self.long.append((line, [(at[a:min(a + 1000, end)], values[a:min(a + 1000, end)]) for a in range(first[line], end, 1000)]))
        for a in range(n_long, n, together):
            lines = longest[a:a + together]
            cells = [first[lines[counts[lines] > i]] + i for i in range(counts[lines[0]])]
            self.short.append((lines, [(at[i], values[i, None]) for i in cells]))

    def times(self, dense: np.ndarray) -> np.ndarray:
        out = np.zeros((self.n, dense.shape[1]))
        for line, parts in self.long:
            for at, values in parts:
                out[line] += values @ dense[at]
        for lines, steps in self.short:
            total = np.zeros((len(lines), dense.shape[1]))
            for at, values in steps:
                part = np.take(dense, at, axis=0)
                part *= values
                total[:len(at)] += part
            out[lines] = total
        return out


def _sparse_product(to: np.ndarray, at: np.ndarray, values: np.ndarray, dense: np.ndarray, n: int) -> np.ndarray:
    """``n`` sums of ``values * dense[at]``, by ``to``."""
    return _Lines(to, at, values, n, dense.shape[1]).times(dense)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def _bytes(rows: np.ndarray) -> pa.Array:
    """Vectors as bytes, which Spark moves whole instead of number by number."""
    ends = np.arange(len(rows) + 1, dtype=np.int64) * rows.shape[1] * 8
    data = pa.py_buffer(np.ascontiguousarray(rows, dtype=float).tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), data]).cast(pa.binary())


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The matrix whose rows ``_bytes`` packed."""
    data = b"".join(vectors.to_pylist())
    return np.frombuffer(data).reshape(len(vectors), len(data) // 8 // max(len(vectors), 1))


def _pieces(batches, schema: pa.Schema) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ids of columns in ascending order, and for each slice the pieces of their vectors."""
    table = pa.Table.from_batches(batches, schema)
    ids, s = table["c"].to_numpy(), table["s"].to_numpy()
    owns = [own[np.argsort(ids[own], kind="stable")] for own in (np.flatnonzero(s == i) for i in np.unique(s))]
    return (ids[owns[0]] if owns else ids), [_matrix(table["vec"].take(own)) for own in owns]


def _sliced(m: DataFrame, slices: int = SLICES) -> DataFrame:
    """Vectors ``(c, vec)`` cut into pieces ``(c, s, vec)`` of bytes."""

    def cut(batches):
        for batch in batches:
            if len(batch):
                for s, part in enumerate(np.array_split(_rows(batch["vec"]), slices, axis=1)):
                    yield pa.RecordBatch.from_arrays([batch["c"], pa.array(np.full(len(part), s, np.int32)), _bytes(part)], ["c", "s", "vec"])

    return m.select("c", "vec").mapInArrow(cut, _slices_schema(m))


def _slices_schema(m: DataFrame) -> T.StructType:
    return T.StructType([m.schema["c"], T.StructField("s", T.IntegerType()), T.StructField("vec", T.BinaryType())])


class _Blocks:
    """The matrix in blocks of whole rows, and its products with vectors of columns."""

    def __init__(self, x: DataFrame, whole_cells: int = WHOLE_CELLS):
        n_cells = x.count()
        self.n, self.whole = max(LEAST_BLOCKS, math.ceil(n_cells / BLOCK_CELLS)), n_cells <= whole_cells
        cells = x.withColumn("b", F.pmod(F.xxhash64("r"), F.lit(self.n)).cast("int"))
        schema = T.StructType([T.StructField("b", T.IntegerType()), *(
            T.StructField(f"{key}s", T.ArrayType(x.schema[key].dataType)) for key in ("r", "c")), *(
            T.StructField(name, T.BinaryType()) for name in ("to", "at", "v"))])

        def pack(block: pa.Table) -> pa.Table:
            (rows, to), (columns, at) = (np.unique(block[key].to_numpy(), return_inverse=True) for key in ("r", "c"))
            return pa.table({"b": block["b"][:1], "rs": [rows], "cs": [columns], "to": [to.astype(np.int32).tobytes()],
                             "at": [at.astype(np.int32).tobytes()], "v": [block["v"].to_numpy().tobytes()]},
                            schema=to_arrow_schema(schema))

        self.blocks = durable(cells.groupBy("b").applyInArrow(pack, schema))
        self.columns = self.blocks.select("b", F.explode("cs").alias("c"))
        self.parts = max(8, math.ceil(self.columns.count() / PART_VECTORS))

    def _each(self, blocks: DataFrame, vectors: DataFrame, run, schema: T.StructType) -> DataFrame:
        """``run`` per block and slice, with the packed block, its columns' ids, its cells and its rows' products."""

        def product(block: pa.Table, sent: pa.Table) -> pa.Table:
            block, ids = block.slice(0, 1).to_pydict(), sent["column"].to_numpy()
            order = np.argsort(ids)
            to, at = (np.frombuffer(block[name][0], np.int32) for name in ("to", "at"))
            values, rows = np.frombuffer(block["v"][0]), np.array(block["rs"][0])
            y = _sparse_product(to, order[at], values, _matrix(sent["vec"]), len(rows))
            found = run(rows, ids, to, order[at], values, y, block["s"][0])
            # In small batches, because Spark takes each into memory of its own as a whole.
            return pa.Table.from_batches(found.to_batches(5000), found.schema)

        # New names, because both sides come from the same cells. More partitions than groups, so that few share a task.
        sent = self.columns.join(vectors, "c").select(F.col("b").alias("block"), F.col("s").alias("slice"), F.col("c").alias("column"), "vec")
        tasks = 2 * self.n * SLICES
        return blocks.repartition(tasks, "b", "s").groupBy("b", "s").cogroup(
            sent.repartition(tasks, "block", "slice").groupBy("block", "slice")).applyInArrow(product, schema)

    def project(self, m: DataFrame) -> DataFrame:
        """``X M``, one vector per row id."""
        row = self.blocks.schema["rs"].dataType.elementType
        return self._each(self.blocks.withColumn("s", F.lit(0)), _sliced(m, 1), lambda rows, ids, to, at, values, y, s: pa.table(
            {"r": rows, "vec": _lists(y)}), T.StructType([T.StructField("r", row), T.StructField("vec", T.ArrayType(T.DoubleType()))]))

    def squared(self, m: DataFrame, factor: float = 1.0, more: tuple = ()) -> DataFrame:
        """``factor * X^T X M``, and ``times * N`` added for each ``(N, times)`` of ``more``."""

        def sums(batches):
            table = pa.Table.from_batches(batches, schema)
            if len(table):
                ids, to = np.unique(table["c"].to_numpy(), return_inverse=True)
                total = []
                for s in range(SLICES):
                    own = np.flatnonzero(table["s"].to_numpy() == s)
                    total.append(_sparse_product(to[own], np.arange(len(own)), table["f"].to_numpy()[own],
                                                 _matrix(table["vec"].take(own)), len(ids)))
                yield from pa.table({"c": ids, "vec": _lists(np.hstack(total))}).to_batches(1000)

        blocks = self._each(self.blocks.withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))), _sliced(m),
                            lambda rows, ids, to, at, values, y, s: pa.table(
                                {"c": ids, "s": np.full(len(ids), s, np.int32), "vec": _bytes(_sparse_product(at, to, values, y, len(ids)))}),
                            _slices_schema(m))
        terms = reduce(DataFrame.unionByName, (
            t.withColumn("f", F.lit(float(f))) for t, f in [(blocks, factor), *((_sliced(t), f) for t, f in more)]))
        schema = to_arrow_schema(terms.schema)
        return terms.repartition(self.parts, "c").mapInArrow(sums, T.StructType([
            m.schema["c"], T.StructField("vec", T.ArrayType(T.DoubleType()))]))

    def by_slices(self, m: DataFrame, width: int, n_columns: int, change) -> DataFrame:
        """Slices ``(c, s, vec)`` of what ``change`` makes of vectors, given the product with ``X^T X`` as a function.

        Each task has some of the vectors and the whole matrix, so that repeated products move nothing.
        """
        slices = min(width, max(LEAST_SLICES, math.ceil(width * n_columns / SLICE_NUMBERS)))

        def run(blocks: pa.Table, sent: pa.Table) -> pa.Table:
            sent = sent.take(np.argsort(sent["c"].to_numpy(), kind="stable"))
            ids, vectors, cells, n = sent["c"].to_numpy(), _matrix(sent["vec"]), [], 0
            for block in range(len(blocks)):
                to, at, values = (np.frombuffer(blocks[name][block].as_buffer(), kind)
                                  for name, kind in (("to", np.int32), ("at", np.int32), ("v", float)))
                own = np.searchsorted(ids, blocks["cs"][block].values.to_numpy(zero_copy_only=False)).astype(np.int32)
                cells.append((to + np.int32(n), own[at], values))
                n += int(to.max()) + 1
            to, at, values = (np.concatenate(part) for part in zip(*cells))
            rows, columns = _Lines(to, at, values, n, vectors.shape[1]), _Lines(at, to, values, len(ids), vectors.shape[1])
            del cells, to, at, values

            found = pa.table({"c": sent["c"], "s": sent["s"], "vec": _bytes(change(lambda z: columns.times(rows.times(z)), vectors))})
            return pa.Table.from_batches(found.to_batches(5000), found.schema)

        blocks = self.blocks.select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("s"), "cs", "to", "at", "v")
        # More partitions than groups, so that few share a task.
        return blocks.repartition(4 * slices, "s").groupBy("s").cogroup(
            _sliced(m, slices).repartition(4 * slices, "s").groupBy("s")).applyInArrow(run, _slices_schema(m))

    def joined(self, slices: DataFrame) -> DataFrame:
        """Vectors ``(c, vec)`` from their slices."""

        def join(batches):
            ids, pieces = _pieces(batches, schema)
            if len(ids):
                yield from pa.table({"c": ids, "vec": _lists(np.hstack(pieces))}).to_batches(1000)

        schema = to_arrow_schema(slices.schema)
        return slices.repartition(self.parts, "c").mapInArrow(join, T.StructType([
            slices.schema["c"], T.StructField("vec", T.ArrayType(T.DoubleType()))]))

    def gram_by_slices(self, m: DataFrame, width: int, n_columns: int) -> np.ndarray:
        """``M^T X^T X M`` of a matrix that tasks get whole."""

        def partial(batches):
            ids, pieces = _pieces(batches, schema)
            if len(ids):
                halves = [np.hsplit(piece, 2) for piece in pieces]
                total = np.hstack([a for a, _ in halves]).T @ np.hstack([b for _, b in halves])
                yield pa.RecordBatch.from_arrays([_lists(total.reshape(1, -1))], ["g"])

        both = self.by_slices(m, width, n_columns, lambda squared, z: np.hstack([z, squared(z)]))
        schema = to_arrow_schema(both.schema)
        parts = both.repartition(self.parts, "c").mapInArrow(partial, "g array<double>")
        g = np.asarray(parts.agg(array_sum_agg(F.col("g")).alias("g")).first()["g"]).reshape(width, width)
        return (g + g.T) / 2

    def gram(self, m: DataFrame, width: int, image: DataFrame | None = None) -> np.ndarray:
        """``M^T X^T X M``; ``image`` is ``X^T X M`` if that is known."""

        def partial(batches):
            total = np.zeros((width, width))
            for batch in batches:
                a, b = (batch[name].flatten().to_numpy().reshape(-1, width) for name in ("vec", "image"))
                total += a.T @ b
            yield pa.RecordBatch.from_arrays([_lists(total.reshape(1, -1))], ["g"])

        image = self.squared(m) if image is None else image
        pairs = m.join(image.select("c", F.col("vec").alias("image")), "c").select("vec", "image")
        g = np.asarray(pairs.mapInArrow(partial, "g array<double>").agg(array_sum_agg(F.col("g")).alias("g")).first()["g"])
        return (g.reshape(width, width) + g.reshape(width, width).T) / 2


def _degree(top: float, bound: float, most_growth: float) -> tuple[int, float]:
    """Passes of the next filter, and how much more it strengthens the eigenvalue ``top`` than ``bound``."""
    growth = math.acosh(max(2 * top / bound - 1, 1 + 1e-9))
    degree = min(MOST_DEGREE, int(math.log(2 * most_growth) / growth))
    return (1, top / bound) if degree < 2 else (degree, math.cosh(degree * growth))


def _filtered(x: _Blocks, q: DataFrame, image: DataFrame, degree: int, bound: float) -> DataFrame:
    """A Chebyshev polynomial of ``X^T X`` times ``q``: it strengthens eigenvalues above ``bound`` and no others.

    ``image`` is ``X^T X q``. Neither can be read afterwards.
    """
    if degree < 2:
        release(q)
        return image
    half = bound / 2
    before, now = q, durable(q.join(image.select("c", F.col("vec").alias("image")), "c").select(
        "c", F.zip_with("image", "vec", lambda z, v: z / half - v).alias("vec")))
    release(image)
    for _ in range(degree - 1):
        after = durable(x.squared(now, 2 / half, ((now, -2), (before, -1))))
        release(before)
        before, now = now, after
    release(before)
    return now


def _filtered_by_slices(x: _Blocks, q: DataFrame, width: int, n_columns: int, degree: int, bound: float) -> DataFrame:
    """The same in one job, for a matrix that tasks get whole."""
    half = bound / 2

    def polynomial(squared, before: np.ndarray) -> np.ndarray:
        if degree < 2:
            return squared(before)
        now = squared(before) / half - before
        for _ in range(degree - 1):
            before, now = now, squared(now) * (2 / half) - 2 * now - before
        return now

    return x.joined(x.by_slices(q, width, n_columns, polynomial))


def _side_gram(x: DataFrame, side: str, ids: np.ndarray) -> np.ndarray:
    """Inner products between the lines of one side, ``ids`` in ascending order.

    Tasks see whole lines of the other side, each with at most one value per id, and sum dense products.
    """
    other, d = ("r", "c")[side == "r"], len(ids)

    def partial(batches):
        total = np.zeros((d, d))
        for batch in batches:
            ends = batch["ids"].offsets.to_numpy()
            at, values = np.searchsorted(ids, batch["ids"].values.to_numpy()), batch["vs"].values.to_numpy()
            for a in range(0, len(batch), 1000):
                b = min(a + 1000, len(batch))
                dense, cells = np.zeros((b - a, d)), slice(ends[a], ends[b])
                np.add.at(dense, (np.repeat(np.arange(b - a), np.diff(ends[a:b + 1])), at[cells]), values[cells])
                total += dense.T @ dense
        for a in range(0, d, 500):
            part = total[a:a + 500]
            lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * d, part.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(a, a + len(part)), pa.int32()), lists], ["i", "g"])

    lines = x.groupBy(other).agg(F.collect_list(F.struct(side, "v")).alias("e")).select(
        F.col(f"e.{side}").alias("ids"), F.col("e.v").alias("vs"))
    # Few tasks, because each of them sends a whole partial matrix.
    summed = lines.coalesce(8).mapInArrow(partial, "i int, g array<double>").groupBy("i").agg(
        array_sum_agg(F.col("g")).alias("g")).toArrow().combine_chunks()
    gram = np.zeros((d, d))
    if len(summed):
        gram[summed["i"].to_numpy()] = summed["g"].combine_chunks().flatten().to_numpy().reshape(-1, d)
    return gram


def _vectors_of(x: DataFrame, key: str, ids: np.ndarray, vectors: np.ndarray) -> DataFrame:
    lists = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * vectors.shape[1], np.ascontiguousarray(vectors).ravel())
    return x.sparkSession.createDataFrame(pa.table({key: pa.array(ids), "vec": lists}))


def _exact_svd(x: DataFrame, side: str, k: int) -> SvdFit:
    """The same result from the Gram matrix of the shorter side."""
    ids = np.sort(x.select(side).distinct().toArrow()[side].to_numpy())
    lam, vectors = np.linalg.eigh(_side_gram(x, side, ids))
    kk = min(k, int((lam > lam[-1] * _EIG_FLOOR).sum()))
    sigma, vectors = np.sqrt(lam[::-1][:kk]), vectors[:, ::-1][:, :kk]
    if side == "c":
        basis = _vectors_of(x, "c", ids, vectors * np.where(vectors.sum(axis=0) < 0, -1.0, 1.0))
    else:
        basis = durable(_product(x, _vectors_of(x, "r", ids, vectors / sigma), "r", "c"))
        sums = np.asarray(basis.agg(array_sum_agg(F.col("vec")).alias("s")).first()["s"])
        basis = _apply(basis, "c", np.diag(np.where(sums < 0, -1.0, 1.0)))
    basis = durable(basis)
    return SvdFit(basis.select("c", F.col("vec").alias("loadings")), sigma.tolist(), _Blocks(x).project(basis), kk)


def truncated_svd(x: DataFrame, row: str, col: str, value: str, k: int = 200, tolerance: float = 1e-4,
                  max_rounds: int = 40, seed: int = 42, exact_side: int = EXACT_SIDE,
                  whole_cells: int = WHOLE_CELLS) -> SvdFit:
    """Top-``k`` uncentered SVD of the sparse matrix ``x`` (``k`` capped at its rank).

    Filtered subspace iteration on a random sketch of ``2 k + 10`` columns, until no wanted singular
    value moves by more than ``tolerance`` times the largest. The values come with each
    round's orthonormal basis, so the test costs no extra pass. A matrix with up to ``exact_side``
    rows or columns is decomposed exactly instead. One with more than ``whole_cells`` cells stays in
    blocks, which takes a job per pass.
    """
    x = durable(x.select(F.col(row).alias("r"), F.col(col).alias("c"),
                         F.col(value).cast("double").alias("v"))
                .where(F.col("v") != 0))
    dims = x.agg(F.countDistinct("r").alias("nr"), F.countDistinct("c").alias("nc")).first()
    n_rows, n_cols = int(dims["nr"]), int(dims["nc"])
    width = min(n_rows, n_cols, 2 * k + 10)
    empty_basis = x.select("c").distinct().select(
        "c", F.array().cast("array<double>").alias("loadings"))
    if width == 0:
        return SvdFit(empty_basis, [], x.select("r").distinct().select(
            "r", F.array().cast("array<double>").alias("vec")), 0)

    if min(n_rows, n_cols) <= exact_side:
        return _exact_svd(x, "c" if n_cols <= n_rows else "r", k)

    blocks = _Blocks(x, whole_cells)
    omega = _gaussian(x.select("c").distinct().repartition(blocks.parts, "c"), width, seed)
    q, spread = _orthonormalize(omega, "c", width)
    before, last, settled = np.full(k, np.inf), np.inf, 1.0
    for left in reversed(range(max_rounds)):
        image = None if blocks.whole else durable(blocks.squared(q))
        lam, w = np.linalg.eigh(blocks.gram_by_slices(q, len(spread), n_cols) if blocks.whole else blocks.gram(q, len(spread), image))
        lam, w = lam[::-1], w[:, ::-1]
        now = np.zeros(k)
        now[:len(lam)] = np.sqrt(np.clip(lam[:k], 0.0, None))
        change = np.abs(now - before).max()
        # Changes shrink at least as fast as before, so that their rate bounds those to come.
        rate = change / last if np.isfinite(last) else 1.0
        to_come = change * rate / (1 - rate) if rate < 0.5 else change
        if not left or len(lam) == n_cols or to_come <= tolerance * now[0]:
            break
        before, last = now, change
        bound = max(lam[-1], lam[0] * _EIG_FLOOR)
        degree, growth = _degree(lam[0], bound, MOST_GROWTH * settled)
        settled = min(settled * growth, FULL_GROWTH / MOST_GROWTH)
        if blocks.whole:
            better = _filtered_by_slices(blocks, _apply(q, "c", w), len(lam), n_cols, degree, bound)
            found = _orthonormalize(better, "c", len(lam), even=True)
            release(q)
        else:
            better = _filtered(blocks, durable(_apply(q, "c", w)), durable(_apply(image, "c", w)), degree, bound)
            release(q, image)
            found = _orthonormalize(better, "c", len(lam), even=True)
            release(better)
        q, spread = found

    kk = min(k, int((lam > lam[0] * _EIG_FLOOR).sum()))
    basis = durable(_apply(q, "c", w[:, :kk]))
    # Fix each component's sign: the column sum of the basis is made non-negative.
    sums = np.asarray(basis.agg(array_sum_agg(F.col("vec")).alias("s")).first()["s"])
    basis = durable(_apply(basis, "c", np.diag(np.where(sums < 0, -1.0, 1.0))))
    return SvdFit(basis.select("c", F.col("vec").alias("loadings")), np.sqrt(lam[:kk]).tolist(), blocks.project(basis), kk)
