"""The largest values in every row of a product of two sparse matrices, without storing the product.

Both matrices are cut into blocks of rows and of columns, and every pair of blocks is one group of
work. How common a term is does not matter: a term held by a third of all rows is spread over all blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most cells of either matrix in one block, on average. The larger the blocks, the fewer copies of the cells move.
BLOCK_CELLS = 1_500_000

#: Blocks per matrix for smaller ones, and cells below which a matrix isn't cut further.
LEAST_BLOCKS = 4
LEAST_CELLS = 100_000

#: Most tasks that the pairs of blocks are dealt to.
MOST_TASKS = 2000

#: Numbers that a task multiplies or sums at once.
AT_ONCE = 4_000_000

#: Adding a product to a list costs as much as this many cells of a full row.
LIST_COST = 8

_RESULT = "row long, col long, value double"


def best_products(left: DataFrame, right: DataFrame, barred: DataFrame, k: int,
                  block_cells: int = BLOCK_CELLS, at_once: int = AT_ONCE) -> DataFrame:
    """``row, col, value, rank``: each row's ``k`` largest products, equal ones by smaller ``col``.

    ``left`` has the cells ``row, term, value``, ``right`` the cells ``term, col, value``, each cell once.
    A product is the sum over shared terms, rounded to 9 decimals; only those above 0 count. Pairs
    ``row, col`` in ``barred`` are left out. Inputs are read several times: give stored tables.
    """
    bands, strips = _blocks(left.count(), block_cells), _blocks(right.count(), block_cells)
    band, strip = F.pmod(F.xxhash64("row"), F.lit(bands)), F.pmod(F.xxhash64("col"), F.lit(strips))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    # A barred pair travels with the rows, as a cell without a value, to the one block that needs it.
    rows = left.select(band.alias("band"), every(strips).alias("strip"), "row", "term", "value").unionByName(
        barred.select(band.alias("band"), strip.alias("strip"), "row", F.col("col").alias("term"), F.lit(None).cast("double").alias("value")))
    cols = right.select(every(bands).alias("band"), strip.alias("strip"), "term", "col", "value")
    rows, cols = (x.select((F.col("band") * strips + F.col("strip")).alias("block"), *x.columns[2:]) for x in (rows, cols))
    # More partitions than blocks, so that few share a task.
    tasks = min(2 * bands * strips, MOST_TASKS)
    found = rows.repartition(tasks, "block").groupBy("block").cogroup(cols.repartition(tasks, "block").groupBy("block")).applyInPandas(
        lambda a, b: _best_of_block(a, b, k, at_once), _RESULT)
    best = Window.partitionBy("row").orderBy(F.desc("value"), F.asc("col"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _blocks(cells: int, block_cells: int) -> int:
    return max(1, math.ceil(cells / min(block_cells, max(LEAST_CELLS, cells / LEAST_BLOCKS))))


def _best_of_block(left: pd.DataFrame, right: pd.DataFrame, k: int, at_once: int) -> pd.DataFrame:
    is_cell = left["value"].notna().to_numpy()
    cells, barred = left[is_cell], left[~is_cell]
    right = right.sort_values("term")
    row_ids, row = np.unique(cells["row"].to_numpy(), return_inverse=True)
    col_ids, col = np.unique(right["col"].to_numpy(), return_inverse=True)
    out = [pd.DataFrame({"row": np.empty(0, "int64"), "col": np.empty(0, "int64"), "value": np.empty(0)})]
    width = len(col_ids)
    if not len(row_ids) or not width:
        return out[0]
    terms, weights = right["term"].to_numpy(), right["value"].to_numpy()
    first = np.searchsorted(terms, cells["term"].to_numpy(), "left")
    many = np.searchsorted(terms, cells["term"].to_numpy(), "right") - first

    # Rows that share terms with few columns come first. They are summed as lists, so that the work
    # follows the products, not all pairs.
    cost = np.bincount(row, many, len(row_ids)) * LIST_COST
    place = np.argsort(cost >= width, kind="stable")
    row_ids, cost, n_listed = row_ids[place], np.minimum(cost, width)[place], int((cost < width).sum())
    place = np.argsort(place)
    order = np.argsort(place[row], kind="stable")
    row, first, many, values = place[row][order], first[order], many[order], cells["value"].to_numpy()[order]
    known = np.sort(row_ids)
    barred = barred[barred["row"].isin(known) & barred["term"].isin(col_ids)]
    barred = np.sort(place[np.searchsorted(known, barred["row"])] * width + np.searchsorted(col_ids, barred["term"]))

    def products(part: slice, start: int) -> tuple[np.ndarray, np.ndarray]:
        """What some cells add to the product, and where, counted from row ``start``."""
        n = many[part]
        at = np.arange(n.sum()) + np.repeat(first[part] - (np.cumsum(n) - n), n)
        return np.repeat((row[part] - start) * width, n) + col[at], np.repeat(values[part], n) * weights[at]

    done, cells_done = np.concatenate([[0], np.cumsum(cost)]), np.concatenate([[0], np.cumsum(many)])
    start = 0
    while start < len(row_ids):
        stop = max(start + 1, int(np.searchsorted(done, done[start] + at_once, "right")) - 1)
        stop = min(stop, n_listed) if start < n_listed else stop
        begin, end = np.searchsorted(row, [start, stop])
        if start < n_listed:
            at, added = products(slice(begin, end), start)
            at, group = np.unique(at, return_inverse=True)
            sums = np.bincount(group, added, len(at))
        else:
            sums = np.zeros((stop - start) * width)
            while begin < end:
                cut = max(begin + 1, int(np.searchsorted(cells_done, cells_done[begin] + at_once, "right")) - 1)
                np.add.at(sums, *products(slice(begin, min(cut, end)), start))
                begin = cut
        sums = np.round(sums, 9)
        a, b = np.searchsorted(barred, [start * width, stop * width])
        if start < n_listed:
            sums[np.isin(at, barred[a:b] - start * width)] = 0
            at, sums = at[sums > 0], sums[sums > 0]
        else:
            sums[barred[a:b] - start * width] = 0
            least = np.partition(sums.reshape(-1, width), width - k, axis=1)[:, width - k] if width > k else np.zeros(stop - start)
            at = np.flatnonzero((sums >= np.repeat(least, width)) & (sums > 0))
            sums = sums[at]
        out.append(_largest(*np.divmod(at, width), sums, k, row_ids[start:stop], col_ids))
        start = stop
    return pd.concat(out, ignore_index=True)


def _largest(i: np.ndarray, j: np.ndarray, sums: np.ndarray, k: int, row_ids: np.ndarray, col_ids: np.ndarray) -> pd.DataFrame:
    """The ``k`` largest of the values given for each row, equal ones by smaller column."""
    order = np.lexsort((j, -sums, i))
    order = order[np.arange(len(i)) - np.searchsorted(i[order], i[order]) < k]
    return pd.DataFrame({"row": row_ids[i[order]], "col": col_ids[j[order]], "value": sums[order]})
