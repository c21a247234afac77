"""Groups of vectors whose cosine reaches a threshold, by a join of their low-dimensional parts.

Unit vectors with a cosine of c lie sqrt(2 - 2c) apart.  After a fixed rotation
each is cut into blocks of a few coordinates.  Of two vectors that are near
each other, at least one pair of blocks is within its share of the squared
distance, so joining every block by that range finds all pairs; each candidate
is then compared in full.

The range join cuts a block's space into cells of about equal numbers of
vectors.  A vector lives in one cell and visits those later ones that its range
reaches.  A cell with many vectors is divided, and its parts meet in pairs, so
no task holds a whole cell.  Tasks return link counts and the links of a
spanning forest, never the pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.storage import saved

BLOCK = 8  # coordinates joined at a time
CELL_ROWS = 4_000  # vectors of a cell that one task compares with each other
SAMPLE = 20_000  # vectors that place the borders between cells; the borders do not change the result
_TILE = 256  # vectors compared at once with the rest of their cell
_PAIRS = 50_000  # candidates compared in full at once
_ROUNDING = 1e-5  # more than the error of a squared distance in single precision
_STEPS = 1024  # a block's distance is compared in so many steps of its range, to be the same in every task


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column, all of one length, as rows of length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # else squares of very large or small numbers are lost
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class Blocks:
    """The rotation of vectors with ``size`` coordinates, and the range within which near ones share a block."""

    def __init__(self, size: int, threshold: float):
        rotation, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
        self.size, self.threshold, self.rotation = size, threshold, rotation
        self.starts = np.arange(0, size, BLOCK)
        widths = np.diff(np.append(self.starts, size))
        self.budgets = (2 - 2 * threshold) * widths / size + 1e-9  # squared distance, in proportion to the coordinates
        self.reach = self.budgets * (1 + 2 / _STEPS)

    def rotate(self, units: np.ndarray) -> np.ndarray:
        return units @ self.rotation

    def nearest(self, differences: np.ndarray) -> np.ndarray:
        """For each difference of two rotated vectors, the first of the blocks that use up least of their budgets."""
        used = np.add.reduceat(differences * differences, self.starts, axis=1) / self.budgets
        return np.floor(used * _STEPS).argmin(axis=1)


class Cells:
    """Cells of one block's space: halved along the widest coordinate, at the median of a sample, ``depth`` times."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros(2**depth, dtype=np.int64)
        self.border = np.full(2**depth, np.inf)
        members = {1: sample}
        for node in range(1, 2**depth):
            own = members.pop(node)
            if len(own):
                self.axis[node] = axis = int(np.ptp(own, axis=0).argmax())
                self.border[node] = np.median(own[:, axis])
            above = own[:, self.axis[node]] >= self.border[node]
            members[2 * node], members[2 * node + 1] = own[~above], own[above]

    def place(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(point, cell, whether it lives there): its own cell, and the later ones within the squared distance ``reach``."""
        who, node, home = np.arange(len(points)), np.ones(len(points), dtype=np.int64), np.ones(len(points), dtype=bool)
        gaps = np.zeros_like(points)
        for _ in range(self.depth):
            axis = self.axis[node]
            past = points[who, axis] - self.border[node]
            above = past >= 0
            beyond = gaps.copy()
            beyond[np.arange(len(who)), axis] = np.abs(past)
            visits = (beyond * beyond).sum(axis=1) <= reach
            node, other = 2 * node + above, 2 * node + ~above
            who, node = np.append(who, who[visits]), np.append(node, other[visits])
            home, gaps = np.append(home, np.zeros(visits.sum(), bool)), np.concatenate([gaps, beyond[visits]])
        lives = np.zeros(len(points), dtype=np.int64)
        lives[who[home]] = node[home]
        later = home | (node > lives[who])
        return who[later], node[later] - 2**self.depth, home[later]


class _Forest:
    """Groups of entries that links connect."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, entry: int, others: np.ndarray) -> None:
        roots = np.unique(self.root[np.append(others, entry)])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]


def linked_in_cell(
    units: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, same: bool, block: int, blocks: Blocks
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the ``left`` entries with the ``right`` ones and, where ``same`` holds, with each other.

    Returns for each entry how many vectors it links with, and the least entry
    of its group.  A pair that several blocks find counts in one of them.
    """
    rotated = blocks.rotate(units)
    part = rotated[:, blocks.starts[block] :][:, :BLOCK].astype(np.float32)
    square = (part * part).sum(axis=1)
    links, forest = np.zeros(len(units), dtype=np.int64), _Forest(len(units))
    for at in range(0, len(left), _TILE):
        some = left[at : at + _TILE]
        others = np.concatenate([left[at:], right]) if same else right
        near = square[some][:, None] + square[others] - 2 * part[some] @ part[others].T <= blocks.reach[block] + _ROUNDING
        if same:
            near[:, : len(some)] &= np.triu(np.ones((len(some), len(some)), dtype=bool), 1)
        a, b = np.nonzero(near)
        for i in range(0, len(a), _PAIRS):
            x, y = some[a[i : i + _PAIRS]], others[b[i : i + _PAIRS]]
            found = np.flatnonzero((units[x] * units[y]).sum(axis=1) >= blocks.threshold)
            x, y = x[found], y[found]
            own = blocks.nearest(rotated[x] - rotated[y]) == block
            x, y = x[own], y[own]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            entries, first = np.unique(x, return_index=True)
            for entry, group in zip(entries, np.split(y, first[1:]) if len(entries) else [], strict=True):
                forest.join(entry, group)
    return links, forest.root


def _in_cells(nodes: DataFrame, blocks: Blocks, count: int) -> DataFrame:
    """Every vector with each pair (i, j) of cell parts in which it is compared.

    There the inhabitants of part i (``left``) meet those of part j, if it
    comes later, and the visitors of part j.
    """
    some = nodes.select("embedding").sample(min(1.0, SAMPLE / count), 1).toArrow()["embedding"]
    sample = blocks.rotate(unit_rows(some)) if len(some) else np.zeros((0, blocks.size))
    depth = max(0, math.ceil(math.log2(min(count / CELL_ROWS, max(1, len(sample) / 16)))))
    cells, parts = [], []
    for block, start in enumerate(blocks.starts):
        points = sample[:, start : start + BLOCK]
        cells.append(Cells(points, depth))
        _, cell, home = cells[-1].place(points, blocks.reach[block])
        rows = [np.bincount(cell[of], minlength=2**depth) * (count / max(1, len(sample))) for of in (home, ~home)]
        parts.append([np.maximum(1, np.ceil(n / (2 * CELL_ROWS))).astype(np.int64) for n in rows])
    vector = nodes.schema["embedding"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2_000):
                batch = whole.slice(at, 2_000)
                rotated, node = blocks.rotate(unit_rows(batch.column("embedding"))), batch.column("node").to_numpy()
                for block, start in enumerate(blocks.starts):
                    who, cell, home = cells[block].place(rotated[:, start : start + BLOCK], blocks.reach[block])
                    homes, guests = (n[cell] for n in parts[block])
                    own = node[who] % np.where(home, homes, guests)
                    meets = np.where(home, np.maximum(homes, guests), 0)  # as an inhabitant of part i
                    times = meets + np.where(home, own, homes)
                    entry = np.repeat(np.arange(len(who)), times)
                    turn = np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times)
                    left = turn < meets[entry]
                    rows = pa.array(who[entry])
                    columns = [
                        pa.array(np.full(len(entry), block)), pa.array(cell[entry]),
                        pa.array(np.where(left, own[entry], turn - meets[entry])), pa.array(np.where(left, turn, own[entry])), pa.array(left),
                        *(batch.column(c).take(rows) for c in ("node", "copies", "embedding")),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["block", "cell", "i", "j", "left", "node", "copies", "embedding"])

    return nodes.select("node", "copies", "embedding").mapInArrow(
        run, f"block bigint, cell bigint, i bigint, j bigint, left boolean, node bigint, copies bigint, embedding {vector}"
    )


def _links(nodes: DataFrame, size: int, count: int, threshold: float) -> DataFrame:
    """(node, n, other): vectors that each node links with in one cell, and a node that stands for its group there."""
    blocks = Blocks(size, threshold)

    def compare(table: pa.Table) -> pa.Table:
        first = {c: table[c][0].as_py() for c in ("block", "i", "j")}
        is_left = table["left"].to_numpy()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        links, root = linked_in_cell(
            unit_rows(table["embedding"]), copies, np.flatnonzero(is_left), np.flatnonzero(~is_left), first["i"] == first["j"], first["block"], blocks
        )
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "n": links[linked], "other": node[root[linked]]})

    placed = _in_cells(nodes.where(F.size("embedding") == size), blocks, count)
    return placed.groupBy("block", "cell", "i", "j").applyInArrow(compare, "node bigint, n bigint, other bigint")


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors of the same length whose cosine is ``threshold`` or more, and group what links connect.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` of the group) and ``kept`` (whether
    it is the vector's own) for every row.  A vector that is NULL, empty,
    zero, or has a NULL or non-finite component stands alone.  Repeated rows
    link with each other.  A NULL ``vec_id`` is grouped but names no group
    that has another id.  An empty table gives no rows.
    """
    vectors = vectors.select("vec_id", "embedding")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists("embedding", odd) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = vectors.where(usable).groupBy("embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    nodes = saved(distinct.withColumn("node", F.monotonically_increasing_id()))
    sizes = nodes.groupBy(F.size("embedding").alias("size")).count().where("count > 1").collect()  # one row for each length

    found = [_links(nodes, row["size"], row["count"], threshold) for row in sizes]
    named = nodes.withColumns({"component_id": F.col("first"), "n": F.lit(0).cast("bigint")})
    if found:
        links = saved(reduce(DataFrame.union, found))
        groups = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
        named = nodes.join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(groups, "node", "left")
        named = saved(named.withColumn("component", F.coalesce("component", "node")))
        least = named.groupBy("component").agg(F.min("first").alias("component_id"))
        named = named.join(least, "component")
    result = vectors.where(usable).join(named.select("embedding", "copies", "n", "component_id"), "embedding").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id"
    )
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
