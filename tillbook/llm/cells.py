"""Shared framework for exact similarity joins: overlapping cells, tiles and connected components.

Each join supplies a `Splitter`, which partitions a cell into child cells so that every similar pair shares at least
one child. Cells are split recursively on the executors until each fits in a task. A cell that does not shrink, such
as a cluster of near-duplicates, is hashed into chunks instead, and each pair of chunks forms a tile. This bounds the
number of points per task without missing any similar pair, and no points are collected or broadcast.

A join may also label cliques, whose points are known to be mutually similar. A cell's largest clique gets dedicated
chunks that are paired only with chunks of the other points, so its tile count grows linearly, not quadratically.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import ship_package
from tillbook.operators.components import connected_components
from tillbook.operators.skew import LookupTable
from tillbook.session import truncate_lineage, materialize_to_parquet

# Takes a slice of a cell, a sample of the cell and the cell's size. Yields the slice's points per child cell, in order.
Splitter = Callable[[pa.Table, pa.Table, int], Iterable[pa.Table]]

TILE_KEY = ("cell", "low_chunk", "high_chunk")

# A cell is split again only if its size is at most this fraction of its parent's.
_MAX_CHILD_SIZE_RATIO = 0.75


def partition_into_tiles(
    points: DataFrame,
    split_fn: Splitter,
    tile_rows: int,
    sample_rows: int,
    first_split: Splitter | None = None,
) -> DataFrame:
    """Partition points into tiles of at most about `tile_rows` rows, adding the `TILE_KEY` and `chunk` columns.

    `points` must have a string `cell` and a `node` that is unique within the cell. In a tile of two different chunks,
    only cross-chunk pairs are new. `first_split` replaces `split_fn` for the input cells and sees each point once.
    It may populate `clique`, a long column that is initially null. Points in the same clique need not share a tile.
    """
    ship_package(points.sparkSession)
    points = points.withColumn("clique", F.lit(None).cast("long"))
    columns, leaf_cells = points.columns, []
    sized = LookupTable(
        points.groupBy("cell").agg(F.count("*").alias("n_rows")), ["cell"]
    ).join_to(points)
    should_split = F.expr(
        f"coalesce(n_rows <= {_MAX_CHILD_SIZE_RATIO} * parent_rows, false)"
    )
    for splitter in chain([first_split or split_fn], repeat(split_fn)):
        points = materialize_to_parquet(
            _split_cells(
                sized.select(*columns, "n_rows"), splitter, tile_rows, sample_rows
            )
        )
        oversized = LookupTable(
            _compute_cell_sizes(points).filter(F.col("n_rows") > tile_rows), ["cell"]
        )
        sized = oversized.join_to(points.drop("n_rows"), "left")
        leaf_cells.append(sized.filter(~should_split))
        if not oversized.n_rows or oversized.table.filter(should_split).isEmpty():
            break
        sized = sized.filter(should_split)
    return _replicate_to_tiles(
        reduce(DataFrame.unionByName, leaf_cells), columns, tile_rows
    )


def _compute_cell_sizes(points: DataFrame) -> DataFrame:
    """Return each cell's size, its parent's size and `core`, the `n_rows` and `clique` of its largest clique."""
    counts = points.groupBy("cell", "clique").agg(
        F.max("n_rows").alias("parent_rows"), F.count("*").alias("n_rows")
    )
    return counts.groupBy("cell").agg(
        F.max("parent_rows").alias("parent_rows"),
        F.sum("n_rows").alias("n_rows"),
        F.expr("max(struct(n_rows, clique)) FILTER (WHERE clique IS NOT NULL) AS core"),
    )


def _replicate_to_tiles(
    points: DataFrame, columns: list[str], tile_rows: int
) -> DataFrame:
    """Replicate each point to its chunk's tiles. `core` chunks are numbered last and never paired with each other."""
    n_non_core = (
        f"greatest(ceil(2 * (n_rows - coalesce(core.n_rows, 0)) / {tile_rows}), 1)"
    )
    n_core = f"coalesce(ceil(2 * core.n_rows / {tile_rows}), 0)"
    in_core = "clique = core.clique"
    chunked = points.selectExpr(
        *columns,
        f"if({in_core}, {n_non_core} + pmod(xxhash64(node), {n_core}), pmod(xxhash64(node), {n_non_core})) AS chunk",
        f"explode(sequence(0, {n_non_core} + if({in_core}, 0, {n_core}) - 1)) AS other",
    )
    return chunked.selectExpr(
        *columns,
        "chunk",
        "least(chunk, other) low_chunk",
        "greatest(chunk, other) high_chunk",
    )


def _split_cells(
    points: DataFrame, split_fn: Splitter, slice_rows: int, sample_rows: int
) -> DataFrame:
    """Split each cell slice by slice. All slices of a cell share one sample, so they compute the same boundaries."""
    n_slices = f"ceil(n_rows / {slice_rows})"
    sliced = points.selectExpr("*", f"pmod(xxhash64(node), {n_slices}) AS slice")
    sampled = points.filter(
        f"pmod(xxhash64(cell, node), n_rows) < {sample_rows}"
    ).selectExpr(
        *(f"{name} AS {name}" for name in points.columns),
        "xxhash64(node, cell) AS draw",
        f"explode(sequence(0, {n_slices} - 1)) AS slice",
    )

    def split_slice(rows: pa.Table, sample: pa.Table) -> pa.Table:
        rows = rows.drop_columns("slice")
        if not len(rows) or not len(sample):
            return rows
        cell = rows["cell"][0].as_py()
        column_index = rows.column_names.index("cell")
        children = split_fn(
            rows,
            sample.sort_by([("draw", "ascending"), ("node", "ascending")]),
            rows["n_rows"][0].as_py(),
        )
        return pa.concat_tables(
            child.set_column(
                column_index,
                rows.field(column_index),
                pa.repeat(f"{cell}/{child_index}", len(child)),
            )
            for child_index, child in enumerate(children)
        )

    return (
        sliced.groupBy("cell", "slice")
        .cogroup(sampled.groupBy("cell", "slice"))
        .applyInArrow(split_slice, points.schema)
    )


class UnionFind:
    """Union-find over the points of one tile, so the tile emits fewer edges than it has points."""

    def __init__(self, n_points: int):
        self.roots = np.arange(n_points)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            disjoint = left != right
            if not disjoint.any():
                return
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def link_where(
        self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Union the pairs marked in the `adjacency` matrix, adding one new edge per row and column in each pass."""
        while (
            adjacency := adjacency & (self.roots[rows, None] != self.roots[columns])
        ).any():
            for sources, targets, matrix in (rows, columns, adjacency), (
                columns,
                rows,
                adjacency.T,
            ):
                has_edge = matrix.any(axis=1)
                self.link(sources[has_edge], targets[matrix.argmax(axis=1)[has_edge]])


def assign_component_ids(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `node`, `copies` and `component_id` for points with duplicates or edges. Singletons are omitted.

    `points` must have `node`, `copies` and `first_id`, and `edges` connects nodes `a` and `b`. A component's id
    is its smallest `first_id`.
    """
    vertices = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    members = points.select("node", "copies", "first_id").join(
        connected_components(vertices, edges), "node", "left"
    )
    members = members.filter("copies > 1 OR component IS NOT NULL")
    members = truncate_lineage(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    id_lookup = LookupTable(
        members.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
    return id_lookup.join_to(members).select("node", "copies", "component_id")
