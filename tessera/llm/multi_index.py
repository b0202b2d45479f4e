"""Approximate nearest neighbours with an inverted multi-index.

Each half of the vectors has its own codebook.  A pair of centroids, one a half,
is a cell, and every row lies in the cell of its two nearest centroids.  A query
visits cells in the order of their summed distances, taken from a heap, until
they hold enough rows; only these rows are compared, in full and exactly.

How many rows are enough is measured: for some probes the true neighbours are
searched among all rows, and the number is set so that the share ``recall`` of
them would have been visited.

Cells are dealt to blocks of bounded size, and a large cell is split.  A block's
rows travel once and are held by one task; the queries that visit the block
stream past them, so neither many queries nor many equal vectors fill a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage, ship_package, shuffle_partitions

CELL_ROWS = 32
MOST_CENTROIDS = 128
BLOCK_ROWS = (2048, 65536)
QUERIES_AT_ONCE = 256


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the points by Lloyd's algorithm, starting from evenly spaced ones."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.linspace(0, len(distinct) - 1, min(size, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(1)
        members = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([np.bincount(nearest, column, len(centroids)) for column in points.T], 1)
        centroids = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centroids)
    return centroids


@dataclass
class MultiIndex:
    """Codebooks of both halves, how many rows each cell holds, and how many rows a query visits."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray | None = None
    enough: int = 0

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances to the centroids of each half."""
        cut = self.first.shape[1]
        return squared_distances(vectors[:, :cut], self.first), squared_distances(vectors[:, cut:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        near, far = self.halves(vectors)
        return near.argmin(1) * len(self.second) + far.argmin(1)

    def reach(self, near: np.ndarray, far: np.ndarray) -> float:
        """The summed distance of the last cell that a query visits."""
        a, b = np.argsort(near, kind="stable"), np.argsort(far, kind="stable")
        near, far, counts = near[a].tolist(), far[b].tolist(), self.counts[np.ix_(a, b)].tolist()
        heap, seen, total = [(near[0] + far[0], 0, 0)], 0, 0.0
        while heap:
            total, i, j = heapq.heappop(heap)
            seen += counts[i][j]
            if seen >= self.enough:
                break
            if j + 1 < len(far):
                heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(near):
                heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
        return total * (1 + 1e-9) + 1e-12  # the sums are formed anew elsewhere

    def position(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many rows a query sees up to the end of each of ``cells``."""
        near, far = self.halves(vector[None])
        sums = (near[0][:, None] + far[0]).ravel()
        order = np.argsort(sums, kind="stable")
        seen = np.empty(len(order), np.int64)
        seen[order] = np.cumsum(self.counts.ravel()[order])
        return seen[cells]


def deal_blocks(counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each cell its first block and its number of blocks; neighbouring cells share blocks of about ``most`` rows."""
    first, parts = np.zeros(len(counts), np.int64), np.ones(len(counts), np.int64)
    block, held = 0, 0
    for cell, rows in enumerate(counts.tolist()):
        if held and held + rows > most:
            block, held = block + 1, 0
        first[cell], parts[cell] = block, max(1, -(-rows // most))
        block, held = block + parts[cell] - 1, held + rows // parts[cell]
    return first, parts


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vec`` of every finite vector that isn't zero and has the most common length."""
    values = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    fit = F.forall("vec", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vec", lambda v: v != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("vec")).filter(F.col("id").isNotNull() & fit)
    sizes = rows.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("vec") == (sizes["size"] if sizes else 0))


def true_neighbours(rows: DataFrame, probes: np.ndarray, k: int) -> DataFrame:
    """``probe, cell`` of the k rows nearest to each probe but for itself, searched among all rows."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = squared_distances(probes, _matrix(batch.column("vec")))
                best = np.argsort(far, axis=1, kind="stable")[:, :k + 1]
                probe = np.repeat(np.arange(len(probes)), best.shape[1])
                yield pa.RecordBatch.from_pydict({
                    "probe": probe, "cell": batch.column("cell").to_numpy()[best.ravel()], "far": far[probe, best.ravel()]})

    order = Window.partitionBy("probe").orderBy("far", "cell")
    found = rows.select("vec", "cell").mapInArrow(nearest, "probe long, cell long, far double")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank").between(2, k + 1)).select("probe", "cell")


def search_block(rows: np.ndarray, cells: np.ndarray, queries: np.ndarray, visited: np.ndarray, k: int) -> list[np.ndarray]:
    """Positions of each query's k nearest rows and all that tie with them.

    ``rows`` are sorted by cell; ``visited`` says which of the distinct cells each query visits.
    """
    far = np.full((len(queries), len(rows)), np.inf)
    bounds = np.append(np.flatnonzero(np.diff(cells, prepend=-1)), len(cells))
    for c, (start, end) in enumerate(zip(bounds, bounds[1:])):
        who = np.flatnonzero(visited[:, c])
        if len(who):
            far[who, start:end] = squared_distances(queries[who], rows[start:end])
    last = min(k, far.shape[1]) - 1
    limit = np.partition(far, last, axis=1)[:, last]
    blur = 1e-12 * ((queries * queries).sum(1) + (rows * rows).sum(1).max())  # differences of squares are inexact
    limit = np.where(np.isfinite(limit), limit + blur, np.finfo(float).max)
    return [np.flatnonzero(row <= least) for row, least in zip(far, limit, strict=True)]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.95, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample_rows: int = 20_000, probes: int = 256) -> DataFrame:
    """``query_id, rank, id, distance``: about the k nearest other rows of each row that ``is_query``, a condition on ``id``.

    Distances are Euclidean, exact and in double precision; ties go to smaller
    ids.  Null and zero vectors, vectors with null or non-finite components, of
    an uncommon length or without an id take no part.  Rows that share an id are
    rows of their own, each a query and a candidate for the others.  A query
    with fewer than k other rows gets them all.

    Codebooks are fitted on about ``sample_rows`` rows, never on twice as many, and the number of rows
    to visit on ``probes`` of them; all rows are indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = usable_vectors(vectors, id_col, vector_col)
    total = usable.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    # By hash, not by order: sorting would send as many vectors to the driver from every partition.
    chance = F.pmod(F.xxhash64("id", "vec"), F.lit(1 << 30)) < int((1 << 30) * max(sample_rows, 1) / total)
    sample = usable.filter(chance).limit(2 * sample_rows).toArrow()
    if not sample.num_rows:
        sample = usable.limit(sample_rows).toArrow()
    known = _matrix(sample["vec"].combine_chunks())
    size = max(1, min(MOST_CENTROIDS, round((total / CELL_ROWS) ** 0.5)))
    cut = (known.shape[1] + 1) // 2
    index = MultiIndex(codebook(known[:, :cut], size), codebook(known[:, cut:], size) if known.shape[1] > cut else np.zeros((1, 0)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch.column("vec"))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    placed = cut_lineage(usable.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "vec").mapInArrow(
        place, "row long, id long, vec array<double>, cell long"))
    counts = np.zeros(len(index.first) * len(index.second), np.int64)
    for r in placed.groupBy("cell").count().collect():  # at most MOST_CENTROIDS squared
        counts[r["cell"]] = r["count"]
    index.counts = counts.reshape(len(index.first), -1)
    tried = known[:probes]
    positions = [index.position(tried[r["probe"]], np.array(r["cells"])) for r in
                 true_neighbours(placed, tried, k).groupBy("probe").agg(F.collect_list("cell").alias("cells")).collect()]
    index.enough = max(k + 1, int(np.ceil(np.quantile(np.concatenate(positions), recall)))) if positions else total

    most = int(np.clip(total // shuffle_partitions(spark), *BLOCK_ROWS))
    first, parts = deal_blocks(counts, most)
    shared = spark.sparkContext.broadcast((index, first, parts))  # a few numbers a cell

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries with how far they reach, once for each block that they visit."""
        index, first, parts = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            reaches, of, blocks = [], [], []
            for at, (near, far) in enumerate(zip(*index.halves(_matrix(batch.column("vec"))), strict=True)):
                reaches.append(index.reach(near, far))
                cells = np.flatnonzero(((near[:, None] + far).ravel() <= reaches[-1]) & (index.counts.ravel() > 0))
                own = np.unique(np.concatenate([first[cells], *(np.arange(first[c], first[c] + parts[c]) for c in cells[parts[cells] > 1])]))
                of.append(np.full(len(own), at))
                blocks.append(own)
            which = pa.array(np.concatenate(of))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(which) for c in batch.columns), pa.array(np.concatenate(blocks)), pa.array(reaches).take(which)],
                [*batch.schema.names, "block", "reach"])

    queries = placed.filter(is_query).select("row", "id", "vec").mapInArrow(
        visit, "row long, id long, vec array<double>, block long, reach double").withColumn("cell", F.lit(-1).cast("long"))
    layout = spark.createDataFrame(
        [(c, int(first[c]), int(parts[c])) for c in np.flatnonzero(counts).tolist()], "cell long, first long, parts long")
    part = F.pmod(F.xxhash64("row"), F.col("parts"))
    entries = placed.join(F.broadcast(layout), "cell").select(  # one row a cell
        "row", "id", "vec", (F.col("first") + part).alias("block"), F.lit(-1.0).alias("reach"), "cell")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value[0]
        block, held, rows = -1, [], None
        for batch in batches:
            blocks, is_row = batch.column("block").to_numpy(), batch.column("reach").to_numpy() < 0
            starts = np.flatnonzero(np.diff(blocks * 2 + ~is_row, prepend=-1))
            for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                if blocks[start] != block:
                    block, held, rows = blocks[start], [], None
                piece = batch.slice(start, end - start)
                if is_row[start]:
                    held.append(piece)
                    continue
                if not held:
                    continue
                if rows is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    rows = [table[c].combine_chunks() for c in ("row", "id", "cell")]
                    rows = [c.to_numpy() for c in rows] + [_matrix(table["vec"].combine_chunks())]
                row, name, cell, vec = rows
                distinct = np.unique(cell)
                for at in range(0, piece.num_rows, QUERIES_AT_ONCE):
                    some = piece.slice(at, QUERIES_AT_ONCE)
                    wanted = _matrix(some.column("vec"))
                    near, far = index.halves(wanted)
                    i, j = np.divmod(distinct, len(index.second))
                    visited = near[:, i] + far[:, j] <= some.column("reach").to_numpy()[:, None]
                    out = []
                    for n, found in enumerate(search_block(vec, cell, wanted, visited, k + 1)):
                        found = found[row[found] != some.column("row")[n].as_py()]
                        exact = np.sqrt(((vec[found] - wanted[n]) ** 2).sum(1))
                        best = np.lexsort((row[found], name[found], exact))[:k]
                        out.append((np.full(len(best), n), found[best], exact[best]))
                    n, found, exact = (np.concatenate(c) for c in zip(*out, strict=True))
                    who = pa.array(n)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("row").take(who), some.column("id").take(who), pa.array(row[found]), pa.array(name[found]),
                         pa.array(exact)], ["query_row", "query_id", "row", "id", "distance"])

    n_blocks = int((first + parts).max())
    met = entries.unionByName(queries).repartition(max(n_blocks, shuffle_partitions(spark)), "block").sortWithinPartitions(
        "block", "reach", "cell")
    found = met.select("block", "reach", "cell", "row", "id", "vec").mapInArrow(
        search, "query_row long, query_id long, row long, id long, distance double")
    order = Window.partitionBy("query_row").orderBy("distance", "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "distance")


def run_nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About ten nearest rows of every hundredth embedding."""
    found = nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
