"""Move documents between shards with as few bytes as possible, and rewrite the shards that change.

Every new shard takes as many rows as any other, or one more.  An old shard
with too many rows should give away its smallest.  The size of the last one it may
have to give cuts the shard into three blocks: smaller rows, rows of just that
size, larger rows.  A minimum-cost flow sends the rows of every block to new shards:
staying costs nothing, moving costs a row's bytes.  As the flow only has a choice
among rows of one size, no placement with these row counts moves fewer bytes.

The network has three entries for each old shard, however large the data.  Its
solution names row ranges of blocks; rows are numbered inside their block and
looked up there.  Texts are shuffled once, on the way to their files.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage, new_run_dir

#: Rows of an old shard that one task numbers and writes, on average.
TASK_ROWS = 50_000
SMALLER, EQUAL, LARGER = 0, 1, 2


@dataclass
class FlowNetwork:
    """Directed edges with capacity and cost, and successive shortest augmenting paths."""

    edges: list[list[int]] = field(default_factory=list)  # to, capacity left, cost; the reverse edge follows
    out: dict[object, list[int]] = field(default_factory=dict)

    def add(self, a: object, b: object, capacity: int, cost: int) -> int:
        for u, v, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            self.out.setdefault(u, []).append(len(self.edges))
            self.edges.append([v, room, price])
        return len(self.edges) - 2

    def flow(self, edge: int) -> int:
        return self.edges[edge + 1][1]

    def solve(self, source: object, sink: object) -> int:
        """Send as much as fits at least cost; costs of the given edges must not be negative.  Returns the cost."""
        height = dict.fromkeys(self.out, 0)
        total = 0
        while True:
            distance, came = {source: 0}, {}
            queue, order, done = [(0, 0, source)], 1, set()
            while queue:
                d, _, u = heapq.heappop(queue)
                if u in done:
                    continue
                done.add(u)
                if u == sink:
                    break
                for e in self.out.get(u, ()):
                    v, room, price = self.edges[e]
                    if room and v not in done and d + price + height[u] - height[v] < distance.get(v, math.inf):
                        distance[v], came[v] = d + price + height[u] - height[v], e
                        heapq.heappush(queue, (distance[v], order, v))
                        order += 1
            if sink not in done:
                return total
            for u in self.out:
                height[u] += min(distance.get(u, math.inf), distance[sink])
            path, v = [], sink
            while v != source:
                path.append(came[v])
                v = self.edges[came[v] ^ 1][0]
            amount = min(self.edges[e][1] for e in path)
            for e in path:
                self.edges[e][1] -= amount
                self.edges[e ^ 1][1] += amount
                total += amount * self.edges[e][2]


def plan_transfers(blocks: dict[tuple[int, int], tuple[int, int]], n_shards: int) -> list[tuple[int, int, int, int, int]]:
    """Row ranges ``(old shard, block, from row, to row, new shard)`` that move the fewest bytes.

    ``blocks`` maps (old shard, block) to its rows and bytes; its rows count as
    equally large.  Each new shard gets the same number of rows or one more; the
    flow chooses which.
    """
    rows = sum(n for n, _ in blocks.values())
    net = FlowNetwork()
    stay, move = {}, {}
    for (shard, block), (n, total) in sorted(blocks.items()):
        net.add("from", (shard, block), n, 0)
        if shard < n_shards:
            stay[shard, block] = net.add((shard, block), f"to {shard}", n, 0)
        move[shard, block] = net.add((shard, block), "moving", n, (total << 40) // n)  # means of close sizes stay apart
    arrive = {}
    for shard in range(n_shards):
        arrive[shard] = net.add("moving", f"to {shard}", rows, 0)
        net.add(f"to {shard}", "end", rows // n_shards, 0)
        net.add(f"to {shard}", "one more", 1, 0)
    net.add("one more", "end", rows % n_shards, 0)
    net.solve("from", "end")
    ranges = []
    wanting = [[shard, net.flow(e)] for shard, e in arrive.items() if net.flow(e)]
    for (shard, block), (n, _) in sorted(blocks.items()):
        at = net.flow(stay[shard, block]) if (shard, block) in stay else 0
        if at:
            ranges.append((shard, block, 0, at, shard))
        while at < n:
            take = min(n - at, wanting[-1][1])
            ranges.append((shard, block, at, at + take, wanting[-1][0]))
            at += take
            wanting[-1][1] -= take
            if not wanting[-1][1]:
                wanting.pop()
    return ranges


def _measured(docs: DataFrame, old_shard: Column, text_col: str) -> DataFrame:
    """``docs`` with ``_old`` shard, ``_size`` and ``_print``, a hash that only equal rows share."""
    hashed = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    return docs.select("*", old_shard.cast("int").alias("_old"), F.xxhash64(*hashed).alias("_print"),
                       (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 16).alias("_size"))


def place_rows(docs: DataFrame, old_shard: Column, n_shards: int, text_col: str = "text") -> tuple[DataFrame, set[int]]:
    """``docs`` with ``_old, _size, shard, slot``, and the numbers of the shards that gain or lose rows.

    A row's size is its text's UTF-8 bytes (none for null) plus 16.  ``slot``
    numbers a shard's rows from 0.  Repeated rows are rows of their own.
    ``old_shard`` must be computed from the row alone and never be null.
    Columns already named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = _measured(docs, old_shard, text_col).drop("shard", "slot")
    narrow = cut_lineage(docs.select("_old", "_size", "_print"))
    sizes = narrow.groupBy("_old", "_size").agg(F.count(F.lit(1)).alias("n"))
    held = {r["_old"]: r["n"] for r in sizes.groupBy("_old").agg(F.sum("n").alias("n")).collect()}
    quota = sum(held.values()) // n_shards
    spare = spark.createDataFrame([(k, n - quota if k < n_shards else n) for k, n in held.items()], "_old int, spare long")
    upto = F.sum("n").over(Window.partitionBy("_old").orderBy("_size"))  # one row a distinct size
    limits = {r["_old"]: r["limit"] for r in sizes.join(F.broadcast(spare), "_old").withColumn("upto", upto).filter(
        F.col("upto") >= F.col("spare")).groupBy("_old").agg(F.min("_size").alias("limit")).collect()}

    limit = F.broadcast(spark.createDataFrame(list(limits.items()), "_old int, _limit long"))  # one row an old shard
    n_parts = max(1, -(-max(held.values(), default=0) // TASK_ROWS))
    block = F.when(F.col("_size") < F.col("_limit"), SMALLER).when(F.col("_size") == F.col("_limit"), EQUAL).otherwise(LARGER)
    part = F.pmod("_print", F.lit(n_parts)).cast("int")
    counts = cut_lineage(narrow.join(limit, "_old").groupBy("_old", block.alias("_block"), part.alias("_part")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_size").alias("bytes")))
    blocks = {(r["_old"], r["_block"]): (r["n"], r["bytes"]) for r in counts.groupBy("_old", "_block").agg(
        F.sum("n").alias("n"), F.sum("bytes").alias("bytes")).collect()}  # three an old shard at most
    ranges, filled = [], [0] * n_shards
    for old, kind, start, stop, new in plan_transfers(blocks, n_shards):
        ranges.append((old, kind, start, stop, new, filled[new] - start))
        filled[new] += stop - start
    plan = F.broadcast(spark.createDataFrame(ranges, "_old int, _block int, _start long, _stop long, shard int, _shift long"))

    before = F.sum("n").over(Window.partitionBy("_old", "_block").orderBy("_part")) - F.col("n")
    offsets = counts.withColumn("before", before).groupBy("_old", "_part").agg(
        *[F.max(F.when(F.col("_block") == kind, F.col("before"))).alias(f"_before{kind}") for kind in (SMALLER, EQUAL, LARGER)])
    inside = Window.partitionBy("_old", "_part", "_block").orderBy("_print")
    numbered = (docs.join(limit, "_old").withColumn("_block", block).withColumn("_part", part)
                .repartition("_old", "_part")  # serves the numbering, the join and the files
                .withColumn("_row", F.row_number().over(inside) - 1).join(offsets, ["_old", "_part"])
                .withColumn("_row", F.col("_row") + F.element_at(F.array("_before0", "_before1", "_before2"), F.col("_block") + 1)))
    placed = numbered.join(plan, ["_old", "_block"]).filter((F.col("_row") >= F.col("_start")) & (F.col("_row") < F.col("_stop")))
    changed = {shard for old, _, _, _, new, _ in ranges if old != new for shard in (old, new)}
    return placed.withColumn("slot", F.col("_row") + F.col("_shift")).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "_print"], "shard", "slot"), changed


def reshard(docs: DataFrame, old_shard: Column, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row ``id, size, text_crc32, old_shard, shard, slot``, without writing anything; see ``place_rows``."""
    placed, _ = place_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), old_shard.alias("old_shard")),
                           F.col("old_shard"), n_shards)
    return placed.select("id", F.col("_size").alias("size"), _crc("text").alias("text_crc32"), F.col("_old").alias("old_shard"),
                         "shard", "slot")


def _crc(text_col: str) -> Column:
    return F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def rewrite_shards(docs: DataFrame, old_shard: Column, n_shards: int, folder: str, text_col: str = "text") -> DataFrame:
    """Write the shards that gain or lose rows as ``folder/shard=N``, and return all rows with ``shard`` and ``slot``.

    Rows of rewritten shards are read back from their new files.  Shards that keep
    just their rows keep their files too, and their rows come from ``docs``.
    """
    placed, changed = place_rows(docs, old_shard, n_shards, text_col)
    placed = placed.drop("_old", "_size")
    moved = F.col("shard").isin(sorted(changed))
    placed.filter(moved).write.partitionBy("shard").parquet(folder)
    written = docs.sparkSession.read.schema(placed.schema).parquet(folder).select(placed.columns)
    if set(range(n_shards)) <= changed:
        return written
    return written.unionByName(placed.filter(~moved))


def run_reshard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grow a data set of 32 shards, dealt by a hash of the id, to 40 shards of equal row counts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rows = rewrite_shards(docs, F.pmod(F.xxhash64("doc_id"), F.lit(32)), 40, new_run_dir(spark, "shards"))
    return rows.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                       _crc("text").alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
