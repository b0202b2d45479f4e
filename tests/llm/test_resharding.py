"""Shards that are rewritten on disk: nothing lost, and the fewest bytes moved.  All rows are made up."""

import heapq
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.resharding import place_rows, rewrite_shards


def fewest_bytes(shards, n_shards):
    """Smallest rows first out of every shard that is too full; the spare places go where they save most."""
    total = sum(map(len, shards.values()))
    quota, more = divmod(total, n_shards)
    moved, saved = 0, []
    for shard, sizes in shards.items():
        spare = len(sizes) - quota if shard < n_shards else len(sizes)
        if spare > 0:
            moved += sum(sorted(sizes)[:spare])
            if shard < n_shards:
                saved.append(sorted(sizes)[spare - 1])
    return moved - sum(heapq.nlargest(more, saved))


@pytest.mark.parametrize(("old", "new"), [(3, 5), (5, 3), (4, 4)])
def test_no_placement_moves_fewer_bytes(spark, old, new):
    rng = random.Random(old)
    rows = [(i, "x" * rng.choice([0, 3, 4, 5, rng.randint(0, 400)]), min(old - 1, rng.randrange(old + 2))) for i in range(401)]
    placed, changed = place_rows(spark.createDataFrame(rows, "doc_id long, text string, home int"), F.col("home"), new)
    got = placed.collect()
    shards = {}
    for _, text, home in rows:
        shards.setdefault(home, []).append(len(text) + 16)
    assert sum(r["_size"] for r in got if r["home"] != r["shard"]) == fewest_bytes(shards, new)
    assert changed == {s for r in got if r["home"] != r["shard"] for s in (r["home"], r["shard"])}


def test_rewritten_files_hold_every_row_once(spark, tmp_path):
    odd = [(None, None, "a", 0), (None, None, "a", 0), (7, "", "b", 0), (7, "é" * 9, "b", 1), (7, "é" * 9, "c", 1)]
    rows = odd + [(i, "word " * (i % 9), "d", i % 2) for i in range(60)] + [(100 + i, "kept", "e", 2) for i in range(13)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Slot string, home int")
    got = rewrite_shards(docs, F.col("home"), 6, str(tmp_path / "out")).collect()
    assert sorted([(r["doc_id"], r["text"], r["home"]) for r in got], key=str) == sorted([(a, b, d) for a, b, _, d in rows], key=str)
    for shard in range(6):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(13))
    written = {d for d in os.listdir(tmp_path / "out") if d.startswith("shard=")}
    assert written == {f"shard={s}" for s in range(6) if s != 2}  # shard 2 already held its 13 rows


def test_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rewrite_shards(docs, F.lit(0), 3, str(tmp_path / "out")).isEmpty()
