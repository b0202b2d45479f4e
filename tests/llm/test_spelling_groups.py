"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm.spelling_groups import count_words, grow, group_variants, letter_counts, near_words


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    found = {}
    for w, n in words.items():
        others = sorted((-words[o], o) for o in words if near(w, o))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        found[w] = (form, n, len(others), words[form] if form else None)
    def root(w):
        return root(found[w][0]) if found[w][0] else w
    return {w: (form, root(w), n, n_near, form_n) for w, (form, n, n_near, form_n) in found.items()}


@pytest.fixture(scope="module")
def words():
    """Made-up words with many variants, anagrams, accents and one of great length."""
    rng = random.Random(4)
    stems = ["".join(rng.choice("aeinrstlé" if i % 3 else "abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(5, 9)))
             for i in range(500)]
    found = {"x" * 3000: 5, "x" * 3001: 50, "listen": 9, "silent": 9, "tinsel": 2, "abcde": 4, "abcdef": 4, "abcdeg": 8}
    for stem in stems:
        found[stem] = rng.randint(3, 4000)
        for _ in range(4):
            at, letter = rng.randrange(len(stem)), rng.choice("aeinrstlé")
            found.setdefault(rng.choice([stem[:at] + letter + stem[at:], stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at + 1:]]),
                             rng.randint(3, 400))
    return found


@pytest.mark.parametrize("leaf_words", [40, 4096])
def test_all_near_pairs_are_found(spark, words, leaf_words):
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    found = Counter((r.word, r.near, r.near_n) for r in near_words(df, leaf_words, sample_words=1500).collect())
    assert found == {(a, b, words[b]): 1 for a in words for b in words if near(a, b)}


def test_forms_and_roots(spark, words):
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {r.word: tuple(r)[1:] for r in group_variants(df).collect()} == expected(words)
    empty = spark.createDataFrame([], "word string, n long")
    assert group_variants(empty).count() == 0


def test_words_and_slips(spark):
    text = "Straße naïve NAÏVE data-base data base, Éclair éclair; 電影 x" + " hello" * 4
    docs = [(i, text) for i in range(60)] + [(None, text), (7, None), (8, ""), (9, "z" * 200_000), (5, text), (5, text)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, word string, n int")
    counts = Counter()
    for i, t in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if i is not None and h % 7 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    found = {r.word: r.n for r in count_words(df, slips=7).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3} and "hello" in found


def test_leaves_are_small_and_boxes_exclude_most(words):
    counts = letter_counts([w for w in words if len(w) == 7])
    tree = grow(counts, 20)
    leaves = tree.store(counts)
    assert np.bincount(leaves).max() <= 20
    who, visited = tree.visit(counts, 1)
    assert set(zip(range(len(counts)), leaves)) <= set(zip(who, visited))
    assert len(who) < 0.6 * len(counts) * (leaves.max() + 1)
