"""Fingerprints beside a plain computation of followers and signatures."""

import hashlib
import random
import re

import pytest

from tessera.llm.spot_signatures import ANCHORS, COVERED, compare_edited


def signatures(text):
    """Two words after each common word, and all words before the first one or in a long run."""
    words = [w for w in re.split(r"[^a-zäöüß]+", text.lower()) if w]
    if not words:
        return {text}
    found, runs = set(), [[]]
    for at, word in enumerate(words):
        if word in ANCHORS:
            runs.append([])
            after = [w for w in words[at + 1:] if w not in ANCHORS][:2]
            if len(after) == 2:
                found.add(" ".join(after))
        else:
            runs[-1].append(word)
    bare = {w for i, run in enumerate(runs) for w in run if i == 0 or len(run) > COVERED}
    return found | bare or set(words)


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_likeness_to_edited_text_and_follower(spark):
    rng = random.Random(8)
    words = ["the", "of", "der", "und", *("".join(rng.choices("abcdeghöß", k=rng.randint(2, 7))) for _ in range(300))]
    texts = {3 * i: " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 60, 400]))) for i in range(400)}
    texts |= {1: "", 2: "123 456", 4: "x" * 100_000, 5: "the the the", 7: None}
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, slot int")
    order = sorted(texts)
    got = {r.id: r for r in compare_edited(df).collect()}
    assert sorted(got) == order
    for i, j in zip(order, order[1:] + order[:1], strict=True):
        own, after = texts[i] or "", texts[j] or ""
        edited = own[:len(own) - len(own) // 4] + after[:len(own) // 4]
        assert got[i].n_chars == len(own) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_edited == pytest.approx(jaccard(signatures(own), signatures(edited)))
        assert got[i].near_next == pytest.approx(jaccard(signatures(own), signatures(after)))


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [(None, "the red cat"), (None, "a blue dog"), (5, "the green bird sings"), (5, "the green bird sings"), (6, None)]
    got = compare_edited(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id is not None, r.id or 0) for r in got) == [(False, 0), (False, 0), (True, 5), (True, 5), (True, 6)]
    one = compare_edited(spark.createDataFrame(rows[2:3], "doc_id long, text string")).first()
    assert one.near_next == 1
