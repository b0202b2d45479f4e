"""The stages of the corpus pipeline on documents made up for the test, some without an id or with the same one."""

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    return " ".join(rng.choice(["the", "a", "of", "river", "stone", "garden", "window", "letter", "morning", "quiet", "walks", "reads"])
                    + rng.choice(["", "", "s", "ly"]) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    rows = [(i, prose(rng, 80)) for i in range(120)]
    rows += [(None, prose(rng, 80)) for _ in range(3)] + [(500, prose(rng, 80)), (500, prose(rng, 80))]
    rows += [(600, rows[0][1]), (None, rows[1][1]), rows[2], rows[2], (700, None), (701, ""), (702, "###!! " * 60)]
    rows += [(800 + i, f"{prose(rng, 30)} grumbag snotling {prose(rng, 30)} blorkface") for i in range(40)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", f"s{n % 2}", len(t or "")) for n, (i, t) in enumerate(rows)], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(100)] + [(800 + i, 1, 1) for i in range(30)] + [(702, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def stages(spark, folder):
    """What each stage keeps, by name."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = {"documents": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        found[name] = docs.collect()
    return found


def test_filters_drop_the_bad_and_keep_the_good(stages):
    quality, clean = ({r.text for r in stages[s]} for s in ("quality", "toxicity"))
    good = {r.text for r in stages["documents"] if r.doc_id not in (700, 701, 702)}
    assert quality <= good and len(quality) >= 0.95 * len(good)
    assert sum("grumbag" in t for t in clean) <= 2
    assert sum("grumbag" not in t for t in clean) >= 0.97 * sum("grumbag" not in t for t in quality)


def test_one_of_each_text_stays_whatever_its_id(stages):
    before, after = ([r.text for r in stages[s]] for s in ("toxicity", "near copies"))
    assert sorted(after) == sorted(set(before))
    assert {None, 500} <= {r.doc_id for r in stages["near copies"]}


def test_mix_repeats_whole_documents_and_tokens_give_them_back(stages):
    mixed = [r.text for r in stages["mix"]]
    assert set(mixed) <= {r.text for r in stages["near copies"]} and max(map(mixed.count, mixed)) <= 4
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = [vocabulary.decode(struct.unpack(f"<{r.n_tokens}I", r.token_ids)) for r in stages["encode"]]
    assert sorted(decoded) == sorted(mixed)


def test_no_documents(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).isEmpty()
