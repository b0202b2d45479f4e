"""Corpus operators against brute force, round trips and held-out texts.  All texts are made up for the tests."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (
    jaccard_join,
    kneser_ney,
    main_text,
    resharding,
    source_mixing,
    spot_signatures,
    text_workers,
    token_files,
    topk_search,
    toxicity,
    trie_bpe,
)
from tessera.runtime import cut_lineage

DOCS = "doc_id long, text string, lang string, source string, size string"
ODD = [None, "", " ", "a  b", "x \n y", "it's a<|endoftext|> b", "éñ \U0001f642", "don't", "word " * 3000, "tab\t\tx "]


def prose(rng, words, vocabulary=tuple(a + b + c for a, b, c in itertools.product(["ta", "ri", "mo", "le"], ["n", "s", "l"], ["a", "er", "i"]))):
    return " ".join(rng.choice(("the", "of", "and", *vocabulary)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, t, "en", f"s{i % 3}", "x") for i, t in enumerate(ODD)]
    for i in range(10, 60):
        rows.append((i, prose(rng, rng.randint(5, 120)), "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 3}", "x"))
    for i in range(60, 75):  # edited copies
        words = rows[10 + i % 5][1].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), "en", "s0", "x"))
    rows += [rows[12], rows[12]]  # repeated rows
    return spark.createDataFrame(rows, DOCS)


def shingle_set(text, k):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "")) if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 75)])
def test_near_duplicates_match_all_pairs(docs, words, percent):
    rows = docs.collect()
    sets = {r["doc_id"]: shingle_set(r["text"], words) for r in rows}
    part = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            old, new = max(part[a], part[b]), min(part[a], part[b])
            part = {i: new if p == old else p for i, p in part.items()}
    got = jaccard_join.near_duplicates(docs, words, percent).collect()
    assert len(got) == len(rows)
    assert {(r["id"], r["n_shingles"], r["component_id"]) for r in got} == {(i, len(s), part[i]) for i, s in sets.items()}


def test_tokens_equal_those_of_the_library(docs, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in trie_bpe.encode_decode(docs, vocabulary).collect():
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert ids == library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_files_return_every_document_in_order(docs, vocabulary, tmp_path):
    manifest = token_files.write_token_files(docs, str(tmp_path), vocabulary, end_id=2, n_files=3)
    encoder = trie_bpe.TrieEncoder(vocabulary)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    start = 0
    rows = token_files.read_token_files(manifest).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted(r["doc_id"] for r in docs.collect())
    for r in rows:
        ids = encoder.encode([texts[r["doc_id"]]])[0] + np.array([2], "<u4").tobytes()
        assert (r["start"], bytes(r["token_ids"])) == (start, ids)
        start += len(ids) // 4
    file = token_files.TokenFile(manifest.first()["path"])
    assert file.get(int(file.keys[0]))[-1] == 2
    assert file.get(10**9) is None


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).choice(10**12, 5000, replace=False)
    index = token_files.PerfectHash.build(keys)
    assert sorted(index.find(keys)) == list(range(5000))
    assert (index.find(np.arange(10**13, 10**13 + 1000)) >= 0).sum() < 5


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(500, None), (550, [None] * 8), (600, [float("nan")] * 8), (0, rows[0][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in topk_search.top_k(df, F.col("id") % 50 == 0, group_rows=90, first_rows=40).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    whole = np.floor(vectors * 256).astype(int)
    assert set(got) == set(range(0, 400, 50))
    for q, found in got.items():
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5]
        assert sorted(found) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_reshard_balances_rows_and_moves_no_more_than_needed(docs):
    placed = resharding.reshard(docs, F.pmod("doc_id", F.lit(3)), 4).collect()
    assert len(placed) == docs.count()
    shards = {}
    for r in placed:
        shards.setdefault(r["shard"], []).append(r["slot"])
    sizes = sorted(map(len, shards.values()))
    assert len(shards) == 4 and sizes[-1] - sizes[0] <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    assert all((r["size"], r["text_crc32"]) == (len(texts[r["id"]]) + 16, zlib.crc32(texts[r["id"]])) for r in placed)


def test_flow_moves_the_smallest_rows():
    ranges = resharding.plan_transfers({(0, 1): (5, 50), (0, 9): (5, 5000), (1, 1): (2, 20)}, 2)
    moved = [(size, stop - start) for old, size, start, stop, new in ranges if old != new]
    assert moved == [(1, 4)]


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(0, 400)), ["a", "b", "c", None][min(3, i % 11)]) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    slots, mix = source_mixing.mix_sources(df, block_words=16, shard_slots=500)
    got = mix.collect()
    assert len(got) == 600 and all(r["taken"] <= 3 * r["size"] for r in got)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, source_mixing.mix_sources(df, block_words=16, shard_slots=500)[1].collect()), key=str)
    sources = {r["source"]: (r["source_size"], r["target"]) for r in got}
    total = sum(s for s, _ in sources.values())
    assert sum(t for _, t in sources.values()) == pytest.approx(total)
    open_share = {w: sources[s][1] / w for s, w in (("a", 1), ("b", 2), ("c", 3)) if sources[s][1] < 3 * sources[s][0] - 1}
    assert len({round(v, 3) for v in open_share.values()}) <= 1
    for source, (_, target) in sources.items():
        assert sum(r["taken"] for r in got if r["source"] == source) == pytest.approx(target, rel=0.03)
    slots = slots.toPandas()
    assert not slots.duplicated(["source", "slot"]).any()
    # A plain walk over the same slots takes the same words: blocks of each source hold 16 words of its documents in turn.
    words = {s: 0 for s in sources}
    for source, size, block in zip(slots["source"], slots["source"].map(lambda s: sources[s][0]), slots["block"], strict=True):
        words[source] += min(16, size - 16 * block)
    assert words == {s: sum(r["taken"] for r in got if r["source"] == s) for s in sources}


def test_shards_of_a_mix_are_drawn_from_the_target_shares(spark):
    df = spark.createDataFrame([(i, "word " * 640, "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    slots = source_mixing.mix_sources(df, shard_slots=900)[0].groupBy("shard").pivot("source").count().toPandas().set_index("shard")
    assert sorted(slots.index) == list(range(10))
    expected = np.outer(slots.sum(axis=1), slots.sum(axis=0)) / slots.to_numpy().sum()
    spread = ((slots.to_numpy() - expected) ** 2 / expected).sum()
    assert 4.9 < spread < 42.3  # chi-square with 18 degrees of freedom, 0.1 % at either side


def test_mixing_joins_words_to_slots_by_shuffle(spark, capsys):
    """Both sides grow with the texts, so neither may be gathered on the driver for a broadcast."""
    df = spark.createDataFrame([(i, "a b c " * 20, "s") for i in range(50)], "doc_id long, text string, source string")
    source_mixing.mix_sources(df)[1].explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [number" in plan and "BroadcastHashJoin [number" not in plan


def test_small_sources_reach_their_targets(spark):
    sizes = [10] * 150 + [100] * 50 + [60_000]
    df = spark.createDataFrame([(i, "word " * n, f"s{i:03}") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    for shard_slots in (100, 4096):
        got = source_mixing.mix_sources(df, shard_slots=shard_slots)[1].collect()
        small = [r for r in got if r["size"] <= 100]
        assert all(r["target"] == 3 * r["size"] for r in small)
        assert sum(r["taken"] == r["target"] for r in small) >= 198  # rounding may cost one a slot
        assert sum(r["taken"] for r in got) == pytest.approx(sum(sizes), rel=0.01)


def test_fingerprints_tell_edits_from_other_texts(docs):
    rows = docs.filter("doc_id >= 10 and doc_id < 60").collect()
    texts = {r["doc_id"]: r["text"] for r in rows}
    order = sorted(texts)
    got = {r["id"]: r for r in spot_signatures.compare_edited(docs.filter("doc_id >= 10 and doc_id < 60").distinct()).collect()}
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        quarter = len(texts[i]) // 4
        edited = texts[i][:len(texts[i]) - quarter] + texts[after][:quarter]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    long = [i for i in order if len(texts[i]) > 300]
    assert np.mean([got[i]["near_edited"] for i in long]) > 0.3 + np.mean([got[i]["near_next"] for i in long])


def test_one_common_word_does_not_hide_the_rest_of_a_text(spark):
    lists = [" ".join(f"{kind}{a}{b}" for a in "abcdefgh" for b in "ijklm") + " the same end" for kind in ("uno", "duo")]
    got = spot_signatures.compare_edited(spark.createDataFrame(list(enumerate(lists)), "doc_id long, text string")).collect()
    assert all(r["near_next"] < 0.1 and 0.3 < r["near_edited"] < 1 for r in got)


def test_likeness_is_that_of_whole_sets(spark):
    texts = [" ".join(f"the {a}{b}{c} {c}{b}{a}" for a in "bcdfgh" for b in "jklmnp" for c in "qrstvwxz"[:n]) for n in (8, 7, 1)]
    df = spark.createDataFrame([tuple(texts)], "a string, b string, c string")
    for name in "abc":
        df = spot_signatures.with_summary(df, name, name + "_set")
    got = df.select(spot_signatures.likeness(F.col("a_set"), F.col("b_set")), spot_signatures.likeness(F.col("a_set"), F.col("c_set")),
                    F.size("a_set")).first()
    assert got[2] == 288 and got[0] == 252 / 288 and got[1] == 36 / 288


def test_main_text_leaves_out_what_stands_around_it():
    page = """<html><head><title>T</title><style>p{}</style></head><body><div class="cookie-notice">We use cookies to make this
    site better for all of our readers.</div><nav><a href=/>Home</a></nav><div class="content"><h1>Head &amp; line</h1><p>One
    <b>two</b>, three.<p>Four<br>five.<div class="ad">Buy this thing today, it is the best of all things.</div></div>
    <div id="comments"><p>A reader says that this was a good text to read.</p></div><form>Mail <input></form>
    <script>var x = "</p>";</script><footer>&copy; Site</footer></body></html>"""
    assert main_text.main_text(page) == "Head & line One two, three. Four five."
    assert [main_text.main_text(t) for t in (None, "", "<p>", "plain text")] == ["", "", "", "plain text"]


def test_main_text_survives_left_out_end_tags():
    article = "<article><p>One two three four five six seven eight.</article>"
    options = "<option>x" * 300
    for page in (f"<body><div><select>{options}</select></div>{article}", f"<head><title>T</title><body>{article}",
                 f"<head><meta charset=utf-8><title>T</title>{article}", f"<div><select>{'<optgroup><option>x' * 300}</select></div>{article}",
                 f"<div>{'<b>' * 300}</div>{article}"):
        assert main_text.main_text(page) == "One two three four five six seven eight."


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(60):
        prefer = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(a, b, rng.randint(0, 4)) for a, b in itertools.combinations(range(7), 2) if rng.random() < 0.4]

        def cost(labels, prefer=prefer, edges=edges):
            alone = sum(max(p, 0) if not x else max(-p, 0) for p, x in zip(prefer, labels, strict=True))
            return alone + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert cost(main_text.minimum_cut(prefer, edges)) == min(map(cost, itertools.product([False, True], repeat=7)))


def test_perplexity_separates_noise_from_prose(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 60), "en") for i in range(80)]
    junk = [(100, "!!! ".join(prose(rng, 40).upper().split()), "en"), (101, "tana tana tana tana lera lera lera " * 5, "en"),
            (102, None, None), (103, "", "en"), (104, "tana| " * 30, "xx")]
    df = spark.createDataFrame(rows + junk, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["keep"] for r in kneser_ney.quality(df, df.filter("doc_id < 60").select("doc_id")).collect()}
    assert not any(got[i] for i in (100, 101, 102, 103, 104))
    assert sum(got[i] for i in range(60, 80)) >= 18


def test_probabilities_after_each_context_sum_to_one(spark):
    rng = random.Random(8)
    rows = [("".join(rng.choice("ab ") for _ in range(60)) + " a a", 1 + i % 2) for i in range(6)]
    table = kneser_ney.count_ngrams(spark.createDataFrame(rows, "text string, half int"))
    every = spark.createDataFrame([("".join(c), 1, 0, 0) for c in itertools.product("ab z\x01", repeat=kneser_ney.ORDER)], table.schema)
    counts = table.union(every).groupBy("gram").agg(*[F.sum(c).alias(c) for c in table.columns[1:]])
    sums = kneser_ney.log_probabilities(counts).groupBy(F.left("gram", F.lit(kneser_ney.ORDER - 1)).alias("context")).agg(
        *[F.sum(F.exp(F.col("logp")[m])).alias(f"p{m}") for m in range(3)])
    assert np.allclose([r[1:] for r in sums.collect()], 1, atol=1e-3)


def test_good_texts_stay_though_the_model_has_not_seen_them(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    df = spark.createDataFrame([(i, " ".join(rng.choices(words, k=80)), "en") for i in range(160)], "doc_id long, text string, lang string")
    got = kneser_ney.quality(df, df.filter("doc_id < 80").select("doc_id")).filter("doc_id >= 80 and keep")
    assert got.count() >= 76


def test_perplexity_tells_garbage_from_prose_in_any_script(spark):
    rng = random.Random(9)
    greek = str.maketrans("taeriomnsl", "ταεριομνσλ")
    good = [prose(rng, 60).translate(greek) for _ in range(100)]
    # Deliberately corrupted texts, made up for this test: letters in random order, and replacement characters.
    bad = ["".join(rng.sample(good[0], len(good[0]))), "".join(c if c == " " else "\ufffd" for c in good[1])]
    df = spark.createDataFrame([(i, t, "el") for i, t in enumerate(good + bad)], "doc_id long, text string, lang string")
    trusted = df.filter("doc_id < 80").select("doc_id")
    got = {r["doc_id"]: r for r in kneser_ney.quality(df, trusted).collect()}
    assert sum(got[i]["keep"] for i in range(80, 100)) >= 18 and not got[100]["keep"] and not got[101]["keep"]


def test_perplexity_is_the_same_however_few_ngrams_are_broadcast(spark):
    rng = random.Random(10)
    texts = spark.createDataFrame([(i, "en", i % 3, prose(rng, 40)) for i in range(20)] + [(20, "en", 0, None)],
                                  "key long, lang string, half int, text string")
    table = cut_lineage(kneser_ney.log_probabilities(kneser_ney.count_ngrams(texts)))
    all_, some, none = ([r["perplexity"] for r in kneser_ney.with_perplexity(texts, table, n).orderBy("key").collect()]
                        for n in (1 << 20, 200, 0))
    assert all_[-1] is some[-1] is none[-1] is None
    assert np.allclose(all_[:-1], some[:-1], rtol=1e-5) and np.allclose(all_[:-1], none[:-1], rtol=1e-5)


def test_toxicity_on_texts_not_learned_from(spark):
    rng = random.Random(6)
    insults = ["blorkface", "grumbag", "snotling"]
    clean = [prose(rng, 60) for _ in range(160)]
    toxic = [f"{prose(rng, 30)} {rng.choice(insults)} {prose(rng, 30)} {rng.choice(insults)}" for _ in range(80)]
    model = toxicity.fit(toxic[:60], clean[:120])
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*toxic[60:], *clean[120:], None, ""])], "doc_id long, text string, score int")
    got = [r["score"] for r in toxicity.score_toxicity(df, model).orderBy("doc_id").collect()]
    assert sum(s >= 0.5 for s in got[:20]) >= 18 and sum(s >= 0.5 for s in got[20:]) <= 1


def test_texts_travel_in_small_batches(spark):
    before = spark.conf.get(text_workers.BATCH_SETTING)
    try:
        for current, expected in ((10_000, 1000), (0, 1000), (200, 200)):  # 0 means no limit
            spark.conf.set(text_workers.BATCH_SETTING, current)
            text_workers.prepare_text_workers(spark)
            assert int(spark.conf.get(text_workers.BATCH_SETTING)) == expected
    finally:
        spark.conf.set(text_workers.BATCH_SETTING, before)


def test_empty_tables(spark, vocabulary, tmp_path):
    empty = spark.createDataFrame([], DOCS)
    assert jaccard_join.near_duplicates(empty).isEmpty()
    assert trie_bpe.encode_decode(empty, vocabulary).isEmpty()
    assert source_mixing.mix_sources(empty)[1].isEmpty()
    assert resharding.reshard(empty, F.lit(0), 4).isEmpty()
    assert spot_signatures.compare_edited(empty).isEmpty()
    assert kneser_ney.quality(empty, empty.select("doc_id")).isEmpty()
    assert token_files.read_token_files(token_files.write_token_files(empty, str(tmp_path), vocabulary, 2)).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert topk_search.top_k(vectors, F.lit(True)).isEmpty()


def test_trusted_ids_are_found_without_a_shuffle_of_texts(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(20)] + [(None, "no id")], "_id long, text string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)  # as if there were many ids
    try:
        got = kneser_ney.in_halves(texts, texts.filter("_id < 5 or _id is null").select("_id"))
        assert {r["_id"] for r in got.filter("half > 0").collect()} == set(range(5)) and got.count() == 21
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
