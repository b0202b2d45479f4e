"""Aligned tokens against a plain walk over the byte offsets of each text."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.token_alignment import Aligner, alignment_figures, byte_level_tokens, piece_tokens

# Made up for this test.
TEXTS = [
    "The quick brown fox, doesn't it?", "Straße naïve 電影 🎬 résumé", "  two  spaces\tand\n\nlines \n", " x", "x ", "<|endoftext|> and <s> </s>",
    "", None, "a▁b", "\u0000 nul", "antidisestablishmentarianism " * 400, "7f3a9c" * 900, "é ﬁ Ａ a b​", "　  x",
    "The quick brown fox", "The quick brown fox", " ", "\n", "www.example.org/a?b=c&d=%20 12345678 3.14",
]


@pytest.fixture(scope="module")
def expected():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bytes_a = byte_level_tokens([a.id_to_token(i) for i in range(a.get_vocab_size())])
    bytes_b = piece_tokens([b.id_to_piece(i) for i in range(b.get_piece_size())])
    grouped = []
    for text in TEXTS:
        if not text:
            grouped.append([])
            continue
        x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        whole = (" " + text).encode()
        if b"".join(bytes_a[i] for i in x) != whole or b"".join(bytes_b[i] for i in y) != whole:
            grouped.append([])
            continue
        ends = []
        for ids, tokens in ((x, bytes_a), (y, bytes_b)):
            at, own = 0, []
            for i in ids:
                at += len(tokens[i])
                own.append(at)
            ends.append(own)
        groups, start = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([i for i, e in zip(ids, own, strict=True) if start < e <= cut]
                                for ids, own in zip((x, y), ends, strict=True)))
            start = cut
        grouped.append(groups)
    links = [[(i, j) for ga, gb in groups for i in ga for j in gb] for groups in grouped]
    counts = Counter(pair for own in links for pair in set(own))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    rows = []
    for groups, own in zip(grouped, links, strict=True):
        text = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        rows.append((sum(len(g) for g, _ in groups), sum(len(g) for _, g in groups), len(groups), len(own),
                     sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return rows


@pytest.mark.parametrize("common", [0, 40, 1 << 20])
def test_figures_of_awkward_texts(spark, expected, common):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, pairs string")
    found = {r.id: tuple(r)[1:] for r in alignment_figures(df, os.environ["TOKENIZER_DIR"], common=common).collect()}
    assert found == dict(enumerate(expected))
    assert sum(n_a > 0 for n_a, *_ in expected) >= 12


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert alignment_figures(df, os.environ["TOKENIZER_DIR"]).count() == 0
    assert alignment_figures(spark.createDataFrame([(None, None)], df.schema), os.environ["TOKENIZER_DIR"]).first().n_a == 0


def test_a_text_alone_is_aligned_as_in_a_batch():
    aligner = Aligner(os.environ["TOKENIZER_DIR"])
    together = aligner.align(TEXTS)[0]
    assert together == [aligner.align([t])[0][0] for t in TEXTS]
