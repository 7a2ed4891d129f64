"""Byte-pair ids against the tokenizers library, and merging against a plain loop.

All texts are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import pair_merging

ODD = [None, "", " \t\n", "ALİ, İstanbul d'accord W̊ ẘ", "ΑΣ, Σ", "<|endoftext|>x<|startoftext|>it's <|ENDOFTEXT|>",
       "a b　c\x85d", "z" * 900, "́ é́ I'LL 123 ½", "漢字かな", "\x1c a\x1fb \x01 x\x01", "👍🏽 rock'n'roll...", "ab" * 3000]


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def random_texts(count):
    draw = random.Random(3)
    ranges = [(32, 127), (32, 127), (0xA0, 0x600), (0x1E00, 0x2100), (0x3000, 0xD000)]
    return ["".join(chr(draw.randrange(*draw.choice(ranges))) for _ in range(draw.randint(1, 80)))
            for _ in range(count)]


def test_ids_and_texts_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary())
    texts = ODD + random_texts(300) + ODD[:4]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    tokens = pair_merging.encode_texts(docs, vocabulary())
    rows = pair_merging.decode_ids(tokens, vocabulary()).collect()
    digests = {r.doc_id: r for r in pair_merging.token_digests(docs, vocabulary()).collect()}
    assert len(rows) == len(digests) == len(texts)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert digests[row.doc_id][1:] == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(row.decoded.encode()).hexdigest())


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pair_merging.token_digests(none, vocabulary()).count() == 0
    assert pair_merging.encode_texts(none, vocabulary()).columns == ["doc_id", "text", "ids"]


def plainly_merged(symbols, rules):
    """Look for the lowest-ranked, leftmost pair again after every merge."""
    while True:
        found = [(rules.index([a, b]), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if [a, b] in rules]
        if not found:
            return symbols
        _, i = min(found)
        symbols = symbols[:i] + [symbols[i] + symbols[i + 1]] + symbols[i + 2:]


@pytest.mark.parametrize("width", [2, 8, 32])
def test_merges_equal_a_plain_search(width):
    draw = random.Random(width)
    names, rules = list("abc"), []
    while len(rules) < 25:
        pair = [draw.choice(names), draw.choice(names)]
        if pair not in rules and "".join(pair) not in names:
            rules.append(pair)
            names.append("".join(pair))
    vocab = {name: i for i, name in enumerate(names)}
    merger = pair_merging.PairMerger(rules, vocab)
    words = [draw.choices("abc", k=draw.randint(1, width)) for _ in range(200)]
    expected = [[vocab[s] for s in plainly_merged(w, rules)] for w in words]
    assert [merger.merge([vocab[s] for s in w]) for w in words] == expected
    table = np.array([[vocab[s] for s in w] + [-1] * (width - len(w)) for w in words]).T
    assert [column[column >= 0].tolist() for column in merger.merge_many(table).T] == expected


def test_memory_is_emptied_between_chunks(monkeypatch):
    monkeypatch.setattr(pair_merging, "CACHED_WORDS", 5)
    codec = pair_merging.TextCodec(vocabulary())
    texts = random_texts(20)
    whole = codec.encode(pa.array(texts)).to_pylist()
    assert [codec.encode(pa.array([t])).to_pylist()[0] for t in texts] == whole
