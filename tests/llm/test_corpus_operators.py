"""The corpus operators against brute force, round trips and held-out labels.

All rows are made up for the tests: syllable prose, copies with small changes, and odd rows.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (main_text, mixing, piece_sampling, quality_model, quality_rules, repeats,
                            simhash, token_files, vector_search)

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(draw, count):
    return " ".join("".join(draw.choices(["ta", "lo", "ri", "mé", "Su", "n"], k=draw.randint(1, 4))) for _ in range(count))


def make_rows():
    draw = random.Random(4)
    texts = [prose(draw, draw.randint(1, 160)) for _ in range(60)]
    shared = prose(draw, 120)
    texts += [prose(draw, 30) + "\n" + shared + "\n" + prose(draw, 30) for _ in range(5)]
    texts += [texts[3], texts[3], texts[61].replace("ta", "to", 1), None, "", " \t\n", "x", "one two", "ab " * 400,
              "z" * 900, "<|endoftext|> it's \x01 ▁ é́", "İstanbul  d'accord", "ALİ, W̊ ẘ. Ŵ"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[5], "en", "s1", 3), (7, texts[9], None, None, None)]


ROWS = make_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENT).repartition(3)


def same(frame, expected):
    assert Counter(tuple(r) for r in frame.collect()) == Counter(expected)


@pytest.mark.parametrize("crowd", [1000, 2])
def test_simhash_groups_equal_all_pairs(docs, crowd):
    import xxhash

    prints = []
    for _, text, *_ in ROWS:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
    first = {g: min(r[0] for r, own in zip(ROWS, group) if own == g and r[0] is not None) for g in set(group)}
    same(simhash.simhash_groups(docs, crowd=crowd),
         [(r[0], f"{p:016x}", first[g]) for r, p, g in zip(ROWS, prints, group)])


@pytest.mark.parametrize("crowd", [100_000, 1])
def test_repeat_removal_equals_brute_force(docs, crowd):
    data = [(r[1] or "").encode() for r in ROWS]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    expected = []
    for row, d in zip(ROWS, data):
        covered = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                covered[i:i + 400] = b"\1" * 400
        rest = bytes(b for b, c in zip(d, covered) if not c)
        runs = len(re.findall(b"\1+", bytes(covered)))
        expected.append((row[0], len(d), sum(covered), runs, hashlib.sha256(rest).hexdigest()))
    cut = repeats.cut_repeats(docs, crowd=crowd)
    assert sum(e[2] for e in expected) > 5000
    same(cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"), expected)


def test_quality_counts_equal_brute_force(docs):
    expected = []
    for row in ROWS:
        text = row[1] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)})
        expected.append((row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), repeated, len(words) < 20 or 100 * repeated > 30 * len(words)))
    judged = quality_rules.judge(docs)
    same(judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), expected)
    assert judged.filter("kept AND base_failed").count() == 0
    assert judged.filter("NOT base_failed AND NOT kept").count() <= 2


def test_sources_of_one_language_get_limits_of_their_own(spark):
    """A source that shouts by habit keeps its documents; elsewhere such a text stands out."""
    draw = random.Random(2)
    calm = [(i, prose(draw, 60).lower(), "en", "news", None) for i in range(1600)]
    loud = [(1000 + i, prose(draw, 60).upper(), "en", "telegrams", None) for i in range(400)]
    stray = (5000, prose(draw, 60).upper(), "en", "news", None)
    judged = quality_rules.judge(spark.createDataFrame([*calm, *loud, stray], DOCUMENT))
    rows = {r.doc_id: r for r in judged.collect()}
    assert rows[1000].max_capital_share > 3 * rows[0].max_capital_share
    assert rows[1000].kept and rows[0].kept and not rows[5000].kept


def test_columns_with_names_like_internal_ones_stay(spark):
    rows = [(i, f"text {i} " * 120, "en", "s", "mine", i, [i]) for i in range(6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string, mark long, copies array<long>")
    cut = repeats.cut_repeats(frame).select(*frame.columns).collect()
    mixed = mixing.mix_sources(frame).select(*frame.columns).distinct().collect()
    assert {(r.doc_id, r.id, r.mark, tuple(r.copies)) for r in cut} == {(i, "mine", i, (i,)) for i in range(6)}
    assert {(r.doc_id, r.id, r.mark, tuple(r.copies)) for r in mixed} <= {(i, "mine", i, (i,)) for i in range(6)}


def test_token_files_hold_every_text_in_order(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, path = Tokenizer.from_file(vocabulary), str(tmp_path / "tokens")
    token_files.write_token_files(docs, vocabulary, path)
    index = token_files.read_token_index(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in index] == sorted((r[0] for r in ROWS), key=lambda i: (i is not None, i))
    assert [r.start for r in index] == np.cumsum([0] + [r.n_tokens for r in index])[:-1].tolist()
    ids = [tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in ROWS]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in index) == Counter(
        (r[0], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for r, x in zip(ROWS, ids))
    column = pq.ParquetFile(next(tmp_path.glob("tokens/part-*"))).metadata.row_group(0).column(0)
    assert "DELTA_BINARY_PACKED" in column.encodings and column.has_offset_index


def test_punctuation_joins_marks_that_normalising_splits_off():
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["\u0958. \ufb2a!", "\u0130. i\u0307.", "d\u00e9j\u00e0, vu?! vu,", "it's' <|endoftext|>. ...", "", None]
    ids, lengths = token_files.WordEncoder(vocabulary).encode(pa.array(texts), 2)
    tokenizer = Tokenizer.from_file(vocabulary)
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == wanted


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(1, 60), "en", ["a", "b", "c", None][min(i % 9, 3)], None) for i in range(900)]
    frame = spark.createDataFrame(rows + [(901, None, None, "d", None)], DOCUMENT)
    mixed = mixing.count_copies(frame).toPandas()
    assert abs(mixed.taken.sum() - mixed["size"].sum()) < 30 and mixed.copies.max() <= 3
    for _, part in mixed.groupby("source_size"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 10
    again = mixing.count_copies(frame.repartition(5)).toPandas()
    assert sorted(zip(again.doc_id, again.taken)) == sorted(zip(mixed.doc_id, mixed.taken))
    assert mixing.mix_sources(frame).count() == mixed.copies.sum()


def test_mix_takes_the_documents_that_plain_python_takes(spark):
    draw = random.Random(8)
    rows = [(i, "w " * min(int(5 * draw.paretovariate(1.1)), 900), draw.choice(["a", "b", "c"]), None, None) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    numbers = {r.doc_id: r.u for r in frame.select("doc_id", mixing.uniform(F.lit(17), F.col("doc_id"), F.col("text")).alias("u")).collect()}
    got = mixing.count_copies(frame).collect()
    tried = 0
    for source in "abc":
        own = [r for r in got if rows[r.doc_id][2] == source]
        whole, part = divmod(own[0].target, own[0].source_size)
        missing, low, high = part * 1.0, 0.0, 1.0
        if not part:
            continue
        for _ in range(100):  # the chances that give the missing words on average
            scale = (low + high) / 2
            short = sum(min(1, scale * r.size ** 0.5) * r.size for r in own) < missing
            low, high = (scale, high) if short else (low, scale)
        chance = {r.doc_id: min(1, high * r.size ** 0.5) for r in own}
        rank = {i: numbers[i] / (1 - numbers[i]) * (1 - p) / p for i, p in chance.items()}
        assert len(set(chance.values())) > 1
        taken, words = set(), 0
        for r in sorted(own, key=lambda r: rank[r.doc_id]):
            if words + r.size > missing:
                break
            taken.add(r.doc_id)
            words += r.size
        gap = missing - words
        left = [(abs(gap - r.size), rank[r.doc_id], r.doc_id) for r in own if r.doc_id not in taken and abs(gap - r.size) < gap]
        taken |= {min(left)[2]} if left else set()
        assert {r.doc_id for r in own if r.copies > whole} == taken
        tried += 1
    assert tried > 1


def test_mix_targets_reshare_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 10), ("c", 90), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 700.0, "b": 30.0, "c": 270.0, None: 0.0})


def test_segmentations_are_distinct_exact_and_drawn_without_replacement():
    pieces = piece_sampling.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = pa.array([r[1] for r in ROWS])
    keys = np.arange(len(ROWS)).astype(np.uint64) * piece_sampling.FACTOR
    for text, found in zip(texts.to_pylist(), piece_sampling.sample_chunk(pieces, texts, keys, 3)):
        assert len({tuple(ids) for ids, *_ in found}) == len(found)
        assert set(piece_sampling.decode(pieces, [ids for ids, *_ in found])) == {(text or "").encode()}
        assert [f[2] for f in found] == sorted((f[2] for f in found), reverse=True)
    many = piece_sampling.sample_chunk(pieces, pa.array(["ri"] * 4000), np.arange(4000).astype(np.uint64) * piece_sampling.FACTOR, 2)
    first = Counter(tuple(f[0][0]) for f in many)
    chance = {tuple(ids): math.exp(log_p) for found in many for ids, log_p, *_ in found}
    assert all(abs(n / 4000 - chance[ids]) < 0.03 for ids, n in first.items())


def test_pieces_of_a_long_unbroken_run_lie_anywhere_in_it():
    pieces = piece_sampling.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["é" * 3000, "https://" + "station/" * 500, "\U0001f9ff" * 700]
    keys = np.arange(3).astype(np.uint64) * piece_sampling.FACTOR
    runs, links, signs = piece_sampling.sample_chunk(pieces, pa.array(texts), keys, 2)
    for text, found in zip(texts, (runs, links, signs)):
        assert all(math.isfinite(f[1]) for f in found)
        assert piece_sampling.decode(pieces, [f[0] for f in found]) == [text.encode()] * len(found)
    # The vocabulary has the letter, so the likeliest segmentation never breaks it into its two bytes.
    assert not {b"\xc3", b"\xa9"} & set(pieces.text.take(pa.array(runs[0][0])).to_pylist())
    assert len(runs) == len(links) == 2 and len(signs) == 1  # the vocabulary lacks this sign: bytes only


@pytest.mark.parametrize("pivots", [1, 7])
def test_vector_search_equals_brute_force(spark, pivots):
    draw = np.random.default_rng(2)
    vectors = [(i, (draw.normal(0, 1 + i % 3, 6)).tolist()) for i in range(300)]
    vectors += [(300, vectors[4][1]), (301, None), (302, [1.0, None]), (303, [float("nan")] * 6), (304, [0.0] * 6)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").select(
        F.col("vec_id").alias("id"), vector_search.whole_numbers(F.col("embedding")).alias("v"))
    good = [(i, np.floor(np.array(v) * 64)) for i, v in vectors if v and None not in v and not math.isnan(v[0])]
    expected = []
    for q, a in good:
        if q % 10 == 0:
            best = sorted((-int(a @ b), i) for i, b in good if i != q)[:5]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    same(vector_search.nearest(frame, F.col("id") % 10 == 0, k=5, pivots=pivots), expected)


def test_search_keeps_only_the_best_matches_between_blocks():
    draw = np.random.default_rng(4)
    vectors, ids = draw.integers(-3, 4, (400, 3)).astype(np.float32), draw.permutation(400)
    best = vector_search.Best(ids[:50], vectors[:50], 7)
    for a in range(0, 400, 40):
        best.add(ids[a:a + 40], vectors[a:a + 40])
        assert max(np.bincount(best.found[0])) <= 7
    for i, (own, scores) in enumerate(zip(ids, vectors[:50] @ vectors.T)):
        expected = sorted((-s, n) for s, n in zip(scores, ids) if n != own)[:7]
        mine = best.found[0] == i
        assert list(zip(-best.found[1][mine], best.found[2][mine])) == expected


def test_quality_model_ranks_held_out_junk_below_prose(spark):
    draw = random.Random(8)
    text = lambda bad: " ".join(w + "***" * bad for w in prose(draw, draw.randint(20, 200)).split())
    rows = [(i, text(i % 4 == 0), None, None, None) for i in range(240)] + [(240, None, None, None, None), (241, "", None, None, None)]
    frame = spark.createDataFrame(rows, DOCUMENT)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(160)] + [(None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score_quality(frame, quality_model.fit_quality(frame, labels)).collect()}
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    assert max(scores[i] for i in range(160, 240, 4)) < min(scores[i] for i in range(160, 240) if i % 4)


def test_quality_fit_reads_every_passage_of_its_documents(spark, monkeypatch):
    read = []
    monkeypatch.setattr(quality_model.AttentionModel, "fit", lambda self, bags, labels: read.append([len(b) for b in bags]))
    rows = spark.createDataFrame([(i, "word " * 5120, None, None, None) for i in range(6)], DOCUMENT)
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    for passages in (1000, 120, 1):
        quality_model.fit_quality(rows, labels, passages=passages)
    assert read == [[50] * 6, [50] * 2, [50]]


def test_main_text_leaves_out_menus_notices_and_comments(spark):
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href=a>Home</a>
      <li><a href=b>News</a></ul></nav><div class="cookie-notice"><p>We use cookies.</p></div><article><h1>Fish &amp; chips</h1>
      <p>A <b>long</b>   story,<br>with a <a href=x>link</a>. It goes on, and on.<p>The second part &lt;ends&gt; here.</article>
      <section class="comments"><div class="comment"><p>First!</p></div></section><footer>&copy; 2020</footer></body></html>"""
    frame = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div"), (5, page)], "page_id long, html string")
    got = {r.page_id: r for r in main_text.extract_main_text(frame).collect()}
    assert got[1].text == ("Fish & chips\n\nA long story, with a link. It goes on, and on.\n\nThe second part <ends> here.")
    assert got[5].text == got[1].text and got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == ""


def test_main_text_keeps_every_block_of_a_short_article(spark):
    # Made-up pages: a vote in a table, and a paragraph of one word.
    menu, foot = "<nav><ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul></nav>", "<footer>(c) Us</footer>"
    table = "<table><tr><th>For</th><td>12</td></tr><tr><th>Against</th><td>3</td></tr></table>"
    rows = [(1, f"<body>{menu}<article><h1>Vote</h1><p>Results.</p>{table}</article>{foot}</body>"),
            (2, f"<body>{menu}<article><h1>Éaux.</h1><p>Éaux.</p></article>{foot}</body>")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert {r.page_id: r.text.split("\n\n") for r in got.collect()} == {
        1: ["Vote", "Results.", "For", "12", "Against", "3"], 2: ["Éaux.", "Éaux."]}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = spark.createDataFrame(
        [(4, "one two three four five", 1), (2, "one two three four five", 2), (2, "one two three four five", 2),
         (9, "Über other WORDS stand here", 3), (None, "über other words stand here", 4),
         (None, "a text whose only row has no id", 5)], "doc_id long, text string, _id int")
    kept = simhash.keep_one_of_each_group(rows)
    assert kept.columns == rows.columns
    found = [(r.doc_id, r._id) for r in kept.collect()]
    assert sorted(x for x in found if x[0] is not None) == [(2, 2), (9, 3)]
    assert (None, 5) in found


def test_every_group_keeps_one_row_whatever_its_ids(spark):
    rows = spark.createDataFrame(
        [(1, "one two three four five", 1), (1, "quite another text stands here", 2), (1, "Quite another text stands here", 3),
         (None, "a text without any id", 4), (None, "A text without any id", 5), (None, "one two three four five", 6),
         (None, None, 7), (None, None, 8)], "doc_id long, text string, n int")
    kept = sorted(r.n for r in simhash.keep_one_of_each_group(rows).collect())
    assert len(kept) == 4 and kept[0] == 1 and kept[1] in (2, 3) and kept[2] in (4, 5) and kept[3] in (7, 8)


def test_passage_features_do_not_depend_on_other_texts():
    texts = ["the same words again, the same words again", "short", "", "more words, more words, more"]
    together, first = quality_model.encode_passages(pa.array(texts))
    for i, text in enumerate(texts):
        alone, _ = quality_model.encode_passages(pa.array([text]))
        assert np.array_equal(alone, together[first[i]:first[i + 1]])
