"""Token stream, ranked search and hard negatives against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import ball_search, hard_negatives, token_stream
from tripmart.llm.words import word_slices

TEXTS = [  # invented
    None, "", " \n ", "one", "Red, red wine!", "red wine", "red wine", "<|endoftext|> it's 3.5", "ÉCOLE école œuvre ﬁn \x1c x",
    "naïve Café 東京 tower", "word " * 6000, "a" * 3000, "wine and bread ... and wine;", "RED\tRED\nRED",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, n, "x") for n, text in enumerate(TEXTS)] + [(5, TEXTS[5], 5, "x"), (None, "red bread", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, rank int, part string").repartition(3)


@pytest.mark.parametrize("size", [1, 3, 7, 100])
def test_word_slices_give_all_words_whole(size):
    for text in (b"", b"  ", b"one", b" one  two\tthree ", b"a b c", b"long-word next", b"x" * 20 + b"   y"):
        assert [w for words in word_slices(text, size) for w in words] == text.split()
    assert list(word_slices(None)) == []


def test_token_stream_equals_whole_tokenizer(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_stream.VOCABULARY))
    rows = token_stream.cut(token_stream.tokenize(docs, token_stream.vocabulary_path()), 64).collect()
    want = Counter()
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [token_stream.END_OF_TEXT]
        want[row.doc_id, len(ids)] += 1
        for piece in rows:
            if piece.doc_id == row.doc_id:
                cut = np.array(ids[piece.start : piece.start + piece.length], "<u4")
                assert piece.doc_tokens == len(ids) and piece.ids_crc32 == zlib.crc32(cut.tobytes())
    assert Counter((r.doc_id, r.doc_tokens) for r in rows if r.start == 0) == want
    windows = defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0  # no window needs padding


def test_token_stream_of_nothing(docs):
    assert token_stream.cut(token_stream.tokenize(docs.limit(0), token_stream.vocabulary_path())).count() == 0


def plain_scores(docs, queries, top):
    """The scores by their definition."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counts = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in queries:
        found = []
        for doc_id, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in split(text) if c[t]
            )
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf, weights", [(64, 2**22), (1, 2**22), (2, 1)])
def test_ranked_search_equals_plain_scores(spark, docs, monkeypatch, leaf, weights):
    monkeypatch.setattr(ball_search, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(ball_search, "BLOCK_WEIGHTS", weights)  # with 1, every query is a block of its own
    queries = [(1, "red wine"), (2, None), (3, "Bread, BREAD and 東京!"), (4, "nowhere"), (5, "word a it s 3 5 red")]
    found = ball_search.rank(docs, spark.createDataFrame(queries, "item_id long, text string"), top=3)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(tuple(r) for r in found.collect()) == plain_scores(rows, queries, 3)


def test_ranked_search_of_nothing(spark, docs):
    queries = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert ball_search.rank(docs.limit(0), queries).count() == 0
    assert ball_search.rank(docs, queries.limit(0)).count() == 0


def plain_negatives(rows, positives, negatives):
    """Every anchor with every other row."""
    kept = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (anchor, label, vector) in enumerate(kept):
        if anchor % 10:
            continue
        others = sorted((-int(vector @ v), i, other) for b, (i, other, v) in enumerate(kept) if b != a)
        for score, positive, _ in [x for x in others if x[2] == label][:positives]:
            fits = [x for x in others if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:negatives]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 12)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + 0.3 * draw.normal(size=8)], int(draw.integers(0, 4))) for i in range(300)]
    rows += [rows[10], rows[11], (301, rows[10][1], 1), (302, rows[10][1], 2)]  # repeated rows and ties
    rows += [(310, None, 1), (320, rows[1][1], None), (330, [1.0, None] * 4, 1), (340, [math.nan] * 8, 1), (350, [math.inf] * 8, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("x"))
    table = table.withColumn("embedding", F.col("embedding").cast("array<float>"))
    exact = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    found = hard_negatives.mine(table.repartition(4), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(exact, 3, 4)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
