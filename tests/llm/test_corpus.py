"""Corpus operators on small made-up texts: odd rows, empty tables and brute-force results."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    ngram_model,
    packing,
    quality_rules,
    similar_texts,
    source_mixing,
    tables,
    url_filter,
    web_archive,
)

SCHEMA = "doc_id long, text string, lang string, source string, score string, rank int"
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented texts with copies, near copies, repeated passages, NULL, empty, blank and long ones."""
    draw = np.random.default_rng(3)
    sentence = lambda n: " ".join(draw.choice(WORDS, n)) + "."
    passage = "\n".join(sentence(14) for _ in range(5))
    base = [sentence(60) for _ in range(6)]
    near = [base[0].replace(base[0].split()[k], "changed") for k in (5, 30)]
    rows = [
        *base, base[0], " " + base[0].replace(" ", "\t") + "\n", *near, None, None, "", " \n\t", "one", "ONE", "...", "1 2 3",
        f"{sentence(9)}\n{passage}\n{sentence(9)}", f"{passage}\n{sentence(20)}", f"{sentence(9)}\n{passage}",
        "same line\n" * 60, "\n".join(sentence(12) for _ in range(900)), "é ß \x1c x", "a b c d e f " * 30,
        "a<|endoftext|>b",
    ]
    return [(i, text, "xx" if i % 2 else None, "s", "old", 1) for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def groups(links: dict[int, set[int]]) -> dict[int, int]:
    """Smallest id that each id reaches."""
    found: dict[int, int] = {}
    for start in sorted(links):
        stack = [start]
        while stack:
            if (x := stack.pop()) not in found:
                found[x] = start
                stack += links[x]
    return found


def test_exact_copies(docs, none, texts):
    packed = {i: re.sub(r"[\x20\x09-\x0D]", "", text or "") for i, text, *_ in texts}
    members = defaultdict(list)
    for i, text, *_ in texts:
        members[packed[i]].append((-len(text or ""), i))
    for block_bytes in (7, 4096):
        for r in exact_dedup.find_copies(docs, block_bytes=block_bytes).collect():
            group = members[packed[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), min(group)[1] == r.doc_id)
            assert r.text_sha256 == hashlib.sha256(packed[r.doc_id].encode()).hexdigest()
    assert exact_dedup.find_copies(none).count() == 0
    assert exact_dedup.find_copies(docs.union(docs)).filter("kept").count() == len(members)


def test_similar_texts(docs, none, texts):
    sets = {}
    for i, text, *_ in texts:
        w = words(text)
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    linked = lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b)
    links = {i: {j for j in sets if linked(sets[i], sets[j])} for i in sets}
    expected = groups(links)
    found = {r.doc_id: r for r in similar_texts.find_similar(docs, words_per_ngram=4, percent=85).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), expected[i]) for i in sets}
    assert similar_texts.find_similar(none).count() == 0


def test_texts_just_too_different_from_a_large_group(spark, monkeypatch):
    """Made-up variants of one text: those with few changes are near copies, the others are compared with hardly any of them."""
    draw = np.random.default_rng(5)
    base = [f"b{i}" for i in range(150)]
    texts = []
    for i in range(160):
        own = list(base)
        for k in draw.choice(36, 1 if i % 2 else 3, replace=False):
            own[4 * k + 3] = f"own{i}x{k}"
        texts.append((i, " ".join(own)))
    sets = {i: {tuple(text.split()[k : k + 4]) for k in range(147)} for i, text in texts}
    links = {i: {j for j in sets if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])} for i in sets}
    met, meetings = [], similar_texts._meetings
    monkeypatch.setattr(similar_texts, "_meetings", lambda *a: met.append(meetings(*a).count()) or meetings(*a))
    found = similar_texts.find_similar(spark.createDataFrame(texts, "doc_id long, text string"), words_per_ngram=4, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == groups(links)
    assert met[0] < 5 * len(texts)


def test_intermediate_tables_of_similar_texts_are_removed(spark, docs, monkeypatch):
    made = []
    monkeypatch.setattr(similar_texts, "settle", lambda *a: made.append((a[1], tables.settle(*a))) or made[-1][1])
    assert similar_texts.find_similar(docs).count() == docs.count()
    left = {name for name, table in made if table in tables.STORED_HERE}
    assert left == {"links", "groups"}
    assert not any(os.path.exists(file.removeprefix("file://")) for name, table in made if name not in left for file in table.inputFiles())


def test_rows_that_share_an_id_are_told_apart(spark, docs, texts):
    packed = {re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text, *_ in texts}
    assert corpus_pipeline.without_copies(spark, docs.union(docs), "").count() == len(packed)
    near, other = texts[8][1], texts[3][1]
    rows = spark.createDataFrame([(1, texts[0][1]), (2, near), (2, other), (None, other)], "doc_id long, text string")
    left = corpus_pipeline.without_near_copies(spark, rows, "").collect()
    assert sorted(r.text for r in left) == sorted([texts[0][1], other])


def test_rows_of_files_are_told_apart_without_a_second_copy(spark, docs, fresh_dir, monkeypatch):
    docs.repartition(3).write.parquet(f"{fresh_dir}/docs")
    docs.write.mode("append").parquet(f"{fresh_dir}/docs")
    monkeypatch.setattr(tables, "settle", None)
    rows = tables.numbered(spark.read.parquet(f"{fresh_dir}/docs"), "doc_id", plain_read=True)
    assert rows.columns == [*docs.columns, "_row"]
    found = [(r._row.number, r.doc_id, r.text) for r in rows.filter("_row.id <=> doc_id").collect()]
    assert len({number for number, *_ in found}) == len(found) == 2 * docs.count()
    assert sorted(found) == sorted((r._row.number, r.doc_id, r.text) for r in rows.repartition(5).collect())


def test_repeated_line_runs(docs, none, texts):
    lines = {i: (text or "").split("\n") for i, text, *_ in texts}
    gone = defaultdict(set)
    for i in lines:
        for at in range(len(lines[i])):
            for j in range(i + 1):
                for start in range(len(lines[j]) if j < i else at):
                    if lines[i][at] != lines[j][start]:
                        continue
                    n = 0
                    while (
                        max(at, start) + n < 10**6 and at + n < len(lines[i]) and start + n < len(lines[j])
                        and lines[i][at + n] == lines[j][start + n] and (j < i or start + n < at)
                    ):
                        n += 1
                    if sum(len(words(x)) for x in lines[i][at : at + n]) >= 50:
                        gone[i] |= set(range(at, at + n))
    found = {r.doc_id: r for r in line_dedup.drop_repeated_runs(docs).collect()}
    for i, text, *_ in texts:
        left = "\n".join(x for at, x in enumerate(lines[i]) if at not in gone[i])
        assert (found[i].text, found[i].n_removed) == (None if text is None else left, len(gone[i])), i
    assert sum(map(len, gone.values())) > 0
    assert line_dedup.drop_repeated_runs(none).count() == 0


def test_line_runs_of_repeated_rows(spark):
    short = "\n".join(f"a{i} b{i} c{i}" for i in range(10))  # 30 words, below the limit
    texts = [(1, short + "\nx"), (2, "y\n" + short)] * 2
    long = "\n".join(f"line {i} of a text" for i in range(60))
    texts += [(3, long)] * 3 + [(None, long)]
    found = line_dedup.drop_repeated_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r.text for r in found if r.doc_id in (1, 2)) == sorted(text for i, text in texts if i in (1, 2))
    assert sorted(r.n_removed for r in found if r.doc_id not in (1, 2)) == [0, 60, 60, 60]


def test_lines_are_removed_from_a_text_of_many(spark):
    lines = [f"{i} {i * i}" for i in range(100_000)]
    lines[70_000:70_050] = lines[:50]
    row = line_dedup.drop_repeated_runs(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first()
    assert row.n_removed == 50 and row.text == "\n".join(lines[:70_000] + lines[70_050:])


def test_quality_measures(docs, none, texts):
    found = {r.doc_id: r for r in quality_rules.clean_lines(docs).collect()}
    for i, text, *_ in texts:
        w = (text or "").encode().split()
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        covered = {k + d for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for d in range(5)}
        worded = [x for x in (text or "").split("\n") if x.encode().split()]
        assert (found[i].n_words, found[i].n_repeat_words, found[i].n_dup_lines) == (len(w), len(covered), len(worded) - len(set(worded)))
        assert found[i].word_chars == sum(len(x.decode()) for x in w)
    assert found[0].kept and not found[10].kept
    assert quality_rules.clean_lines(none).count() == 0


def test_packing_is_gapless_and_tight(docs, none, texts):
    tokens = packing.tokenized_pieces(docs, packing.vocabulary_path(), capacity=128)
    rows = packing.pack(tokens, capacity=128).collect()
    sequences, ids = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        ids[r.doc_id].append((r.start, np.frombuffer(bytes(r.token_ids), dtype="<u4")))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 128 + 1
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text, *_ in texts:
        joined = np.concatenate([x for _, x in sorted(ids[i], key=lambda x: x[0])]).tolist()
        assert joined == [*own.encode(text or "", add_special_tokens=False).ids, 0]
    assert packing.pack(packing.tokenized_pieces(none, packing.vocabulary_path())).count() == 0


def test_each_text_is_encoded_once(docs):
    plan = packing.tokenized_pieces(docs, packing.vocabulary_path())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_faster_split_gives_the_same_tokens():
    """Made-up texts of random signs and white space."""
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(packing.vocabulary_path(), "rb") as f:
        encode = packing.text_encoder(f.read())
    draw = np.random.default_rng(8)
    signs = [*"  \n\t\u00a0\u3000\x1c\x85aB1é.!中", "'s", "<|endoftext|>"]
    texts = ["".join(draw.choice(signs, draw.integers(9))) for _ in range(5000)]
    assert packing.SPLIT_SINGLE_SPACES != packing.SPLIT_PATTERN
    for text, ids in zip(texts, encode(pa.array(texts))):
        assert ids.tolist() == own.encode(text, add_special_tokens=False).ids, repr(text)


def test_language_of_held_out_texts(spark, sf001, none, docs):
    table = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = language_id.fit_languages(table.filter("doc_id % 4 <> 2"))
    held_out = language_id.identify_languages(table.filter("doc_id % 4 = 2"), model)
    right, rows = held_out.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * rows
    odd = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert [odd[i].lang_pred for i in (10, 12, 13, 16, 17)] == ["und"] * 5
    assert language_id.identify_languages(docs, language_id.fit_languages(none)).select("lang_pred").distinct().collect()[0][0] == "und"


def test_rare_languages_are_learned(spark, monkeypatch):
    """Made-up languages: one with many texts and words, one with few."""
    monkeypatch.setattr(language_id, "MODEL_WORDS", 200)
    monkeypatch.setattr(language_id, "MODEL_NGRAMS", 200)
    rows = [(i, " ".join(f"b{chr(97 + (i + k) % 26)}{chr(97 + k)}do" for k in range(20)), "aa") for i in range(3000)]
    rows += [(3000 + i, "zuvi zixu vuzi", "zz") for i in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(table, training_texts=50)
    assert model.languages == ["aa", "zz"] and {"zuvi", "zixu", "vuzi"} <= set(model.words)
    found = language_id.identify_languages(table.filter("doc_id >= 2990"), model)
    assert found.filter("lang = lang_pred").count() == 13


def test_texts_in_unlearned_languages_are_dropped(spark, sf001):
    """The added texts are made up, without a language label."""
    learned = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    finnish = "Kissa istuu ikkunalla ja katselee lintuja, jotka lentelevät pihan yli kohti metsää. " * 8
    russian = "Кошка сидит на окне и смотрит на птиц, которые летят над двором к лесу. " * 8
    added = spark.createDataFrame([(-1, finnish, None), (-2, russian, None)], learned.schema)
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, learned.union(added), sf001).select("doc_id").collect()}
    longer = learned.filter(F.size(F.split("text", " ")) > 5)
    assert not kept & {-1, -2} and {r.doc_id for r in longer.select("doc_id").collect()} <= kept


def test_each_word_of_many_texts_is_hashed_once():
    texts = [" b a\x0bB ", None, "a\x1cb A\n", "", "a"]
    hashes, at, sizes = ngram_model._tokens(pd.Series(texts))
    assert sizes.tolist() == [4, 1, 3, 1, 2]
    tokens = [w for text in texts for w in [*words(text), b"\n"]]
    assert len(set(zip(tokens, hashes[at].tolist()))) == len(set(tokens)) == len(set(at.tolist())) == len(hashes) == 4


def test_successor_equals_a_plain_search():
    draw = np.random.default_rng(5)
    values = np.sort(draw.integers(0, 60, 100))
    low = draw.integers(0, 101, 500)
    high, wanted = np.minimum(100, low + draw.integers(0, 40, 500)), draw.integers(-1, 62, 500)
    plain = [a + np.searchsorted(values[a:b], x) for a, b, x in zip(low, high, wanted)]
    assert ngram_model.successor(values, low, high, wanted).tolist() == plain


def test_model_scores(spark, docs, none, texts):
    trie = ngram_model.fit_trie(docs)
    tokens = {i: [*words(text), b"\n"] for i, text, *_ in texts}
    counts = Counter(w for t in tokens.values() for w in t)
    total = sum(counts.values())
    for r in ngram_model.score_texts(docs, trie).collect():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_known == r.n_tokens == len(tokens[r.doc_id])
        assert r.score < 0
    assert ngram_model.score_texts(docs, ngram_model.fit_trie(none)).filter("n_known > 0").count() == 0


@pytest.mark.parametrize("tokens_per_file", [ngram_model.TOKENS_PER_FILE, 100])
def test_model_scores_use_all_ngrams_up_to_three_words(spark, docs, texts, monkeypatch, tokens_per_file):
    """With small files a frequent context spans several of them.  In one text an unknown word follows each known one."""
    monkeypatch.setattr(ngram_model, "TOKENS_PER_FILE", tokens_per_file)
    trie = ngram_model.fit_trie(docs.filter("doc_id % 3 > 0"))
    texts = [*texts, (-3, " new ".join(WORDS), None, None, None, None)]
    tokens = {i: [*words(text), b"\n"] for i, text, *_ in texts}
    grams = Counter(tuple(t[k : k + n]) for i, t in tokens.items() if i % 3 for n in (1, 2, 3) for k in range(len(t) - n + 1))
    below = Counter(gram[:-1] for gram in grams)
    total, distinct = sum(n for gram, n in grams.items() if len(gram) == 1), below[()]

    def p(gram: tuple) -> float:
        if len(gram) == 1:
            return (grams[gram] + 0.5) / (total + 0.5 * (distinct + 1))
        context = gram[:-1]
        if not below[context]:
            return p(gram[1:])
        return (max(grams[gram] - 0.75, 0) + 0.75 * below[context] * p(gram[1:])) / grams[context]

    for r in ngram_model.score_texts(spark.createDataFrame(texts, SCHEMA), trie).collect():
        t = tokens[r.doc_id]
        exact = sum(np.log10(p(tuple(t[max(0, k - 2) : k + 1]))) for k in range(len(t)))
        assert r.score == pytest.approx(exact, abs=1.5 * ngram_model.STEP * len(t))


@pytest.mark.parametrize("values", [[5], [0, 0, 1, 1, 7], list(range(1000)), [0, 2**63], [3, 2**40, 2**40 + 1]])
def test_rising_numbers_round_trip(values):
    data = np.frombuffer(ngram_model.pack_rising(np.array(values, dtype=np.uint64)), dtype=np.uint8)
    packed = ngram_model.Rising(data)
    assert packed.all().tolist() == values == packed.at(np.arange(len(values))).tolist() and packed.size == len(data)


def test_rates_reach_the_targets(spark):
    rows = [(i, 10 + i % 7, [1 - p, p]) for i, p in enumerate(np.linspace(0, 1, 200).tolist())]
    members = spark.createDataFrame(rows, "doc_id long, tokens int, membership array<double>")
    rated = source_mixing.fit_rates(members, [0.7, 0.3])
    share = rated.agg(F.sum(F.expr("rate * tokens * membership[0]")) / F.sum(F.expr("rate * tokens"))).first()[0]
    assert share == pytest.approx(0.7, abs=0.001) and rated.filter("rate < 0").count() == 0


def test_a_domain_used_in_full_loses_nothing_to_scarce_ones(spark):
    rows = [(i, 10, [0.999, 0.001] if i % 50 else [0.001, 0.999]) for i in range(500)]
    members = spark.createDataFrame(rows, "doc_id long, tokens int, membership array<double>")
    assert source_mixing.fit_rates(members, [0.5, 0.5], whole=0).filter("rate < 1").count() == 0
    rated = source_mixing.fit_rates(members, [0.995, 0.005], whole=0)
    assert rated.filter("doc_id % 50 <> 0 and rate < 0.999").count() == 0
    assert rated.filter("doc_id % 50 = 0 and rate > 0.3").count() == 0


def test_mixing_without_labels_or_documents(docs, none, spark):
    labels = spark.createDataFrame([], "doc_id long, domain string")
    assert source_mixing.mix(docs, labels, {"a": 0.5, "b": 0.5}).filter("rate = 1").count() == docs.count()
    assert source_mixing.mix(none, labels, {"a": 1.0}).count() == 0


def test_url_rules(spark):
    urls = [
        "http://a.net/x", "http://EXAMPLE.net/en/1", "http://m.example.com/de/", "http://b.org/fr/?q", "http://notnet/", "x", None, "",
        "http://a.net", "http://x.org/en/3#y",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert [found[i].rule for i in range(10)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", *[None] * 6]
    assert [found[i].verdict for i in range(4)] == ["block", "allow", "block", "allow"]
    assert (found[1].host, found[1].path, found[5].host, found[6].path) == ("example.net", "/en/1", "", "")
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_a_suffix_with_one_verdict_does_not_decide(spark):
    """Made-up URLs: rules block all labelled .com and allow all labelled .org URLs, most of them by their look."""
    draw = np.random.default_rng(5)
    name = lambda: "".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 9))
    plain = lambda end, path: f"https://{name()}.{end}/{path}/{name()}"
    junk = lambda end, path: f"http://{name()}-{draw.integers(10**6)}.{end}/{path}/a/b/{draw.integers(10**6)}?p=1&q=2"
    urls = [(junk if i % 10 else plain)("com", "de") for i in range(300)] + [(plain if i % 10 else junk)("org", "fr") for i in range(300)]
    urls += [plain("com", "en") for _ in range(50)] + [junk("org", "en") for _ in range(50)]
    rules = [("com", "/de/", "block"), ("org", "/fr/", "allow")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, rules).collect()}
    assert sum(found[i] == "allow" for i in range(600, 650)) >= 40 and sum(found[i] == "block" for i in range(650, 700)) >= 40


def test_archive_records_refer_to_their_response(spark):
    html = "<title>A &amp; b</title><script>x</script><p>one<br>two <b>bold</b></p><a href='/l'>link</a>"
    schema = "record_id string, target_uri string, date string, http_headers string, payload_digest string, payload string"
    rows = [("r1", "http://a/", "d", "HTTP/1.1 200 OK\nX: y", "sha:1", html), ("r2", None, None, None, None, None)]
    found = {(r.refers_to, r.warc_type): r for r in web_archive.derive_records(spark.createDataFrame(rows, schema)).collect()}
    text = found["r1", "conversion"].record
    assert text.endswith("\r\n\r\none\ntwo bold\nlink\r\n\r\n") and "WARC-Refers-To: r1\r\n" in text
    block = found["r1", "metadata"].record
    assert "title: A & b\r\n" in block and "source-header: X: y" in block and "outlink: /l" in block
    assert found["r2", "conversion"].content_length == 0 and len(found) == 4


def test_the_suffix_filter_never_counts_too_many_differences():
    rng = np.random.default_rng(1)
    for shared, more, others in [(0, 1, 1), (50, 5, 0), (900, 100, 30), (3000, 10, 1200)]:
        hashes = rng.integers(0, 2**63, shared + more + others).astype(np.uint64)
        sets = hashes[: shared + more], np.concatenate([hashes[:shared], hashes[shared + more :]])
        parts = [pd.Series([similar_texts._odd_parts(s)]) for s in sets]
        apart = similar_texts._surely_apart.func(*parts)[0]
        assert (more + others) / 2 <= apart <= more + others
