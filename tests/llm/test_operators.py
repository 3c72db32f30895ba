"""Operators for training text on small rows, odd ones among them, against plain computations."""

import base64
import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import exact_duplicates, languages, near_duplicates, packing, page_templates
from paddock.llm import quality_model, quality_rules, secret_scan
from paddock.llm.byte_pairs import encode_texts, token_digests
from paddock.llm.grouping import components
from paddock.llm.html_pages import article_text
from paddock.llm.jobs import vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The columns after the first two clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, kept string, digest string, score string, node int"


def prose(seed: int, words: int) -> list[str]:
    """Invented words, the same for the same seed."""
    return [f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, words)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    edited = [*base[:100], "changed", *base[101:]]
    texts = [
        None, "", " \n ", "One two", "one TWO", "ÉTÉ one", "été one", "it's we'll 12 '' \U0001f642",
        " ".join(base), " ".join(base), " ".join(edited), " ".join(prose(2, 150)),
        " ".join([*prose(3, 60), *base[20:90], *prose(4, 60)]), "a" * 5000, "the " * 6000,
    ]
    rows = [(i, text, "x", "x", "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "one two", "x", "x", "x", 1), rows[8]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def library():
    with open(vocabulary(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library_on_random_texts(library):
    random = np.random.default_rng(5)
    letters = list("  \n'strevmld'1é!٣\t\xa0aB🙂")
    texts = ["".join(random.choice(letters, random.integers(0, 90))) for _ in range(800)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    assert [ids.tolist() for _, ids in encode_texts(batch, vocabulary())] == list(map(library.encode_ordinary, texts))


def test_digests_of_ids_and_of_the_decoded_text(docs, library):
    for row in docs.join(token_digests(docs, vocabulary()), "doc_id").collect():
        ids = library.encode_ordinary(row.text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_every_token_is_packed_once(docs, library):
    pieces = packing.pack(docs, vocabulary(), with_ids=True).toPandas()
    windows = defaultdict(list)
    for piece in pieces.itertuples():
        assert zlib.crc32(np.array(piece.ids, "<u4").tobytes()) == piece.ids_crc32
        windows[piece.sequence_id].append((piece.offset, piece.length))
    for held in windows.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW
    want = Counter()
    for row in docs.collect():
        want.update((row.doc_id, i, token) for i, token in enumerate([*library.encode_ordinary(row.text or ""), 1]))
    got = Counter()
    for piece in pieces.astype({"doc_id": object}).itertuples():
        key = None if piece.doc_id != piece.doc_id else int(piece.doc_id)
        got.update((key, piece.start + i, int(token)) for i, token in enumerate(piece.ids))
    assert got == want


def test_near_copies_are_grouped_and_others_left_alone(docs):
    rows = near_duplicates.near_duplicates(docs).collect()
    found = {row.doc_id: row for row in rows}
    assert len(rows) == docs.count()
    assert [found[i].component_id for i in (0, 1, 2, 3, 4, 8, 9, 10, 11, 12)] == [0, 1, 2, 3, 3, 8, 8, 8, 11, 12]
    assert found[0].n_shingles == 0 and found[3].n_shingles == 1 and found[8].n_shingles == 196
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert found[None].component_id == 3


def test_large_groups_are_joined_through_any_member(spark):
    # Each text changes the one before it in a few words, so most are similar to a few neighbours only.
    chain, texts = prose(20, 120), []
    for step in range(60):
        chain = [*chain[:step], f"new{step}", *chain[step + 1 :]] if step % 20 else [*prose(30 + step, 30), *chain[30:]]
        texts.append(" ".join(chain))
    shingles = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    want = list(range(len(texts)))
    for a, one in enumerate(shingles):
        for b, other in enumerate(shingles[:a]):
            if 100 * len(one & other) >= 75 * len(one | other):
                want = [min(want[a], want[b]) if root in (want[a], want[b]) else root for root in want]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(frame).collect()}
    assert [got[i] for i in range(len(texts))] == want and len(set(want)) > 1


def test_blocks_of_sets_are_compared_in_full():
    random = np.random.default_rng(2)
    sets = [np.unique(random.integers(0, 12, size)) for size in random.integers(0, 14, 80)]
    table = pa.table({"shingles": pa.array([s.tolist() for s in sets], pa.list_(pa.int64()))})
    rows, others = near_duplicates.linked_rows(table.slice(30), table)
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
    want = {(i, j) for i, a in enumerate(sets[30:]) for j, b in enumerate(sets) if similar(a, b)}
    assert set(zip(rows.tolist(), others.tolist())) == want


def test_similar_sets_agree_in_their_share_of_places():
    numbers = np.random.default_rng(1).integers(0, 1 << 63, 1300, np.uint64)
    for size in (26, 1300):
        part = size * 2 // 13
        a, b = np.sort(numbers[: size - part]), np.sort(numbers[part:size])
        one, other = near_duplicates.super_minhash([a, b], 256)
        shared = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((one == other).mean() - shared) < 0.12


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)]
    frame = spark.createDataFrame(edges, "a long, b long").repartition(5)
    got = {row.node: row.root for row in components(frame).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}


def test_exact_copies_keep_the_largest_key(docs):
    fold = lambda text: re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    groups = defaultdict(list)
    for row in docs.collect():
        groups[fold(row.text)].append(-1 if row.doc_id is None else row.doc_id)
    got = {row.text_sha256: (row.keep_id, row.group_size) for row in exact_duplicates.exact_duplicates(docs).collect()}
    assert got == {hashlib.sha256(text.encode()).hexdigest(): (max(ids), len(ids)) for text, ids in groups.items()}
    kept = exact_duplicates.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_texts_with_one_digest_but_other_bytes_stay_apart(docs, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "digest_of", lambda content: content.substr(1, 2))
    rows = {row.doc_id: row for row in exact_duplicates.exact_duplicates(docs.where("doc_id in (3, 4, 5)")).collect()}
    assert rows[3].keep_id == 4 and rows[4].kept and rows[5].kept
    texts = docs.sparkSession.createDataFrame([(1, "abc"), (2, "abd")], "doc_id long, text string")
    assert exact_duplicates.exact_duplicates(texts).where("kept").count() == 2


def test_quality_is_learnt_from_the_labels(spark):
    good = [(i, " ".join(prose(i, 80)) + ".", 1) for i in range(0, 300)]
    bad = [(i, " ".join(f"{word}!!" for word in prose(i, 80)), 0) for i in range(300, 500)]
    rows = spark.createDataFrame([*good, *bad, (900, None, None), (None, "", 1)], "doc_id long, text string, quality int")
    model = quality_model.train(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    scores = quality_model.scored(rows, model).where(quality_model.held_out(F.col("doc_id")) & F.col("quality").isNotNull()).collect()
    assert len(scores) > 50 and all((row.score >= quality_model.GOOD_FROM) == row.quality for row in scores)
    assert quality_model.only_good(rows, model).columns == rows.columns


def test_secrets_are_found_and_replaced(docs):
    # All credentials here are made up for the test.
    random = "q7Zk2Xw9LmP4vB8sTn3RyH6d"
    text = f"é Token: 'abcdef1' AKIA{'B7' * 8} {'0a1b' * 6} password=abc {random} some_long_variable_name_here"
    (base, every), empty = secret_scan.secret_spans([text, None], vocabulary())
    assert [text[s.start : s.end] for s in base] == ["Token: 'abcdef1", f"AKIA{'B7' * 8}", "0a1b" * 6]
    assert [text[s.start : s.end] for s in every if s.kind == 3] == [random] and empty == ([], [])
    clean = secret_scan.redacted(text, every)
    assert clean == "é Token: '<secret>' <secret> <secret> password=abc <secret> some_long_variable_name_here"
    found = secret_scan.find_secrets(docs, vocabulary()).where("spans != ''").collect()
    assert [(row.doc_id, row.spans) for row in found] == [(13, "hex:0:5000")]  # the letter a, 5000 times
    clean = docs.where("doc_id != 13")
    assert sorted(secret_scan.without_secrets(clean, vocabulary()).collect(), key=str) == sorted(clean.collect(), key=str)


def test_random_strings_are_told_from_names():
    # All keys here are made up for the test.
    keys = ["qzkvxjwpbnmtrhgdlfsc", "QZKVXJWPBNMTRHGDLFSC", "qzkvxj-wpbnmt-rhgdlf-scqzx"]
    names = [
        "some_long_variable_name_here", "SRC_CFG_TMP_DIR_PKG_MGR", "getHTTPResponseHeaderNames", "2024-01-15/12-30-45/0017",
        "internationalisierung", "/usr/local/lib/python/config",
    ]
    (_, found), *_ = secret_scan.secret_spans([text := " ".join([*keys, *names])], vocabulary())
    assert [text[s.start : s.end] for s in found] == keys


def test_long_runs_in_strings_are_read_once():
    # Made-up base64 of zero bytes, and a number with a letter after it.
    strings = ["A" * 50_000 + "b1xQ9", "9" * 50_000 + "xy", "qA" * 25_000 + "-"]
    assert [secret_scan.name_words(string) for string in strings] == [None] * 3
    spans = secret_scan.secret_spans(strings[:1], vocabulary())
    assert spans == [([], [])]


def test_rules_drop_lines_and_documents(spark, docs):
    line = " ".join(prose(9, 30)) + "."
    other = " ".join(prose(10, 30)) + "."
    menu = " | ".join(["home", "news", "about"] * 20)
    rows = [(1, f"{line}\n{other}\n{line}"), (2, f"{menu}\n{line}"), (3, f"{line}\n{other}\nAll rights reserved")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row.doc_id: row for row in quality_rules.apply_rules(frame, with_text=True).collect()}
    assert got[1].n_dup_lines == 1 and got[1].n_repeat_words == 60 and got[1].cleaned == f"{line}\n{other}"
    assert not got[2].kept and got[3].kept and got[3].cleaned == f"{line}\n{other}"
    verdicts = {row.doc_id: row.kept for row in quality_rules.apply_rules(docs).collect()}
    assert verdicts[8] and verdicts[11] and not verdicts[0] and not verdicts[14]


def test_menus_are_dropped_and_lists_stay():
    # Menu entries made up for the test.
    entries = [f"{verb} {noun}" for verb in ("About", "Contact", "Find", "Our", "Visit", "Meet") for noun in ("sales", "partners", "stores", "teams")]
    for separator in ("\n", "\n\n", " / ", " > ", " • ", "/", "   ", " "):
        cleaned, lost, _ = quality_rules.clean_lines(separator.join(entries))
        assert not cleaned.strip() and lost >= len(entries), separator
    prose = "We went to the market in the morning, and then we cooked."
    items = ["two eggs", "some flour", "a little milk", "fresh butter", "brown sugar", "salt", "lemon"]
    for kept in (
        "\n".join(["A day at the market", prose, "What we cooked", prose.upper()]),
        "\n".join([prose, "You need:", *items, prose.upper()]),
        "\n".join([prose, *(f"- {item}" for item in items)]),
        "Copy the files to /usr/local/lib and/or /opt/local/lib",
    ):
        assert quality_rules.clean_lines(kept) == (kept, 0, 0)


def test_articles_are_read_from_broken_markup():
    page = (
        "<title>t</title><script>'</p>'</script><nav>menu</nav><article><h1>A&amp;B</h1><p><b>one <i>t</i>wo<br>three"
        "<p>four&nbsp;\n five<div class='comments'><p>bad</p></div><form>x</form></article><footer>&copy;</footer>"
    )
    assert article_text(page) == "A&B one two three four five"
    assert article_text(None) == "" and article_text("<p") == "" and article_text("plain &lt;") == "plain <"


def test_text_that_all_pages_of_a_host_share_is_left_out(spark):
    html = "<html><body><div><p>Our daily slogan</p></div><div><p>Story {0} of <b>the</b> day {0}</p></div></body></html>"
    rows = [(i, f"https://News.example/{i}", html.format(i)) for i in range(6)] + [(7, None, None), (8, "x", "<p>a")]
    got = {row.page_id: row.text for row in page_templates.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Story {i} of the day {i}" for i in range(6)} | {7: "", 8: "a"}


def test_slogans_inside_the_article_are_left_out_too(spark):
    html = "<body><main class='content no-sidebar'><div><h2>News</h2><p>Our daily slogan</p></div><p>Story {0} of the day</p></main></body>"
    rows = [(i, f"https://news.example/{i}", html.format(i)) for i in range(6)]
    got = page_templates.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {row.page_id: row.text for row in got} == {i: f"Story {i} of the day" for i in range(6)}


def test_a_teaser_does_not_hide_the_story():
    story = "<div><p>The story goes on for many more words than the card.</p></div>"
    assert article_text(f"<article>Read this next</article>{story}") == "The story goes on for many more words than the card."
    assert article_text(f"<article>{story}</article><div>More news</div>") == "The story goes on for many more words than the card."


def test_unclosed_tags_before_a_lone_quote_are_read_once():
    start = time.monotonic()
    assert "end" not in article_text("<b x " * 200_000 + '"' + " end")
    assert article_text('<p title="one>text</p>') == "text"
    assert time.monotonic() - start < 20


def test_languages_come_from_text_and_clues(spark):
    texts = {"en": "the house and the garden with the thing", "de": "der garten und das haus mit der schönen sache"}
    docs = spark.createDataFrame([(2 * i + (c == "en"), f"{texts[c]} {i}", c) for i in range(40) for c in texts], "doc_id long, text string, lang string")
    rows = [(i, f"http://{c}.example.org/{i}", f"<html lang='{c}'><p>{texts[c]}</p>") for i in range(9) for c in texts]
    rows += [(99, "http://de.example.org/x", "<html lang='de'>"), (100, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = languages.identify(pages, docs).collect()
    assert len(got) == len(rows)
    assert all(row.lang == row.declared for row in got if row.declared)


def test_a_language_with_one_document_is_known(spark, monkeypatch):
    monkeypatch.setattr(languages, "TRAINING_ROWS", 20)
    texts = {"en": "the house and the garden with the thing", "sv": "huset och trädgården med den vackra saken"}
    rows = [(i, f"{texts['en']} {i}", "en") for i in range(400)] + [(400, texts["sv"], "sv"), (401, None, "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pages = [(i, f"http://{c}.example.{c}/{i}", f"<html lang='{c}'><p>{texts[c]} today") for i in range(9) for c in texts]
    got = languages.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()
    assert len(got) == len(pages) and all(row.lang == row.text_lang == row.declared for row in got)


def test_pipeline_keeps_clean_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    placed = corpus_pipeline.run(spark, small)
    kept = placed.select("doc_id").distinct().count()
    assert 0.7 * docs.count() < kept < docs.count()
