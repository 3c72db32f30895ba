"""Benchmark text in documents, against a plain search."""

import hashlib
import re

import numpy as np
import pytest

from paddock.llm.contamination import benchmark_hits, fingerprints

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain_search(docs, items):
    """For each document: words, words hit, and the ids of the items that hit them."""
    out = []
    for text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, item_text in items:
            wanted = words_of(item_text)
            width = min(10, len(wanted))
            windows = {tuple(wanted[i : i + width]) for i in range(len(wanted) - width + 1)} if width else set()
            for at in range(len(words) - width + 1) if width else ():
                if tuple(words[at : at + width]) in windows:
                    hit.update(range(at, at + width))
                    found.add(item)
        out.append((len(words), len(hit), sorted(str(item) for item in found if item is not None)))
    return out


@pytest.fixture(scope="module")
def tables():
    random = np.random.default_rng(3)
    text = lambda size, kinds=400: " ".join(f"W{n}" for n in random.integers(0, kinds, size))
    items = [(i, text(size)) for i, size in enumerate([40, 10, 11, 9, 25, 25])]
    common = text(12)
    items += [(6, f"{common} {text(20)}"), (7, f"{common}, {text(3)}"), (8, "short one"), (9, None), (10, " ?! "), (None, text(15)), (0, items[0][1])]
    items += [(11, "été-2024"), (12, text(8, 2)), (13, "w1 " * 30)]
    parts = [re.split(r"\s+", item or "") for _, item in items]
    docs = [None, "", " .. ", "Short\tONE", "short two one", "ÉTÉ 2024", "été.2024!", "w1 " * 50, text(300, 2)]
    for _ in range(60):
        one, other = (parts[k] for k in random.integers(0, len(parts), 2))
        cut = random.integers(0, 30, 2)
        docs.append(" ".join([text(random.integers(0, 30)), *one[cut[0] :], text(3), *other[: cut[1]], text(random.integers(0, 9))]))
    return [*docs, *docs[-3:]], items


def test_hits_equal_a_plain_search(spark, tables):
    docs, items = tables
    # The last columns clash with names that the operator uses itself.
    rows = [(i, text, "x", 1, "x") for i, text in enumerate(docs)]
    frame = spark.createDataFrame([*rows, (None, docs[20], "x", 1, "x")], "doc_id long, text string, items string, row int, window string")
    known = spark.createDataFrame([(i, text, "x") for i, text in items], "item_id int, text string, class string")
    found = benchmark_hits(frame.repartition(3), known.repartition(2)).collect()
    got = {row.doc_id: row for row in found}
    assert len(found) == len(docs) + 1
    want = plain_search(docs, items)
    assert 20 < sum(hit > 0 for _, hit, _ in want) < len(docs)
    for i, (n_words, n_hit, ids) in [*enumerate(want), (None, want[20])]:
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert got[i][1:] == (n_words, n_hit, len(ids), digest, n_hit > 0), docs[i or 20]


def test_without_items_nothing_is_hit(spark, tables):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [row.contaminated for row in benchmark_hits(docs, items).collect()] == [False]
    assert benchmark_hits(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_equal_windows_have_equal_fingerprints():
    random = np.random.default_rng(4)
    shared = random.integers(0, 1 << 62, 10, np.uint64)
    for width in (1, 4, 7, 10):
        texts = [np.concatenate([random.integers(0, 1 << 62, n, np.uint64), shared[:width], shared[:3]]) for n in (0, 5, 9)]
        prints = set()
        for text in texts:
            starts, values = fingerprints(text, np.array([0, len(text)]), width)
            prints.add(int(values[starts == len(text) - 3 - width][0]))
        assert len(prints) == 1
