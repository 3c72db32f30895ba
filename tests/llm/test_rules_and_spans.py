"""Counts and spans on random texts against plain computations, and lines about cookies against notices about them."""

import hashlib
import re
from collections import Counter

import numpy as np

from paddock.llm import quality_rules, secret_scan
from paddock.llm.jobs import vocabulary

WORD = r"[^\x20\x09-\x0D]+"


def random_texts(pieces: list[str], count: int, longest: int) -> list[str]:
    draw = np.random.default_rng(11)
    return ["".join(draw.choice(pieces, draw.integers(0, longest))) for _ in range(count)]


def plain_counts(text: str) -> tuple:
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + step for i, window in enumerate(windows) if times[window] > 1 for step in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search(WORD, line))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed


def test_counts_equal_a_plain_count(spark):
    texts = random_texts(["a", "é", "🙂b", " ", " ", "  ", "\n", "\t", "\r\n", "#", "|x", "\xa0", "\x85", " "], 150, 300)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {row.doc_id: tuple(row)[1:7] for row in quality_rules.apply_rules(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    ).collect()}
    assert got == {i: plain_counts(text) for i, text in enumerate(texts)}


def plain_spans(text: str) -> list[tuple]:
    assigned = r"""(?a)((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assigned, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_spans_equal_a_plain_search(spark):
    # Pieces of credentials, made up for the test.
    pieces = ["Token", "api_key", "APIKEY", "passwd", "secret", ":", "=", " ", "'", '"', "abc", "9f" * 6, "AKIA", "B7" * 5, "é", "🙂", "\n", "ſ"]
    texts = random_texts(pieces, 400, 40)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {row.doc_id: row.base_sha256 for row in secret_scan.find_secrets(rows, vocabulary()).collect()}
    kinds = ("assign", "access", "hex")
    for i, text in enumerate(texts):
        spans = ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in plain_spans(text))
        assert got[i] == hashlib.sha256(spans.encode()).hexdigest(), text


def test_only_notices_count_as_boilerplate():
    for line in ("Chill the cookie dough for an hour.", "Copyright was new to printers then.", "She learnt JavaScript at school.", "They had to sign up soldiers."):
        assert quality_rules.line_fault(line, len(line.split())) is None
    for line in ("This site uses cookies.", "Copyright 2019 Example", "Read more", "Please enable JavaScript", "Sign up for our newsletter"):
        assert quality_rules.line_fault(line, len(line.split())) == "boilerplate"
