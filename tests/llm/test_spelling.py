"""Spelling variants, against a comparison of all words."""

import re
from collections import Counter

import numpy as np
import pytest

from paddock.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def compared_in_full(texts):
    """What the operator returns, from all pairs of words."""
    lower = [re.sub("[A-Z]", lambda letter: letter[0].lower(), run) for text in texts for run in RUN.findall(text or "")]
    counts = {word: n for word, n in Counter(lower).items() if len(word) >= 5 and n >= 3}
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [other for other in counts if one_edit(word, other)]
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    out = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up words with typing errors, a crowd of words with the same first half among them."""
    random = np.random.default_rng(8)
    letters = list("abcdeéÿ×")
    words = ["".join(random.choice(letters, random.integers(4, 9))) for _ in range(60)]
    words += ["prefix" + "".join(random.choice(letters[:4], random.integers(1, 5))) for _ in range(150)] + ["z" * 3000, "z" * 3001]
    for word in words[:60]:
        at = random.integers(0, len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1 :]]
    text = [" ".join(word for word in random.choice(words, 300)) for _ in range(30)]
    steps = " ".join(["chains"] * 90 + ["chain"] * 40 + ["chai"] * 99 + ["chaix"] * 15 + ["chaxx"] * 7 + ["caxxx", "Czaxx", "chaxy"] * 3)
    return [None, "", "1 2", *text, text[0].upper(), "é".join(["zzzzz"] * 4), steps, "z" * 3000 + " " + ("z" * 3001 + "9") * 6, "z" * 3000 + ("ā" + "z" * 3000) * 3]


@pytest.mark.parametrize("few", [spelling.FEW_PAIRS, 12])
def test_variants_equal_a_comparison_of_all_words(spark, texts, monkeypatch, few):
    monkeypatch.setattr(spelling, "FEW_PAIRS", few)
    frame = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int").repartition(3)
    rows = spelling.spelling_variants(frame).collect()
    got = {row.word: tuple(row)[1:] for row in rows}
    assert len(got) == len(rows) and got == compared_in_full(texts)
    assert got["chaxx"][1] == "chains"


def test_no_texts_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
