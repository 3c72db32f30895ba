"""Aligned tokens, against a plain comparison of token ends from the tokenizers' own libraries."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paddock.llm import token_alignment
from paddock.llm.jobs import vocabulary
from paddock.llm.token_alignment import aligned_tokens

PATHS = vocabulary(), vocabulary(name="piece_bpe_32k.model")


def byte_letters():
    """The letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def plain_alignment(texts):
    """For each text its groups: the ids of both sides, and the link at the end of each group."""
    pairs = Tokenizer.from_file(vocabulary(name="byte_bpe_50k.json"))
    pairs.encode_special_tokens = True
    model, letters, out = sentencepiece.SentencePieceProcessor(model_file=PATHS[1]), byte_letters(), []
    for text in texts:
        a = [(i, bytes(letters[c] for c in pairs.id_to_token(i))) for i in pairs.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, model.id_to_piece(i)) for i in model.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        groups = []
        if text and b"".join(p for _, p in a) == b"".join(p for _, p in b) == f" {text}".encode():
            ends = [np.cumsum([len(p) for _, p in side]).tolist() for side in (a, b)]
            cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
            groups = [
                [[i for (i, _), end in zip(side, of_side) if start < end <= stop] for side, of_side in zip((a, b), ends)]
                for start, stop in zip(cuts, cuts[1:])
            ]
        out.append(groups)
    return out


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(6)
    letters = list("  \n\t'setranio1é!٣\xa0aB🙂▁")
    odd = ["".join(random.choice(letters[:-1], random.integers(1, 60))) for _ in range(150)]
    plain = ["The unbelievable internationalisation of 2024, it's don't", "<|endoftext|><s> </s> <unk>", "a\x00b", "def f(x):\n        return x"]
    return [None, "", " ", "a▁b", *plain, *odd, plain[0], "the thing " * 3000, "é" * 2000]


@pytest.mark.parametrize("rows_together", [token_alignment.BLOCK_ROWS, 7])
def test_alignment_equals_a_plain_comparison_of_ends(spark, texts, monkeypatch, rows_together):
    monkeypatch.setattr(token_alignment, "BLOCK_ROWS", rows_together)
    # The columns after the text clash with names that the operator uses itself.
    rows = [(i, text, "x", 1, "x") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, a string, n int, same string").repartition(3)
    got = {row.doc_id: tuple(row)[1:] for row in aligned_tokens(frame, *PATHS).collect()}
    found = plain_alignment(texts)
    links = [[(a[-1], b[-1]) for a, b in groups] for groups in found]
    counts = Counter(link for of_text in links for link in of_text)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(got) == len(texts) and sum(map(bool, links)) > 100
    for i, (groups, own) in enumerate(zip(found, links)):
        value = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert got[i] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own),
            sum(counts[link] == most[link[1]] for link in own), sum(counts[link] for link in own),
            hashlib.sha256(value.encode()).hexdigest() if groups else "",
        ), texts[i]


def test_no_documents_have_no_tokens(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_tokens(none, *PATHS).count() == 0
    rows = aligned_tokens(spark.createDataFrame([(None, None)], none.schema), *PATHS).collect()
    assert [tuple(row) for row in rows] == [(None, 0, 0, 0, 0, 0, 0, "")]
