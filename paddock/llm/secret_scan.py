"""Find passwords, keys and other random strings in texts, and take them out."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from paddock.llm.byte_pairs import encode_texts

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
LEAST_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Strings that may be random; a word in another script does not end in the middle of a letter run.
CANDIDATE = re.compile(r"(?<!\w)[A-Za-z0-9+/_=-]{20,}(?!\w)")
#: Digests by their usual lengths, and UUIDs: random to look at, but public.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
#: Runs of letters, capitals first, and of digits.
PARTS = re.compile(r"[A-Z]+[a-z]*|[a-z]+|[0-9]+")
#: A run that can be a word, an abbreviation before a word, or a number.
PART = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{3,}(?:[a-z]{3,})?|[0-9]+")
#: Where the parts of a name meet: a separator or a change of case.
JOINT = re.compile(r"[A-Za-z0-9][+/_=-]+[A-Za-z0-9]|[a-z][A-Z]")
#: Text has four characters a token, random letters and digits fewer than two.
RANDOM_BELOW = 2.0
REPLACEMENT = "<secret>"


class Span(NamedTuple):
    """Code points ``start`` to ``end``; the secret itself begins at ``value``."""

    start: int
    kind: int
    end: int
    value: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def pattern_spans(text: str) -> list[Span]:
    """Secrets that a pattern finds: assigned values, access keys and long hexadecimal numbers."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found = (m for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE)
        spans += [Span(m.start(), 0, m.end(), m.start(2)) for m in found]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        spans += [Span(m.start(), kind, m.end(), m.start()) for m in pattern.finditer(text)]
    return sorted(spans)


def _candidates(text: str, spans: list[Span]) -> list[Span]:
    """Long strings outside the given spans that are no digests."""
    return [
        Span(m.start(), 3, m.end(), m.start())
        for m in CANDIDATE.finditer(text)
        if not (DIGEST.fullmatch(m[0]) or UUID.fullmatch(m[0]))
        and all(m.end() <= span.start or span.end <= m.start() for span in spans)
    ]


def name_words(string: str) -> str | None:
    """The words of a string built like the name of a variable, file or path, each after a space; None for other strings."""
    parts = PARTS.findall(string)
    if not JOINT.search(string) or not all(map(PART.fullmatch, parts)):
        return None
    return "".join(f" {part.lower()}" for part in parts if not part.isdigit())


def _random(strings: list[str], ranks_path: str) -> list[bool]:
    """Whether the vocabulary needs a token for fewer than ``RANDOM_BELOW`` characters of each string, spaces aside."""
    batch = pa.RecordBatch.from_arrays([pa.array(strings, pa.string())], ["text"])
    return [len(strings[at].replace(" ", "")) < RANDOM_BELOW * len(ids) for at, ids in encode_texts(batch, ranks_path)]


def secret_spans(texts: list[str | None], ranks_path: str) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans found by patterns, and all spans.

    A long string counts as random if it needs too many tokens to be text. In
    names, separators and numbers cost tokens too, so their words must need too
    many as well.
    """
    found = [(text, pattern_spans(text)) for text in (text or "" for text in texts)]
    possible = [(row, span) for row, (text, spans) in enumerate(found) for span in _candidates(text, spans)]
    strings = [found[row][0][span.start : span.end] for row, span in possible]
    words = [string if (name := name_words(string)) is None else name for string in strings]
    every = [list(spans) for _, spans in found]
    for (row, span), *random in zip(possible, _random(strings, ranks_path), _random(words, ranks_path)):
        if all(random):
            every[row].append(span)
    return [(spans, sorted(both)) for (_, spans), both in zip(found, every)]


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every secret replaced; the name that a value is assigned to stays."""
    out, done = [], 0
    for start, end in sorted((span.value, span.end) for span in spans):
        if start >= done:
            out += [text[done:start], REPLACEMENT]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_secrets(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: key, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``.

    ``spans`` lists all findings as ``kind:start:end`` in code points; the digest
    covers those of the patterns alone. A NULL or empty text has none.
    Repeated rows are scanned each time; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = secret_spans(batch.column(text).to_pylist(), ranks_path)
            counts = [pa.array([sum(s.kind == kind for s in base) for base, _ in spans], pa.int64()) for kind in range(3)]
            digests = [hashlib.sha256(",".join(map(str, base)).encode()).hexdigest() for base, _ in spans]
            listed = [",".join(map(str, every)) for _, every in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *counts, pa.array(digests, pa.string()), pa.array(listed, pa.string())],
                [key, "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        scan, f"`{key}` {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def without_secrets(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with all rows and columns, and every secret in ``text`` replaced. Texts without secrets stay as they are."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            spans = [every for _, every in secret_spans(texts, ranks_path)]
            new = [redacted(old, found) if found else old for old, found in zip(texts, spans)]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    return docs.mapInArrow(clean, StructType(docs.schema.fields))
