"""Clean texts line by line, and reject those that lose too much."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.textblocks import EXACT, SPACE, Block, find_words, mixed, row_numbers, span_hashes, text_blocks, window_hashes

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: A document is rejected if its removed lines hold more than this share of its words.
MOST_LOST = 0.4

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A word that ends in two or more marks, as in ``sale!!`` or ``new***``.
SHOUTED = re.compile(r"[^\w\s]{2,}(?=\s|$)")
#: Notices of sites and licences. Words like cookie or copyright alone say nothing, as texts are about them, too.
BOILERPLATE = re.compile(
    r"licen[sc]ed under|all rights reserved|terms of (?:use|service)|privacy policy|copyright (?:©|\(c\)|\d{4})|©\s?\d{4}"
    r"|cookie (?:policy|notice|settings|preferences)|(?:accept|allow|enable|uses?|using) (?:all |of )?cookies"
    r"|subscribe to (?:our|this) (?:\w+ )?(?:newsletter|channel|feed|blog)|sign up (?:now|today|for (?:free|our))"
    r"|log ?in (?:or|to (?:your|post|comment|view))|click here|^\W*read more\W*$|powered by"
    r"|(?:enable|requires?|turn on) javascript|javascript is",
    re.IGNORECASE,
)
#: Longer lines are running text, even if they mention one of these phrases.
BOILERPLATE_WORDS = 25

#: Marks of running text; menu entries have none.
SENTENCE = re.compile(r"[.,;:!?…。，、：；！？؟،।]")
#: What menus have between entries besides bars; a slash inside a path or a word is none.
SEPARATOR = re.compile(r"[•·›→]|[/>](?=\s|[A-Z])|\t|\x20{2,}")
#: A menu entry on a line of its own is no longer than this, and has at least so many in a row.
ENTRY_WORDS, ENTRY_CHARS, LEAST_ENTRIES = 5, 40, 6
#: Longer lists are no running text either, even if a line introduces them.
MOST_LISTED = 30
LIST_ITEM = re.compile(r"\s*(?:[-*+•·–]|\d+\)?)\s")
#: A line of entries with only spaces between them has more words than most headings.
SPACED_WORDS = 12


def is_menu(line: str, words: int) -> bool:
    """Whether a line holds several menu entries."""
    if line.count("|") * 8 > words or line.count("»") * 8 > words:
        return True
    if SENTENCE.search(line):
        return False
    separators = len(SEPARATOR.findall(line.strip()))
    capitals = sum(word[0].isupper() for word in line.split()) if words >= SPACED_WORDS and not line.isupper() else 0
    return separators >= 3 and separators * 5 > words or capitals * 2 >= max(words, 1) and capitals > 0


def menu_entries(lines: list[str]) -> set[int]:
    """The lines that are menu entries, one a line.

    Such lines are short, without marks of running text, and follow each other.
    Headings stand alone; list items have a bullet or number, or a line with a colon before them.
    """
    found, run, before = set(), [], ""
    for at, line in enumerate([*lines, "."]):
        if not line.strip():
            continue
        short = len(line) <= ENTRY_CHARS and len(WORD.findall(line)) <= ENTRY_WORDS
        if short and not SENTENCE.search(line) and not LIST_ITEM.match(line):
            run.append(at)
            continue
        if len(run) >= (MOST_LISTED if before.endswith((":", "：")) else LEAST_ENTRIES):
            found.update(run)
        run, before = [], line.rstrip()
    return found


def line_fault(line: str, words: int) -> str | None:
    """Why a line is no running text: punctuation, navigation or boilerplate."""
    if len(SHOUTED.findall(line)) * 4 > words:
        return "punctuation"
    if is_menu(line, words):
        return "navigation"
    if words <= BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def clean_lines(text: str) -> tuple[str, int, int]:
    """The text without failed and repeated lines, the words lost, and the number of repeated lines."""
    kept, seen, lost, repeated = [], set(), 0, 0
    lines = text.split("\n")
    entries = menu_entries(lines)
    for at, line in enumerate(lines):
        words = len(WORD.findall(line))
        if words and line in seen:
            repeated += 1
            lost += words
        elif words and (at in entries or line_fault(line, words)):
            lost += words
        else:
            kept.append(line)
        seen.add(line)
    return "\n".join(kept), lost, repeated


def _totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(flags))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """Words, their code points, symbols, and words in three-word windows that a text repeats."""
    words = find_words(block)
    runs, bounds = window_hashes(span_hashes(EXACT[block.text], words.starts, words.stops), words.bounds, 3)
    rows = row_numbers(bounds)
    _, which, times = np.unique(mixed(runs + rows.astype(np.uint64)), return_inverse=True, return_counts=True)
    first = (np.arange(len(runs)) - bounds[rows] + words.bounds[rows])[times[which] > 1]
    repeated = np.zeros(len(words.starts), bool)
    for step in range(3):
        repeated[first + step] = True
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": _totals(~SPACE[block.text] & ((block.text & 0xC0) != 0x80), block.bounds),
        "n_symbols": _totals(SYMBOLS[block.text], block.bounds),
        "n_repeat_words": _totals(repeated, words.bounds),
    }


def apply_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """One row for each row of ``docs``: key, counts, ``base_failed``, ``lost_words`` and ``kept``.

    Texts under 50 words, or with more than half of their words in repeated
    three-word windows, fail at once. The others are cleaned line by line, and
    kept if the removed lines held at most ``MOST_LOST`` of the words.
    ``with_text`` adds the cleaned text. A NULL text has no words and fails.
    Repeated rows are judged alike; other columns are ignored.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                own = batch.slice(block.first_row, block.rows)
                cleaned, lost, repeated = zip(*(clean_lines(value or "") for value in own.column(text).to_pylist()))
                counts = text_counts(block) | {"n_dup_lines": np.array(repeated)}
                total, lost = counts["n_words"], np.array(lost)
                failed = (total < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * total)
                columns = [own.column(key), *(pa.array(counts[name].astype(np.int64)) for name in names)]
                columns += [pa.array(failed), pa.array(lost.astype(np.int64)), pa.array(~failed & (lost <= MOST_LOST * total))]
                if with_text:
                    columns.append(pa.array(cleaned, pa.string()))
                yield pa.RecordBatch.from_arrays(
                    columns, [key, *names, "base_failed", "lost_words", "kept", *["cleaned"] * with_text]
                )

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, {', '.join(f'{name} long' for name in names)}"
    schema += ", base_failed boolean, lost_words long, kept boolean" + ", cleaned string" * with_text
    return docs.select(key, text).mapInArrow(judge, schema)
