"""Align the tokens of two vocabularies over the same texts, and count which tokens end together.

A byte-pair vocabulary and a piece vocabulary cut each text in their own ways.
Places where tokens of both end divide the text into groups. Most groups are
one token on either side with the same bytes, so a map from ids to the ids of
the same bytes tells such a pair by its first id alone, and a vector as long as
the vocabulary counts them. Only the pairs of other groups are counted by key.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.byte_pairs import BytePairEncoder, encoder
from paddock.operators.staging import written
from paddock.llm.textblocks import Block, gathered, text_blocks

#: Bytes of text aligned at once; the temporary arrays take about a hundred times as much.
BLOCK_BYTES = 1 << 19
#: Rows handled together; their texts are held several times over, and each link takes about a hundred bytes.
BLOCK_ROWS = 1000
#: What the piece vocabulary writes for a space.
PIECE_SPACE = "▁"


class PieceVocabulary:
    """A piece model, the bytes of its pieces, and for each id of a byte-pair vocabulary the piece of the same bytes."""

    def __init__(self, path: str, pairs: BytePairEncoder):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = list(map(self._bytes, range(self.model.get_piece_size())))
        self.lengths = np.array(list(map(len, pieces)), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        numbers = {piece: i for i, piece in enumerate(pieces)}
        #: -1 where no piece has the same bytes.
        self.same_as = np.full(len(pairs.token_bytes.lengths), -1, np.int64)
        for token, rank in pairs.ranks.items():
            self.same_as[rank] = numbers.get(token, -1)

    def _bytes(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(number) else piece.replace(PIECE_SPACE, " ").encode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the bounds of each text's ids."""
        found = self.model.encode(texts, num_threads=1)
        return np.concatenate([np.array(ids, np.int64) for ids in found]), np.cumsum([0, *map(len, found)])


@functools.cache
def piece_vocabulary(path: str, ranks_path: str) -> PieceVocabulary:
    """The vocabulary of a model file, read once in each Python process."""
    return PieceVocabulary(path, encoder(ranks_path))


class Alignment(NamedTuple):
    """The tokens of both sides of several texts, and where in them each group's last tokens are."""

    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BLOCK_ROWS``."""
    for batch in batches:
        for row in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(row, BLOCK_ROWS)


def _kept(ids: np.ndarray, bounds: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(bounds)
    return ids[np.repeat(good, counts)], np.append(0, np.cumsum(counts * good))


def align(block: Block, texts: list[str], pairs: BytePairEncoder, pieces: PieceVocabulary) -> Alignment:
    """Align the tokens of a block. Its texts start with a space, which ``texts`` leave to the piece model.

    Texts that the pieces don't give back byte for byte have no tokens.
    """
    (a, a_bounds), (b, b_bounds) = pairs.encode(block), pieces.encode(texts)
    back = gathered(pieces.data, pieces.starts[b], pieces.lengths[b])
    back_bounds = np.append(0, np.cumsum(pieces.lengths[b]))[b_bounds]
    spans = zip(block.bounds[:-1], block.bounds[1:], back_bounds[:-1], back_bounds[1:])
    good = np.array([np.array_equal(block.text[i:j], back[k:m]) for i, j, k, m in spans], bool)
    (a, a_bounds), (b, b_bounds) = _kept(a, a_bounds, good), _kept(b, b_bounds, good)
    a_ends, b_ends = np.cumsum(pairs.token_bytes.lengths[a]), np.cumsum(pieces.lengths[b])
    _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
    return Alignment(a, b, a_bounds, b_bounds, a_last, b_last)


def group_texts(found: Alignment, pairs: BytePairEncoder) -> Iterator[bytes]:
    """For each text its groups as decimal ids: ``a1,a2|b1;a3|b2,b3``."""
    of_a, of_b = np.arange(len(found.a)), np.arange(len(found.b))
    before = np.append(0, found.b_last + 1)[np.searchsorted(found.a_last, of_a)]
    a_places = of_a + before
    b_places = of_b + 1 + found.a_last[np.searchsorted(found.b_last, of_b)]
    ids, marks = np.zeros(len(of_a) + len(of_b), np.int64), np.full(len(of_a) + len(of_b), ord(","), np.uint8)
    ids[a_places], ids[b_places] = found.a, found.b
    marks[a_places[found.a_last]], marks[b_places[found.b_last]] = ord("|"), ord(";")
    digits = pairs.token_digits.join(ids).copy()  # each number ends in a space
    ends = np.cumsum(pairs.token_digits.lengths[ids])
    digits[ends - 1] = marks
    bounds = np.append(0, ends)[found.a_bounds + found.b_bounds].tolist()
    for start, stop in zip(bounds[:-1], bounds[1:]):
        yield digits[start : max(start, stop - 1)].tobytes()


def _lists(values: np.ndarray, owners: np.ndarray, rows: int) -> pa.Array:
    ends = np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))


def _aligned(docs: DataFrame, key: str, text: str, ranks_path: str, pieces_path: str) -> DataFrame:
    """One row for each document, with the links of its groups: ``same`` holds the first ids of pairs with
    the same bytes, ``a`` and ``b`` the ids of all other pairs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pieces = encoder(ranks_path), piece_vocabulary(pieces_path, ranks_path)
        for batch in _few_rows(batches):
            texts = [value or "" for value in batch.column(text).to_pylist()]
            spaced = pa.array([f" {value}" if value else "" for value in texts], pa.large_string())
            for block in text_blocks(spaced, BLOCK_BYTES):
                found = align(block, texts[block.first_row : block.first_row + block.rows], pairs, pieces)
                owners = np.searchsorted(found.a_bounds, found.a_last, "right") - 1
                a, b = found.a[found.a_last], found.b[found.b_last]
                single = (np.diff(found.a_last, prepend=-1) == 1) & (np.diff(found.b_last, prepend=-1) == 1)
                same = single & (pieces.same_as[a] == b)
                digests = [hashlib.sha256(value).hexdigest() if value else "" for value in group_texts(found, pairs)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(key).slice(block.first_row, block.rows),
                        pa.array(np.diff(found.a_bounds)),
                        pa.array(np.diff(found.b_bounds)),
                        pa.array(np.bincount(owners, minlength=block.rows)),
                        pa.array(digests),
                        _lists(a[same], owners[same], block.rows),
                        _lists(a[~same], owners[~same], block.rows),
                        _lists(b[~same], owners[~same], block.rows),
                    ],
                    ["doc", "n_a", "n_b", "n_groups", "groups_sha256", "same", "a", "b"],
                )

    kind = docs.schema[key].dataType.simpleString()
    lists = "same array<int>, a array<int>, b array<int>"
    return docs.select(key, text).mapInArrow(
        find, f"doc {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, {lists}"
    )


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists, and the row of each."""
    return column.flatten().to_numpy().astype(np.int64), pc.list_parent_indices(column).to_numpy()


def link_counts(aligned: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """``a``, ``b`` and ``n``: how many links of all texts hold each pair of ids.

    Two tokens that end together share their last bytes, so one is the end of
    the other. So the vocabularies alone bound the number of pairs: it is at
    most the number of bytes in all tokens of both, under a million here.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same_as = piece_vocabulary(pieces_path, ranks_path).same_as
        same = np.zeros(len(same_as), np.int64)
        names = ["a", "b", "n"]
        for batch in _few_rows(batches):
            same += np.bincount(_flat(batch.column("same"))[0], minlength=len(same))
            pairs, times = np.unique(_flat(batch.column("a"))[0] << 32 | _flat(batch.column("b"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(times)], names)
        seen = np.flatnonzero(same)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(same_as[seen]), pa.array(same[seen])], names)

    return aligned.select("same", "a", "b").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def aligned_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two vocabularies fit together in each document.

    One row for each row of ``docs``: the key, ``n_a`` and ``n_b`` (tokens),
    ``n_groups`` and ``n_links`` (token pairs that end together), ``n_best``
    (links whose pair is the most frequent one of its piece in all documents),
    ``count_sum`` (the counts of the links' pairs in all documents, added up)
    and ``groups_sha256`` (of the groups as decimal ids, see :func:`group_texts`).

    A text that is NULL, empty or not given back byte for byte by the pieces has
    no tokens: zeros and an empty digest. Repeated rows count each time they
    occur. Columns other than the key and the text are not read.
    """
    aligned = written(_aligned(docs, key, text, ranks_path, pieces_path), "aligned")
    counts = written(link_counts(aligned, ranks_path, pieces_path), "link-counts")
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    table = counts.join(best, "b").select((F.shiftleft("a", 32) + F.col("b")).alias("pair"), "n", (F.col("n") == F.col("most")).alias("best"))
    table = table.toArrow().sort_by("pair")  # its size is bounded by the vocabularies, see link_counts
    known, times, is_best = (table[name].to_numpy() for name in ("pair", "n", "best"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same_as = piece_vocabulary(pieces_path, ranks_path).same_as
        place_of_same = np.searchsorted(known, np.arange(len(same_as)) << 32 | same_as)
        for batch in _few_rows(batches):
            same, rows = _flat(batch.column("same"))
            a, other_rows = _flat(batch.column("a"))
            at = np.concatenate([place_of_same[same], np.searchsorted(known, a << 32 | _flat(batch.column("b"))[0])])
            rows = np.concatenate([rows, other_rows])
            sums = np.zeros(batch.num_rows, np.int64)
            np.add.at(sums, rows, times[at])
            n_best = np.bincount(rows[is_best[at]], minlength=batch.num_rows)
            columns = [batch.column(name) for name in ("doc", "n_a", "n_b", "n_groups", "n_groups")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_best), pa.array(sums), batch.column("groups_sha256")],
                [key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    kind = docs.schema[key].dataType.simpleString()
    numbers = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return aligned.mapInArrow(judge, f"`{key}` {kind}, {numbers}, groups_sha256 string")
