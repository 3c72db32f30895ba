"""Byte-level byte-pair encoding and decoding of whole texts.

A segment tree over the byte positions of a piece of text holds the rank of
each pair of neighbours; its root names the leftmost pair of the lowest rank.
A merge changes three leaves, so it costs a logarithmic number of updates.
Short pieces are encoded many at once, with one tree in each row of an array;
a long piece gets a tree of its own. Pieces seen before are looked up.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from paddock.llm.textblocks import EXACT, Block, gathered, span_hashes, text_blocks

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
#: Endings that a piece of text may split off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

#: Pieces up to this many bytes are encoded together; the figure only sets the speed.
SHORT_BYTES = 64
#: Remembered pieces per Python worker, about 25 MB.
REMEMBERED_PIECES = 500_000
NO_PAIR = np.int64(1) << 60


@functools.cache
def character_kinds() -> np.ndarray:
    """For each code point: letter, number, white space or other."""
    kinds = np.zeros(0x110000, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *([0] * 0x800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, everything):
            kinds[run.start() : run.end()] = kind
    return kinds


def split_pieces(block: Block) -> np.ndarray:
    """Byte positions where the pieces start that are encoded separately.

    The rule is that of the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``:
    runs of one kind of character, each with one space before it; the last
    character of white space before a word stands alone unless it is a space.
    """
    points = np.frombuffer(block.text.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    positions = np.flatnonzero((block.text & 0xC0) != 0x80)
    size = len(points)
    if not size:
        return positions
    kinds = np.append(character_kinds()[points], SPACE)
    heads = np.zeros(size + 1, bool)
    heads[np.searchsorted(positions, block.bounds)] = True
    space, blank = kinds == SPACE, np.append(points == 32, False)

    starts = heads.copy()
    changes = np.zeros(size + 1, bool)
    changes[1:] = kinds[1:] != kinds[:-1]
    starts |= changes
    joined = np.zeros(size + 1, bool)  # words that take the space before them
    joined[1:] = blank[:-1] & ~space[1:]
    starts &= ~joined | heads
    last_space = space[:-1] & ~space[1:] & ~heads[1:]
    starts[:-1] |= last_space

    quotes = np.flatnonzero((points == 39) & starts[:-1])
    ahead = np.append(points, np.zeros(2, np.uint32))
    fresh = np.append(heads, [True, True])
    for ending in CONTRACTIONS:
        found = quotes
        for k, letter in enumerate(ending, 1):
            found = found[(ahead[found + k] == ord(letter)) & ~fresh[found + k]]
        starts[found + 1] = False
        starts[found + len(ending) + 1] = True
        if len(ending) == 2:
            starts[found + 2] = False
    return positions[np.flatnonzero(starts[:-1])]


class BytePairEncoder:
    """Encodes by a vocabulary of byte strings, each with its id, which is also its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pair_rank = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        by_id = sorted((rank, token) for token, rank in ranks.items())
        size = by_id[-1][0] + 1
        self.token_bytes = _Pool(size, by_id)
        self.token_digits = _Pool(size, [(rank, b"%d " % rank) for rank, _ in by_id])
        self._forget()

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted hashes of the pieces; the others are in the same order
        self.ids = np.zeros(0, np.int32)
        self.id_starts = np.zeros(0, np.int64)
        self.id_counts = np.zeros(0, np.int64)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and the bounds of each text's ids."""
        starts = split_pieces(block)
        stops = np.append(starts[1:], len(block.text))[: len(starts)]
        keys, first, which = np.unique(
            span_hashes(EXACT[block.text], starts, stops), return_index=True, return_inverse=True
        )
        if len(self.keys) > REMEMBERED_PIECES:
            self._forget()
        slots = np.searchsorted(self.keys, keys)
        fresh = np.flatnonzero(np.append(self.keys, np.uint64(0))[slots] != keys) if len(self.keys) else np.arange(len(keys))
        if len(fresh):
            at = first[fresh]
            ids, id_starts, counts = self.encode_pieces(block.text, starts[at], stops[at] - starts[at])
            self.id_starts = np.insert(self.id_starts, slots[fresh], len(self.ids) + id_starts)
            self.id_counts = np.insert(self.id_counts, slots[fresh], counts)
            self.keys = np.insert(self.keys, slots[fresh], keys[fresh])
            self.ids = np.append(self.ids, ids.astype(np.int32))
            slots = np.searchsorted(self.keys, keys)
        slots = slots[which]
        counts = self.id_counts[slots]
        ends = np.append(0, np.cumsum(counts))
        return gathered(self.ids, self.id_starts[slots], counts), ends[np.searchsorted(starts, block.bounds)]

    def encode_pieces(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of all pieces, and where each piece's ids start in them and how many they are."""
        found, found_starts, counts, size = [], np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), 0
        width = 2
        while width <= SHORT_BYTES:
            own = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 2 else 0)))
            if len(own):
                parts = self._merge_short(text, starts[own], lengths[own], width)
                counts[own] = (parts >= 0).sum(axis=1)
                found_starts[own] = size + np.cumsum(counts[own]) - counts[own]
                found.append(parts[parts >= 0])
                size += len(found[-1])
            width *= 2
        for i in np.flatnonzero(lengths > SHORT_BYTES).tolist():
            found.append(np.array(self.merge_long(text[starts[i] : starts[i] + lengths[i]].tolist()), np.int64))
            found_starts[i], counts[i] = size, len(found[-1])
            size += len(found[-1])
        return np.concatenate(found), found_starts, counts

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; -1 stands for no neighbour."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def _merge_short(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """Ids of pieces of at most ``width`` bytes at the positions where they start, -1 elsewhere."""
        column = np.arange(width)
        inside = column < lengths[:, None]
        parts = np.full((len(starts), width + 2), -1, np.int64)  # the last two columns stand for both outsides
        parts[:, :width][inside] = self.single[text[(starts[:, None] + column)[inside]]]
        after = np.tile(np.append(np.arange(1, width + 1), [width, width]), (len(starts), 1))
        before = np.tile(np.append(np.arange(-1, width - 1), [width + 1, width + 1]), (len(starts), 1))
        before[:, 0] = width + 1

        tree = np.full((len(starts), 2 * width), NO_PAIR)
        ranks = self._pair(parts[:, : width - 1], parts[:, 1:width])
        tree[:, width:-1] = np.where(ranks < NO_PAIR, ranks * width + column[:-1], NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            best = tree[rows, 1]
            left = best % width
            right = after[rows, left]
            new_right, new_left = after[rows, right], before[rows, left]
            parts[rows, left], parts[rows, right] = best // width, -1
            after[rows, left] = new_right
            before[rows, new_right] = left
            tree[rows, width + right] = NO_PAIR
            for a, b in ((left, new_right), (new_left, left)):
                ranks = self._pair(parts[rows, a], parts[rows, b])
                tree[rows, width + np.minimum(a, width - 1)] = np.where(
                    ranks < NO_PAIR, ranks * width + a, np.where(a < width, NO_PAIR, tree[rows, 2 * width - 1])
                )
            nodes = width + np.minimum(np.stack([left, right, new_left]), width - 1)
            while nodes[0, 0] > 1:
                nodes //= 2
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] < NO_PAIR]
        return parts[:, :width]

    def merge_long(self, piece: list[int]) -> list[int]:
        """The ids of one piece of any length."""
        count = len(piece)
        width = 1 << max(1, (count - 1).bit_length())
        none, rank_of = int(NO_PAIR), self.pair_rank.get
        parts = [int(self.single[b]) for b in piece]
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        tree = [none] * (2 * width)
        for i in range(count - 1):
            rank = rank_of((parts[i] << 32) | parts[i + 1])
            if rank is not None:
                tree[width + i] = rank * width + i
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(position: int, key: int) -> None:
            node = width + position
            tree[node] = key
            while node > 1:
                node >>= 1
                key = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == key:
                    break
                tree[node] = key

        while tree[1] < none:
            rank, left = divmod(tree[1], width)
            right = after[left]
            following, previous = after[right], before[left]
            parts[left], parts[right] = rank, -1
            after[left] = following
            if following < count:
                before[following] = left
            put(right, none)
            for a, b in ((left, following), (previous, left)):
                if a >= 0:
                    rank = rank_of((parts[a] << 32) | parts[b]) if b < count else None
                    put(a, none if rank is None else rank * width + a)
        return [part for part in parts if part >= 0]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for."""
        return self.token_bytes.join(ids)


class _Pool:
    """A byte string for each id, joined for many ids at once."""

    def __init__(self, size: int, entries: list[tuple[int, bytes]]):
        self.lengths = np.zeros(size, np.int64)
        for i, value in entries:
            self.lengths[i] = len(value)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(value for _, value in entries), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return gathered(self.data, self.starts[ids], self.lengths[ids])


@functools.cache
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a rank file, read once in each Python process."""
    return BytePairEncoder.from_file(path)


def encode_texts(batch: pa.RecordBatch, ranks_path: str, text: str = "text") -> Iterator[tuple[int, np.ndarray]]:
    """The row and the ids of every text of a batch; NULL and empty texts have no ids."""
    for block in text_blocks(batch.column(text)):
        ids, bounds = encoder(ranks_path).encode(block)
        for row in range(block.rows):
            yield block.first_row + row, ids[bounds[row] : bounds[row + 1]]


def token_digests(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    One row for each row of ``docs``, in any order: the key, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by spaces) and ``decoded_sha256``
    (of the decoded bytes, so the digest of the text itself). NULL and empty
    texts have no tokens; repeated rows are encoded like any others. Columns
    other than the key and the text are not read.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks_path)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for _, ids in encode_texts(batch, ranks_path, text):
                counts.append(len(ids))
                encoded.append(hashlib.sha256(coder.token_digits.join(ids)[:-1]).hexdigest())
                decoded.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        digests, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
