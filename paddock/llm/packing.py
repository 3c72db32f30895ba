"""Pack tokenised documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.byte_pairs import encode_texts

WINDOW = 2048
END_OF_DOCUMENT = 1


class OpenWindows:
    """Partly filled windows, found by the room they have left.

    A segment tree over the possible room counts the open windows below each
    node, so the tightest window that a piece fits in is found in logarithmic time.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.by_room[room].append(window)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least room of at least ``length``; its number and room."""
        node = self.leaves + length
        if not self.counts[node]:
            while node & 1 or not self.counts[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its offset there; ``lengths`` are in descending order, none above ``window``."""
    open_windows, used = OpenWindows(window), 0
    numbers, offsets = [], []
    for length in lengths.tolist():
        found = open_windows.take_tightest(length)
        if found is None:
            found, used = (used, window), used + 1
        number, room = found
        numbers.append(number)
        offsets.append(window - room)
        if room > length:
            open_windows.put(number, room - length)
    return np.array(numbers, np.int64), np.array(offsets, np.int64)


def token_pieces(
    docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", window: int = WINDOW, with_ids: bool = False
) -> DataFrame:
    """Each document's ids, then the end id, cut into full windows and a rest.

    ``ids_crc32`` is the checksum of a piece's ids as little-endian 32-bit numbers;
    ``with_ids`` adds the ids themselves. A NULL or empty text is the end id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, lengths, sums, totals, ids = [], [], [], [], [], []
            for row, tokens in encode_texts(batch, ranks_path, text):
                tokens = np.append(tokens, END_OF_DOCUMENT).astype("<u4")
                for start in range(0, len(tokens), window):
                    piece = tokens[start : start + window]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
                    totals.append(len(tokens))
                    if with_ids:
                        ids.append(piece.astype(np.int32))
            columns = {key: batch.column(key).take(pa.array(rows, pa.int64()))}
            columns |= {
                name: pa.array(values, pa.int64())
                for name, values in (("start", starts), ("length", lengths), ("ids_crc32", sums), ("doc_tokens", totals))
            }
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select(key, text).mapInArrow(pieces, schema + (", ids array<int>" if with_ids else ""))


def pack(
    docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", window: int = WINDOW, with_ids: bool = False
) -> DataFrame:
    """Place every token of every document in exactly one sequence of at most ``window`` tokens.

    Overlong documents are cut into full windows first; the rests are placed by
    best-fit decreasing. The pieces are dealt out evenly by hash and each
    partition fills sequences of its own, so a task holds only its share and at
    most a few sequences per partition stay part-filled. The result adds
    ``sequence_id`` and ``offset`` to the columns of :func:`token_pieces`.

    The dealing and the order within a partition depend only on the pieces, so
    a task that is run again places them alike. Repeated rows are packed each
    time they occur; an empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """
    pieces = token_pieces(docs, ranks_path, key, text, window, with_ids)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        table = table.sort_by([("length", "descending"), (key, "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        numbers, offsets = best_fit_decreasing(table["length"].to_numpy(), window)
        numbers += TaskContext.get().partitionId() << 36
        table = table.append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets))
        yield from table.to_batches(max_chunksize=50_000)

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    dealt = pieces.repartition(F.xxhash64(key, "start", "ids_crc32", "length"))
    return dealt.mapInArrow(fill, schema + ", sequence_id long, offset long")
