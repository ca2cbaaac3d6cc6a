"""Token ids packed into rows of one length for training.

Documents are tokenised, those longer than a row are split without loss, and the
pieces fill rows by best-fit decreasing: the longest piece first, each into the row
with the least room that still holds it.  A segment tree over the amounts of free room
finds that row in logarithmic time.  Every row comes with its cumulative segment
lengths and with positions that start anew in each segment, so that attention can be
kept within a document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.arrays import WHITE, Spans, Texts, slices

#: How the public byte-level vocabularies split a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Tokens gathered before a task packs them: enough to fill rows well, small in memory.
WINDOW = 4_000_000
#: Rows of token ids that are put together at once.
_ROWS = 512
_CACHED_PIECES = 1_000_000


class FreeRoom:
    """Open rows by their free room; finds the fullest row that still holds a piece."""

    def __init__(self, width: int):
        self.size = 1 << width.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``length``, and its room."""
        node = length + self.size
        while not self.count[node]:
            # Up to the next subtree on the right, which holds only larger rooms.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Pieces of each row; every length lies between 1 and ``width``."""
    rows: list[list[int]] = []
    free = FreeRoom(width)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = free.take(length)
        if found is None:
            row, room = len(rows), width
            rows.append([])
        else:
            row, room = found
        rows[row].append(piece)
        if room > length:
            free.put(row, room - length)
    return rows


def _wide_blanks(data: np.ndarray) -> list[tuple[int, int]]:
    """First byte and size of the white-space characters outside ASCII."""
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    sizes = np.where(data[lead] == 0xC2, 2, 3)
    return [(i, size) for i, size in zip(lead.tolist(), sizes.tolist(), strict=True)
            if data[i:i + size].tobytes().decode("utf-8", "replace").isspace()]


class Tokenizer:
    """Encodes many texts at once with a ranked byte-pair vocabulary.

    Merges never cross a boundary of ``SPLIT``, and one such boundary lies before every
    word with its leading space.  So each distinct word is encoded once, and texts are
    put together from those pieces; the ids equal those of the whole text.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._bytes[list(ranks.values())] = list(map(len, ranks))
        self._clear()

    def _clear(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._begins, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes], alone: np.ndarray) -> None:
        """Encodes new pieces, all but those marked ``alone`` in one call.

        A line break keeps a piece without a leading space apart from the one before.
        """
        joined = [piece if piece[:1] == b" " else b"\n" + piece
                  for piece, single in zip(pieces, alone.tolist(), strict=True) if not single]
        ids = np.array(self._encode(b"".join(joined).decode()), np.int32)
        ends = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)))
        last = np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1
        first = np.concatenate([[0], last[:-1]])[:len(last)]
        first += np.fromiter((piece[:1] == b"\n" for piece in joined), bool, len(joined))
        begins, counts = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        begins[~alone], counts[~alone] = first, last - first
        parts, n = [self._ids, ids], len(self._ids)
        begins[~alone] += n
        n += len(ids)
        for i in np.flatnonzero(alone):
            parts.append(np.array(self._encode(pieces[i].decode()), np.int32))
            begins[i], counts[i] = n, len(parts[-1])
            n += len(parts[-1])
        self._ids = np.concatenate(parts)
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._begins = np.insert(self._begins, at, begins)
        self._counts = np.insert(self._counts, at, counts)

    @staticmethod
    def _join_wide(begins: np.ndarray, wide: list[tuple[int, int]], white: np.ndarray, edge: np.ndarray) -> None:
        """Removes the cuts inside and after white space that holds characters beyond ASCII.

        The pattern treats all white space alike, so such a run goes with the next word.
        """
        blank = white.copy()
        for i, size in wide:
            blank[i:i + size] = True
        last = 0
        for i, _ in wide:
            if i < last:
                continue
            first = last = i
            while first and blank[first - 1] and not edge[first]:
                first -= 1
            while last < len(blank) and blank[last] and not (edge[last] and last > i):
                last += 1
            begins[first + 1:last + 1] = edge[first + 1:last + 1][:len(begins) - first - 1]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice, and the offsets of each row in them."""
        data, n = texts.data, len(texts.data)
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        white = WHITE[data]
        edge = np.zeros(n + 1, bool)
        edge[texts.offsets] = True
        begins = edge[:n].copy()
        before, inside = white[:-1], ~edge[1:n]
        # A word starts a piece, or its leading blank does; other white space before it
        # splits so that only the last character stands alone, as the pattern has it.
        word = ~white[1:] & before & inside
        begins[1:] |= word & (data[:-1] != 32)
        begins[:-1] |= word
        begins[1:] |= white[1:] & ~before & inside
        wide = _wide_blanks(data)
        self._join_wide(begins, wide, white, edge)
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], n)
        hashes, first, inverse = np.unique(Spans(texts).hashes(starts, ends), return_index=True,
                                           return_inverse=True)
        if len(self._hashes) > _CACHED_PIECES:
            self._clear()
        place = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        held = place < len(self._hashes)
        known[held] = self._hashes[place[held]] == hashes[held]
        if not known.all():
            alone = white[ends - 1]
            alone[np.searchsorted(starts, [i for i, _ in wide], "right") - 1] = True
            new, raw = first[~known], data.tobytes()
            self._learn(hashes[~known], [raw[a:b] for a, b in zip(
                starts[new].tolist(), ends[new].tolist(), strict=True)], alone[new])
            place = np.searchsorted(self._hashes, hashes)
        place = place[inverse]
        counts = self._counts[place]
        sums = np.concatenate([[0], np.cumsum(counts)])
        out = self._ids[np.repeat(self._begins[place] - sums[:-1], counts) + np.arange(sums[-1])]
        return out, sums[np.searchsorted(starts, texts.offsets)]


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and ranks, as public byte-level tokenizers use."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack_window(ids: np.ndarray, edges: np.ndarray, docs: pa.Array, width: int,
                pad: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``pack_tokens`` for the documents ``ids[edges[i]:edges[i + 1]]``.

    Only ``_ROWS`` rows at a time are in memory besides ``ids``.
    """
    sizes = np.diff(edges)
    parts = -(-sizes // width)
    owner = np.repeat(np.arange(len(sizes)), parts)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = edges[owner] + part * width
    lengths = np.minimum(edges[owner + 1] - begins, width)
    rows = best_fit_decreasing(lengths, width)
    docs = docs.take(pa.array(owner))
    for a in range(0, len(rows), _ROWS):
        yield _fill_rows(rows[a:a + _ROWS], ids, begins, lengths, docs, part, width, pad)


def _fill_rows(rows: list[list[int]], ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray, docs: pa.Array,
               part: np.ndarray, width: int, pad: int) -> pa.RecordBatch:
    """The given rows; piece ``i`` is part ``part[i]`` of document ``docs[i]`` and begins at ``ids[begins[i]]``."""
    order = np.array([piece for row in rows for piece in row], np.int64)
    held = np.array([len(row) for row in rows])
    last = np.cumsum(held)
    row_of, taken = np.repeat(np.arange(len(rows)), held), lengths[order]
    sums = np.cumsum(taken)
    # Where each piece begins within its row.
    base = np.concatenate([[0], sums])[last - held]
    offset = sums - taken - base[row_of]
    matrix = np.full((len(rows), width), pad, np.int32)
    positions = np.zeros((len(rows), width), np.int32)
    within = np.arange(sums[-1]) - np.repeat(sums - taken, taken)
    target = np.repeat(row_of * width + offset, taken) + within
    matrix.ravel()[target] = ids[np.repeat(begins[order], taken) + within]
    positions.ravel()[target] = within

    edges32 = np.concatenate([[0], last]).astype(np.int32)
    lens = np.insert(offset + taken, last - held, 0).astype(np.int32)
    width_edges = np.arange(len(rows) + 1, dtype=np.int64) * width * 4

    def binary(table: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.large_binary(), len(rows), [
            None, pa.py_buffer(width_edges), pa.py_buffer(table)]).cast(pa.binary())

    return pa.RecordBatch.from_arrays([
        pa.ListArray.from_arrays(pa.array(edges32), docs.take(pa.array(order))),
        pa.ListArray.from_arrays(pa.array(edges32), pa.array(part[order].astype(np.int32))),
        pa.ListArray.from_arrays(pa.array(edges32 + np.arange(len(rows) + 1, dtype=np.int32)),
                                 pa.array(lens)),
        binary(matrix), binary(positions)],
        names=["doc_ids", "parts", "cu_seqlens", "input_ids", "position_ids"])


def pack_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                text_col: str = "text", width: int = 2048, end_id: int = 50256) -> DataFrame:
    """Packed rows of ``width`` token ids.

    ``vocabulary`` is a file of ranked tokens on the driver, by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.  Each document
    ends with ``end_id``, which also pads rows.

    Columns: ``doc_ids`` and ``parts`` name the document and the part of it in each
    segment, ``cu_seqlens`` starts at 0 and holds the end of each segment, ``input_ids``
    and ``position_ids`` are little-endian int32 values.  Null and empty texts have no
    tokens and appear in no row; repeated documents are packed as often as they occur.
    Rows are filled within a task, from ``WINDOW`` tokens at a time.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(
        F.length("_text") > 0)
    id_type = rows.schema["_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        names: list[pa.Array] = []

        def packed() -> Iterator[pa.RecordBatch]:
            edges = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            window, held_docs = np.concatenate(ids), pa.concat_arrays(names)
            for x in (ids, sizes, names):
                x.clear()
            yield from pack_window(window, edges, held_docs, width, end_id)

        held = 0
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                found, edges = tokenizer.encode(texts)
                ids.append(np.insert(found, edges[1:], end_id))
                sizes.append(np.diff(edges) + 1)
                names.append(batch.column(0).slice(first, len(texts)))
                held += len(ids[-1])
                if held >= WINDOW:
                    yield from packed()
                    held = 0
        if ids:
            yield from packed()

    return rows.mapInArrow(run, f"doc_ids array<{id_type}>, parts array<int>, "
                                "cu_seqlens array<int>, input_ids binary, position_ids binary")
