"""Encodes texts with a SentencePiece BPE model, and decodes ids, on numpy arrays.

All distinct words of a slice of texts are merged at once.  Their symbols lie in one flat
array; in each round every word finds its best pair, merges all places of it from the left
and closes the gaps.  The ids equal those of the sentencepiece library, which only reads
the model here.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.arrays import slices

#: How models write a space.
SPACE = "▁"
#: Texts handled at once.
_SLICE_BYTES = 1 << 20
_NEVER = np.iinfo(np.int32).max
_BLANK = 32


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("fieldlens-each-byte", _each_byte)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes ``starts[i] .. starts[i] + counts[i] - 1`` of all ``i``, one after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class PieceModel:
    """The tables of a model: merge ranks of symbol pairs, and the bytes of each id.

    A symbol is the id of a piece, or ``-1 - c`` for a character ``c`` outside the
    vocabulary, which its UTF-8 bytes stand for in the result.
    """

    def __init__(self, serialized: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in ids]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        words = {p: i for i, p in enumerate(pieces) if not special[i]}
        singles = {p for p in words if len(p) == 1}
        probe = " ①  Ａb́\t" + SPACE
        if (not all(model.is_byte(int(i)) for i in self.byte_ids)
                or any(model.is_unused(i) for i in ids)
                or model.normalize(probe) != (" " + probe).replace(" ", SPACE)
                or any(" " in p.lstrip(" ") or not singles.issuperset(p) for p in words)):
            raise ValueError("only BPE models with byte fallback, all characters as pieces, spaces "
                             "at the start of words and no normalisation but a leading space")
        self._chars = np.full(0x110000, -1, np.int32)
        for p, i in words.items():
            if len(p) == 1:
                self._chars[ord(p)] = i
        # A higher score merges earlier; equal scores merge from the left.
        _, rank = np.unique([-model.get_score(i) for i in ids], return_inverse=True)
        pairs = sorted((words[p[:k]] * len(pieces) + words[p[k:]], int(rank[i]), i)
                       for p, i in words.items() for k in range(1, len(p))
                       if p[:k] in words and p[k:] in words)
        self._size = len(pieces)
        self._keys = np.array([k for k, _, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self._ranks = np.array([r for _, r, _ in pairs] + [_NEVER], np.int32)
        self._merged = np.array([m for _, _, m in pairs] + [0], np.int32)
        # Characters side by side in no piece never merge across, so words are cut there.
        self._beside = np.unique([words[p[k]] * len(pieces) + words[p[k + 1]]
                                  for p in words for k in range(len(p) - 1)])
        self._run = self._space_run(words, rank)
        raw = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
               else pieces[i].encode() for i in ids]
        for b, i in enumerate(self.byte_ids):
            raw[i] = bytes([b])
        self._lengths = np.array([len(r) for r in raw])
        self._begins = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(raw), np.uint8)
        self._silent = np.array([model.is_control(i) for i in ids])
        self._led = np.array([p.startswith(" ") for p in pieces])

    def _space_run(self, words: dict[str, int], rank: np.ndarray) -> int:
        """The length at which long runs of spaces may be cut before merging, or 0.

        Pieces of spaces often have one score below all others, so they merge last and from
        the left, one space after another.  Then a run falls into longest pieces, and only
        the rest of it needs merging.
        """
        most = max((len(p) for p in words if not p.strip(" ")), default=1)
        blank = {int(rank[i]) for p, i in words.items() if len(p) > 1 and not p.strip(" ")}
        others = [int(rank[i]) for p, i in words.items() if len(p) > 1 and p.strip(" ")]
        if len(blank) != 1 or min(blank) <= max(others, default=-1) or any(
                p.startswith("  ") and p.strip(" ") for p in words):
            return 0

        def pieces(n: int) -> list[int]:
            return self.merge(np.full(n, words[" "], np.int32), np.zeros(1, np.int64))[0].tolist()

        whole = [words[" " * most]]
        return most if all(pieces(most + k) == whole + pieces(k)
                           for k in range(1, 2 * most)) else 0

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The table row of each pair; the last row stands for pairs that never merge."""
        keys = left.astype(np.int64) * self._size + right
        keys[(left < 0) | (right < 0)] = -1
        place = np.searchsorted(self._keys, keys)
        return np.where(self._keys[place] == keys, place, len(self._keys) - 1)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the words ``symbols[starts[i]:starts[i + 1]]``; returns symbols and counts."""
        none = len(self._keys) - 1
        counts = np.diff(np.append(starts, len(symbols)))
        final, done = np.zeros(len(starts), np.int64), []
        word = np.arange(len(starts))
        pair = np.full(len(symbols), none)
        inner = np.ones(len(symbols), bool)
        inner[starts + counts - 1] = False
        at = np.flatnonzero(inner)
        pair[at] = self._lookup(symbols[at], symbols[at + 1])
        while len(word):
            rank = self._ranks[pair]
            best = np.minimum.reduceat(rank, starts)
            open_ = best != _NEVER
            if not open_.all():
                # Finished words leave the arrays.
                final[word[~open_]] = counts[~open_]
                stay = np.repeat(open_, counts)
                done.append((word[~open_], symbols[~stay]))
                symbols, pair, rank = symbols[stay], pair[stay], rank[stay]
                word, counts, best = word[open_], counts[open_], best[open_]
                starts = np.cumsum(counts) - counts
                if not len(word):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, counts))
            owner = np.searchsorted(starts, hits, "right") - 1
            # Of places that overlap, every second one merges, from the left.
            fresh = np.ones(len(hits), bool)
            fresh[1:] = np.diff(hits) > 1
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
            even = (np.arange(len(hits)) - first) % 2 == 0
            hits, owner = hits[even], owner[even]
            hits = hits[self._undisturbed(symbols, pair, hits, owner, best, starts, counts)]
            symbols[hits] = self._merged[pair[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            pair[hits] = pair[hits + 1]  # none if the word ends here
            counts = counts - np.bincount(np.searchsorted(starts, hits, "right") - 1,
                                          minlength=len(counts))
            starts = np.cumsum(counts) - counts
            moved = hits - np.arange(len(hits))
            symbols, pair = symbols[keep], pair[keep]
            # Only pairs beside a merged symbol are new.
            last = np.zeros(len(symbols), bool)
            last[starts + counts - 1] = True
            head = np.zeros(len(symbols), bool)
            head[starts] = True
            changed = np.concatenate([moved[~last[moved]], moved[~head[moved]] - 1])
            pair[moved[last[moved]]] = none
            pair[changed] = self._lookup(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, final
        words, parts = (np.concatenate(x) for x in zip(*done, strict=True))
        sizes = final[words]
        place = np.cumsum(final) - final
        out = np.empty(len(parts), np.int32)
        out[_spread(place[words], sizes)] = parts
        return out, final

    def _undisturbed(self, symbols, pair, hits, owner, best, starts, counts) -> np.ndarray:
        """Which of ``hits`` merge in this round.

        One after another, a merge may make a pair that comes before the word's next hit.
        The hits after such a merge wait.
        """
        several = np.zeros(len(hits), bool)
        several[1:] = owner[1:] == owner[:-1]
        followed = np.append(several[1:], False)
        stops = np.zeros(len(hits), bool)
        at = np.flatnonzero(followed)
        if not len(at):
            return ~stops
        merged = self._merged[pair[hits]]
        begin, end, i = starts[owner[at]], (starts + counts)[owner[at]], hits[at]
        beside = several[at] & (hits[at - 1] == i - 2)
        before = np.where(beside, merged[at - 1], symbols[np.maximum(i - 1, 0)])
        before = np.where(i > begin, before, -1)
        after = np.where(i + 2 < end, symbols[np.minimum(i + 2, len(symbols) - 1)], -1)
        sooner = np.minimum(self._ranks[self._lookup(before, merged[at])],
                            self._ranks[self._lookup(merged[at], after)])
        stops[at] = sooner <= best[owner[at]]
        total = np.cumsum(stops) - stops
        return total == np.repeat(total[~several], np.diff(np.append(np.flatnonzero(~several),
                                                                     len(hits))))

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word, one after another, and how many each has."""
        texts = next(slices(words, 1 << 62))[1]
        chars = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        leads = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        starts = leads[texts.offsets[:-1]]
        symbols = self._chars[chars]
        strange = symbols < 0
        symbols[strange] = -1 - chars[strange].astype(np.int32)
        beside = symbols[:-1].astype(np.int64) * self._size + symbols[1:]
        place = np.minimum(np.searchsorted(self._beside, beside), len(self._beside) - 1)
        opens = np.ones(len(chars), bool)
        opens[1:] = (self._beside[place] != beside) | strange[:-1] | strange[1:]
        opens[starts] = True
        if self._run:
            # Cut runs of spaces where one more follows a whole piece.
            blank = chars == _BLANK
            first = opens | ~np.insert(blank[:-1], 0, False)
            run = np.arange(len(chars)) - np.maximum.accumulate(np.where(
                first, np.arange(len(chars)), 0))
            opens |= blank & (run > 0) & (run % self._run == 0)
        cut = np.flatnonzero(opens)
        found, counts = self.merge(symbols, cut)
        strange = np.flatnonzero(found < 0)
        if len(strange):
            raw = [chr(-1 - c).encode() for c in found[strange].tolist()]
            width = np.ones(len(found), np.int64)
            width[strange] = [len(r) for r in raw]
            counts = np.add.reduceat(width, np.cumsum(counts) - counts)
            place = np.cumsum(width) - width
            found = np.repeat(found, width)
            found[_spread(place[strange], width[strange])] = self.byte_ids[
                np.frombuffer(b"".join(raw), np.uint8)]
        return found, np.add.reduceat(counts, np.searchsorted(cut, starts))

    def encode(self, column: pa.Array) -> pa.Array:
        """A list of ids for each text; null and empty texts have none."""
        column = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), SPACE, " ")
        lead = pc.if_else(pc.equal(pc.binary_length(column), 0), "", " ").cast(pa.large_string())
        _, texts = next(slices(pc.binary_join_element_wise(lead, column, pa.scalar("", lead.type)), 1 << 62))
        blank = texts.data == _BLANK
        begins = blank.copy()
        begins[1:] &= ~blank[:-1]
        begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        if not len(starts):
            return pa.array([[]] * len(column), pa.list_(pa.int32()))
        edges = np.append(starts, len(texts.data))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(edges), pa.py_buffer(texts.data)]).dictionary_encode()
        found, counts = self.encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        sizes = counts[codes]
        ids = found[_spread((np.cumsum(counts) - counts)[codes], sizes)]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        edges = sums[np.searchsorted(starts, texts.offsets)].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(edges), pa.array(ids))

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The text of each list of ids; a null list gives an empty text.

        Begin and end ids are left out.  Of what remains, bytes that are no valid UTF-8
        become one replacement character each.
        """
        ids = column.flatten().to_numpy(zero_copy_only=False)
        counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        lengths = self._lengths[ids]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        data = self._bytes[_spread(self._begins[ids], lengths)]
        ends = np.cumsum(counts)
        edges = sums[np.concatenate([[0], ends])]
        # The leading space belongs to the encoding, not to the text.
        loud = np.flatnonzero(~self._silent[ids])
        first = np.searchsorted(loud, ends - counts)
        first = loud[first[first < len(loud)]]
        held = np.searchsorted(ends, first, "right")
        led = first[(first >= (ends - counts)[held]) & self._led[ids[first]]]
        keep = np.ones(len(data), bool)
        keep[sums[led]] = False
        edges = edges - np.searchsorted(sums[np.unique(led)], edges)
        data = np.ascontiguousarray(data[keep])
        out = pa.Array.from_buffers(pa.large_binary(), len(column), [
            None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
        try:
            text = out.cast(pa.large_string())
        except pa.ArrowInvalid:
            text = pa.array([x.decode("utf-8", "fieldlens-each-byte") for x in out.to_pylist()],
                            pa.large_string())
        return text.cast(pa.string())


def read_model(path: str) -> bytes:
    """The model file at ``path`` on the driver."""
    with open(path, "rb") as file:
        return file.read()


def _pass_by(docs: DataFrame, model: bytes, source: str, target: str, kind: str,
             convert) -> DataFrame:
    """``docs`` with the new last column ``target``, made from ``source`` slice by slice."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = PieceModel(shared.value)
        for batch in batches:
            for first, last in _runs(batch.column(place)):
                part = batch.slice(first, last - first)
                made = convert(tables, part.column(place))
                yield pa.RecordBatch.from_arrays([*part.columns, made],
                                                 names=[*part.schema.names, target])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, `{target}` {kind}")


def _runs(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows that hold about ``_SLICE_BYTES`` together."""
    size = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
    sums = np.cumsum(pc.fill_null(size, 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(sums):
        before = sums[first - 1] if first else 0
        last = max(int(np.searchsorted(sums, before + _SLICE_BYTES, "right")), first + 1)
        yield first, last
        first = last


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text",
                  ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``ids_col``, without begin or end ids.

    ``model`` is the content of a SentencePiece BPE model file (see ``read_model``).  Null
    and empty texts have an empty list.  Rows that repeat are encoded each for itself.
    """
    if ids_col in docs.columns:
        raise ValueError(f"column {ids_col} exists already")
    return _pass_by(docs, model, text_col, ids_col, "array<int>",
                    lambda tables, column: tables.encode(column))


def decode_pieces(docs: DataFrame, model: bytes, ids_col: str = "piece_ids",
                  text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids of ``ids_col`` stand for in ``text_col``.

    Null and empty lists give an empty text.
    """
    if text_col in docs.columns:
        raise ValueError(f"column {text_col} exists already")
    return _pass_by(docs, model, ids_col, text_col, "string",
                    lambda tables, column: tables.decode(column))


def id_digests(docs: DataFrame, id_col: str, ids_col: str, text_col: str) -> DataFrame:
    """Count and digest of the ids of each row, and the digest of its text."""
    return docs.select(
        id_col, F.size(ids_col).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids_col, ","), 256).alias("ids_sha256"),
        F.sha2(text_col, 256).alias("decoded_sha256"))
