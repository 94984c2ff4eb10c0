"""Byte-level BPE encoding and decoding with forced-boundary splitting.

A vocabulary fixes which byte pairs can ever lie inside a token. Any other pair
of neighbouring bytes marks a certain cut: no token spans it. A text is split at
all certain cuts at once, each fragment is encoded on its own, and the results
are joined. Fragments are mostly single words, so workers remember their tokens.

Vocabulary files are the JSON form of byte-level BPE tokenizers, without
normaliser. They are read once by the calling program and broadcast, so workers
need no copy. Null texts are encoded as empty texts, which have no tokens.
"""

from __future__ import annotations

import heapq
import json
import struct
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StringType, StructField, StructType

# How byte-level vocabularies split text into words before merging.
WORD = r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Fragments remembered with their tokens by each worker.
REMEMBERED = 250_000
# Longer words are merged one by one, and fragments as long are not remembered.
LONG_WORD = 48
# Words merged side by side.
TOGETHER = 4096
# Bytes of a column that a worker encodes or decodes at once, unless one row is longer.
SLICE_BYTES = 1 << 20
# Fragments or token ids of a long text that are Python objects at the same time.
PIECES = 1 << 16
# Ranks above every merge, and an id that fills up short words; no merge has it.
_NO_MERGE = 1 << 62
_FILLER = (1 << 30) - 1


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as one visible letter; bytes without one get the letters from 256 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe(dict):
    """A vocabulary with its merge rules; as a mapping, the tokens of each fragment met so far.

    Values are token ids packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.definition = definition

    def __reduce__(self):
        return ByteBpe, (self.definition,)

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of every token id."""
        spec, byte = json.loads(self.definition), _byte_of_letter()
        found = {i: bytes(byte[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        found |= {x["id"]: x["content"].encode() for x in spec["added_tokens"]}
        return [found.get(i, b"") for i in range(max(found) + 1)]

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """For each pair of token ids that merges: its rank, and in the lower 32 bits the merged id."""
        model = json.loads(self.definition)["model"]
        ids = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        return {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(pairs)}

    @cached_property
    def sorted_merges(self) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of ``merges`` as first << 32 | second in ascending order, and their values."""
        pairs = np.array([a << 32 | b for a, b in self.merges] + [_NO_MERGE])
        order = np.argsort(pairs)
        return pairs[order], np.array([*self.merges.values(), _NO_MERGE])[order]

    @cached_property
    def first_ids(self) -> np.ndarray:
        """The token id of every single byte."""
        byte, ids = _byte_of_letter(), json.loads(self.definition)["model"]["vocab"]
        return np.array([ids[c] for c, _ in sorted(byte.items(), key=lambda x: x[1])])

    @cached_property
    def letter_merges(self) -> np.ndarray:
        """The values of ``merges`` for every pair of bytes."""
        return self._merge_pairs(self.first_ids[:, None], self.first_ids[None, :])

    @cached_property
    def cuts(self) -> np.ndarray:
        """For every pair of bytes, as first * 256 + second, whether a text may be split between them.

        The pair never occurs inside a token, and the pattern for words starts
        afresh there: after an ASCII letter or digit, or where a blank follows
        another character.
        """
        blanks = list(b" \t\n\v\f\r")
        cut = np.zeros((256, 256), bool)
        cut[:, blanks] = True
        cut[blanks] = False
        cut[[b for b in range(128) if chr(b).isalnum()]] = True
        for token in self.tokens:
            for first, second in zip(token, token[1:]):
                cut[first, second] = False
        return cut.ravel()

    @cached_property
    def special(self) -> regex.Pattern | None:
        """Matches the texts of added tokens, which are never split or merged."""
        added = sorted((x["content"].encode() for x in json.loads(self.definition)["added_tokens"]), key=len, reverse=True)
        return regex.compile(b"|".join(map(regex.escape, added))) if added else None

    @cached_property
    def special_ids(self) -> dict[bytes, bytes]:
        return {x["content"].encode(): struct.pack("<I", x["id"]) for x in json.loads(self.definition)["added_tokens"]}

    @cached_property
    def word(self) -> regex.Pattern:
        return regex.compile(WORD)

    def fragment_ends(self, texts: list[bytes]) -> np.ndarray:
        """Where the fragments of the joined texts end: at certain cuts, added tokens and ends of texts."""
        codes = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint16)
        ends = np.zeros(len(codes) + 1, bool)
        ends[1:-1] = self.cuts[codes[:-1] << 8 | codes[1:]]
        start = 0
        for text in texts:
            for match in self.special.finditer(text) if self.special else ():
                ends[start + match.start() : start + match.end()] = False
                ends[[start + match.start(), start + match.end()]] = True
            start += len(text)
            ends[start] = True
        ends[0] = False
        return np.flatnonzero(ends)

    def _merge_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The values of ``merges`` for pairs of token ids."""
        pairs, values = self.sorted_merges
        wanted = first << 32 | second
        at = np.searchsorted(pairs, wanted)
        return np.where(pairs[at] == wanted, values[at], _NO_MERGE)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of words, merged side by side.

        Each step applies to every word its lowest-ranked merge, leftmost
        first, until no word has one left.
        """
        sizes = np.fromiter(map(len, words), int, len(words))
        width = int(sizes.max()) + 1
        letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        # No pair with the filler merges.
        ids = np.where(columns < sizes[:, None], self.first_ids[letters], _FILLER)
        found = self.letter_merges[letters[:, :-1], letters[:, 1:]]
        found[columns[1:] >= sizes[:, None]] = _NO_MERGE
        done, rows = ids.copy(), np.arange(len(words))
        while True:
            at = found.argmin(axis=1)
            best = found[np.arange(len(at)), at]
            left = best != _NO_MERGE
            done[rows[~left]] = ids[~left]
            if not left.any():
                break
            rows, ids, found, at, best = rows[left], ids[left], found[left], at[left], best[left]
            each = np.arange(len(at))
            # Everything after the merged pair moves up by one.
            later = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids = np.take_along_axis(ids, later, axis=1)
            ids[each, at] = best & 0xFFFFFFFF
            found = np.take_along_axis(found, np.minimum(later[:, :-1], width - 2), axis=1)
            found[each, at] = self._merge_pairs(ids[each, at], ids[each, at + 1])
            before = np.maximum(at - 1, 0)
            found[each, before] = self._merge_pairs(ids[each, before], ids[each, before + 1])
        real = done != _FILLER
        packed, ends = done[real].astype("<u4").tobytes(), (4 * real.sum(axis=1).cumsum()).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes) -> bytes:
        """The same result for one word in n log n steps: a heap of candidate merges over a linked list."""
        ids = self.first_ids[np.frombuffer(word, np.uint8)].tolist()
        n, find = len(ids), self.merges.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(found, i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if (found := find(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            found, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = found & 0xFFFFFFFF, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (found := find((ids[a], ids[b]))) is not None:
                    heapq.heappush(heap, (found, a, (ids[a], ids[b])))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _remember(self, fragments: set[bytes]) -> set[bytes]:
        """Encodes new fragments and their words; returns those too long to be kept for other texts."""
        plain = [f for f in fragments if f.removeprefix(b" ").isalpha()]  # One word of ASCII letters each.
        mixed = {f: [w.encode() for w in self.word.findall(f.decode())] for f in fragments.difference(plain)}
        words = sorted(set(plain).union(*mixed.values()).difference(self), key=len)
        short = bisect_right(words, LONG_WORD, key=len)
        for at in range(0, short, TOGETHER):
            together = words[at : min(at + TOGETHER, short)]
            self.update(zip(together, self._merge(together)))
        self.update((w, self._merge_long(w)) for w in words[short:])
        self.update([(f, b"".join(map(self.__getitem__, ws))) for f, ws in mixed.items()])
        return {*words[short:], *(f for f in mixed if len(f) > LONG_WORD)}

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts end to end, and where those of each text end.

        Texts of added tokens become those tokens.
        """
        coded = [(t or "").encode() for t in texts]
        joined, ends = b"".join(coded), self.fragment_ends(coded)
        packed, counts, start = [], [np.zeros(1, int)], 0
        for first in range(0, len(ends), PIECES):
            stops = ends[first : first + PIECES].tolist()
            fragments = [joined[a:b] for a, b in zip([start, *stops], stops)]
            start = stops[-1]
            if len(self) >= REMEMBERED or not self:
                self.clear()
                self.update(self.special_ids)
            passing = self._remember(set(fragments).difference(self))
            found = list(map(self.__getitem__, fragments))
            packed.append(b"".join(found))
            counts.append(np.fromiter(map(len, found), int, len(found)) // 4)
            for fragment in passing:
                del self[fragment]
        tokens = np.concatenate(counts).cumsum()
        text_ends = np.cumsum([len(t) for t in coded], dtype=int)
        return np.frombuffer(b"".join(packed), "<u4"), tokens[np.searchsorted(ends, text_ends, side="right")]

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of a text."""
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray | None) -> str:
        """The text of token ids; bytes that are not valid UTF-8 become replacement characters."""
        ids = np.zeros(0, np.uint32) if ids is None else ids
        pieces = (ids[at : at + PIECES].tolist() for at in range(0, len(ids), PIECES))
        return b"".join(b"".join(map(self.tokens.__getitem__, piece)) for piece in pieces).decode("utf-8", "replace")


def load_tokenizer(path: str) -> ByteBpe:
    """Reads a vocabulary file on the calling machine."""
    with open(path, encoding="utf-8") as file:
        return ByteBpe(file.read())


def _slices(batch: pa.RecordBatch, source: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold about ``SLICE_BYTES`` of ``source``, so that long texts never pile up."""
    column = batch.column(source)
    items = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
    ends = np.cumsum(pc.fill_null(items, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def _with_columns(
    df: DataFrame, source: str, out: dict[str, DataType], make: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """Adds the columns ``out``, made together from ``source``; columns of their names are replaced."""
    kept = [c for c in df.columns if c not in out]
    schema = StructType([*df.select(*kept).schema.fields, *(StructField(name, kind) for name, kind in out.items())])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, source):
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *make(part.column(source))], names=[*kept, *out])

    return df.mapInArrow(extend, schema)


def encode_texts(
    df: DataFrame, tokenizer: ByteBpe, text: str = "text", out: str = "ids", decoded: str | None = None, packed: bool = False
) -> DataFrame:
    """Adds the token ids of a text column as an array of integers; a column named ``out`` is replaced.

    With ``packed`` the ids are binary instead: little-endian unsigned 32-bit
    integers, as training readers map them into memory. ``decoded`` names a
    further column for the text that the ids decode to; the worker that encodes
    a text also decodes it, so both share one vocabulary in memory.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    columns = {out: BinaryType() if packed else ArrayType(IntegerType())} | ({decoded: StringType()} if decoded else {})

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, ends = shared.value.encode_all(texts.to_pylist())
        bounds = np.append(0, ends).astype(np.int32)
        each = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        if packed:
            made = pa.array([i.tobytes() for i in each], pa.binary())
        else:
            made = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.view(np.int32)))
        return [made, pa.array(map(shared.value.decode, each), pa.string())] if decoded else [made]

    return _with_columns(df, text, columns, encode)


def decode_ids(df: DataFrame, tokenizer: ByteBpe, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Adds the text of a column of token ids; null ids give an empty text and a column named ``out`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batch: pa.Array) -> list[pa.Array]:
        texts = [shared.value.decode(None if x.values is None else x.values.to_numpy()) for x in batch]
        return [pa.array(texts, pa.string())]

    return _with_columns(df, ids, {out: StringType()}, decode)
