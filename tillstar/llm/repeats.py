"""Removes passages that occur more than once in a corpus, exactly and to the byte.

A byte is removed when a string of ``WINDOW`` bytes that covers it also begins
anywhere else. Sorting all suffixes would settle that, but only a few of them
matter, so buckets of suffixes are refined step by step:

* Every window picks one suffix inside it by content alone, so equal windows
  pick the same one. The first ``GRAM`` bytes of a picked suffix name its
  bucket. Suffixes alone in their bucket are done.
* The identifier of a longer string is made from two identifiers of half its
  length, its own and that at the later offset, and is reused for all lengths
  above. Refining a bucket means telling its members apart by identifiers at
  later offsets; Spark brings equal ones together.
* The windows that share a picked suffix are neighbours. A whole block of them
  is repeated when the text under all of them is; none is when the text common
  to all of them occurs once. Blocks that neither settles are cut into smaller
  ones, down to single windows.

Identifiers are 64-bit hashes. A passage shared by many documents is counted
before it is shuffled, and one occurrence stands for all in later steps.

Null, empty and short texts lose nothing. Rows are told apart by id and text, so
repeated and null ids are documents of their own, and a repeated row repeats all
its text. Long texts are examined in overlapping pieces, which bounds the memory of
a task. An empty table gives an empty result. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import stored

WINDOW = 200
GRAM = 32
# Windows per block in each refinement; the text common to a block must keep at least 128 bytes.
BLOCKS = (64, 8, 1)
# Bytes of text that a task examines at once; longer texts are cut.
JOINED = 1 << 20

ROW = "doc long, at int, first int, last int, weight int, core long, whole long"
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


def _paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One identifier for two."""
    mixed = (a * _A) ^ (b + _B)
    mixed ^= mixed >> _HALF
    mixed *= _C
    mixed ^= mixed >> _HALF
    return mixed


def identifiers(text: bytes) -> dict[int, np.ndarray]:
    """Identifiers of the strings of ``GRAM`` and 128 bytes at every offset, each from two of half the length."""
    found = np.frombuffer(text, np.uint8).astype(np.uint64)
    kept, length = {}, 1
    while length < 128:
        found = _paired(found[:-length], found[length:])
        length *= 2
        if length in (GRAM, 128):
            kept[length] = found
    return kept


def _windows(long: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Identifiers of the windows that begin at ``at``, which two strings of 128 bytes cover."""
    return _paired(long[at], long[at + WINDOW - 128])


def _block(long: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Identifiers of the text under all windows from ``first`` to ``last``, and of their places around ``at``."""
    places = _paired((at - first).astype(np.uint64), (at - last).astype(np.uint64))
    return _paired(_paired(_windows(long, first), _windows(long, last)), places)


def picked_suffixes(joined: bytes, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The suffixes that windows pick, each with its run of windows ``first`` to ``last``.

    ``joined`` are texts one after the other and ``ends`` where they end;
    windows lie within one text.
    """
    if len(joined) < WINDOW:
        return {k: np.zeros(0, np.int64) for k in ("at", "first", "last", "core", "whole")}
    ids = identifiers(joined)
    gram = ids[GRAM]
    # Smallest hash in the window, leftmost among equals: hash above, offset below.
    least, length, span = gram & ~_LOW | np.arange(len(gram), dtype=np.uint64), 1, WINDOW - GRAM + 1
    while 2 * length <= span:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    windows = len(joined) - WINDOW + 1
    least = np.minimum(least[:windows], least[span - length :][:windows])
    text_end = np.repeat(ends, np.diff(ends, prepend=0))[:windows]
    window = np.flatnonzero(np.arange(WINDOW, WINDOW + windows) <= text_end)
    pick = (least[window] & _LOW).astype(np.int64)
    begins = np.flatnonzero(np.diff(pick, prepend=-1))
    at, first = pick[begins], window[begins]
    last = window[np.append(begins[1:], len(pick))[: len(begins)] - 1]
    whole = _block(ids[128], at, first, last)
    return {"at": at, "first": first, "last": last, "core": gram[at].view(np.int64), "whole": whole.view(np.int64)}


def cut_blocks(joined: bytes, open_runs: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Cuts runs of windows, rows of ``at, first, last, weight``, into blocks of ``size`` counted from ``at``."""
    long = identifiers(joined)[128]
    at, first, last, weight = open_runs.T
    low, high = (at - last) // size, (at - first) // size
    n = high - low + 1
    run = np.repeat(np.arange(len(n)), n)
    block = low[run] + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    end = at[run] - block * size
    begin = end - size + 1
    core = _paired(long[end], long[begin + WINDOW - 128])
    first, last = np.maximum(begin, first[run]), np.minimum(end, last[run])
    whole = _block(long, at[run], first, last)
    return {
        "at": at[run], "first": first, "last": last, "weight": weight[run],
        "core": core.view(np.int64), "whole": whole.view(np.int64),
    }


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


@dataclass
class Piece:
    """Part of a document's text, from byte ``offset`` on, with the runs of windows to examine there."""

    doc: int
    offset: int
    text: bytes
    runs: np.ndarray | None = None


def window_pieces(doc: int, text: bytes, size: int) -> Iterator[Piece]:
    """Pieces that together hold every window of a text once."""
    for offset in range(0, max(1, len(text) - WINDOW + 1), size):
        yield Piece(doc, offset, text[offset : offset + size + WINDOW - 1])


def run_pieces(doc: int, text: bytes, runs: np.ndarray, size: int) -> Iterator[Piece]:
    """Pieces with the runs, rows of ``at, first, last, weight``, that begin in them."""
    part = runs[:, 1] // size
    for number in np.unique(part):
        own = runs[part == number]
        # Blocks reach past their run by less than the largest block.
        offset = max(0, int(own[:, :3].min()) - BLOCKS[0])
        yield Piece(doc, offset, text[offset : int(own[:, :3].max()) + WINDOW + BLOCKS[0]], own - [offset, offset, offset, 0])


def _joined(pieces: Iterator[Piece], most: int) -> Iterator[tuple[list[Piece], bytes, np.ndarray]]:
    """Pieces with their texts joined, about ``most`` bytes at a time, and where the texts end."""
    held, size = [], 0
    for piece in pieces:
        if held and size + len(piece.text) > most:
            yield held, b"".join(p.text for p in held), np.cumsum([len(p.text) for p in held])
            held, size = [], 0
        held.append(piece)
        size += len(piece.text)
    if held:
        yield held, b"".join(p.text for p in held), np.cumsum([len(p.text) for p in held])


def _rows(pieces: list[Piece], ends: np.ndarray, found: dict[str, np.ndarray]) -> pd.DataFrame:
    """Found runs with their document and offsets within its text."""
    piece = np.searchsorted(ends, found["first"], side="right")
    shift = np.array([p.offset for p in pieces]) - np.concatenate(([0], ends[:-1]))
    local = {k: found[k] + shift[piece] for k in ("at", "first", "last")}
    doc = np.array([p.doc for p in pieces], np.int64)[piece]
    return pd.DataFrame({"doc": doc, "weight": 1, **found, **local})[_COLUMNS]


_RUN = ["at", "first", "last", "weight"]
_COLUMNS = ["doc", "at", "first", "last", "weight", "core", "whole"]


def _settle(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated runs of ``rows``, and one occurrence of every run that needs smaller blocks."""
    one = F.struct("doc", "at", "first", "last")
    kinds = stored(rows.groupBy("core", "whole").agg(F.sum("weight").alias("n"), F.min(one).alias("one")))
    repeated = rows.join(kinds.filter("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    unsettled = kinds.join(stored(mixed.filter("kinds > 1 and least = 1").select("core")), "core", "left_semi")
    return (
        stored(repeated.select("doc", "first", "last")),
        stored(unsettled.select("one.*", F.least("n", F.lit(2)).cast("int").alias("weight"))),
    )


def row_key(doc_id: Column, text: Column) -> Column:
    """Names a document by its id and text; only repeated rows share a name."""
    return F.xxhash64(doc_id, F.coalesce(text, F.lit("")))


def repeated_runs(docs: DataFrame, piece_bytes: int = JOINED) -> tuple[DataFrame, DataFrame]:
    """Runs of repeated windows, ``doc, first, last``, and all documents that may hold one, with their key ``doc``."""

    def pick(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = ((doc, _encoded(text)) for doc, text in zip(frame["doc"], frame["text"]))
            pieces = (p for doc, text in texts for p in window_pieces(doc, text, piece_bytes))
            for part, joined, ends in _joined(pieces, piece_bytes):
                yield _rows(part, ends, picked_suffixes(joined, ends))

    texts = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc"), "doc_id", "text")
    picked = stored(texts.select("doc", "text").mapInPandas(pick, ROW))
    shared = picked.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core")
    rows = stored(picked.join(stored(shared), "core", "left_semi"))
    texts = stored(texts.join(stored(rows.select("doc").distinct()), "doc", "left_semi"))
    found, unsettled = _settle(rows)
    for size in BLOCKS:

        def cut(frames: Iterator[pd.DataFrame], size: int = size) -> Iterator[pd.DataFrame]:
            for frame in frames:
                tables = (np.stack(columns, axis=1).astype(np.int64) for columns in zip(*[frame[c] for c in _RUN]))
                texts = ((doc, _encoded(text), runs) for doc, text, runs in zip(frame["doc"], frame["text"], tables))
                pieces = (p for doc, text, runs in texts for p in run_pieces(doc, text, runs, piece_bytes))
                for part, joined, ends in _joined(pieces, piece_bytes):
                    starts = np.concatenate(([0], ends[:-1]))
                    table = np.concatenate([p.runs + [start, start, start, 0] for p, start in zip(part, starts)])
                    yield _rows(part, ends, cut_blocks(joined, table, size))

        runs = unsettled.groupBy("doc").agg(F.collect_set(F.struct(*_RUN)).alias("runs"))
        runs = runs.select("doc", *[F.col(f"runs.{c}").alias(c) for c in _RUN])
        rows = stored(texts.select("doc", "text").join(runs, "doc").mapInPandas(cut, ROW))
        more, unsettled = _settle(rows)
        found = found.unionByName(more)
    return found, texts


def covered(runs: np.ndarray) -> np.ndarray:
    """The byte ranges under runs of windows, rows of ``first, last``: sorted, apart, ends exclusive."""
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    ends = np.maximum.accumulate(runs[:, 1] + WINDOW)
    opens = np.concatenate(([True], runs[1:, 0] > ends[:-1]))
    return np.stack((runs[opens, 0], ends[np.append(np.flatnonzero(opens)[1:] - 1, len(ends) - 1)]), axis=1)


def without_repeats(docs: DataFrame, piece_bytes: int = JOINED) -> DataFrame:
    """Documents that lose bytes, a row for each of their rows: ``doc, doc_id, spans, kept``.

    ``doc`` is their ``row_key``. ``spans`` are the removed byte ranges, maximal
    and in order; ``kept`` are the remaining bytes, which may begin or end inside
    a character. A task examines about ``piece_bytes`` of text at a time.
    """
    found, texts = repeated_runs(docs, piece_bytes)

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text, first, last in zip(frame["text"], frame["first"], frame["last"]):
                text, spans = _encoded(text), covered(np.stack((first, last), axis=1).astype(np.int64))
                edges = [0, *spans.ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append(([{"start": a, "end": b} for a, b in spans.tolist()], kept))
            changed = pd.DataFrame(out, columns=["spans", "kept"], index=frame.index)
            yield pd.concat((frame[["doc", "doc_id"]], changed), axis=1)

    runs = found.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    runs = runs.select("doc", F.col("runs.first").alias("first"), F.col("runs.last").alias("last"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(runs, "doc").mapInPandas(
        remove, f"doc long, doc_id {kind}, spans array<struct<start:long,end:long>>, kept binary"
    )
