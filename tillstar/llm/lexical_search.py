"""Ranked search for many queries at once: accumulators for rare terms, skipping for common ones.

A document scores, for every query term it holds, the term's weight times a
saturating count that long documents must earn with more occurrences. All scores
are whole numbers, so ranks do not depend on how the documents are dealt.

Documents are first reduced to their counts of query terms, which are written
once. Each task then builds posting lists for a block of documents and answers all
queries over it. The short lists of a query, those of its rare terms, are summed
up whole into accumulators. These give a first threshold and then act as one more
list with a known highest score. Lists that together cannot reach the threshold
propose no documents; a document proposed by others is looked up in them only
while it can still reach the threshold. Documents that tie with it are kept, so
the result equals that of scoring everything.

Queries are taken from their table in passes of at most ``PASS_TERMS`` terms, which
bounds what is held beside a block. One query is never divided.

Terms are runs of ASCII letters and digits and of all other characters from U+0080
on; A to Z match a to z. Null and empty texts have no terms: such documents count
for nothing and such queries get no rows. Long texts are split piece by piece.
Repeated rows count as documents or queries of their own. Equal scores are ordered
by ascending id, null ids last. Empty tables give an empty result. Further columns
are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillstar.llm.tables import stored

TOP = 50
# Most distinct terms of the queries answered in one pass over the documents.
PASS_TERMS = 200_000
# Postings that a query's accumulators take from its shortest lists, as a share of the block's documents.
SHORT_SHARE = 0.1
# Bytes of a text split into terms at once.
PIECE = 1 << 20

# Turns bytes between terms into blanks and A to Z into a to z.
_SPLIT = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))


def term_pieces(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in lists of bounded size."""
    plain = (text or b"").translate(_SPLIT)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _query_passes(queries: DataFrame) -> Iterator[tuple[list, list[list[int]], dict[bytes, int]]]:
    """Queries in passes: their ids, their term numbers, and the number of every term of the pass."""
    ids, terms, numbers = [], [], {}
    for row in queries.toLocalIterator():
        own = {t for piece in term_pieces(row.text) for t in piece}
        if ids and len(own | numbers.keys()) > PASS_TERMS:
            yield ids, terms, numbers
            ids, terms, numbers = [], [], {}
        ids.append(row.id)
        terms.append(sorted(numbers.setdefault(t, len(numbers)) for t in own))
    if ids:
        yield ids, terms, numbers


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document with terms: ``id``, its number of terms, and the query terms in it with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, lengths, terms, counts = [], [], [], []
            for at, text in enumerate(batch.column("text")):
                found, length = Counter(), 0
                for piece in term_pieces(text.as_py()):
                    found.update(map(numbers.get, piece))
                    length += len(piece)
                if length:
                    found.pop(None, None)
                    held.append(at)
                    lengths.append(length)
                    terms.append(list(found))
                    counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(held, pa.int64())),
                    pa.array(lengths, pa.int64()),
                    pa.array(terms, pa.list_(pa.int32())),
                    pa.array(counts, pa.list_(pa.int64())),
                ],
                names=["id", "length", "terms", "counts"],
            )

    return docs.mapInArrow(count, "id long, length long, terms array<int>, counts array<long>")


class Best:
    """The highest-scoring documents found so far for one query."""

    def __init__(self, top: int):
        self.top = top
        self.scores, self.no_id, self.ids = np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)

    @property
    def threshold(self) -> int:
        """A document below this score cannot enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, no_id: np.ndarray, ids: np.ndarray) -> None:
        scores, no_id, ids = (np.concatenate(p) for p in ((self.scores, scores), (self.no_id, no_id), (self.ids, ids)))
        order = np.lexsort((ids, no_id, -scores))[: self.top]
        self.scores, self.no_id, self.ids = scores[order], no_id[order], ids[order]


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Posting lists added up into one, in document order."""
    docs, values = (np.concatenate(p) for p in zip(*lists))
    order = np.argsort(docs, kind="stable")
    docs, values = docs[order], values[order]
    starts = np.flatnonzero(np.diff(docs, prepend=-1))
    return docs[starts], np.add.reduceat(values, starts)


def best_matches(lists: list[tuple[np.ndarray, np.ndarray]], short: int, top: int, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``top`` of a block, with their whole scores.

    ``lists`` are the query's posting lists: ascending documents with positive
    scores. Leaves out only documents that score below ``threshold`` or below
    ``top`` others. ``short`` is how many postings the accumulators may take.
    """
    lists = sorted(lists, key=lambda p: len(p[0]))
    taken = max(1, int(np.searchsorted(np.cumsum([len(docs) for docs, _ in lists]), short, "right")))
    sums = _summed(lists[:taken])
    if len(sums[1]) >= top:
        threshold = max(threshold, int(np.partition(sums[1], -top)[-top]))
    ranked = sorted([sums, *lists[taken:]], key=lambda p: int(p[1].max()))
    reach = np.cumsum([int(values.max()) for _, values in ranked])
    # Documents found only in the lists before this one stay below the threshold.
    first = int(np.searchsorted(reach, threshold))
    if first == len(ranked):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    docs, scores = _summed(ranked[first:])
    for (held, values), rest in zip(ranked[:first][::-1], reach[:first][::-1]):
        open_ = scores + rest >= threshold
        docs, scores = docs[open_], scores[open_]
        at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        scores = scores + np.where(held[at] == docs, values[at], 0)
    reached = scores >= threshold
    return docs[reached], scores[reached]


def _answer(counted: DataFrame, queries: list[list[int]], weights: np.ndarray, documents: int, all_terms: int, top: int) -> DataFrame:
    """Every task's best documents per query: ``query, score, doc``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        for batch in batches:
            if not batch.num_rows:
                continue
            terms = batch.column("terms").flatten().to_numpy(zero_copy_only=False)
            count = batch.column("counts").flatten().to_numpy(zero_copy_only=False)
            held = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
            length = batch.column("length").to_numpy(zero_copy_only=False)
            norm = 50 + (50 * length * documents) // all_terms
            values = weights[terms] * ((1_000_000_000 * count) // (1000 * count + 20 * norm[held]))
            # Terms that nearly all documents hold may weigh nothing.
            order = np.argsort(terms, kind="stable")
            order = order[values[order] > 0]
            terms, held, values = terms[order], held[order], values[order]
            ends = np.searchsorted(terms, np.arange(len(weights) + 1))
            no_id = batch.column("id").is_null().to_numpy(zero_copy_only=False)
            ids = batch.column("id").fill_null(0).to_numpy(zero_copy_only=False)
            for query, found in zip(queries, best):
                lists = [(held[ends[t] : ends[t + 1]], values[ends[t] : ends[t + 1]]) for t in query if ends[t] < ends[t + 1]]
                if lists:
                    docs, scores = best_matches(lists, int(SHORT_SHARE * batch.num_rows), top, found.threshold)
                    found.add(scores, no_id[docs], ids[docs])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(b.scores) for b in best])),
                pa.array(np.concatenate([b.scores for b in best])),
                pa.array(np.concatenate([b.ids for b in best]), mask=np.concatenate([b.no_id for b in best])),
            ],
            names=["query", "score", "doc"],
        )

    return counted.mapInArrow(search, "query int, score long, doc long")


def _one_pass(spark: SparkSession, docs: DataFrame, query_ids: DataFrame, queries: list[list[int]], numbers: dict[bytes, int], top: int) -> DataFrame:
    counted = stored(_term_counts(docs, numbers))
    documents, all_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(numbers), np.int64)
    for term, n in holding.collect():
        weights[term] = term_weight(documents, n)
    found = _answer(counted, queries, weights, documents, max(all_terms, 1), top)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(query_ids), "query")


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP,
    doc_id: str = "doc_id",
    query_id: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """The ``top`` documents with a score above 0 for every query: ``query_id, rank, doc_id, score``.

    Document ids are whole numbers. Both tables hold their texts in ``text_column``.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id).alias("id"), F.encode(text_column, "UTF-8").alias("text"))
    read = docs.select(F.col(doc_id).cast("long").alias("id"), F.encode(text_column, "UTF-8").alias("text"))
    columns = [F.col("id").alias(query_id), "rank", F.col("doc").alias(doc_id), "score"]
    id_field = StructField("id", asked.schema["id"].dataType)
    schema = StructType([StructField("query", IntegerType()), id_field])
    result = spark.createDataFrame([], StructType([id_field])).select("id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc"), F.lit(0).cast("long").alias("score")).select(*columns)
    for ids, terms, numbers in _query_passes(asked):
        names = spark.createDataFrame(list(enumerate(ids)), schema)
        result = result.unionByName(_one_pass(spark, read, names, terms, numbers, top).select(*columns))
    return result
