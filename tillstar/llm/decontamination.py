"""Finds benchmark items inside training documents.

An item counts as leaked when a document holds at least ``threshold`` of the
item's distinct five-word shingles, however long the document is.

The search keeps a MinHash sketch of every item: of its shingles that the fewest
items share, those with the smallest hashes. A phrase that many items open with
thus does not make every document that has it a candidate for all of them. Items
are partitioned by size, and the sketch length of a partition follows from its
largest size, so that a document which misses at most ``1 - threshold`` of an
item's shingles still holds one of the sketch. No leak is lost to chance.
Documents sharing a sketch hash with an item are candidates and are verified on
the shingles themselves.

Words are runs of letters and digits in lower case. An item of fewer than five
words is one shorter shingle, and documents are also searched for runs of the
lengths that such items have; texts without words hold no shingle and match
nothing. Long texts are searched whole. Repeated rows of an id count as one
document or item with all their shingles; rows without an id take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstar.llm.tables import stored, with_window_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _runs(words: str, size: int) -> Column:
    """Every run of ``size`` words as text; null where a text has fewer."""
    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.array_join(F.slice(words, i, size), " ")
    )
    return F.when(F.size(words) >= size, runs)


def _item_shingles(words: str, size: int) -> Column:
    """Every run of ``size`` words as text, or all words of a shorter text."""
    whole = F.when(F.size(words) > 0, F.array(F.array_join(words, " ")))
    return F.coalesce(_runs(words, size), whole)


def _with_run_hashes(texts: DataFrame, sizes: list[int]) -> tuple[DataFrame, list[Column]]:
    """Rows with ``words`` and the hashes of their runs of each size; null where a text has fewer words."""
    for size in sizes:
        texts = with_window_hashes(texts, "words", size, f"runs{size}")
    return texts, [F.col(f"runs{size}") for size in sizes]


def _together(runs: list[Column], kind: str) -> Column:
    """The runs of all sizes in one array."""
    return F.concat(*[F.coalesce(r, F.array().cast(f"array<{kind}>")) for r in runs])


def item_sketches(items: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The sketch of every item, from rows of ``item_id, words``: rows of ``item_id, h``."""
    texts, runs = _with_run_hashes(items, list(range(shingle_words, 0, -1)))
    # The longest runs that a short item has are the item itself.
    hashed = texts.select("item_id", F.explode(F.coalesce(*runs)).alias("h")).distinct()
    sized = hashed.join(hashed.groupBy("item_id").agg(F.count("*").alias("size")), "item_id")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("size")))
    length = F.floor(largest * (1 - threshold) + 1e-9) + 1
    sharing = hashed.groupBy("h").agg(F.count("*").alias("items"))
    order = Window.partitionBy("item_id").orderBy("items", "h")
    ranked = sized.join(sharing, "h").select(
        "item_id", "h", F.row_number().over(order).alias("place"), length.alias("length")
    )
    return ranked.filter(F.col("place") <= F.col("length")).select("item_id", "h")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Pairs of a document and a benchmark item it contains: ``doc_id, item_id, containment``."""
    texts = docs.select(F.col(id_col).alias("doc_id"), "text").filter(F.col("doc_id").isNotNull())
    texts = texts.select("doc_id", _words(F.col("text")).alias("words"))
    tests = benchmark.filter(F.col("item_id").isNotNull()).select("item_id", _words(F.col("text")).alias("words"))
    items = stored(tests.select("item_id", F.explode(_item_shingles("words", shingle_words)).alias("shingle")).distinct())
    short = tests.select(F.size("words").alias("n")).filter(F.col("n").between(1, shingle_words - 1)).distinct()
    sizes = [shingle_words, *sorted(r["n"] for r in short.collect())]
    hashed, runs = _with_run_hashes(texts, sizes)
    candidates = stored(
        hashed.select("doc_id", F.explode(_together(runs, "bigint")).alias("h"))
        .join(stored(item_sketches(tests, threshold, shingle_words)), "h")
        .select("doc_id", "item_id")
        .distinct()
    )
    present = (
        texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", F.explode(F.array_distinct(_together([_runs("words", n) for n in sizes], "string"))).alias("shingle"))
        .join(items.select("shingle").distinct(), "shingle", "left_semi")
    )
    held = (
        candidates.join(items, "item_id")
        .join(present, ["doc_id", "shingle"])
        .groupBy("doc_id", "item_id")
        .agg(F.countDistinct("shingle").alias("held"))
    )
    totals = items.groupBy("item_id").agg(F.count("*").alias("size"))
    return (
        held.join(totals, "item_id")
        .select("doc_id", "item_id", (F.col("held") / F.col("size")).alias("containment"))
        .filter(F.col("containment") >= threshold)
    )
