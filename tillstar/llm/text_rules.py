"""Quality rules: measures of a text and a table of limits, evaluated as plain Spark columns.

Every measure is a built-in expression over one document, so judging a corpus
is a single projection without a shuffle. Empty and null texts have no words
and fail the length rule. Repeated documents are judged alike, each on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import BLANKS, split_words, with_window_hashes

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be at by this are from or an not have has "
    "le la les de des du et un une est en que qui dans pour sur pas par avec au "
    "der die das und ist von zu den mit ein eine nicht sich auf für im dem "
    "el los las y del se por con para al lo su como es son"
).split()


@dataclass(frozen=True)
class Limit:
    """A document passes when the measure lies between ``low`` and ``high``, both included."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


# Limits on ratios that ordinary prose meets in all four languages.
LIMITS = (
    Limit("mean_word_chars", 2.0, 15.0),
    Limit("symbols_per_word", high=0.3),
    Limit("stop_word_share", low=0.02),
    Limit("dup_line_share", high=0.5),
    Limit("capital_share", high=0.6),
)


def _covered_words(starts: Column) -> Column:
    """Words covered by the windows that begin at the given sorted positions."""
    none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        starts,
        none,
        lambda seen, at: F.struct(
            (seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last")
        ),
        lambda seen: seen["n"],
    )


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and ratios per document: the id and one column per measure.

    ``n_repeat_words`` counts the words inside eight-word windows that occur
    twice or more in the text. Windows are compared by a 64-bit hash; only
    texts that do hold a repeated window sort their windows to find them.
    """
    text = F.col("text")
    base = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = base.select(
        "id",
        "text",
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"),
    )
    hashed = with_window_hashes(split, "words", WINDOW, "windows").select(
        "id",
        F.size("words").alias("n_words"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS + [w.capitalize() for w in STOP_WORDS]))).alias("n_stop"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        "windows",
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn(
        "windows",
        F.when(
            repeats,
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.cast("int").alias("at")))),
        ),
    )
    twice = F.filter(
        "windows",
        lambda x, i: F.coalesce(F.get("windows", i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("windows", i + 1)["h"] == x["h"], F.lit(False)),
    )
    counted = ordered.withColumn(
        "n_repeat_words",
        F.when(F.col("windows").isNull(), 0).otherwise(
            _covered_words(F.array_sort(F.transform(twice, lambda x: x["at"])))
        ),
    )
    words = F.greatest(F.col("n_words"), F.lit(1))
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select(
        F.col("id").alias(id_col),
        *[F.col(c).cast("long").alias(c) for c in longs],
        (F.col("word_chars") / words).alias("mean_word_chars"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_stop") / words).alias("stop_word_share"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("dup_line_share"),
        (F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))).alias("capital_share"),
    )


def judge_texts(
    docs: DataFrame, limits: tuple[Limit, ...] = LIMITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Measures plus verdicts per document.

    ``base_failed`` marks texts under 20 words or with over 30% of their words
    in repeated windows; ``failed_limits`` names the measures out of range;
    ``kept`` is true when neither applies.
    """
    measured = measure_texts(docs, id_col, text_col)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    broken = [
        F.when(~F.col(x.measure).between(F.lit(x.low), F.lit(x.high)), F.lit(x.measure)) for x in limits
    ]
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return measured.select(
        "*",
        base_failed.alias("base_failed"),
        failed.alias("failed_limits"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
    )
