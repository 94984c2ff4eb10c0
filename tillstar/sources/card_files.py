"""Card register CSV files, held as one row per text line.

Each file has a title line, then a header whose first field is a blank-headed
row number, then one card per line. Lines are parsed in parallel with Spark's
own CSV parser (``from_csv``); no file is ever read by one process alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import rules

CARD_COLUMNS = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]

# Line kinds of a card file.
HEADER = "header"
BAD_LINE = "bad_line"
RECORD = "record"


def field_count(line: Column) -> Column:
    """Number of comma-separated fields of a CSV line, commas inside quotes ignored."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + F.lit(1)


def classify_lines(
    lines: DataFrame, title_lines: int = 1, columns: list[str] = CARD_COLUMNS, index_column: bool = True
) -> DataFrame:
    """Adds ``line_kind``: header (title and header lines), bad_line or record.

    A bad line is empty or has more fields than the header; shorter lines are
    records whose missing fields read as null.
    """
    expected = len(columns) + (1 if index_column else 0)
    line = F.col("line")
    kind = (
        F.when(F.col("line_no") <= title_lines + 1, F.lit(HEADER))
        .when((line == "") | (field_count(line) > expected), F.lit(BAD_LINE))
        .otherwise(F.lit(RECORD))
    )
    return lines.withColumn("line_kind", kind)


def parse_fields(line: Column, columns: list[str] = CARD_COLUMNS, index_column: bool = True) -> Column:
    """Parses one CSV line into a struct of text fields (double-quote quoting)."""
    names = (["_row_number"] if index_column else []) + columns
    ddl = ", ".join(f"`{n}` string" for n in names)
    return F.from_csv(line, ddl, {"escape": '"', "mode": "PERMISSIVE"})


def card_records(lines: DataFrame, title_lines: int = 1, keep_lineage: bool = False) -> DataFrame:
    """Card records of every file: the declared all-text columns, NA tokens as null.

    Title, header, empty and over-long lines are skipped. With ``keep_lineage``
    the result also carries ``file_name``, ``line_no`` and ``line``.
    """
    classified = classify_lines(lines, title_lines).filter(F.col("line_kind") == RECORD)
    parsed = classified.withColumn("_fields", parse_fields(F.col("line")))
    na = rules.NA_TOKENS
    cols = [
        F.when(~F.col(f"_fields.{c}").isin(na), F.col(f"_fields.{c}")).alias(c) for c in CARD_COLUMNS
    ]
    lineage = [F.col("file_name"), F.col("line_no"), F.col("line")] if keep_lineage else []
    return parsed.select(*lineage, *cols)
