"""Column rules for text cells.

Each function maps a Column to a Column and compiles to native Spark
expressions, so the rules run inside whole-stage code generation.
A failed check nulls the cell; whether the row survives is decided later by
the table job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_fully(c: Column | str, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (no trailing newline allowed)."""
    return _col(c).rlike(f"^(?:{pattern})\\z")


def keep_if_in(c: Column | str, allowed: Iterable[str]) -> Column:
    """The value when it is exactly one of ``allowed`` (case-sensitive), else null."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c)


def keep_if_matches(c: Column | str, pattern: str) -> Column:
    """The value when it matches ``pattern`` as a whole, else null."""
    c = _col(c)
    return F.when(matches_fully(c, pattern), c)


def packed_uuid(c: Column | str) -> Column:
    """A valid uuid as its 16 bytes, which move between tasks at less than half the size of the text."""
    return F.unhex(F.translate(_col(c), "-", ""))


def uuid_text(c: Column | str) -> Column:
    """The uuid that ``packed_uuid`` packed."""
    digits = F.lower(F.hex(_col(c)))
    parts = [F.substring(digits, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(parts[0], *[x for part in parts[1:] for x in (F.lit("-"), part)])


def null_if_contains(c: Column | str, pattern: str) -> Column:
    """Null when ``pattern`` occurs anywhere in the value; the cell is not stripped."""
    c = _col(c)
    return F.when(~c.rlike(pattern), c)


def keep_if_length(c: Column | str, lo: int, hi: int) -> Column:
    """The value when its length in characters lies in ``[lo, hi]``, else null."""
    c = _col(c)
    return F.when(F.length(c).between(lo, hi), c)


def digits_only(c: Column | str) -> Column:
    """Deletes every character that is not a Unicode decimal digit."""
    return F.regexp_replace(_col(c), r"[^\p{Nd}]", "")


def normalize_phone(c: Column | str) -> Column:
    """Digits only, the last ten of them, then leading zeros removed (may be empty)."""
    last_ten = F.right(digits_only(c), F.lit(10))
    return F.regexp_replace(last_ten, "^0+", "")


def remap_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replaces exact values by their repairs; other values pass unchanged."""
    c = _col(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == old, F.lit(new)).otherwise(out)
    return out


def canonicalize_by_substring(c: Column | str, labels: Iterable[str]) -> Column:
    """The value when it is exactly a label, else the first label it contains, else null."""
    c = _col(c)
    labels = list(labels)
    return F.coalesce(
        F.when(c.isin(labels), c),
        *[F.when(c.contains(label), F.lit(label)) for label in labels],
    )


def null_if_single_token(c: Column | str) -> Column:
    """Null when the value is exactly one white-space separated word."""
    c = _col(c)
    return F.when(~c.rlike(r"^(?U)\s*\S+\s*\z"), c)


def null_sentinels(
    df: DataFrame, tokens: Iterable[str], columns: Iterable[str] | None = None
) -> DataFrame:
    """Nulls every string cell equal to one of ``tokens``; other columns pass.

    ``columns`` limits the rule to those columns (default: all string columns).
    """
    tokens = list(tokens)
    chosen = set(columns) if columns is not None else None
    return df.withColumns(
        {
            f.name: F.when(~F.col(f.name).isin(tokens), F.col(f.name))
            for f in df.schema.fields
            if isinstance(f.dataType, StringType) and (chosen is None or f.name in chosen)
        }
    )


def label_by_prefix(
    c: Column | str, prefix: str, hit: str, miss: str, on_null: str | None = None
) -> Column:
    """``hit`` when the value starts with ``prefix`` (case-sensitive), else ``miss``.

    A null value gives ``on_null``.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(on_null).cast("string"))
        .when(c.startswith(prefix), F.lit(hit))
        .otherwise(F.lit(miss))
    )
