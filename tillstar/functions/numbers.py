"""Column rules for numbers: parsing, rounding, weights, prices and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions import rules
from tillstar.functions.text import _col, matches_fully


def to_number(c: Column | str) -> Column:
    """Text to double; anything but a plain decimal number (see rules) is null.

    Special values such as ``NaN`` or ``inf`` are rejected, so the result is
    never NaN.
    """
    c = _col(c)
    return F.when(
        matches_fully(c, rules.NUMBER_PATTERN),
        F.trim(c).try_cast("double"),
    )


def to_integer(c: Column | str) -> Column:
    """Text to bigint by truncation toward zero; junk or overflow gives null."""
    return to_number(c).try_cast("bigint")


def round_half_even(x: Column, places: int) -> Column:
    """Rounds a double half to even at ``places`` decimals, as ``rint(x * 10^p) / 10^p``."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def whole_number_in_range(c: Column | str, lo: int, hi: int, parsed: Column | None = None) -> Column:
    """The original text when it reads as a whole number in ``[lo, hi]``, else null.

    ``parsed`` may pass ``to_number(c)`` computed earlier, to parse only once.
    """
    c = _col(c)
    n = to_number(c) if parsed is None else parsed
    return F.when((n == F.floor(n)) & n.between(lo, hi), c)


def whole_number(c: Column | str, parsed: Column | None = None) -> Column:
    """The integer a text reads as when it is a whole number, else null."""
    n = to_number(c) if parsed is None else parsed
    return F.when(n == F.floor(n), n.try_cast("int"))


def parse_price(c: Column | str, symbol: str = rules.PRICE_SYMBOL) -> Column:
    """Strips ``symbol`` from both ends, parses, rounds to 2 places as decimal(12,2)."""
    stripped = F.btrim(_col(c), F.lit(symbol))
    return round_half_even(to_number(stripped), 2).try_cast("decimal(12,2)")


def normalize_weight_kg(c: Column | str, ounce_kg: float = rules.OUNCE_KG) -> Column:
    """Converts a free-text weight to kilograms.

    The text is first cut after its first ``g``. Then the first rule that fits:
    ends ``kg``: the number itself; holds ``x`` and ends ``g``: a multipack,
    0.001 times the first and last space-separated tokens; ends ``g`` or
    ``ml``: times 0.001; ends ``oz``: times ``ounce_kg``; anything else null.
    The result is rounded half to even at 2 places.
    """
    c = _col(c)
    g_at = F.instr(c, "g")
    cut = F.when(g_at > 0, F.left(c, g_at)).otherwise(c)
    n = F.length(cut)

    def head(k: int) -> Column:
        return F.left(cut, n - F.lit(k))

    tokens = F.split(F.btrim(cut, F.lit("g")), " ")
    multipack = (
        F.lit(0.001) * to_number(F.element_at(tokens, 1)) * to_number(F.element_at(tokens, -1))
    )
    kg = (
        F.when(cut.endswith("kg"), to_number(head(2)))
        .when(cut.contains("x") & cut.endswith("g"), multipack)
        .when(cut.endswith("g"), F.lit(0.001) * to_number(head(1)))
        .when(cut.endswith("ml"), F.lit(0.001) * to_number(head(2)))
        .when(cut.endswith("oz"), F.lit(ounce_kg) * to_number(head(2)))
    )
    return round_half_even(kg, 2)


def weight_class(kg: Column | str, classes=rules.WEIGHT_CLASSES) -> Column:
    """Delivery class of a weight in kilograms; null stays null."""
    kg = _col(kg)
    out = None
    for label, upper in classes:
        cond = kg.isNotNull() if upper is None else kg < F.lit(upper)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def to_boolean(c: Column | str, yes: str, no: str) -> Column:
    """True for ``yes``, false for ``no``, null for anything else."""
    c = _col(c)
    return F.when(c == yes, F.lit(True)).when(c == no, F.lit(False))


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Revenue of one sale as an exact decimal; null if either side is null."""
    return _col(quantity).cast("decimal(20,0)") * _col(price)
