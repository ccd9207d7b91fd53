"""Column expressions for text normalisation and code handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that stand for "missing" in the raw feed (compared after trimming).
NULL_TOKENS = ["", "\\N", "NA"]

# Characters trimmed from both ends of text: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# Mega-types of ship-type codes: inclusive code range and name.
MEGA_TYPES = [(60, 69, "Passenger"), (70, 79, "Cargo"), (80, 89, "Tanker")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim surrounding white space; the null tokens become null."""
    t = F.trim(_col(c), F.lit(WHITE_SPACE))
    return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def digits_to_int(c) -> Column:
    """An int when the cleaned text is 1 to 9 ASCII digits, else null."""
    t = clean_text(c)
    return F.when(t.rlike("^[0-9]{1,9}$"), t.cast("int"))


def pad_mmsi(c) -> Column:
    """Vessel key as text: the integer left-padded with zeros to 9 characters.

    Longer numbers are kept whole (``lpad`` alone would cut them).
    """
    s = _col(c).cast("string")
    return F.when(F.length(s) >= 9, s).otherwise(F.lpad(s, 9, "0"))


def mega_type(c="vessel_type", other: str | None = None) -> Column:
    """Passenger, Cargo or Tanker from a ship-type code; others null (or ``other``)."""
    code = _col(c)
    expr = None
    for lo, hi, name in MEGA_TYPES:
        cond = code.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if other is not None:
        expr = expr.when(code.isNotNull(), F.lit(other))
    return expr


def type_tens(c="vessel_type") -> Column:
    """60-69 -> 60, 70-79 -> 70, 80-89 -> 80; other codes null."""
    code = _col(c)
    return F.when(code.between(60, 89), (F.floor(code / 10) * 10).cast("int"))
