"""Number conversions used when staging raw values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = T.DecimalType(18, 0)
# Wide enough for epoch milliseconds and coordinates with any usual fraction.
WIDE = "decimal(38,9)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def truncate_whole(x: Column | str) -> Column:
    """Truncate toward zero to ``decimal(18,0)`` (218.93 gives 218, -3.7 gives -3).

    A cast to a decimal would round, so the number goes straight through an
    integral cast, which truncates.
    """
    return _c(x).cast("long").cast(WHOLE)


def round_scale(x: Column | str, scale: int = 5) -> Column:
    """Round half away from zero to ``scale`` places, as ``decimal(18, scale)``."""
    return F.round(_c(x).cast(WIDE), scale).cast(T.DecimalType(18, scale))


def blank_to_null(text: Column | str) -> Column:
    """Trim blanks; an empty result becomes NULL."""
    return F.nullif(F.trim(_c(text)), F.lit(""))


def text_as_decimal(text: Column | str) -> Column:
    """Lenient parse of trimmed text as a wide decimal; NULL when empty or not a number."""
    return blank_to_null(text).try_cast(WIDE)


def text_truncated(text: Column | str) -> Column:
    """Text of a number as ``decimal(18,0)``, cut at the decimal point; NULL when empty or not a number."""
    raw = blank_to_null(text)
    # Further digits would be rounded by a cast; with an exponent they can belong to the whole part.
    nines = F.regexp_replace(raw, r"^([^eE]*\.[0-9]{9})[0-9]+$", "$1")
    exact = F.when(raw.rlike("[eE]"), raw.try_cast("decimal(38,19)").try_cast("long")).otherwise(nines.try_cast(WIDE).try_cast("long"))
    return exact.cast(WHOLE)


def is_whole_in_range(d: Column, lo: int, hi: int) -> Column:
    return (d == F.floor(d)) & (d >= F.lit(lo)) & (d <= F.lit(hi))


INT_RANGE = (-(2**31), 2**31 - 1)
LONG_RANGE = (-(2**63), 2**63 - 1)


def whole_text_value(text: Column | str, dtype: str = "int") -> Column:
    """Text holding a whole number as ``dtype``: NULL for NULL, empty, blank or unparsable text.

    Plain integers take the fast cast; only other text (``123.0``, ``1e3``)
    goes through a wide decimal, kept when it is whole and in range.
    """
    raw = blank_to_null(text)
    d = raw.try_cast(WIDE)
    lo, hi = INT_RANGE if dtype == "int" else LONG_RANGE
    fraction = raw.rlike(r"^[^eE]*\.[0-9]*[1-9][0-9]*$")  # also one too small for the decimal
    slow = F.when(d.isNotNull() & ~fraction & is_whole_in_range(d, lo, hi), d.cast(dtype))
    return F.coalesce(raw.try_cast(dtype), slow)


def whole_text_to_int(text: Column | str, dtype: str = "int") -> tuple[Column, Column]:
    """Parse text holding a whole number into ``dtype``.

    Returns ``(value, bad)``: value is NULL for NULL, empty or blank text; ``bad``
    is true where the text is present but is not a whole number in range.
    A whole float such as ``123.0`` is accepted.
    """
    value = whole_text_value(text, dtype)
    bad = blank_to_null(text).isNotNull() & value.isNull()
    return value, bad
