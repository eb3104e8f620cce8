"""Text expressions: user ids, platforms, state codes, normal forms and word sets."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.numeric import whole_text_to_int


# Ship this module's helpers to Python workers with the UDF itself, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def user_id_int(text: Column | str) -> Column:
    """A text user id as int: blanks trimmed, empty as NULL (bad text also NULL)."""
    return whole_text_to_int(text, "int")[0]


def has_user(text: Column | str) -> Column:
    """True where the text user id is non-empty after trimming."""
    return F.coalesce(F.trim(_c(text)) != F.lit(""), F.lit(False))


# Case-sensitive agent substrings and the platform each names, in priority order.
PLATFORM_RULES = (
    (("iPhone", "iPad"), "iOS"),
    (("Macintosh",), "Mac"),
    (("Windows",), "Windows"),
    (("Linux",), "Linux"),
)


def platform(agent: Column | str) -> Column:
    """Device platform read from a browser agent string; ``Other`` when nothing applies."""
    a = _c(agent)
    expr = None
    for needles, name in PLATFORM_RULES:
        cond = None
        for n in needles:
            c = F.coalesce(a.contains(n), F.lit(False))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Other"))


def state_codes(location: Column | str) -> Column:
    """Distinct two-capital-letter codes after the last comma of a location, as an array.

    ``'Aa-Bb, NY-NJ'`` gives ``['NY', 'NJ']``; a location without a comma gives an empty array.
    """
    loc = _c(location)
    tail = F.when(loc.contains(","), F.trim(F.substring_index(loc, ",", -1)))
    parts = F.split(tail, "-")
    return F.array_distinct(F.filter(parts, lambda p: p.rlike("^[A-Z]{2}$")))


def normal_form_py(s: str | None) -> str | None:
    """NFC, full lower case, trimmed, inner white-space runs collapsed to one space."""
    if s is None:
        return None
    t = unicodedata.normalize("NFC", s).lower()
    return " ".join(t.split())


@F.pandas_udf(T.StringType())
def normal_form(s: pd.Series) -> pd.Series:
    """Vectorized normal form of text (Unicode NFC and lower case have no Spark builtin)."""
    return s.map(normal_form_py, na_action="ignore")


def word_set(text: Column | str) -> Column:
    """Distinct lower-cased words, splitting on anything that is not a letter or digit."""
    words = F.split(F.lower(_c(text)), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != F.lit(""))))
