"""Tenure and grade text of loan applications as numbers."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict) -> Column:
    """A literal MapType column built from a small fixed dict."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def tenure_years(c) -> Column:
    """Employment tenure text as whole years (int).

    NULL gives -1; ``'< 1'`` is read as ``'0'``; otherwise the first run of ASCII
    digits is the number of years (``'10+ years'`` 10, ``'  3 years'`` 3); text with no
    digit gives -1.
    """
    s = F.replace(_col(c), F.lit("< 1"), F.lit("0"))
    digits = F.regexp_extract(s, r"[0-9]+", 0)
    return F.coalesce(digits.try_cast("int"), F.lit(-1))


# The eleven tenure texts of the application form and their years.
TENURE_TEXTS = {
    "< 1 year": 0, "1 year": 1, "2 years": 2, "3 years": 3, "4 years": 4, "5 years": 5,
    "6 years": 6, "7 years": 7, "8 years": 8, "9 years": 9, "10+ years": 10,
}


def tenure_lookup(c) -> Column:
    """Exact lookup of the eleven form texts to 0..10; any other value (NULL too) -1."""
    return F.coalesce(F.try_element_at(literal_map(TENURE_TEXTS), _col(c)), F.lit(-1)).cast("int")


GRADES = "ABCDEFG"


def grade_ordinal(c, base: int = 1) -> Column:
    """Exact grade letters A..G as ``base``..``base + 6``; anything else NULL."""
    mapping = {g: i + base for i, g in enumerate(GRADES)}
    return F.try_element_at(literal_map(mapping), _col(c)).cast("int")


def is_grade(c, grade: str) -> Column:
    """1 where the grade text is exactly ``grade``, else 0 (NULL included)."""
    return F.coalesce((_col(c) == F.lit(grade)).cast("int"), F.lit(0))
