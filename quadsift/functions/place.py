"""Predicates that decide whether a line or triple is about a place.

Matching is literal and case-sensitive, on the raw text: a keyword may match
inside a URL, and a postal prefix matches right after the opening quote of a
schema.org ``postalCode`` or vCard ``postal-code`` value whatever namespace
precedes the predicate name.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadsift.functions.terms import col_of

# vCard predicates of an address, as full N-Quads terms.
VCARD_COUNTRY = "<http://www.w3.org/2006/vcard/ns#country-name>"

DEFAULT_KEYWORDS = ("Nantes",)
DEFAULT_POSTAL_PREFIXES = ("44",)
DEFAULT_COUNTRY = "France"

# The two spellings of a postal-code predicate name, as they end in the text.
POSTAL_MARKERS = ('postalCode> "', 'postal-code> "')


def _any(conds: list[Column]) -> Column:
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conds)


def contains_keyword(line: str | Column = "line", keywords: Iterable[str] = DEFAULT_KEYWORDS) -> Column:
    """Line contains any keyword as a case-sensitive substring."""
    line = col_of(line)
    return F.coalesce(_any([line.contains(k) for k in keywords]), F.lit(False))


def has_postal_prefix(line: str | Column = "line", prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES) -> Column:
    """Line holds a postal code starting with a prefix, in either predicate spelling."""
    line = col_of(line)
    conds = [line.contains(marker + p) for p in prefixes for marker in POSTAL_MARKERS]
    return F.coalesce(_any(conds), F.lit(False))


def mentions_place(
    line: str | Column = "line",
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
    prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES,
) -> Column:
    """One predicate for keyword or postal prefix, so a line matching both is kept once."""
    line = col_of(line)
    return contains_keyword(line, keywords) | has_postal_prefix(line, prefixes)


def country_needle(predicate: str = VCARD_COUNTRY, value: str = DEFAULT_COUNTRY) -> str:
    """Text a triple must contain to state the country: ``<predicate> "value"``."""
    return f'{predicate} "{value}"'


def states_country(
    text: str | Column = "triple", predicate: str = VCARD_COUNTRY, value: str = DEFAULT_COUNTRY
) -> Column:
    return F.coalesce(col_of(text).contains(country_needle(predicate, value)), F.lit(False))
