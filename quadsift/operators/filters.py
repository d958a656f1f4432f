"""Line and page filters of the extraction workflow, as DataFrame operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.functions.place import (
    DEFAULT_COUNTRY,
    DEFAULT_KEYWORDS,
    DEFAULT_POSTAL_PREFIXES,
    VCARD_COUNTRY,
    contains_keyword,
    country_needle,
    has_postal_prefix,
    mentions_place,
)


def filter_keywords(lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Lines containing any keyword, case-sensitive, anywhere (URLs included)."""
    return lines.where(contains_keyword("line", tuple(keywords)))


def filter_postal_prefix(lines: DataFrame, prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES) -> DataFrame:
    """Lines whose schema.org ``postalCode`` or vCard ``postal-code`` value starts with a prefix."""
    return lines.where(has_postal_prefix("line", tuple(prefixes)))


def filter_place(lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                 prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES) -> DataFrame:
    """Lines passing either test, each kept once (one filter, not a union)."""
    return lines.where(mentions_place("line", tuple(keywords), tuple(prefixes)))


def filter_graphs(docs: DataFrame, predicate: str = VCARD_COUNTRY, value: str = DEFAULT_COUNTRY) -> DataFrame:
    """Page documents with a statement containing ``<predicate> "value"``.

    The needle starts with '<' and ends with '"' and holds no ' . ', so it
    cannot span two joined statements: testing the body is testing every
    statement.  Jobs that only need the pages use the flat per-statement form
    (``quadsift.plans.stages``) and never build documents.
    """
    return docs.where(F.col("body").contains(country_needle(predicate, value)))


def distinct_graphs(df: DataFrame) -> DataFrame:
    """Distinct non-NULL pages of a keyed table."""
    return df.select("graph").where(F.col("graph").isNotNull()).distinct()
