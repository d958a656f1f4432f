"""Entity, merge and search jobs over the tables folder (see ``quadsift.plans.entities``, ``listings``, ``patterns`` and ``search_index``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quadsift.operators.materialize import work_dir
from quadsift.plans import entities, listings, patterns, search_index
from quadsift.sinks import files
from quadsift.sources import tables


def entity_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested record per described entity."""
    return entities.entity_records(tables.quad_lines(spark, tables_dir))


def fused_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts about each thing, over all pages and all names declared the same."""
    return entities.fused_entities(tables.quad_lines(spark, tables_dir))


def place_directory(spark: SparkSession, tables_dir: str, keyword: str = "Nantes", prefix: str = "44") -> DataFrame:
    """Everything with an address in the place."""
    return entities.place_directory(tables.quad_lines(spark, tables_dir), keyword, prefix)


def merged_ntriples(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """All pages as one N-Triples dataset, written as text to ``output`` (default: a new folder beside the checkpoints)."""
    folder = output or work_dir(spark, "merged-ntriples")
    merged = entities.merged_ntriples(tables.quad_lines(spark, tables_dir)).checkpoint()
    files.write_quad_lines(merged, folder)
    return merged


def page_search_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Word index of all page text, stored for searches in ``output`` (default: a new folder beside the checkpoints)."""
    folder = output or work_dir(spark, "page-search-index")
    search_index.store_index(search_index.page_words(tables.quad_lines(spark, tables_dir)), folder)
    return search_index.read_index(spark, folder)


def match_business_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business listings, those of one business under one name."""
    return listings.match_business_listings(tables.quad_lines(spark, tables_dir))


def predicate_patterns(spark: SparkSession, tables_dir: str, min_share: float = 0.1) -> DataFrame:
    """Which predicates occur together on the things of each class."""
    return patterns.predicate_patterns(tables.quad_lines(spark, tables_dir), min_share)


def entity_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything a page says about each thing on it, parts of any depth included."""
    return entities.entity_descriptions(tables.quad_lines(spark, tables_dir))


def completed_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with the country that others of their locality state, where they state none."""
    return entities.completed_addresses(tables.quad_lines(spark, tables_dir))


def match_graph_pattern(spark: SparkSession, tables_dir: str, pattern: Sequence[tuple[str, str, str]] = entities.EVENTS) -> DataFrame:
    """All ways to read a pattern of statements on each page; by default which events start when and in which town."""
    return entities.match_graph_pattern(tables.quad_lines(spark, tables_dir), pattern)


def suggested_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that would find the pages labelled as being about the place."""
    return search_index.suggested_keywords(tables.quad_lines(spark, tables_dir), tables.graph_labels(spark, tables_dir))
