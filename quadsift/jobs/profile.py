"""Corpus profile jobs over the tables folder (see ``quadsift.plans.profile``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadsift.operators.documents import ungroup
from quadsift.plans import profile
from quadsift.sinks.files import read_sequence_file
from quadsift.sources import tables


def split_quads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quad line split into ``graph`` and ``triple``, each ``line_id`` once."""
    return profile.split_quads(tables.quad_lines(spark, tables_dir))


def render_quads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quad re-rendered as N-Quads with one space before the final dot."""
    return profile.render_quad_lines(tables.quad_lines(spark, tables_dir))


def distinct_quads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with set semantics: each statement of each page once."""
    return profile.distinct_quads(tables.quad_lines(spark, tables_dir))


def legacy_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the piece count of the legacy regex body split."""
    return profile.legacy_document_pieces(tables.quad_lines(spark, tables_dir))


def triples_per_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements per page."""
    return profile.triples_per_graph(tables.quad_lines(spark, tables_dir))


def graph_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page with its website."""
    return profile.graph_hosts(tables.quad_lines(spark, tables_dir))


def statements_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements and pages per website over the whole corpus."""
    return profile.statements_per_host(tables.quad_lines(spark, tables_dir))


def graph_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages and statements per power-of-two page size."""
    return profile.graph_size_histogram(tables.quad_lines(spark, tables_dir))


def subjects_per_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct entities and statements per page."""
    return profile.subjects_per_graph(tables.quad_lines(spark, tables_dir))


def predicate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements, pages and websites per predicate."""
    return profile.predicate_usage(tables.quad_lines(spark, tables_dir))


def namespace_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements and pages per predicate namespace."""
    return profile.namespace_usage(tables.quad_lines(spark, tables_dir))


def type_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed entities and pages per rdf:type class."""
    return profile.type_class_counts(tables.quad_lines(spark, tables_dir))


def language_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-tagged literals per tag."""
    return profile.language_tag_counts(tables.quad_lines(spark, tables_dir))


def datatype_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed literals per datatype."""
    return profile.datatype_counts(tables.quad_lines(spark, tables_dir))


def country_value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every written country value per country predicate."""
    return profile.country_value_variants(tables.quad_lines(spark, tables_dir))


def postal_code_prefix_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements and pages per two-character postal prefix."""
    return profile.postal_code_prefix_profile(tables.quad_lines(spark, tables_dir))


def address_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One address record per described entity."""
    return profile.address_records(tables.quad_lines(spark, tables_dir))


def graphs_without_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose graph names no website."""
    return profile.graphs_without_host(tables.quad_lines(spark, tables_dir))


def blank_node_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank-node subject labels used on several pages."""
    return profile.blank_node_reuse(tables.quad_lines(spark, tables_dir))


def graphs_split_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages spread over several dump files."""
    return profile.graphs_split_across_files(tables.quad_lines(spark, tables_dir))


def top_hosts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` websites with the most statements, ranked from 1."""
    return profile.top_hosts(tables.quad_lines(spark, tables_dir), k)


def top_graphs(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` largest pages by statements, ranked from 1."""
    return profile.top_graphs(tables.quad_lines(spark, tables_dir), k)


def place_entities(spark: SparkSession, tables_dir: str, keyword: str = "Nantes",
                   prefix: str = "44") -> DataFrame:
    """Entities located in the place by locality keyword or postal prefix."""
    return profile.place_entities(tables.quad_lines(spark, tables_dir), keyword, prefix)


def oversized_graphs(spark: SparkSession, tables_dir: str, max_triples: int = 1000,
                     max_bytes: int = 1000000) -> DataFrame:
    """Pages too large to handle as one record."""
    return profile.oversized_graphs(tables.quad_lines(spark, tables_dir), max_triples, max_bytes)


def documents_to_quads(spark: SparkSession, tables_dir: str, documents: str | None = None) -> DataFrame:
    """Page documents split back into one row per statement.

    ``documents`` names a SequenceFile that ``index_graph_documents`` saved; by
    default the documents are those of the corpus.
    """
    if documents:
        return ungroup(read_sequence_file(spark, documents))
    return profile.documents_to_quads(tables.quad_lines(spark, tables_dir))
