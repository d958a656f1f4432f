"""Quality, place, list and label jobs over the tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadsift.jobs.stages import DEFAULT_LIST_NAME
from quadsift.plans import lists, places, quality
from quadsift.sources import tables


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be read as statements, with file, line number and reason."""
    return quality.quarantine_malformed_lines(tables.quad_lines(spark, tables_dir))


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines delivered more than once."""
    return quality.redelivered_lines(tables.quad_lines(spark, tables_dir))


def duplicate_quads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements occurring more than once on the same page."""
    return quality.duplicate_quads(tables.quad_lines(spark, tables_dir))


def exact_duplicate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose statements are exactly those of another page, grouped."""
    return quality.exact_duplicate_pages(tables.quad_lines(spark, tables_dir))


def dump_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest file checked against the lines read from it."""
    manifest = tables.check_schema(tables.dump_files(spark, tables_dir), tables.DUMP_FILES)
    return quality.dump_file_reconciliation(manifest, tables.quad_lines(spark, tables_dir))


def late_dump_files(spark: SparkSession, tables_dir: str, max_delay_hours: float = 48) -> DataFrame:
    """Dump files that landed long after publication."""
    return quality.late_dump_files(tables.dump_files(spark, tables_dir), max_delay_hours)


def place_graphs_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every place of the parameter table, the pages that mention it."""
    return places.place_graphs_by_place(tables.quad_lines(spark, tables_dir), tables.place_terms(spark, tables_dir))


def place_summary_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place: pages mentioning it, those stating its country, statements and websites."""
    return places.place_summary_by_place(tables.quad_lines(spark, tables_dir),
                                         tables.place_terms(spark, tables_dir))


def host_place_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per website, how many of its pages mention the place."""
    return places.host_place_share(tables.quad_lines(spark, tables_dir))


def extractor_statement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements, pages and place pages per markup extractor."""
    return places.extractor_statement_counts(tables.quad_lines(spark, tables_dir),
                                             tables.dump_files(spark, tables_dir))


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion table of the fixed place-and-country test against hand labels."""
    return places.label_agreement(tables.quad_lines(spark, tables_dir), tables.graph_labels(spark, tables_dir))


def graph_list_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved list: entries, distinct values, and how many name corpus pages."""
    return lists.graph_list_coverage(tables.quad_lines(spark, tables_dir), tables.graph_lists(spark, tables_dir))


def graph_list_drift(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST_NAME) -> DataFrame:
    """Pages new or gone between a saved list and the current place pages."""
    return lists.graph_list_drift(tables.quad_lines(spark, tables_dir), tables.graph_lists(spark, tables_dir),
                                  list_name)
