"""Workflow reports over the tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadsift.plans import reports
from quadsift.sources import tables


def place_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page mentioning the place with its website, size, match kind and country test."""
    return reports.place_page_report(tables.quad_lines(spark, tables_dir))


def extraction_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, lines, statements and pages surviving each stage of the extraction workflow."""
    return reports.extraction_funnel(tables.quad_lines(spark, tables_dir))


def missed_place_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages an address places in the place although the fixed first-stage test misses them."""
    return reports.missed_place_pages(tables.quad_lines(spark, tables_dir))
