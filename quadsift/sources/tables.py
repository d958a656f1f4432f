"""Parquet tables of a crawl extract, read by name from one folder.

``quad_lines(line_id, file_id, line_no, line)`` is the corpus, one row per
physical line as delivered (a redelivered line repeats with its ``line_id``);
``dump_files`` is the manifest of dump files; ``graph_lists`` holds saved page
lists; ``graph_labels`` hand judgements; ``place_terms`` search parameters.
Only the columns a job selects are read, and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

QUAD_LINES = "quad_lines"
DUMP_FILES = "dump_files"
GRAPH_LISTS = "graph_lists"
GRAPH_LABELS = "graph_labels"
PLACE_TERMS = "place_terms"

EXPECTED_COLUMNS = {
    QUAD_LINES: {"line_id": "bigint", "file_id": "bigint", "line_no": "bigint", "line": "string"},
    DUMP_FILES: {
        "file_id": "bigint",
        "file_name": "string",
        "extractor": "string",
        "crawl_release": "string",
        "declared_lines": "bigint",
        "size_bytes": "bigint",
        "checksum": "string",
        "published_at": "timestamp",
        "landed_at": "timestamp",
    },
    GRAPH_LISTS: {"entry_id": "bigint", "list_name": "string", "graph": "string"},
    GRAPH_LABELS: {
        "label_id": "bigint",
        "graph": "string",
        "about_place": "int",
        "labeler": "string",
        "labeled_at": "timestamp",
    },
    PLACE_TERMS: {
        "term_id": "bigint",
        "place": "string",
        "kind": "string",
        "predicate": "string",
        "term": "string",
    },
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail early when a table lacks a column or holds it with another type."""
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for column, kind in EXPECTED_COLUMNS[name].items():
        if column not in have:
            raise ValueError(f"{name}: missing column {column!r}")
        if have[column] != kind:
            raise ValueError(f"{name}: column {column!r} is {have[column]}, expected {kind}")
    return df


def quad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, QUAD_LINES)


def dump_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DUMP_FILES)


def graph_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GRAPH_LISTS)


def graph_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GRAPH_LABELS)


def place_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PLACE_TERMS)
