"""Learned jobs over the tables folder: page classifier and topic clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadsift.plans import learn
from quadsift.sources import tables


def place_page_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                          report: dict | None = None) -> DataFrame:
    """Pages predicted to be about the place by a decision tree learned from hand labels."""
    return learn.place_page_classifier(tables.quad_lines(spark, tables_dir),
                                       tables.graph_labels(spark, tables_dir), model_dir, report)


def page_topic_clusters(spark: SparkSession, tables_dir: str, k: int = learn.TOPICS) -> DataFrame:
    """Pages grouped into topics by the vocabulary of their statements."""
    return learn.page_topic_clusters(tables.quad_lines(spark, tables_dir), k)
