"""Link-graph and approximate jobs over the tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadsift.plans import approx, links
from quadsift.sources import tables


def cross_host_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements on one website's pages whose object is an IRI on another website."""
    return links.cross_host_links(tables.quad_lines(spark, tables_dir))


def host_link_rank(spark: SparkSession, tables_dir: str, rounds: int = 20) -> DataFrame:
    """Link rank of websites over the site-to-site link graph."""
    return links.host_link_rank(tables.quad_lines(spark, tables_dir), rounds)


def host_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of websites connected by links in either direction."""
    return links.host_link_components(tables.quad_lines(spark, tables_dir))


def same_as_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IRIs clustered over chains of sameAs statements."""
    return links.same_as_clusters(tables.quad_lines(spark, tables_dir))


def approx_distinct_graphs_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pages per website."""
    return approx.approx_distinct_graphs_per_host(tables.quad_lines(spark, tables_dir))


def approx_graph_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quantiles of page size in statements."""
    return approx.approx_graph_size_quantiles(tables.quad_lines(spark, tables_dir))


def approx_frequent_predicates(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Predicates holding at least ``min_share`` of all statements, with their share."""
    return approx.approx_frequent_predicates(tables.quad_lines(spark, tables_dir), min_share)


def sample_graphs(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded random sample of whole pages."""
    return approx.sample_graphs(tables.quad_lines(spark, tables_dir), fraction, seed)


def near_duplicate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of pages whose statements nearly coincide."""
    return approx.near_duplicate_pages(tables.quad_lines(spark, tables_dir))
