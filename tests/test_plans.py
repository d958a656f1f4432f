"""Physical plans: no Python per row, pushdown to the scan, broadcast only when measured small."""

from __future__ import annotations

import os

from tables import data_root
from quadsift.jobs import links, profile, stages
from quadsift.operators.joins import keep_graphs
from quadsift.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_root(), "sf0.001")


def test_batch_jobs_run_no_python_per_row(spark):
    folder = _folder()
    for job in (stages.place_host_report, stages.place_country_quads, stages.index_graph_documents,
                profile.predicate_usage, profile.address_records, links.cross_host_links):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_site_reports_gather_no_statement_text(spark):
    folder = _folder()
    for job in (stages.place_host_report, stages.country_host_report):
        plan = _plan(job(spark, folder))
        assert "collect_list" not in plan and "collect_set" not in plan
        assert "SortAggregate" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(stages.find_place_graphs(spark, _folder()))
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan


def test_semi_join_broadcasts_small_sets_and_shuffles_large_ones(spark):
    folder = _folder()
    lines = tables.quad_lines(spark, folder).selectExpr("line_id", "line", "substring_index(line, ' ', 1) AS graph")
    keys = lines.select("graph").limit(5)
    small = keep_graphs(lines, keys)
    assert "BroadcastHashJoin" in _plan(small)
    large = keep_graphs(lines, keys, max_broadcast_bytes=0)
    assert sorted(r.line_id for r in large.collect()) == sorted(r.line_id for r in small.collect())


def test_shuffled_semi_join_splits_a_hot_page(spark):
    from pyspark.sql import functions as F

    # Made-up rows: one page holds a third of them.
    rows = spark.range(120000).select(
        F.col("id").alias("line_id"),
        F.when(F.col("id") % 3 == 0, F.lit("http://hot.example/catalogue"))
        .otherwise(F.concat(F.lit("http://p.example/"), (F.col("id") % 3000).cast("string"))).alias("graph"),
        F.sha2(F.col("id").cast("string"), 512).alias("triple"))
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        kept = keep_graphs(rows, rows.select("graph"), max_broadcast_bytes=0)
        assert len(kept.collect()) == 120000
        assert "SortMergeJoin(skew=true)" in _plan(kept)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
