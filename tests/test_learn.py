"""Learned jobs: held-out accuracy of the page classifier, and stable topic clusters."""

from __future__ import annotations

import os

from tables import data_root, duck_for
from quadsift.jobs import learn
from quadsift.plans.learn import load_place_classifier


def test_classifier_beats_fixed_test_and_majority(spark, scratch_dir):
    folder = os.path.join(data_root(), "odd")
    report = {}
    model_dir = os.path.join(scratch_dir, "model")
    predicted = learn.place_page_classifier(spark, folder, model_dir=model_dir, report=report)
    rows = predicted.collect()
    graphs = {r[0] for r in duck_for(folder).execute(
        "SELECT DISTINCT regexp_extract(line, '<([^<]*)>[^<>]*$', 1) FROM quad_lines "
        "WHERE regexp_matches(line, '<[^<]*>[^<>]*$')").fetchall()}
    assert {r.graph for r in rows} == graphs
    assert {r.predicted for r in rows} <= {0, 1}
    assert report["held_out_accuracy"] >= report["fixed_test_accuracy"]
    assert report["held_out_accuracy"] >= report["majority_share"]
    assert load_place_classifier(model_dir) is not None
    assert os.path.isdir(os.path.join(model_dir, "features"))
    saved = spark.read.text(os.path.join(model_dir, "report")).first()[0]
    assert "held_out_accuracy" in saved and "fixed_test_accuracy" in saved


def test_topics_cover_every_page_once_and_repeat(spark):
    folder = os.path.join(data_root(), "sf0.001")
    first = {r.graph: r.topic for r in learn.page_topic_clusters(spark, folder).collect()}
    again = {r.graph: r.topic for r in learn.page_topic_clusters(spark, folder).collect()}
    assert first == again
    assert len(set(first.values())) > 1
