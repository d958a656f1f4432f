"""Patterns over the statements of a page, and words that find labelled pages, on made-up rows."""

from __future__ import annotations

import datetime

import pytest

from quadsift.plans.entities import match_graph_pattern
from quadsift.plans.search_index import suggested_keywords


@pytest.fixture()
def lines(spark):
    rows = ['<a> <knows> <b> <g1> .', '<b> <knows> <a> <g1> .', '<b> <knows> <b> <g1> .', '<a> <likes> "Tea" <g1> .', '<a> <knows> <b> <g2> .',
            '<b> <likes> "tea, t\\u00E9a" <g2> .', '<c> <likes> "Tea" <g3> .', '<c> <likes> "Tea" <g3> .']
    return spark.createDataFrame([(i, x) for i, x in enumerate(rows)] + [(0, rows[0])], "line_id long, line string")


def test_patterns(lines):
    found = lambda *pattern: sorted(tuple(r) for r in match_graph_pattern(lines, pattern).collect())
    assert found(("?x", "<knows>", "?y"), ("?y", "<knows>", "?x")) == [("g1", "<a>", "<b>"), ("g1", "<b>", "<a>"), ("g1", "<b>", "<b>")]
    assert found(("?x", "<knows>", "?x")) == [("g1", "<b>")]
    assert found(("<a>", "?how", "?what"), ("<b>", "<knows>", "<a>")) == [("g1", "<knows>", "<b>"), ("g1", "<likes>", '"Tea"')]
    # No shared variable: every pair of the page.
    assert found(("?x", "<likes>", '"Tea"'), ("?y", "<knows>", "?z")) == [("g1", "<a>", y, z) for y, z in (("<a>", "<b>"), ("<b>", "<a>"), ("<b>", "<b>"))]
    assert found(("<nobody>", "<knows>", "?x")) == []


def test_words_that_find_labelled_pages(spark, lines):
    day = lambda n: datetime.datetime(2020, 1, n)
    labels = [(1, "g2", 0, day(1)), (2, "g2", 1, day(2)), (3, "g3", 1, day(1)), (4, "g3", 0, day(1)), (5, "gone", 1, day(1))]
    table = spark.createDataFrame(labels, "label_id long, graph string, about_place int, labeled_at timestamp")
    assert sorted(map(tuple, suggested_keywords(lines, table).collect())) == [("tea", 3, 2, 1, 2 / 3), ("téa", 1, 1, 1, 1.0)]
