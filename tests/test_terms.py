"""Line parts and websites on hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quadsift.functions import graph_of, host_of, is_quad, object_of, predicate_of, subject_of, triple_of

# Made-up lines covering the shapes a dump can hold.
LINES = [
    ('<s> <p> "o" <http://g/>   .', "http://g/", '<s> <p> "o"'),
    ('<s> <p> "o"<http://g/> .', "http://g/", '<s> <p> "o'),
    ("<s> <p> <o> .", "o", "<s> <p>"),
    ('<s> <p> "lit" .', "p", "<s>"),
    ("<s> <p> <o> <> .", "", "<s> <p> <o>"),
    ("<bad> .", "bad", None),
    ("a > b", None, None),
    ('<s> <p> "a<b" .', None, None),
    ("# c", None, None),
    ("", None, None),
    ("   ", None, None),
    ('_:b <p> "x" <http://g/>   .\r', "http://g/", '_:b <p> "x"'),
    ('_:b <p> "café \U0001F600" <http://g/> .', "http://g/", '_:b <p> "café \U0001F600"'),
]


@pytest.mark.parametrize("line,graph,triple", LINES)
def test_graph_and_triple(spark, line, graph, triple):
    row = spark.createDataFrame([(line,)], "line string").select(
        graph_of("line").alias("g"), triple_of("line").alias("t"), is_quad("line").alias("q")).first()
    assert row["g"] == graph
    assert row["t"] == triple
    assert row["q"] == (triple is not None)


HOSTS = [
    ("http://A.Example.org:8080/x", "A.Example.org"),
    ("http://u:p@h.example/x", "h.example"),
    ("http://h.example?q=a@b", "h.example"),
    ("http://h.example/a b", "h.example"),
    ("http://h.example/100%", "h.example"),
    ("http://my_shop.example.org/x", "my_shop.example.org"),
    ("http://café.example/", "café.example"),
    ("http://[::1]:80/", "[::1]"),
    ("https://h.example#frag", "h.example"),
    ("urn:x:y", ""),
    ("nope", ""),
    ("http:///x", ""),
]


@pytest.mark.parametrize("graph,host", HOSTS)
def test_host(spark, graph, host):
    got = spark.createDataFrame([(graph,)], "graph string").select(host_of("graph")).first()[0]
    assert got == host


SPO = [
    ('<s> <p> "o o"', ("<s>", "<p>", '"o o"')),
    ("_:b0 <http://x/p> <http://y/>", ("_:b0", "<http://x/p>", "<http://y/>")),
    ('<s a> <p> "o"', ("<s a>", "<p>", '"o"')),
    ('<s> "p" "o"', (None, None, None)),
    ("<s <p> o", (None, None, None)),
]


@pytest.mark.parametrize("triple,parts", SPO)
def test_subject_predicate_object(spark, triple, parts):
    row = spark.createDataFrame([(triple,)], "triple string").select(
        subject_of("triple"), predicate_of("triple"), object_of("triple")).first()
    assert tuple(row) == parts


def test_null_line_has_no_graph(spark):
    row = spark.createDataFrame([(None,)], "line string").select(
        graph_of("line"), is_quad("line"), F.lit(1)).first()
    assert row[0] is None and row[1] is False
