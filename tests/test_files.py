"""Text sources and file sinks: compressed files, globs, comma lists, and exact read-back."""

from __future__ import annotations

import gzip
import os

import pytest

from quadsift.plans import stages
from quadsift.sinks import files
from quadsift.sources import text

# Made-up N-Quads lines.
SAMPLE = [
    '_:a <http://schema.org/name> "Nantes" <http://a.example/1>   .',
    '_:b <http://schema.org/name> "x" <http://b.example/2>   .',
    '_:c <http://www.w3.org/2006/vcard/ns#postal-code> "44000" <http://c.example/3>   .',
]


def _write(folder, name, lines, compress=False):
    path = os.path.join(folder, name)
    data = ("\n".join(lines) + "\n").encode()
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as fh:
        fh.write(data)
    return path


def test_split_paths_keeps_glob_alternatives():
    assert text.split_paths("a,b/{x,y}/c, d") == ["a", "b/{x,y}/c", "d"]
    assert text.split_paths(["a,b", "c"]) == ["a", "b", "c"]


def test_reads_gzip_globs_folders_and_comma_lists(spark, scratch_dir):
    _write(scratch_dir, "p1.nq", SAMPLE[:1])
    _write(scratch_dir, "p2.nq.gz", SAMPLE[1:2], compress=True)
    sub = os.path.join(scratch_dir, "more")
    os.makedirs(sub)
    _write(sub, "p3.nq", SAMPLE[2:])
    paths = f"{scratch_dir}/p*.nq*,{sub}"
    got = sorted(r.line for r in text.read_quad_lines(spark, paths).collect())
    assert got == sorted(SAMPLE)


def test_numbered_lines(spark, scratch_dir):
    _write(scratch_dir, "f.nq", SAMPLE)
    rows = text.read_numbered_lines(spark, os.path.join(scratch_dir, "f.nq")).collect()
    assert sorted((r.line_no, r.line) for r in rows) == list(enumerate(SAMPLE, start=1))


def test_graph_list_round_trip_and_refusal(spark, scratch_dir):
    lines = spark.createDataFrame([(i, 1, i, s) for i, s in enumerate(SAMPLE)],
                                  "line_id bigint, file_id bigint, line_no bigint, line string")
    graphs = stages.find_graphs(lines)
    out = os.path.join(scratch_dir, "graphs")
    files.write_graph_list(graphs, out)
    back = text.read_graph_list(spark, out)
    assert sorted(r.graph for r in back.collect()) == ["http://a.example/1", "http://c.example/3"]
    with pytest.raises(Exception):
        files.write_graph_list(graphs, out)
    # A saved list drives the second stage.
    kept = stages.extract_graphs(lines, back)
    assert sorted(r.line for r in kept.collect()) == sorted([SAMPLE[0], SAMPLE[2]])


def test_quad_lines_and_host_counts(spark, scratch_dir):
    lines = spark.createDataFrame([(i, 1, i, s) for i, s in enumerate(SAMPLE)],
                                  "line_id bigint, file_id bigint, line_no bigint, line string")
    out = os.path.join(scratch_dir, "quads")
    files.write_quad_lines(lines.select("line"), out)
    assert sorted(r.line for r in text.read_quad_lines(spark, out).collect()) == sorted(SAMPLE)
    hosts = spark.createDataFrame([("h.example", 3), ("", 2)], "host string, n_triples bigint")
    report = os.path.join(scratch_dir, "hosts")
    files.write_host_counts(hosts, report)
    assert sorted(r.value for r in spark.read.text(report).collect()) == [",2", "h.example,3"]


def test_sequence_file_round_trip(spark, scratch_dir):
    lines = spark.createDataFrame([(i, 1, i, s) for i, s in enumerate(SAMPLE)],
                                  "line_id bigint, file_id bigint, line_no bigint, line string")
    docs = stages.index_graphs(lines)
    out = os.path.join(scratch_dir, "docs")
    files.write_sequence_file(docs, out)
    back = files.read_sequence_file(spark, out)
    assert sorted(tuple(r) for r in back.collect()) == sorted((r.graph, r.body) for r in docs.collect())
    with pytest.raises(FileExistsError):
        files.write_sequence_file(docs, out)


def test_sequence_file_needs_no_python_workers(spark, scratch_dir, monkeypatch):
    rows = [("http://one.example/é", '_:x <p> "кафе"'), ("http://two.example/", "")]
    docs = spark.createDataFrame(rows, "graph string, body string").checkpoint()
    # A worker that cannot start fails every task that would pass a document through Python.
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    files.write_sequence_file(docs, os.path.join(scratch_dir, "docs"))
    assert sorted(map(tuple, files.read_sequence_file(spark, os.path.join(scratch_dir, "docs")).collect())) == rows
    files.write_sequence_file(docs.where("false"), os.path.join(scratch_dir, "none"))
    assert files.read_sequence_file(spark, os.path.join(scratch_dir, "none")).collect() == []


def test_numbered_lines_across_many_splits(spark, scratch_dir):
    # Made-up text files, read in small splits so each file spans many tasks.
    expected = {}
    for k in range(3):
        rows = [f"file{k} line {i} " + "x" * (i % 50) for i in range(1, 1501)]
        expected[f"f{k}.nq"] = rows
        _write(scratch_dir, f"f{k}.nq", rows)
    expected["g.nq.gz"] = [f"gz line {i}" for i in range(1, 301)]
    _write(scratch_dir, "g.nq.gz", expected["g.nq.gz"], compress=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = text.read_numbered_lines(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {}
    for r in rows:
        got.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    assert got == {f: {i + 1: line for i, line in enumerate(v)} for f, v in expected.items()}


def test_stage_jobs_read_raw_text_and_text_lists(spark, scratch_dir):
    from quadsift.jobs import stages as stage_jobs

    _write(scratch_dir, "dump.nq.gz", SAMPLE + SAMPLE[:1], compress=True)
    corpus = os.path.join(scratch_dir, "dump.nq.gz")
    found = stage_jobs.find_place_graphs(spark, "unused", text_paths=corpus,
                                         output=os.path.join(scratch_dir, "list"))
    assert sorted(r.graph for r in found.collect()) == ["http://a.example/1", "http://c.example/3"]
    lines = stage_jobs.extract_listed_graphs(spark, "unused", text_paths=corpus,
                                             graph_list_paths=os.path.join(scratch_dir, "list"))
    # The repeated physical line is a separate line of the text and is kept.
    assert sorted(r.line for r in lines.collect()) == sorted([SAMPLE[0], SAMPLE[0], SAMPLE[2]])


def test_compressed_quad_lines_round_trip(spark, scratch_dir):
    lines = spark.createDataFrame([(s,) for s in SAMPLE], "line string")
    out = os.path.join(scratch_dir, "gz")
    files.write_quad_lines(lines, out, compression="gzip")
    assert any(name.endswith(".gz") for name in os.listdir(out))
    assert sorted(r.line for r in text.read_quad_lines(spark, out).collect()) == sorted(SAMPLE)
    with pytest.raises(ValueError):
        files.write_quad_lines(lines, out, mode="overwrite")
