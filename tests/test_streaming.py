"""Streaming jobs reach the batch answer over many batches, in any order, across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest

from tables import assert_same_rows, data_root, duck_for, rows_of, sql_rows
from quadsift.streaming import jobs as S

CASES = [
    (S.start_place_graphs, S.place_graphs_table, S.STREAM_PLACE_GRAPHS_SQL),
    (S.start_dedupe_lines, S.unique_lines_table, S.STREAM_UNIQUE_LINES_SQL),
    (S.start_malformed_counts, S.malformed_counts_table, S.STREAM_MALFORMED_COUNTS_SQL),
    (S.start_graph_index, S.graph_index_table, S.STREAM_GRAPH_INDEX_SQL),
    (S.start_page_flags, lambda spark, d: S.country_host_report_from_flags(S.page_flags_table(spark, d)),
     S.STREAM_COUNTRY_HOST_REPORT_SQL),
    (S.start_page_flags, lambda spark, d: S.place_host_report_from_flags(S.page_flags_table(spark, d)),
     S.STREAM_PLACE_HOST_REPORT_SQL),
    (S.start_place_country_quads, S.place_country_quads_table, S.STREAM_PLACE_COUNTRY_QUADS_SQL),
]


def _chunks(spark, folder: str, n: int, order: str) -> list[str]:
    """Write the corpus as ``n`` Parquet files in a shuffled or landing order; copies may split up."""
    lines = spark.read.parquet(os.path.join(folder, "quad_lines.parquet"))
    if order == "landing":
        files = spark.read.parquet(os.path.join(folder, "dump_files.parquet"))
        ranked = lines.join(files.select("file_id", "landed_at"), "file_id", "left")
        key = "landed_at"
    else:
        ranked = lines.withColumn("k", (lines.line_id * 7919 + lines.line_no) % 97)
        key = "k"
    out = tempfile.mkdtemp(prefix="quadsift-chunks-")
    rows = ranked.orderBy(key, "line_id").select("line_id", "file_id", "line_no", "line").collect()
    size = max(1, len(rows) // n + 1)
    paths = []
    for i in range(n):
        part = rows[i * size:(i + 1) * size]
        if not part:
            continue
        path = os.path.join(out, f"part-{i:03d}")
        spark.createDataFrame(part, S.LINE_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream_in_two_runs(spark, start, paths, extra_args=()):
    """Run over the first half of the files, stop, then restart on all of them."""
    landing = tempfile.mkdtemp(prefix="quadsift-landing-")
    dirs = S.StreamDirs(tempfile.mkdtemp(prefix="quadsift-stream-"))
    half = len(paths) // 2
    for k, group in enumerate((paths[:half], paths[half:])):
        for p in group:
            os.symlink(p, os.path.join(landing, os.path.basename(p)))
        source = os.path.join(landing, "*")
        query = start(S.read_line_stream(spark, source, max_files_per_trigger=2), *extra_args, dirs, once=True)
        query.awaitTermination()
        assert query.exception() is None
    return dirs


@pytest.mark.parametrize("start,table,sql", CASES, ids=[f"{c[0].__name__}-{i}" for i, c in enumerate(CASES)])
def test_stream_matches_batch_over_batches_and_restart(spark, start, table, sql):
    folder = os.path.join(data_root(), "odd")
    paths = _chunks(spark, folder, 8, "shuffled")
    dirs = _stream_in_two_runs(spark, start, paths)
    assert_same_rows(rows_of(table(spark, dirs)), sql_rows(duck_for(folder), sql))


@pytest.mark.parametrize("newest_first", [False, True])
def test_hourly_stream_in_any_order(spark, newest_first):
    folder = os.path.join(data_root(), "odd")
    paths = _chunks(spark, folder, 6, "landing")
    if newest_first:  # files are streamed by modification time
        for i, path in enumerate(paths):
            for name in os.listdir(path):
                os.utime(os.path.join(path, name), (2_000_000_000 - 1000 * i,) * 2)
        paths = paths[::-1]
    manifest = spark.read.parquet(os.path.join(folder, "dump_files.parquet"))
    dirs = _stream_in_two_runs(spark, lambda lines, m, d, once: S.start_hourly_quads(lines, m, d, once=once),
                               paths, (manifest,))
    assert_same_rows(rows_of(S.hourly_quads_table(spark, dirs)),
                     sql_rows(duck_for(folder), S.STREAM_HOURLY_QUADS_SQL))


def test_hourly_stream_drops_files_that_land_too_late(spark, scratch_dir):
    from datetime import datetime, timedelta

    from quadsift.plans.quality import late_dump_files

    # Made-up manifest: file 2 lands 60 hours after it was published.
    published = datetime(2016, 10, 1, 10, 30)
    manifest = spark.createDataFrame(
        [(1, "f1.nq.gz", published, published + timedelta(hours=2)),
         (2, "f2.nq.gz", published + timedelta(hours=1), published + timedelta(hours=61))],
        "file_id bigint, file_name string, published_at timestamp, landed_at timestamp")
    rows = [(1, 1, 1, "_:a <http://x/p> \"1\" <http://g.example/1>   ."),
            (1, 1, 1, "_:a <http://x/p> \"1\" <http://g.example/1>   ."),
            (2, 1, 2, "_:a <http://x/q> \"2\" <http://g.example/2>   ."),
            (3, 1, 3, "broken"),
            (4, 2, 1, "_:b <http://x/p> \"3\" <http://g.example/3>   .")]
    source = os.path.join(scratch_dir, "landing")
    spark.createDataFrame(rows, S.LINE_SCHEMA).write.parquet(source)
    dirs = S.StreamDirs(os.path.join(scratch_dir, "stream"))
    query = S.start_hourly_quads(S.read_line_stream(spark, source), manifest, dirs, once=True)
    query.awaitTermination()
    got = [tuple(r) for r in S.hourly_quads_table(spark, dirs).collect()]
    assert got == [(datetime(2016, 10, 1, 10, 0), 1, 2, 2)]
    assert [r.file_id for r in late_dump_files(manifest).collect()] == [2]


def _moved_columns(plan) -> list[set[str]]:
    """The columns that each exchange of a physical plan moves."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    own = [{plan.output().apply(i).name() for i in range(plan.output().size())}] if plan.nodeName() == "Exchange" else []
    return own + [columns for child in children for columns in _moved_columns(child)]


def test_hourly_stream_moves_lines_without_their_text(spark, scratch_dir):
    """Made-up lines in two batches: copies in one batch and in the next, a page in two files, lines that are no statements."""
    from datetime import datetime, timedelta

    published = datetime(2016, 10, 1, 10, 30)
    manifest = spark.createDataFrame([(i, published + timedelta(minutes=m), published + timedelta(hours=2)) for i, m in ((1, 0), (2, 20), (3, 40), (4, 45))],
                                     "file_id bigint, published_at timestamp, landed_at timestamp")
    batches = [[(1, 1, 1, '_:a <p> "1" <a>   .'), (1, 1, 1, '_:a <p> "1" <a>   .'), (2, 1, 2, '_:a <p> "1" <a>   .'), (3, 4, 1, "broken"), (4, 9, 1, '_:a <p> "1" <z>   .')],
               [(1, 1, 1, '_:a <p> "1" <a>   .'), (5, 2, 1, '_:b <p> "2" <a>   .'), (6, 2, 2, '_:b <p> "2" <>   .'), (7, 3, 1, '_:b <p> "2" <a>   .'), (8, 3, 2, "<a> .")]]
    dirs = S.StreamDirs(f"{scratch_dir}/stream")
    for rows in batches:
        spark.createDataFrame(rows, S.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        query = S.start_hourly_quads(S.read_line_stream(spark, f"{scratch_dir}/landing"), manifest, dirs, once=True)
        S._run(query)
    hour = datetime(2016, 10, 1, 10)
    assert sorted(map(tuple, S.hourly_quads_table(spark, dirs).collect())) == [(hour, 2, 4, 2), (hour + timedelta(hours=1), 1, 1, 1)]
    moved = _moved_columns(query._jsq.streamingQuery().lastExecution().executedPlan())
    assert moved and not any("line" in columns or {"line_id", "graph"} <= columns for columns in moved), moved


def test_earlier_statements_follow_once_their_page_qualifies(spark, scratch_dir):
    """Made-up statements in four batches: each is emitted once, as soon as its page has both facts."""
    france, place = '_:a <http://www.w3.org/2006/vcard/ns#country-name> "France"', '_:a <p> "Nantes"'
    batches = [[(1, f'_:a <p> "first" <{g}>   .') for g in ("a",)] + [(2, f"{place} <b>   ."), (3, "<a> .")], [(4, f"{france} <a>   ."), (5, f"{france} <b>   .")],
               [(6, f"{place} <a>   ."), (4, f"{france} <a>   .")], [(7, '_:a <p> "last" <a>   .'), (8, f"{france} <c>   .")]]
    dirs, seen = S.StreamDirs(f"{scratch_dir}/stream"), []
    for i, rows in enumerate(batches):
        spark.createDataFrame([(n, 1, n, x) for n, x in rows], S.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        S._run(S.start_place_country_quads(S.read_line_stream(spark, f"{scratch_dir}/landing"), dirs, once=True))
        seen.append(sorted(r["line_id"] for r in S.place_country_quads_table(spark, dirs).collect()))
    assert seen == [[], [2, 5], [1, 2, 4, 5, 6], [1, 2, 4, 5, 6, 7]]
    # A batch that is run again, as after a stop before it was committed, adds nothing.
    again = spark.createDataFrame([(7, "a", '_:a <p> "last"', False, False)], S._KEYED)
    S._emit_qualified(again, 3, dirs)
    assert S.place_country_quads_table(spark, dirs).count() == 6
