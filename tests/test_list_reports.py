"""Site reports of saved lists: the files of each step, and going on after a stop."""

from __future__ import annotations

import glob
import os

from quadsift.jobs.stages import saved_list_host_reports

FRANCE = '<http://www.w3.org/2006/vcard/ns#country-name> "France"'
# Made-up statements: pages a and b state the country, c does not; d is on no list.
LINES = [f"_:x {FRANCE} <http://one.example/a>   .", '_:x <p> "o . p" <http://one.example/a>   .', '_:x <p> "o . p" <http://one.example/a>   .',
         f"_:x {FRANCE} <http://two.example/b> .", '_:x <p> "o" <http://one.example/c>   .', f"_:x {FRANCE} <http://one.example/d>   ."]


def text_of(folder: str, step: str, inside: str = "") -> list[str]:
    return sorted(x for path in glob.glob(f"{folder}/{step}-*/{inside}part-*") for x in open(path, encoding="utf-8").read().splitlines())


def test_steps_and_restart(spark, scratch_dir):
    rows = [(i, 1, i, x) for i, x in enumerate(LINES)]
    spark.createDataFrame(rows + rows[:1], "line_id long, file_id long, line_no long, line string").write.parquet(f"{scratch_dir}/quad_lines.parquet")
    lists = [(0, "fr/all", "http://one.example/a"), (1, "fr/all", "http://one.example/a"), (2, "fr/all", "http://two.example/b"),
             (3, "few", "http://one.example/a"), (4, "few", "http://one.example/c"), (5, "none", "http://one.example/c"), (6, "few", " http://two.example/b")]
    spark.createDataFrame(lists, "entry_id long, list_name string, graph string").write.parquet(f"{scratch_dir}/graph_lists.parquet")
    folder = f"{scratch_dir}/steps"
    run = lambda: sorted(map(tuple, saved_list_host_reports(spark, scratch_dir, folder=folder).collect()))
    want = [("few", "one.example", 3), ("fr/all", "one.example", 3), ("fr/all", "two.example", 1)]
    assert run() == want
    assert text_of(folder, "quads") == sorted(LINES[:5])
    tidy = sorted(x.replace("   .", " .") for x in LINES[:5])
    assert text_of(folder, "statements") == tidy and text_of(folder, "country") == [x for x in tidy if "/c>" not in x]
    assert text_of(folder, "reports", "list_name=fr%2Fall/") == ["one.example,3", "two.example,1"]
    # A step without its mark was cut short: it is done again, beside the others, which are read as they are.
    (mark,) = glob.glob(f"{folder}/country-*/_SUCCESS")
    os.rename(mark, f"{scratch_dir}/mark")
    assert run() == want
    assert {s: len(glob.glob(f"{folder}/{s}-*")) for s in ("quads", "documents", "statements", "country", "reports")} == {
        "quads": 1, "documents": 1, "statements": 1, "country": 2, "reports": 1}


def test_no_saved_lists(spark, scratch_dir):
    spark.createDataFrame([(0, 1, 0, LINES[0])], "line_id long, file_id long, line_no long, line string").write.parquet(f"{scratch_dir}/quad_lines.parquet")
    spark.createDataFrame([], "entry_id long, list_name string, graph string").write.parquet(f"{scratch_dir}/graph_lists.parquet")
    assert saved_list_host_reports(spark, scratch_dir).count() == 0
