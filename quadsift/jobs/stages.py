"""The place-extraction stages as jobs over the tables folder.

Each job reads ``quad_lines`` (and ``graph_lists`` where a saved list is
used), builds the plan from ``quadsift.plans.stages`` and returns it.  With an
``output`` folder the job also writes its result in the stage's file format;
an existing folder is refused (``mode='append'`` adds to it instead).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadsift.functions.place import DEFAULT_KEYWORDS, DEFAULT_POSTAL_PREFIXES, has_postal_prefix, contains_keyword
from quadsift.operators.documents import ungroup
from quadsift.operators.hosts import host_count_lines
from quadsift.operators.lines import once_per_line_id, render_quads
from quadsift.operators.materialize import work_dir
from quadsift.plans import stages
from quadsift.plans.lists import list_host_reports
from quadsift.sinks import files
from quadsift.sinks.steps import SavedSteps
from quadsift.sources import tables
from quadsift.sources.text import read_graph_list, read_quad_lines

DEFAULT_LIST_NAME = "saved/nantes-000-000"


def _lines(spark: SparkSession, tables_dir: str, text_paths=None) -> DataFrame:
    """The corpus: the ``quad_lines`` table, or raw N-Quads text when ``text_paths`` is given.

    Text lines get a ``line_id`` per physical line read (file and position),
    so each counts once, as table rows sharing a ``line_id`` do.
    """
    if text_paths:
        return read_quad_lines(spark, text_paths).withColumn("line_id", F.monotonically_increasing_id())
    return tables.quad_lines(spark, tables_dir)


def load_graph_list(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST_NAME) -> DataFrame:
    """One saved graph list as a set of page IRIs, values exactly as saved."""
    saved = tables.graph_lists(spark, tables_dir)
    return saved.where(F.col("list_name") == F.lit(list_name)).select("graph").distinct()


def find_place_graphs(spark: SparkSession, tables_dir: str,
                      keywords: Iterable[str] = DEFAULT_KEYWORDS,
                      prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES,
                      on_malformed: str = "drop", output: str | None = None,
                      mode: str = "errorifexists", text_paths=None) -> DataFrame:
    """Pages with a line that mentions the place; optionally saved as a graph list.

    ``text_paths`` reads raw N-Quads text (files, folders, globs, comma lists,
    gzip) instead of the table.
    """
    graphs = stages.find_graphs(_lines(spark, tables_dir, text_paths), keywords, prefixes, on_malformed)
    if output:
        files.write_graph_list(graphs, output, mode)
    return graphs


def extract_listed_graphs(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST_NAME,
                          on_malformed: str = "drop", output: str | None = None,
                          mode: str = "errorifexists", graph_list_paths=None,
                          text_paths=None) -> DataFrame:
    """Every line of the pages of a saved list, unchanged; optionally written as N-Quads text.

    ``graph_list_paths`` reads the list from text files written one IRI per
    line (untrimmed) instead of the ``graph_lists`` table; ``text_paths``
    reads the corpus from raw N-Quads text.
    """
    graphs = (read_graph_list(spark, graph_list_paths) if graph_list_paths
              else load_graph_list(spark, tables_dir, list_name))
    lines = stages.extract_graphs(_lines(spark, tables_dir, text_paths), graphs, on_malformed)
    if output:
        files.write_quad_lines(lines, output, mode)
    return lines


def index_graph_documents(spark: SparkSession, tables_dir: str, output: str | None = None, text_paths=None) -> DataFrame:
    """One document per page; optionally saved as a Text/Text SequenceFile.  ``text_paths`` reads N-Quads text."""
    docs = stages.index_graphs(_lines(spark, tables_dir, text_paths))
    if output:
        files.write_sequence_file(docs, output)
    return docs


def refine_country_quads(spark: SparkSession, tables_dir: str, predicate: str = stages.VCARD_COUNTRY,
                         value: str = stages.DEFAULT_COUNTRY, output: str | None = None,
                         mode: str = "errorifexists", text_paths=None) -> DataFrame:
    """All statements of pages that state the country, as N-Quads lines.  ``text_paths`` reads N-Quads text."""
    lines = stages.refine_graphs(_lines(spark, tables_dir, text_paths), predicate, value)
    if output:
        files.write_quad_lines(lines, output, mode)
    return lines


def country_host_report(spark: SparkSession, tables_dir: str, predicate: str = stages.VCARD_COUNTRY,
                        value: str = stages.DEFAULT_COUNTRY, output: str | None = None,
                        mode: str = "errorifexists", text_paths=None) -> DataFrame:
    """Statements per website over pages that state the country; optionally as ``host,count`` text.

    ``text_paths`` reads N-Quads text, such as an earlier stage saved.
    """
    hosts = stages.host_report(_lines(spark, tables_dir, text_paths), predicate, value)
    if output:
        files.write_host_counts(hosts, output, mode)
    return hosts


def place_host_report(spark: SparkSession, tables_dir: str,
                      keywords: Iterable[str] = DEFAULT_KEYWORDS,
                      prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES,
                      predicate: str = stages.VCARD_COUNTRY, value: str = stages.DEFAULT_COUNTRY,
                      output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Raw corpus to site report as one job, with no intermediate files."""
    hosts = stages.place_report(_lines(spark, tables_dir), keywords, prefixes, predicate, value)
    if output:
        files.write_host_counts(hosts, output, mode)
    return hosts


def place_country_quads(spark: SparkSession, tables_dir: str,
                        keywords: Iterable[str] = DEFAULT_KEYWORDS,
                        prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES,
                        predicate: str = stages.VCARD_COUNTRY, value: str = stages.DEFAULT_COUNTRY,
                        graph_list_output: str | None = None, output: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """N-Quads of pages that mention the place and state the country, in one run.

    With ``graph_list_output`` the pages found by the first stage are saved too.
    """
    lines = _lines(spark, tables_dir)
    if graph_list_output:
        files.write_graph_list(stages.find_graphs(lines, keywords, prefixes), graph_list_output, mode)
    quads = stages.place_country_quads(lines, keywords, prefixes, predicate, value)
    if output:
        files.write_quad_lines(quads, output, mode)
    return quads


def place_graph_index(spark: SparkSession, tables_dir: str,
                      keywords: Iterable[str] = DEFAULT_KEYWORDS,
                      prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES,
                      output: str | None = None) -> DataFrame:
    """Documents of the pages that mention the place; optionally saved as a SequenceFile."""
    docs = stages.place_graph_index(_lines(spark, tables_dir), keywords, prefixes)
    if output:
        files.write_sequence_file(docs, output)
    return docs


def saved_list_host_reports(spark: SparkSession, tables_dir: str, predicate: str = stages.VCARD_COUNTRY,
                            value: str = stages.DEFAULT_COUNTRY, folder: str | None = None) -> DataFrame:
    """The site report of every saved list, from one scan of the corpus.

    The steps are saved under ``folder`` (default: a new one beside the checkpoints), and a run
    with the same folder goes on after the last finished one:

    - ``quads``: every line of the pages on any list, unchanged, as N-Quads text
    - ``documents``: one document per page, as a SequenceFile of texts
    - ``statements``: the statements that these documents hold, as N-Quads text
    - ``country``: the statements of pages that state the country, as N-Quads text
    - ``reports``: ``host,count`` lines in a folder for each list
    """
    lists, saved = tables.graph_lists(spark, tables_dir), SavedSteps(spark, folder or work_dir(spark, "list-reports"))
    quads = saved.step("quads", lambda path: files.write_quad_lines(
        stages.extract_graphs(tables.quad_lines(spark, tables_dir), lists.select("graph")), path))
    documents = saved.step("documents", lambda path: index_graph_documents(spark, tables_dir, output=path, text_paths=quads))
    saved.step("statements", lambda path: files.write_quad_lines(render_quads(ungroup(files.read_sequence_file(spark, documents))), path))
    country = saved.step("country", lambda path: refine_country_quads(spark, tables_dir, predicate, value, output=path, text_paths=quads))
    reports = list_host_reports(_lines(spark, tables_dir, country), lists)
    saved.step("reports", lambda path: host_count_lines(reports, "list_name").write.partitionBy("list_name").text(path))
    return reports


def keyword_lines(spark: SparkSession, tables_dir: str,
                  keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Raw lines containing a keyword anywhere (URLs included), each ``line_id`` once."""
    lines = _lines(spark, tables_dir)
    hit = lines.where(contains_keyword("line", tuple(keywords))).select("line_id", "line")
    return once_per_line_id(hit)


def postal_prefix_lines(spark: SparkSession, tables_dir: str,
                        prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES) -> DataFrame:
    """Raw lines whose postal code starts with a prefix, either spelling, each ``line_id`` once."""
    lines = _lines(spark, tables_dir)
    hit = lines.where(has_postal_prefix("line", tuple(prefixes))).select("line_id", "line")
    return once_per_line_id(hit)


def place_lines(spark: SparkSession, tables_dir: str,
                keywords: Iterable[str] = DEFAULT_KEYWORDS,
                prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES) -> DataFrame:
    """Raw lines that mention the place by keyword or postal prefix."""
    return stages.place_lines(_lines(spark, tables_dir), keywords, prefixes)


def country_graphs(spark: SparkSession, tables_dir: str, predicate: str = stages.VCARD_COUNTRY,
                   value: str = stages.DEFAULT_COUNTRY) -> DataFrame:
    """Pages that state a country through a predicate, with their size."""
    return stages.country_graphs(_lines(spark, tables_dir), predicate, value)
