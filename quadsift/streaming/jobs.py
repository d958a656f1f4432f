"""Structured Streaming jobs over dump lines as they arrive.

The input is a stream of ``quad_lines`` rows (``line_id``, ``file_id``,
``line_no``, ``line``) read from Parquet files landing in a folder.  Lines may
arrive in any order and in any batches, and a line may be delivered twice.
Every job keeps its progress in a checkpoint folder and its output in a
sink that a replayed batch cannot double: append-only file sinks for jobs that
only ever add rows, an ``UpsertLog`` for jobs whose rows change.

To count a line once in any order, jobs without an event time remember the
``line_id`` of every line seen: eight bytes and overhead each, in the state
store.

``start_*`` functions start a query and return its handle; the
``stream_*`` functions run a job over everything available in a folder
(trigger ``availableNow``), wait for it, and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quadsift.functions.place import mentions_place, states_country
from quadsift.functions.terms import graph_of, has_graph, is_quad, render_line, triple_of
from quadsift.operators.documents import group_by_graph
from quadsift.operators.hosts import sum_by_host
from quadsift.operators.joins import keep_graphs
from quadsift.operators.materialize import work_dir
from quadsift.plans import stages as stage_plans
from quadsift.plans.sql_common import with_quads
from quadsift.sinks.steps import SavedSteps
from quadsift.sources import tables
from quadsift.streaming.sinks import UpsertLog

LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_id", LongType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source`` (a folder or a glob) as dump lines."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_glob(tables_dir: str, name: str = tables.QUAD_LINES) -> str:
    """A glob naming one table file, so a single Parquet file can be streamed."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


class StreamDirs:
    """Checkpoint and output folders of one streaming job."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.output = f"{self.root}/output"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(df: DataFrame, dirs: StreamDirs, mode: str, once: bool):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", dirs.checkpoint)
    return w.trigger(availableNow=True) if once else w


# --- place pages: an append-only set -----------------------------------------

def start_place_graphs(lines: DataFrame, dirs: StreamDirs, once: bool = False) -> StreamingQuery:
    """Append each page that mentions the place to the output table the first time it is seen.

    The state holds every page already emitted, so a page mentioned again in
    a later batch is not emitted twice.
    """
    found = lines.where(mentions_place("line") & has_graph("line")) \
        .select(graph_of("line").alias("graph")).dropDuplicates(["graph"])
    return _writer(found, dirs, "append", once).format("parquet").option("path", dirs.output).start()


def place_graphs_table(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return spark.read.schema("graph string").parquet(dirs.output)


# --- redelivered lines dropped: an append-only set ---------------------------

def start_dedupe_lines(lines: DataFrame, dirs: StreamDirs, once: bool = False) -> StreamingQuery:
    """Emit each physical line once, across batches and restarts."""
    unique = lines.dropDuplicates(["line_id"])
    return _writer(unique, dirs, "append", once).format("parquet").option("path", dirs.output).start()


def unique_lines_table(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(dirs.output)


# --- per-file counts of unreadable lines -------------------------------------

MALFORMED_SCHEMA = "file_id bigint, n_lines bigint, n_malformed bigint"


def start_malformed_counts(lines: DataFrame, dirs: StreamDirs, once: bool = False) -> StreamingQuery:
    counts = lines.dropDuplicates(["line_id"]).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~is_quad("line"), F.lit(1))).alias("n_malformed"))
    log = UpsertLog(dirs.output, ["file_id"])
    return _writer(counts, dirs, "update", once).foreachBatch(log.foreach_batch()).start()


def malformed_counts_table(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return UpsertLog(dirs.output, ["file_id"]).current(spark, MALFORMED_SCHEMA)


# --- per-page state: documents and flags --------------------------------------

FLAG_STATE_SCHEMA = "graph string, n_triples bigint, mention boolean, country boolean"


def start_graph_index(lines: DataFrame, dirs: StreamDirs, once: bool = False) -> StreamingQuery:
    """Store each new statement with its page; documents are put together when they are read.

    A batch writes its own statements only, however long the pages are that
    they belong to.
    """
    quads = lines.dropDuplicates(["line_id"]).where(is_quad("line")).select(
        graph_of("line").alias("graph"), triple_of("line").alias("triple"))
    return _writer(quads, dirs, "append", once).format("parquet").option("path", dirs.output).start()


def graph_index_table(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return group_by_graph(spark.read.schema("graph string, triple string").parquet(dirs.output))


def start_page_flags(lines: DataFrame, dirs: StreamDirs, once: bool = False) -> StreamingQuery:
    """Per page: quads (each line once), mentions the place, states vCard country France."""
    keyed = lines.dropDuplicates(["line_id"]).where(has_graph("line")).select(
        graph_of("line").alias("graph"),
        is_quad("line").alias("q"),
        mentions_place("line").alias("mention"),
        F.coalesce(states_country(triple_of("line")), F.lit(False)).alias("country"))
    flags = keyed.groupBy("graph").agg(
        F.count(F.when(F.col("q"), F.lit(1))).alias("n_triples"),
        F.max("mention").alias("mention"),
        F.max("country").alias("country"))
    log = UpsertLog(dirs.output, ["graph"])
    return _writer(flags, dirs, "update", once).foreachBatch(log.foreach_batch()).start()


def page_flags_table(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return UpsertLog(dirs.output, ["graph"]).current(spark, FLAG_STATE_SCHEMA)


def country_host_report_from_flags(flags: DataFrame) -> DataFrame:
    kept = flags.where(F.col("country") & (F.col("n_triples") > 0))
    return sum_by_host(kept.select("graph", "n_triples"))


def place_host_report_from_flags(flags: DataFrame) -> DataFrame:
    kept = flags.where(F.col("mention") & F.col("country") & (F.col("n_triples") > 0))
    return sum_by_host(kept.select("graph", "n_triples"))


# --- statements of pages that qualify sooner or later --------------------------

# Waiting statements are sorted by this many groups of pages, so few row groups are read to find a page's earlier ones.
WAITING_GROUPS = 256
_KEYED = "line_id bigint, graph string, triple string, mention boolean, country boolean"
_PAGES = "graph string, batch bigint, mention boolean, country boolean"
_EMITTED = "line_id bigint, graph string, line string"


def start_place_country_quads(lines: DataFrame, dirs: StreamDirs, once: bool = False) -> StreamingQuery:
    """Emit the statements of pages that mention the place and state the country, each once.

    A batch's lines are stored, and what they say of their pages is added to a log with a
    row for each page and batch.  The batch then emits its own statements on pages that
    qualify by now, and the earlier ones of pages that have qualified with it.  Each of the three steps is
    a folder that counts once it is finished, so a batch that is run again after a stop adds nothing twice.
    """
    keyed = lines.where(has_graph("line")).dropDuplicates(["line_id"]).select(
        "line_id", graph_of("line").alias("graph"), triple_of("line").alias("triple"), mentions_place("line").alias("mention"),
        F.coalesce(states_country(triple_of("line")), F.lit(False)).alias("country"))
    return _writer(keyed, dirs, "append", once).foreachBatch(lambda batch, number: _emit_qualified(batch, number, dirs)).start()


def _emit_qualified(batch: DataFrame, number: int, dirs: StreamDirs) -> None:
    spark, steps = batch.sparkSession, SavedSteps(batch.sparkSession, dirs.output)
    group = F.pmod(F.xxhash64("graph"), F.lit(WAITING_GROUPS)).cast("int")
    own = steps.step(f"lines-{number:09d}", lambda path: batch.withColumn("group", group).sortWithinPartitions("group").write.parquet(path))
    told = lambda *paths: spark.read.schema(f"{_KEYED}, `group` int").parquet(*paths)
    steps.step(f"pages-{number:09d}", lambda path: told(own).groupBy("graph").agg(
        F.lit(number).cast("bigint").alias("batch"), F.max("mention").alias("mention"), F.max("country").alias("country")).write.parquet(path))

    def emit(path: str) -> None:
        log = spark.read.schema(_PAGES).parquet(*steps.finished("pages-*"))
        before = F.col("batch") < number
        flags = [F.max(c).alias(c) for c in ("mention", "country")] + [F.max(F.when(before, F.col(c))).alias(f"{c}_before") for c in ("mention", "country")]
        pages = log.where(F.col("batch") <= number).groupBy("graph").agg(*flags).where("mention AND country").checkpoint()
        # A page that is new in this batch has no flags from before, one that had qualified has both.
        late = pages.where("NOT (mention_before AND country_before)").select("graph", group.alias("group"))
        rows = keep_graphs(told(own).where("triple IS NOT NULL"), pages)
        groups = [r["group"] for r in late.select("group").distinct().collect()]
        earlier = [x for x in steps.finished("lines-*") if x.rsplit("/", 1)[1] < f"lines-{number:09d}"]
        if groups and earlier:
            rows = rows.union(keep_graphs(told(*earlier).where(F.col("group").isin(groups) & F.col("triple").isNotNull()), late))
        rows.select("line_id", "graph", render_line("triple", "graph").alias("line")).write.parquet(path)

    steps.step(f"emitted-{number:09d}", emit)


def place_country_quads_table(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    """What the stream has emitted so far."""
    done = SavedSteps(spark, dirs.output).finished("emitted-*")
    return spark.read.schema(_EMITTED).parquet(*done) if done else spark.createDataFrame([], _EMITTED)


# --- hourly counts by publication time ----------------------------------------

# The files of one crawl release are published within this many days of each other.
RELEASE_DAYS = 21

HOURLY_STATE_SCHEMA = "window_start timestamp, file_id bigint, graph string, n bigint"


def start_hourly_quads(lines: DataFrame, manifest: DataFrame, dirs: StreamDirs,
                       max_delay_hours: int = 48, once: bool = False,
                       release_days: int = RELEASE_DAYS) -> StreamingQuery:
    """Quads per hour of their file's publication time; files landing too late are dropped.

    Event time is the file's ``published_at``.  The files of a release are
    published within ``release_days`` of each other and may be streamed in any
    order, so the watermark trails the latest publication time by that window
    and ``max_delay_hours``: no on-time line is dropped, and the
    deduplication and window state stay bounded.

    Only counting statements needs each line once.  Pages are the same with
    copies, so they are gathered where the lines are read, and the lines are
    moved without their text.  A row of the output counts the statements of a
    file (no ``graph``) or names a page (no ``file_id``).
    """
    files = manifest.select("file_id", "published_at", "landed_at")
    on_time = (F.unix_micros("landed_at") - F.unix_micros("published_at")) <= F.lit(max_delay_hours * 3600 * 10**6)
    # Whole hours as event time, and one more hour of delay: both kinds of rows are late at the same moment.
    timed = lines.join(files, "file_id").where(on_time & is_quad("line")) \
        .withColumn("window_start", F.window("published_at", "1 hour").start) \
        .withWatermark("window_start", f"{24 * release_days + max_delay_hours + 1} hours")
    counted = timed.select("window_start", "file_id", "line_id").dropDuplicates(["line_id", "window_start"]) \
        .select("window_start", "file_id", F.lit(None).cast("string").alias("graph"), "line_id")
    pages = timed.select("window_start", F.lit(None).cast("bigint").alias("file_id"), graph_of("line").alias("graph"),
                         F.lit(None).cast("bigint").alias("line_id"))
    out = counted.union(pages).groupBy("window_start", "file_id", "graph").agg(F.count("line_id").alias("n"))
    log = UpsertLog(dirs.output, ["window_start", "file_id", "graph"])
    return _writer(out, dirs, "update", once).foreachBatch(log.foreach_batch()).start()


def hourly_quads_table(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    state = UpsertLog(dirs.output, ["window_start", "file_id", "graph"]).current(spark, HOURLY_STATE_SCHEMA)
    files = state.where("graph IS NULL").groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("bigint").alias("n_quads"))
    graphs = state.where("graph IS NOT NULL").groupBy("window_start").agg(F.count(F.lit(1)).alias("n_graphs"))
    return files.join(graphs, "window_start").select("window_start", "n_files", "n_quads", "n_graphs")


# --- the same jobs over a tables folder, run to completion ---------------------

def _dirs(spark: SparkSession, name: str, root: str | None) -> StreamDirs:
    return StreamDirs(root or work_dir(spark, name))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_stream(spark, table_glob(tables_dir))


def stream_place_graphs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Pages that mention the place, discovered as lines arrive."""
    dirs = _dirs(spark, "stream_place_graphs", root)
    _run(start_place_graphs(_lines(spark, tables_dir), dirs, once=True))
    return place_graphs_table(spark, dirs)


def stream_dedupe_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each physical line once, however often it was delivered."""
    dirs = _dirs(spark, "stream_dedupe_lines", root)
    _run(start_dedupe_lines(_lines(spark, tables_dir), dirs, once=True))
    return unique_lines_table(spark, dirs)


def stream_malformed_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per dump file: lines and lines that cannot be read as statements."""
    dirs = _dirs(spark, "stream_malformed_counts", root)
    _run(start_malformed_counts(_lines(spark, tables_dir), dirs, once=True))
    return malformed_counts_table(spark, dirs)


def stream_graph_index(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-page documents kept current over the line stream."""
    dirs = _dirs(spark, "stream_graph_index", root)
    _run(start_graph_index(_lines(spark, tables_dir), dirs, once=True))
    return graph_index_table(spark, dirs)


def stream_country_host_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Statements per website over pages stating country France, kept current."""
    dirs = _dirs(spark, "stream_country_host_report", root)
    _run(start_page_flags(_lines(spark, tables_dir), dirs, once=True))
    return country_host_report_from_flags(page_flags_table(spark, dirs))


def stream_place_host_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Site report for pages that mention the place and state France, kept current."""
    dirs = _dirs(spark, "stream_place_host_report", root)
    _run(start_page_flags(_lines(spark, tables_dir), dirs, once=True))
    return place_host_report_from_flags(page_flags_table(spark, dirs))


def stream_place_country_quads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Statements of pages that mention the place and state France, earlier ones included."""
    dirs = _dirs(spark, "stream_place_country_quads", root)
    _run(start_place_country_quads(_lines(spark, tables_dir), dirs, once=True))
    return place_country_quads_table(spark, dirs)


def stream_hourly_quads(spark: SparkSession, tables_dir: str, root: str | None = None,
                        max_delay_hours: int = 48) -> DataFrame:
    """Hourly statement counts by file publication time, late files dropped."""
    dirs = _dirs(spark, "stream_hourly_quads", root)
    manifest = tables.dump_files(spark, tables_dir)
    _run(start_hourly_quads(_lines(spark, tables_dir), manifest, dirs, max_delay_hours, once=True))
    return hourly_quads_table(spark, dirs)



# ---------------------------------------------------------------------------
# DuckDB statements of the final state of each stream.
# ---------------------------------------------------------------------------

STREAM_PLACE_GRAPHS_SQL = stage_plans.PLACE_GRAPHS_SQL

STREAM_UNIQUE_LINES_SQL = "SELECT DISTINCT line_id, file_id, line_no, line FROM quad_lines"

STREAM_MALFORMED_COUNTS_SQL = with_quads("""
SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE triple IS NULL) AS n_malformed
FROM uniq GROUP BY file_id
""")

STREAM_GRAPH_INDEX_SQL = stage_plans.GRAPH_DOCUMENTS_SQL

STREAM_COUNTRY_HOST_REPORT_SQL = stage_plans.COUNTRY_HOST_COUNTS_SQL

STREAM_PLACE_HOST_REPORT_SQL = stage_plans.PLACE_COUNTRY_HOST_COUNTS_SQL

STREAM_PLACE_COUNTRY_QUADS_SQL = stage_plans.PLACE_COUNTRY_QUAD_LINES_SQL

STREAM_HOURLY_QUADS_SQL = with_quads("""
SELECT date_trunc('hour', d.published_at) AS window_start, count(DISTINCT q.file_id) AS n_files,
       count(*) AS n_quads, count(DISTINCT q.graph) AS n_graphs
FROM quads q JOIN dump_files d USING (file_id)
WHERE epoch_us(d.landed_at) - epoch_us(d.published_at) <= CAST(48 AS BIGINT) * 3600 * 1000000
GROUP BY 1
""")
