"""File outputs of the jobs: graph lists, N-Quads folders, page documents, site reports.

Every writer refuses an existing output folder by default, so a finished
result is never clobbered by a re-run; ``mode='append'`` adds part files and
``mode='ignore'`` leaves an existing folder as it is.  No writer removes an
existing folder.  Writers produce one part file per partition; nothing is
gathered on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadsift.operators.hosts import host_count_lines


WRITE_MODES = ("errorifexists", "append", "ignore")


def _mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    return mode


def _text(df: DataFrame, column: str, path: str, mode: str, compression: str | None) -> None:
    writer = df.select(F.col(column).alias("value")).write.mode(_mode(mode))
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_graph_list(graphs: DataFrame, path: str, mode: str = "errorifexists",
                     compression: str | None = None) -> None:
    """One bare graph IRI per line."""
    _text(graphs, "graph", path, mode, compression)


def write_quad_lines(lines: DataFrame, path: str, mode: str = "errorifexists",
                     compression: str | None = None) -> None:
    """One N-Quads statement per line, text as given."""
    _text(lines, "line", path, mode, compression)


def write_host_counts(hosts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``host,count`` lines, no header, no quoting (an empty host stays empty)."""
    host_count_lines(hosts).write.mode(_mode(mode)).text(path)


def _string_pairs(spark: SparkSession) -> tuple:
    """What Spark's Scala methods need to know of pairs of strings: the class tag of a string, and the encoder of a pair."""
    jvm = spark._jvm
    encoders = jvm.org.apache.spark.sql.Encoders
    return jvm.scala.reflect.ClassTag.apply(jvm.java.lang.Class.forName("java.lang.String")), encoders.tuple(encoders.STRING(), encoders.STRING())


def write_sequence_file(docs: DataFrame, path: str) -> None:
    """Hadoop SequenceFile of Text page IRI to Text body, for tools that read key-value document files.

    SequenceFile has no DataFrame writer, and that of PySpark's RDDs would hold every
    document several times in a Python worker; so the rows go through the Scala API as
    pairs of strings, one partition per part file.  An existing folder is refused.
    """
    spark, jvm = docs.sparkSession, docs.sparkSession._jvm
    jvm_path = jvm.org.apache.hadoop.fs.Path(path)
    if jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        raise FileExistsError(f"output folder already exists: {path}")
    string, pair = _string_pairs(spark)
    rows = getattr(docs.select(F.col("graph").alias("_1"), F.col("body").alias("_2"))._jdf, "as")(pair).rdd()
    text = jvm.org.apache.spark.WritableFactory.stringWritableFactory()
    jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(rows, string, string, text, text).saveAsSequenceFile(path, jvm.scala.Option.empty())


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read back a document SequenceFile as ``graph``, ``body``, also without Python workers."""
    string, pair = _string_pairs(spark)
    text = spark._jvm.org.apache.spark.WritableConverter.stringWritableConverterFn()
    context = spark._jsc.sc()
    rows = context.sequenceFile(path, context.defaultMinPartitions(), string, string, text, text)
    return DataFrame(spark._jsparkSession.createDataset(rows, pair).toDF(), spark).toDF("graph", "body")
