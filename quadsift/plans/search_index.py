"""Word index of page text: which pages use a word, and how often.

The index is stored by word, so a search reads one folder of it and, in there,
only the row groups whose range of words can hold the word.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadsift.functions.literals import literal_text, unescaped, words_of
from quadsift.operators.joins import keep_graphs, lookup
from quadsift.operators.lines import settled, split_quads, split_triples, unique_quads
from quadsift.plans.profile import statement_parts

# Folders that a stored index is dealt over, by a hash of the word.
FOLDERS = 64

# So many neighbouring lines stay together when literals are dealt out, as they mostly come from the same pages.
LINES_TOGETHER = 1000


def _dealt_out(objects: DataFrame) -> DataFrame:
    """``graph``, ``object`` of the literals, spread evenly over as many tasks as any shuffle has.

    A literal is much smaller than its words with the name of the page beside each. So literals
    are spread before their words are gathered: a task then holds the words of few pages, where
    those of a whole file split may not fit in its memory.
    """
    tasks = int(objects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    literals = objects.where(F.col("object").startswith('"')).select("graph", "object", F.expr(f"line_id div {LINES_TOGETHER}").alias("block"))
    return literals.repartition(tasks, "block").select("graph", "object")


def _literals(objects: DataFrame) -> DataFrame:
    """``graph``, ``text``: the decoded text of each literal, worked out once however often the search for words mentions it."""
    written = settled(objects.select("graph", literal_text("object").alias("text")), "text").where("text IS NOT NULL")
    return settled(written.select("graph", unescaped("text").alias("text")), "text")


def page_words(lines: DataFrame) -> DataFrame:
    """``word``, ``graph``, ``n_uses``: how often each word occurs in the literals of a page.

    Escapes are decoded first; words are in lower case.  A line counts once,
    however often it was delivered.  Words are counted before they are moved,
    so a word that is everywhere sends one row per page and task.
    """
    objects = split_triples(unique_quads(lines), "line_id", "graph", terms=("object",))
    words = _literals(_dealt_out(objects)).select("graph", F.explode(words_of("text")).alias("word"))
    return words.groupBy("word", "graph").agg(F.count(F.lit(1)).alias("n_uses"))


def _folder(word: str | F.Column, folders: int) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(folders)).cast("int")


def store_index(index: DataFrame, path: str, folders: int = FOLDERS) -> None:
    """Write the index for searches; an existing folder is refused.

    Rows are sorted by folder, word and page over the whole index, so a word on very
    many pages may take several files, and other words share one.
    """
    order = ["folder", "word", "graph"]
    index.withColumn("folder", _folder("word", folders)).repartitionByRange(*order).sortWithinPartitions(*order) \
        .write.partitionBy("folder").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored index."""
    return spark.read.parquet(path).select("word", "graph", "n_uses")


def pages_with(spark: SparkSession, path: str, words: Iterable[str], folders: int = FOLDERS) -> DataFrame:
    """``graph``, ``n_uses``: pages of a stored index that hold all of ``words``, in any letter case.

    ``folders`` must be what the index was stored with.  Only the folders of
    the words are read.
    """
    asked = spark.createDataFrame([(w,) for w in words], "word string").select(F.lower("word").alias("word")).distinct() \
        .withColumn("folder", _folder("word", folders)).collect()
    names, places = [r["word"] for r in asked], sorted({r["folder"] for r in asked})
    hits = spark.read.parquet(path).where(F.col("folder").isin(places) & F.col("word").isin(names))
    return hits.groupBy("graph").agg(F.sum("n_uses").alias("n_uses"), F.count(F.lit(1)).alias("n")).where(F.col("n") == len(names)).drop("n")


def suggested_keywords(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """``word``, ``n_graphs``, ``n_labeled``, ``n_about``, ``f1``: how well each word finds the pages labelled as about the place.

    A page's newest label counts.  ``f1`` weighs the labelled pages that have the word against
    all pages of the corpus labelled so.  Only words on such a page are told.
    """
    newest = Window.partitionBy("graph").orderBy(F.desc("labeled_at"), F.desc("label_id"))
    known = labels.withColumn("at", F.row_number().over(newest)).where("at = 1").select("graph", (F.col("about_place") == 1).alias("about"))
    wanted = keep_graphs(split_quads(lines).select("graph"), known.where("about")).distinct().count()
    literals = _literals(_dealt_out(statement_parts(lines, keep=("line_id", "graph", "object"), once=False)))
    used = literals.select("graph", F.explode(F.array_distinct(words_of("text"))).alias("word")).distinct()
    return lookup(used, known, "graph", how="left").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_graphs"), F.count("about").alias("n_labeled"), F.count(F.when(F.col("about"), 1)).alias("n_about")) \
        .where("n_about > 0").withColumn("f1", 2 * F.col("n_about") / (F.col("n_labeled") + wanted))
