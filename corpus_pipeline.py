"""From raw documents to training sequences.

Each stage takes what the one before kept and returns the columns of
``documents``; the last returns the packed pieces.  Stages are written as
Parquet in between, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadsift.llm import language_id, packing, personal_data, simhash, toxicity
from quadsift.llm.byte_bpe import read_vocabulary
from quadsift.operators.materialize import work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def name_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts without one (null, or no letter) go."""
    found = language_id.with_language(docs.select(*COLUMNS), language_id.train(docs))
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts that the classifier, trained on the labelled documents, finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.with_toxicity(docs.select(*COLUMNS), model, output="toxicity") \
        .where(F.col("toxicity") < toxicity.TOXIC).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-copies: the one with the smallest id."""
    return simhash.without_near_copies(docs.select(*COLUMNS))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the text."""
    clean = personal_data.redacted(docs.select(*COLUMNS), personal_data.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut and pack the documents' token ids into sequences of 2,048."""
    return packing.pack(docs, read_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", name_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; what lies between them is written under the shared checkpoint folder."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, tables)
