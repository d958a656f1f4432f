"""The jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadsift.llm import encoding, kd_search, language_id, lattice_score, neighbours, packing, personal_data, secret_scan, sharding, simhash, toxicity
from quadsift.llm.byte_bpe import read_vocabulary
from quadsift.llm.common import fold


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digest of every document's token ids and of the text that they decode to."""
    vocabulary = read_vocabulary()
    ids = encoding.with_token_ids(documents(spark, tables).select("doc_id", "text"), vocabulary, decoded="decoded")
    return ids.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack(documents(spark, tables), read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near-copies."""
    return simhash.near_copies(documents(spark, tables)).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents that name theirs."""
    docs = documents(spark, tables).select("doc_id", "text", "lang").withColumn("held_out", fold(5) == 0)
    model = language_id.train(docs.where("NOT held_out"))
    return language_id.with_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, tables).select("doc_id", "text", "lang").withColumn("held_out", fold(4) == 2)
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs.where("NOT held_out"), labels.where(fold(4) != 2))
    return toxicity.with_toxicity(docs.drop("lang"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt over 16 shards of nearly equal bytes."""
    docs = documents(spark, tables).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return sharding.shards(docs, columns=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of every document, learned from four fifths of them."""
    docs = documents(spark, tables).select("doc_id", "text", "lang", (fold(5) == 1).alias("held_out"))
    return lattice_score.scored(docs.withColumn("learn", ~F.col("held_out")), read_vocabulary()).drop("lang", "learn")


def best_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return kd_search.top_products(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of vectors of one label whose cosine is at least 0.93."""
    return neighbours.near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = documents(spark, tables).select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.train(docs))
    counts = [F.expr(f"CAST(size(filter(strict, c -> c.kind = {k})) AS long)").alias(f"n_{name}")
              for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text("strict").cast("binary"), 256).alias("base_sha256"),
                        personal_data.as_text("spans").alias("spans"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds passwords, tokens and keys."""
    found = secret_scan.with_secrets(documents(spark, tables).select("doc_id", "text"))
    fixed = secret_scan.KINDS[:3]
    counts = [F.expr(f"CAST(size(filter(secrets, c -> c.kind = '{k}')) AS long)").alias(f"n_{k}") for k in fixed]
    return found.select("doc_id", *counts, F.sha2(secret_scan.as_text("secrets", fixed).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.as_text("secrets").alias("spans"))
