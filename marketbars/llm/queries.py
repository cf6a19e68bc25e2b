"""The training-data operators applied to a folder of landed tables.

Each query takes (spark, folder) and covers its whole table; the folder holds
``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import (
    centroids, decontamination, embedding_join, language, lexical_search, mixing, ngram_join, packing, pii, quality,
    sharding, suffix_dedup, toxicity,
)
from marketbars.session import scratch_path

SHARDS = 24
#: Pseudonyms are linked across runs that are given the same key; without one, each process makes its own.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
GOOD_GRADE = 1
KEEP_CHANCE = 0.5
SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places every document in one of 24 shards of near-equal bytes."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms."""
    return pii.pseudonymise(read_table(spark, folder, "documents"), PSEUDONYM_KEY)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is worth keeping."""
    docs = read_table(spark, folder, "documents")
    graded = grade(docs.select("doc_id", "text"), docs, read_table(spark, folder, "labels"), "quality")
    return graded.select(
        "doc_id", "quality.expected_grade", "quality.good_chance",
        (F.col("quality.good_chance") >= KEEP_CHANCE).alias("keep"),
    )


def grade(texts: DataFrame, docs: DataFrame, labels: DataFrame, out_col: str) -> DataFrame:
    """``texts`` with their grade by a model of the rated ``docs``. Where nothing is rated,
    no text can be told to be poor: all have a chance of 1 and no expected grade."""
    try:
        model = quality.fit_quality(docs, labels, "quality")
    except ValueError:
        unknown = F.struct(F.lit(None).cast("double").alias("expected_grade"), F.lit(1.0).alias("good_chance"))
        return texts.withColumn(out_col, unknown)
    return quality.with_quality(texts, model, GOOD_GRADE, out_col=out_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    if docs.where(~held_out & F.col("lang").isNotNull()).isEmpty():
        return docs.select("doc_id", held_out.alias("held_out"), F.lit(language.UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = language.fit_languages(docs.where(~held_out))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score"
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its share."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places all documents in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of ``docs`` with their sequence and offset. The tokenizer file lies in
    ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.token_pieces(docs, path, SEQUENCE_TOKENS)
    return packing.pack(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS
    )


def token_pieces_in_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of ``docs`` with their token ids (little-endian unsigned 32-bit numbers),
    sequence and offset: a sequence is the ids of its pieces in the order of offsets."""
    spark, path = docs.sparkSession, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    written = scratch_path(spark, "token-pieces")
    packing.token_pieces(docs, path, SEQUENCE_TOKENS).withColumn("row", F.monotonically_increasing_id()).write.parquet(written)
    pieces = spark.read.parquet(written)
    placed = packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)
    return placed.join(pieces.select("row", "ids"), "row").drop("row")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_copies(read_table(spark, folder, "documents"), words=3, similarity=0.9)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return embedding_join.near_vectors(read_table(spark, folder, "embeddings"), cosine=0.98)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    cut = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """40 clusters of the embeddings after five rounds of exact integer k-means."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, weighted 1, 2, 3."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = lexical_search.build_index(read_table(spark, folder, "documents"), scratch_path(spark, "search-index"))
    return lexical_search.top_documents(index, read_table(spark, folder, "benchmark"))
