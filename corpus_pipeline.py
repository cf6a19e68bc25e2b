"""Turns raw documents into packed training sequences, stage by stage.

Rejects poor documents, keeps one of each group of near copies, drops documents
that hold benchmark items, replaces personal data, and packs what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import decontamination, ngram_join, pii, queries
from marketbars.session import scratch_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
ROW, GRADE = "_document_row", "_document_grade"
#: Texts that go to Python at once. Spark's default takes more memory than an executor of 3 GB has to spare.
BATCH_ROWS = 1000


def spare_memory_and_disk(spark: SparkSession) -> None:
    """Sets the session to hand texts to Python in small batches, and to remove a query's
    shuffle files when it ends; otherwise they stay until the JVM collects garbage."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than not, by a model of the rated ones, with
    row numbers for the next stage. All stay where nothing is rated."""
    spare_memory_and_disk(spark)
    graded = queries.grade(docs, docs, queries.read_table(spark, sf_dir, "labels"), GRADE)
    return numbered(graded.where(F.col(f"{GRADE}.good_chance") >= queries.KEEP_CHANCE).select(docs.columns))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row. It holds only once written: another run of
    the same plan may number the rows in another way."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest identifier of each group of near copies, and one
    of them where identifiers repeat or are null."""
    spare_memory_and_disk(spark)
    columns = [name for name in docs.columns if name != ROW]
    if ROW not in docs.columns:
        path = scratch_path(spark, "numbered")
        numbered(docs).write.parquet(path)
        docs = spark.read.parquet(path)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(ROW).alias("row"))
    groups = ngram_join.near_copies(docs.select(place.alias("place"), "text"), SHINGLE_WORDS, SIMILARITY, id_col="place")
    copies = groups.where("component_id != place").select(F.col("place.row").alias(ROW))
    return docs.join(copies, ROW, "left_anti").select(columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    spare_memory_and_disk(spark)
    return decontamination.without_items(docs, queries.read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data, and ``n_chars`` (if there is such
    a column) as the new text has it."""
    hidden = pii.pseudonymise(docs, queries.PSEUDONYM_KEY)
    if "n_chars" not in docs.columns:
        return hidden
    length = F.char_length("text").cast("long")
    return hidden.withColumn("n_chars", F.when(F.col("text").isNotNull(), length).otherwise(F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of a document with its token ids and its place in sequences of 2,048 tokens."""
    spare_memory_and_disk(spark)
    return queries.token_pieces_in_sequences(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("PII", hide_personal_data),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents. Each stage's result is written to
    the shared checkpoint folder, and the next one reads it there."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
