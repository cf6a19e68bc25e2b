"""Bounded samples of labelled documents for models that are fitted in memory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, per_label: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> pa.Table:
    """(text, label) of at most ``per_label`` documents for each label value.

    ``labels`` holds ``id_col`` and ``label_col``; rows with a null in either are
    left out. Which documents are taken depends on a hash of their identifiers
    only. Texts are read for the chosen documents alone, whose number is bounded,
    so neither the join nor the sample grows with the corpus.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).dropna()
    counts = {row["_label"]: row["count"] for row in known.groupBy("_label").count().collect()}
    place = F.pmod(F.xxhash64("_id", F.lit("training sample")), F.lit(STEPS))
    share = F.lit(0)
    for value, count in counts.items():
        share = F.when(F.col("_label") == F.lit(value), int(STEPS * min(1.0, per_label / count))).otherwise(share)
    chosen = known.withColumn("_place", place).where(F.col("_place") < share)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "_id").select("text", F.col("_label").alias("label"), "_place").toArrow()
    sample = sample.sort_by([("_place", "ascending"), ("text", "ascending")])
    taken: dict[object, int] = {}
    keep = []
    for label in sample["label"].to_pylist():
        taken[label] = taken.get(label, 0) + 1
        keep.append(taken[label] <= per_label)
    return sample.filter(pa.array(keep, pa.bool_())).select(["text", "label"]).combine_chunks()
