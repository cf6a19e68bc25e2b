"""Contiguous shards of near-equal size in bytes.

Documents are put in one global order, a running sum of their sizes gives each
its byte position, and the positions are cut at equal targets. Equal texts lie
side by side in that order, and a cut that would fall inside a small run of
them moves to the run's nearer end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.running_order import in_order, part_offsets

ROW_BYTES = 8


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 length plus 8 bytes for the row; a null text
    counts as empty. ``slot`` numbers a shard's documents from 0 without gaps.
    Repeated rows are placed one by one. With fewer documents than shards, some
    shards stay empty; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("_size"),
        F.crc32(text.cast("binary")).alias("_crc"),
        F.xxhash64(text).alias("_text"),
    )
    placed = in_order(sized, "_text", "_id")
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    rows = placed.join(F.broadcast(part_offsets(placed, _size=F.col("_size"))), "_part").select(
        "_id", "_size", "_crc", "_text",
        (F.col("_rows_before") + F.col("_row")).alias("_at"),
        (F.col("_size_before") + F.sum("_size").over(within) - F.col("_size")).alias("_start"),
    )
    cuts = _cuts(placed, rows, n_shards)
    sharded = rows.withColumn("_shard", _count_up_to(cuts, F.col("_start")))
    first = sharded.groupBy("_shard").agg(F.min("_at").alias("_first"))
    return sharded.join(F.broadcast(first), "_shard").select(
        F.col("_id").alias(id_col),
        F.col("_size").alias("size"),
        F.col("_crc").alias("text_crc32"),
        F.col("_shard").cast("int").alias("shard"),
        (F.col("_at") - F.col("_first")).alias("slot"),
    )


def _count_up_to(cuts: list[int], position: Column) -> Column:
    count = F.lit(0)
    for cut in cuts:
        count = count + F.when(position >= F.lit(cut), 1).otherwise(0)
    return count


def _cuts(placed: DataFrame, rows: DataFrame, n_shards: int) -> list[int]:
    """Byte positions where shards 1, 2, ... begin: one number per cut."""
    total, largest = placed.agg(F.sum("_size"), F.max("_size")).first()
    if not total:
        return []
    targets = [total * k // n_shards for k in range(1, n_shards)]
    end = F.col("_start") + F.col("_size")
    # One row at most holds each target, so this is no longer than the list of cuts.
    struck = rows.where(_count_up_to(targets, end - 1) > _count_up_to(targets, F.col("_start") - 1))
    runs = (
        rows.join(F.broadcast(struck.select("_text").distinct()), "_text", "left_semi")
        .groupBy("_text")
        .agg(F.min("_start").alias("begin"), F.max(end).alias("end"))
        .collect()
    )
    slack = min(total // n_shards // 2, max(largest, total // n_shards // 50))
    for run in runs:
        if run["end"] - run["begin"] <= slack:
            targets = [
                min(run["begin"], run["end"], key=lambda edge: abs(edge - cut))
                if run["begin"] < cut < run["end"] else cut
                for cut in targets
            ]
    return targets


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Writes the documents as Parquet, one ``shard=N`` folder each; a shard's files,
    taken in name order, hold its documents in slot order.

    ``id_col`` must be unique in ``docs``. Columns of ``docs`` named shard or slot
    are replaced.
    """
    placed = docs.drop("shard", "slot").join(shards.select(id_col, "shard", "slot"), id_col)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
