"""Global row numbers and running sums without a single-partition sort.

Rows are range-partitioned and sorted once; each partition's totals (one small
row each) are summed up in partition order and added to what a row finds within
its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.session import shared_root

ROW_BITS = (1 << 33) - 1


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` range-partitioned and sorted by ``order``, with ``_part`` (the
    partition) and ``_row`` (the row's number in it, from 0), kept in the shared
    checkpoint folder so that both stay the same however often they are read."""
    shared_root(rows.sparkSession)
    return (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({
            "_part": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_BITS)),
        })
        .checkpoint()
    )


def part_offsets(placed: DataFrame, **totals: Column) -> DataFrame:
    """One row per partition: what all partitions before it hold, as ``_rows_before``
    and ``<name>_before`` for each summed column."""
    sums = {"_rows": F.count(F.lit(1))} | {name: F.sum(value) for name, value in totals.items()}
    per_part = placed.groupBy("_part").agg(*(value.alias(name) for name, value in sums.items()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(
        "_part", *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in sums)
    )
