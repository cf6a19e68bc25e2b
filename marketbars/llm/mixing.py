"""Mixes sources to target weights by pivotal dependent rounding.

A source that is to give r times its words takes every document floor(r) times;
the fraction that is left is a chance for each document to be taken once more.
Pivotal rounding settles these chances in pairs: words pass at random from one
document to the other until one of them is taken whole or not at all, and the
other goes on with what is left. Each step keeps the pair's words and every
document's expected words, so a source meets its target instead of scattering
around it. Pairs are settled in groups of 32 documents, the 32 groups' open
documents in the next group, and so on: a tree of small groups, however large a
source is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.running_order import in_order, part_offsets
from marketbars.session import shared_root

GROUP = 32
WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS = 52


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """One row per document: ``id_col``, size, source_size, target and taken, in words.

    Sources in code-point order, null last, share the corpus's words by ``weights``,
    which repeat. No source gives more than ``most`` times its size; what is above
    goes to the others by weight. ``taken`` is a multiple of the document's size, but
    for one document of each source, of which the words missing from the target are
    taken. Draws depend on ``seed`` and the rows alone, not on their order or
    partitions. Null and wordless texts have size 0 and give nothing; repeated rows
    are drawn one by one; an empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    sized = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
        F.col(f"`{source_col}`").isNull().alias("unnamed"),
        F.coalesce(F.regexp_count(f"`{text_col}`", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    placed = in_order(sized, "unnamed", "source", "size", "id")
    rows = placed.join(F.broadcast(part_offsets(placed)), "_part").withColumn("at", F.col("_rows_before") + F.col("_row"))
    sources = _targets(rows, weights, most)
    drawn = rows.join(sources, F.col("source").eqNullSafe(F.col("named"))).select(
        "number", (F.col("at") - F.col("first")).alias("at"), "id", "size", (F.col("size") * F.col("share")).alias("open")
    )
    open_docs = drawn.where("open > 0")
    taken = [drawn.where("open = 0").select("number", "id", "size", F.lit(0).cast("long").alias("extra"))]
    left = sources.agg(F.max("rows")).first()[0] or 0
    while left:
        groups = (
            open_docs.groupBy("number", F.floor(F.col("at") / GROUP).alias("at"))
            .agg(_settle(F.array_sort(F.collect_list(F.struct("at", "id", "size", "open"))), seed).alias("group"))
            .checkpoint()
        )
        taken.append(groups.select("number", F.inline("group.settled")))
        open_docs = groups.select("number", "at", *(F.col(f"group.last.{name}").alias(name) for name in ("id", "size", "open")))
        left = -(-left // GROUP) if left > GROUP else 0
    taken.append(open_docs.select("number", "id", "size", F.round("open").cast("long").alias("extra")))
    return reduce(DataFrame.unionAll, taken).join(sources, "number").select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * F.col("whole") + F.col("extra")).alias("taken"),
    )


def _targets(rows: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Each source's target, the copies every document is taken and the share left over."""
    sums = rows.groupBy(F.col("source").alias("named")).agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"), F.min("at").alias("first")
    )
    ordered = in_order(sums, "first")
    number = F.col("_rows_before") + F.col("_row")
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    sources = ordered.join(F.broadcast(part_offsets(ordered)), "_part").withColumns({"number": number, "weight": weight})
    limit = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = limit < F.col("weight") * level
        now, given, free = sources.agg(
            F.count_if(above), F.sum(F.when(above, limit).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight")))
        ).first()
        if now == full or not free:
            break
        full, level = now, (total - given) / free
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(level)))
        .withColumns({"whole": F.floor(ratio), "share": ratio - F.floor(ratio)})
        .select("number", "named", "source_size", "rows", "first", "target", "whole", "share")
    )


def _settle(docs: Column, seed: int) -> Column:
    """Settles all documents of a group but one: ``settled`` with the words taken once
    more (extra), and ``last`` with the words still open."""

    def step(state: Column, other: Column) -> Column:
        held = state["last"]
        gives = F.least(held["open"], other["size"] - other["open"])
        takes = F.least(other["open"], held["size"] - held["open"])
        draw = F.pmod(F.xxhash64(F.lit(seed), held["at"], other["at"], other["size"]), F.lit(1 << DRAW_BITS)) / (1 << DRAW_BITS)
        giving = draw * (gives + takes) < takes
        # The giver is emptied if the taker has room for its words; else the taker is filled.
        emptied = F.when(giving, held["open"] <= other["size"] - other["open"]).otherwise(other["open"] <= held["size"] - held["open"])
        done = F.when(giving == emptied, held).otherwise(other)
        rest = F.when(giving == emptied, other).otherwise(held)
        extra = F.when(emptied, F.lit(0).cast("long")).otherwise(done["size"])
        return F.struct(
            F.concat(state["settled"], F.array(F.struct(done["id"].alias("id"), done["size"].alias("size"), extra.alias("extra")))).alias("settled"),
            rest.withField("open", held["open"] + other["open"] - extra).alias("last"),
        )

    first = docs[0]
    none = F.slice(F.array(F.struct(first["id"].alias("id"), first["size"].alias("size"), first["size"].alias("extra"))), 1, 0)
    return F.aggregate(F.slice(docs, 2, GROUP), F.struct(none.alias("settled"), first.alias("last")), step)


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each document as often as ``mix`` takes it; a part of a document is
    its first words. ``id_col`` must be unique in ``docs``."""
    taken = mix.where("taken > 0").select(
        id_col, F.explode(F.sequence(F.lit(0).cast("long"), (F.col("taken") - 1), F.col("size"))).alias("_from"),
        (F.col("taken") - F.col("_from")).alias("_words"), F.col("size").alias("_size"),
    )
    words = F.slice(F.regexp_extract_all(text_col, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)), F.lit(1), F.col("_words").cast("int"))
    text = F.when(F.col("_words") < F.col("_size"), F.array_join(words, "")).otherwise(F.col(text_col))
    return docs.join(taken, id_col).withColumn(text_col, text).select(docs.columns)
