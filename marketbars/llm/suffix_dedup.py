"""Removes passages that an earlier document already holds.

Passages are found by sorting suffixes to a fixed depth with bucket-pointer
refinement. Suffixes start in buckets of equal 16-byte beginnings; a bucket is
refined by sorting on the bucket identifiers of later offsets, and each pass uses
the refined identifiers of the one before, so the depth doubles until suffixes in
one bucket agree on the whole passage length.

Every window of passage length is filed under its smallest 16-byte beginning by
hash, which equal windows share. Neighbouring windows filed under one beginning
form a context. A context that a smaller identifier holds too goes as a whole, so
copies of texts, lines and passages never travel. What is left is one copy of each
context whose beginning occurs in others as well. Contexts that share a passage also
agree on half of what the passage has beside the beginning, to its left or to its
right; short hashes of both sides tell most others apart. The copies that remain are
brought together and refined, bucket by bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.text_arrays import Hasher, TextBlock, mix, text_blocks
from marketbars.shipping import ship_by_value

BEGINNING = 16
BUCKET_BYTES = 2_000_000
# Small enough for a block's arrays to stay in a processor's cache.
BLOCK_BYTES = 1 << 16
# Bits of the hash of each side of a beginning, kept in the beginning's own low bits.
SIDE_BITS = 12


class Contexts(NamedTuple):
    """Runs of neighbouring windows filed under one beginning: the hashes of the
    beginning (with those of its two sides in the low bits) and of all bytes of the
    run, its text, and its first and last byte's position in the block (the last one
    exclusive)."""

    begin: np.ndarray
    content: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def at(self, chosen: np.ndarray) -> Contexts:
        return Contexts(*(values[chosen] for values in self))


def contexts(block: TextBlock, hasher: Hasher, passage: int) -> Contexts:
    n = len(block.data) - passage + 1
    if n <= 0:
        return Contexts(*(np.zeros(0, np.uint64),) * 2, *(np.zeros(0, np.int64),) * 3)
    sums = hasher.sums(block.data)
    begins = hasher.windows(sums, BEGINNING)
    bits = np.uint64(max(len(begins), 2).bit_length())
    # The leftmost of equal minima, by position in the low bits.
    low = begins >> bits << bits | np.arange(len(begins), dtype=np.uint64)
    width, reach = passage - BEGINNING + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:n], low[width - reach : width - reach + n])
    row = np.repeat(np.arange(block.count), np.diff(block.starts))
    whole = np.flatnonzero(row[:n] == row[passage - 1 :])
    chosen = low[whole] & np.uint64((1 << int(bits)) - 1)
    new = np.ones(len(whole), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (np.diff(whole) != 1)
    first, last = runs(new)
    start, end = whole[first], whole[last] + passage
    content, at, row = hasher.spans(sums, start, end), chosen[first].astype(np.int64), row[start]
    begin, half = begins[at] >> np.uint64(2 * SIDE_BITS), (passage - BEGINNING) // 2
    for left, right in ((at - half, at), (at + BEGINNING, at + BEGINNING + half)):
        # A side that the text cuts short is shared by no passage; it may hold anything.
        inside = (left >= block.starts[row]) & (right <= block.starts[row + 1])
        side = np.where(inside, hasher.spans(sums, np.where(inside, left, 0), np.where(inside, right, 0)), content)
        begin = begin << np.uint64(SIDE_BITS) | side >> np.uint64(64 - SIDE_BITS)
    return Contexts(begin, content, row, start, end)


def runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run, given where runs begin."""
    first = np.flatnonzero(new)
    return first, (np.append(first[1:], len(new)) - 1 if len(first) else first)


def refine(data: np.ndarray, depth: int) -> np.ndarray:
    """For each offset of ``data`` with ``depth`` bytes ahead, the number of its bucket:
    equal if and only if those bytes are equal."""
    reached = min(depth, 7)
    first = np.zeros(len(data) - reached + 1, np.int64)
    for ahead in range(reached):
        first |= data[ahead : ahead + len(first)].astype(np.int64) << (8 * ahead)
    bucket = np.unique(first, return_inverse=True)[1]
    while reached < depth:
        later = min(reached, depth - reached)
        pair = bucket[:-later] * (int(bucket.max()) + 1) + bucket[later:]
        bucket = np.unique(pair, return_inverse=True)[1]
        reached += later
    return bucket


def remove_repeats(docs: DataFrame, passage: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_bytes, n_removed, n_spans and kept.

    A byte goes if it lies in ``passage`` equal bytes that also start in a document
    with a smaller identifier; ``kept`` is what is left of the UTF-8 text, joined.
    Texts are compared as they came in, matches never cross documents, and a null text
    counts as empty. ``id_col`` is an integer; rows that repeat one, with the same text or
    another, keep what no smaller identifier holds, and rows without one keep everything.
    """
    inputs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    size = inputs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                found = contexts(block, hasher, passage)
                # Lines that a text repeats count once.
                found = found.at(np.unique(found.content + mix(found.row.astype(np.uint64)), return_index=True)[1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.begin.view(np.int64)), pa.array(found.content.view(np.int64)),
                    batch.column("id").take(pa.array(found.row + block.first)),
                ], ["begin", "content", "id"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("gone")))
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                found = contexts(block, hasher, passage)
                of = np.searchsorted(found.row, np.arange(block.count + 1))

                def listed(name: str) -> Contexts:
                    lists = batch.column(name)
                    return found.at(np.concatenate([
                        np.isin(found.content[a:b].view(np.int64), lists[block.first + i].values.to_numpy())
                        for i, (a, b) in enumerate(zip(of[:-1], of[1:]))
                    ]))

                gone, unsure = listed("gone"), listed("unsure")
                new = np.ones(len(gone.row), bool)
                new[1:] = (gone.row[1:] != gone.row[:-1]) | (gone.start[1:] > gone.end[:-1])
                first, last = runs(new)
                row = np.concatenate([gone.row[first], unsure.row])
                start = np.concatenate([gone.start[first], unsure.start]) - block.starts[row]
                end = np.concatenate([gone.end[last], unsure.end]) - block.starts[row]
                texts = [block.data[a:b].tobytes() for a, b in zip(unsure.start.tolist(), unsure.end.tolist())]
                ids = batch.column("id").take(pa.array(row + block.first))
                # Spans that are settled are spread by position; they need no company.
                key = np.concatenate([
                    mix(ids.to_numpy()[: len(first)].astype(np.uint64) + start[: len(first)].astype(np.uint64)),
                    unsure.begin >> np.uint64(2 * SIDE_BITS),
                ])
                check = np.array([zlib.crc32(block.data[a:b]) for a, b in zip(block.starts[:-1], block.starts[1:])], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key.view(np.int64)), ids, pa.array(check[row]), pa.array(start), pa.array(end),
                    pa.array([None] * len(first) + texts, pa.binary()),
                ], ["key", "id", "check", "start", "end", "bytes"])

    def compare(table: pa.Table) -> pa.Table:
        settled = table.filter(pc.is_null(table["bytes"])).select(["id", "check", "start", "end"])
        table = table.filter(pc.is_valid(table["bytes"]))
        if not len(table):
            return settled
        texts = table["bytes"].to_pylist()
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        bucket = refine(np.frombuffer(b"".join(texts), np.uint8), passage)
        windows = length - passage + 1
        row = np.repeat(np.arange(len(texts)), windows)
        within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        bucket = bucket[np.repeat(np.cumsum(length) - length, windows) + within]
        ids = table["id"].to_numpy()[row]
        first = np.full(bucket.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, bucket, ids)
        repeated = np.flatnonzero(first[bucket] < ids)
        new = np.ones(len(repeated), bool)
        new[1:] = (np.diff(repeated) != 1) | (np.diff(row[repeated]) != 0)
        begin, end = (repeated[edge] for edge in runs(new))
        start, check = (table[name].to_numpy()[row[begin]] for name in ("start", "check"))
        found = pa.table({"id": ids[begin], "check": check, "start": start + within[begin], "end": start + within[end] + passage})
        return pa.concat_tables([settled, found])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    own = spans.values.field("check").to_numpy() == zlib.crc32(data)
                    np.add.at(edges, spans.values.field("start").to_numpy()[own], 1)
                    np.add.at(edges, spans.values.field("end").to_numpy()[own], -1)
                gone = np.cumsum(edges[:-1]) > 0
                out.append((len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()))
            n_bytes, n_removed, n_spans, kept = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
                pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary()),
            ], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    begin = F.shiftrightunsigned("begin", 2 * SIDE_BITS)
    left, right = F.shiftright("begin", SIDE_BITS).bitwiseAND(F.lit((1 << SIDE_BITS) - 1)), F.col("begin").bitwiseAND(F.lit((1 << SIDE_BITS) - 1))
    # All windows use one shuffle, the first two also one sort.
    filed = Window.partitionBy("beginning").orderBy("content", "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = Window.partitionBy("beginning", "content").orderBy("id")
    held_before = F.col("id") > F.col("holder")
    in_company = (F.col("low") < F.col("high")) & (F.col("lowest") < F.col("highest"))

    def others(side: str) -> Column:
        """Another document's context agrees on the side, copies aside."""
        alike, first_copy = Window.partitionBy("beginning", side), F.when(~held_before, F.col("id"))
        return F.min(first_copy).over(alike) < F.max(first_copy).over(alike)

    shared = (
        inputs.where("id is not null").mapInArrow(file, "begin long, content long, id long")
        .repartition(begin)
        .select(begin.alias("beginning"), "begin", "content", "id")
        .select(
            "*", F.first("content").over(filed).alias("low"), F.last("content").over(filed).alias("high"),
            F.min("id").over(filed).alias("lowest"), F.max("id").over(filed).alias("highest"),
        )
        .withColumn("holder", F.first("id").over(same))
        .where(held_before | in_company)
        .select("beginning", "content", "id", "holder", left.alias("left"), right.alias("right"))
        .select("id", "content", held_before.alias("held"), others("left").alias("left"), others("right").alias("right"))
        .where("held or left or right")
        .groupBy("id").agg(
            F.collect_list(F.when(F.col("held"), F.col("content"))).alias("gone"),
            F.collect_list(F.when(~F.col("held"), F.col("content"))).alias("unsure"),
        )
    )
    # A left join, like the last one below, so that both read one shuffle of the texts.
    gathered = inputs.join(shared.hint("merge"), "id", "left").select("id", "text", "gone", "unsure").mapInArrow(
        gather, "key long, id long, check long, start long, end long, bytes binary"
    )
    spans = gathered.groupBy(F.pmod("key", F.lit(buckets)).alias("bucket")).applyInArrow(compare, "id long, check long, start long, end long")
    by_document = spans.groupBy("id").agg(F.collect_list(F.struct("check", "start", "end")).alias("spans"))
    result = inputs.join(by_document.hint("merge"), "id", "left").select("id", "text", "spans").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return result.withColumnRenamed("id", id_col)


ship_by_value(__name__)
